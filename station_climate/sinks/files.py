"""Atomic folder output.

Spark writes a dataset into a fresh staging folder next to the target; only
a finished write is moved to the target path.  A job that dies part way
leaves at most an unused staging folder and never a half-written target.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from station_climate.sources import fs

WRITE_MODES = ("errorifexists", "error", "overwrite")


def staging_path(target: str) -> str:
    return f"{target.rstrip('/')}.staging-{uuid.uuid4().hex}"


def commit_folder(spark: SparkSession, staged: str, target: str, mode: str) -> str | None:
    """Move a finished ``staged`` folder to ``target``.

    ``errorifexists`` refuses an existing target and leaves it untouched;
    ``overwrite`` sets the existing target aside as ``<target>.replaced-<id>``
    (returned, so the caller can archive or prune it) and moves the new
    folder in.  If another run creates the target in between, the move fails
    and leaves that run's output untouched.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}")
    replaced = None
    if fs.exists(spark, target):
        if mode in ("errorifexists", "error"):
            raise FileExistsError(f"output already exists: {target}")
        replaced = f"{target.rstrip('/')}.replaced-{uuid.uuid4().hex}"
        fs.rename(spark, target, replaced)
    fs.rename(spark, staged, target)
    return replaced


def check_writable(spark: SparkSession, target: str, mode: str) -> None:
    """Fail early, before any work, when ``target`` exists and may not be replaced."""
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}")
    if mode in ("errorifexists", "error") and fs.exists(spark, target):
        raise FileExistsError(f"output already exists: {target}")


def write_parquet(df: DataFrame, target: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as parquet at ``target`` atomically; returns ``target``."""
    spark = df.sparkSession
    check_writable(spark, target, mode)
    staged = staging_path(target)
    df.write.mode("errorifexists").parquet(staged)
    commit_folder(spark, staged, target, mode)
    return target


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a small intermediate once to a new folder under the shared
    checkpoint folder and read it back, so that several later passes (model
    fitting, several reports) read it instead of recomputing it, and lose
    nothing when an executor goes away."""
    from station_climate.session import scratch_path

    spark = df.sparkSession
    path = scratch_path(spark, name)
    write_parquet(df, path)
    return spark.read.parquet(path)
