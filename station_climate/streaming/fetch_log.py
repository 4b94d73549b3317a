"""Hourly download outcomes from the fetch log read as a stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from station_climate.sinks.tables import VersionedTable
from station_climate.streaming.incremental import aggregate_to_table, run_to_end


def maintain_hourly_outcomes(
    spark: SparkSession,
    landing_folder: str,
    schema,
    table: VersionedTable,
    checkpoint: str,
    files_per_batch: int = 64,
) -> None:
    """Attempts per (UTC hour, http_status), each fetch_id counted once.

    Rows may arrive in any order and however late, so no watermark drops
    them: the deduplication state holds one entry per attempt (the fetch
    log is small next to the documents) and the counts per hour and status
    are kept in Spark's state store.
    """
    attempts = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_folder)
        .dropDuplicates(["fetch_id"])
    )
    counts = attempts.groupBy(F.window("requested_at", "1 hour"), "http_status").agg(
        F.count(F.lit(1)).alias("n_attempts")
    )
    run_to_end(aggregate_to_table(counts, table, checkpoint))


def hourly_outcomes(table: VersionedTable) -> DataFrame:
    counts = table.read()
    return counts.select(
        F.col("window.start").alias("window_start"), "http_status", "n_attempts"
    ).orderBy("window_start", "http_status")


# Reference SQL (DuckDB, session time zone UTC).
HOURLY_OUTCOMES_SQL = """
SELECT date_trunc('hour', requested_at) AS window_start, http_status,
       count(DISTINCT fetch_id) AS n_attempts
FROM fetch_log GROUP BY ALL
"""
