"""Versioned tables: replace a table's content atomically and idempotently.

A versioned table is a folder holding immutable data folders and a commit
log ``_commits/<sequence>`` whose entries name the data folder of each
version.  Readers take the highest committed sequence.  Writing a new
version never touches older data, so a table can be rebuilt from itself
(an upsert that reads the target and replaces it), a stopped job leaves the
previous version current, and a repeated commit of the same sequence is
detected and skipped.

Old versions are expired in two steps.  Their log entries are renamed first, so that no
reader finds them, and then their data is deleted.  A stop in between leaves data without
a reader, which the next expiry deletes.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from station_climate.sources import fs

COMMITS = "_commits"
EXPIRED = ".expired"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commit_dir(self) -> str:
        return f"{self.root}/{COMMITS}"

    def sequences(self) -> list[int]:
        names = fs.list_children(self.spark, self._commit_dir())
        return sorted(int(name) for name in names if name.isdigit())

    def current_sequence(self) -> int | None:
        seqs = self.sequences()
        return seqs[-1] if seqs else None

    def is_committed(self, sequence: int) -> bool:
        """Whether the version was committed, even if it has expired since."""
        marker = f"{self._commit_dir()}/{sequence:012d}"
        return fs.exists(self.spark, marker) or fs.exists(self.spark, marker + EXPIRED)

    def data_path(self, sequence: int | None = None) -> str | None:
        if sequence is None:
            sequence = self.current_sequence()
        if sequence is None:
            return None
        name = fs.read_text_file(self.spark, f"{self._commit_dir()}/{sequence:012d}")
        return f"{self.root}/{name.strip()}" if name else None

    def read(self, sequence: int | None = None) -> DataFrame | None:
        path = self.data_path(sequence)
        return self.spark.read.parquet(path) if path else None

    def read_before(self, sequence: int) -> DataFrame | None:
        """The newest version committed before ``sequence``."""
        earlier = [s for s in self.sequences() if s < sequence]
        return self.read(earlier[-1]) if earlier else None

    def commit(self, df: DataFrame, sequence: int | None = None) -> int:
        """Write ``df`` as version ``sequence`` (default: next) and commit it.

        Returns the sequence.  If that sequence is already committed nothing
        is written, which makes replays of the same step harmless.
        """
        if sequence is None:
            current = self.current_sequence()
            sequence = 0 if current is None else current + 1
        if self.is_committed(sequence):
            return sequence
        name = f"data-{sequence:012d}-{uuid.uuid4().hex}"
        marker = f"{self._commit_dir()}/{sequence:012d}"
        pending = f"{self._commit_dir()}/.pending-{uuid.uuid4().hex}"
        with fs.making(f"{self.root}/{name}") as data, fs.making(pending):
            df.write.mode("errorifexists").parquet(data)
            fs.write_text_file(self.spark, pending, name)
            fs.rename(self.spark, pending, marker)
        return sequence

    def expire(self, keep: int = 2) -> list[str]:
        """Expire all but the ``keep`` newest versions and delete what no version needs:
        their data and what unfinished writes have left.

        Only data that this run wrote is deleted.  Returns the paths of all other data
        without a version, which may be another run's unfinished write; whoever owns the
        storage decides about it.  Expiring again changes nothing, and completes an expiry
        that was stopped.
        """
        if keep < 1:
            raise ValueError("the newest version always stays")
        for sequence in self.sequences()[:-keep]:
            marker = f"{self._commit_dir()}/{sequence:012d}"
            fs.rename(self.spark, marker, marker + EXPIRED)
        needed = {self.data_path(sequence) for sequence in self.sequences()}
        data = [f"{self.root}/{name}" for name in fs.list_children(self.spark, self.root) if name.startswith("data-")]
        pending = [f"{self._commit_dir()}/{name}" for name in fs.list_children(self.spark, self._commit_dir()) if name.startswith(".pending-")]
        unused = [path for path in data + pending if path not in needed]
        for path in unused:
            if fs.is_own(path):
                fs.delete_own(self.spark, path)
        return [path for path in unused if fs.exists(self.spark, path)]

    def describe_versions(self) -> DataFrame:
        """One row per version ever committed: ``version``, whether it has ``expired``,
        and ``n_rows``, the rows that it reads back, null for an expired one."""
        names = fs.list_children(self.spark, self._commit_dir())
        gone = sorted(int(name.removesuffix(EXPIRED)) for name in names if name.endswith(EXPIRED))
        rows = self.spark.createDataFrame([(version, True, None) for version in gone], "version int, expired boolean, n_rows long")
        for version in self.sequences():
            counted = self.read(version).agg(F.count("*").alias("n_rows"))
            rows = rows.union(counted.select(F.lit(version), F.lit(False), "n_rows"))
        return rows


class BucketedVersionedTable:
    """A versioned table split into station buckets, so that a new version
    writes only the buckets that changed, or only the rows they gained.

    Each version has a manifest ``_manifests/<sequence>`` (JSON: bucket ->
    data folders) covering every non-empty bucket; unchanged buckets point at
    the folders of earlier versions, and a bucket that gained rows at one
    folder more.  A commit writes its rows to a new data folder, then the
    manifest under a temporary name, then renames it into place, so a
    version appears whole or not at all, and a repeated commit of the same
    sequence is skipped.
    """

    MANIFESTS = "_manifests"

    def __init__(self, spark: SparkSession, root: str, buckets: int = 256, key: str = "station"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.key = key

    def bucket_of(self):
        return F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets)).cast("int")

    def _check_buckets(self) -> None:
        """The table keeps the bucket count it was created with; under another one
        its keys would be looked up in the wrong buckets."""
        path = f"{self.root}/_buckets"
        stored = fs.read_text_file(self.spark, path)
        if stored is None:
            fs.write_text_file(self.spark, path, str(self.buckets))
        elif int(stored) != self.buckets:
            raise ValueError(f"{self.root} has {stored} buckets, not {self.buckets}")

    def _manifest_dir(self) -> str:
        return f"{self.root}/{self.MANIFESTS}"

    def sequences(self) -> list[int]:
        names = fs.list_children(self.spark, self._manifest_dir())
        return sorted(int(name) for name in names if name.isdigit())

    def current_sequence(self) -> int | None:
        seqs = self.sequences()
        return seqs[-1] if seqs else None

    def is_committed(self, sequence: int) -> bool:
        return fs.exists(self.spark, f"{self._manifest_dir()}/{sequence:012d}")

    def manifest(self, sequence: int | None) -> dict[int, list[str]]:
        if sequence is None:
            return {}
        import json

        text = fs.read_text_file(self.spark, f"{self._manifest_dir()}/{sequence:012d}")
        entries = json.loads(text) if text else {}
        # A manifest written before buckets could gain rows names one folder alone.
        return {int(k): [v] if isinstance(v, str) else v for k, v in entries.items()}

    def _read(self, folders: list[str]) -> DataFrame | None:
        if not folders:
            return None
        return self.spark.read.parquet(*[f"{self.root}/{f}" for f in folders]).drop("bucket")

    def read(self, sequence: int | None = None) -> DataFrame | None:
        if sequence is None:
            sequence = self.current_sequence()
        return self._read(sorted(folder for folders in self.manifest(sequence).values() for folder in folders))

    def previous_sequence(self, sequence: int) -> int | None:
        earlier = [s for s in self.sequences() if s < sequence]
        return earlier[-1] if earlier else None

    def read_buckets_before(self, sequence: int, buckets: list[int]) -> DataFrame | None:
        """The given buckets as of the newest version before ``sequence``."""
        self._check_buckets()
        entries = self.manifest(self.previous_sequence(sequence))
        return self._read(sorted(folder for b in buckets for folder in entries.get(b, [])))

    def folders_before(self, sequence: int, buckets: list[int]) -> int:
        """The most data folders that one of the buckets has before ``sequence``."""
        entries = self.manifest(self.previous_sequence(sequence))
        return max((len(entries.get(b, [])) for b in buckets), default=0)

    def _by_bucket(self, df: DataFrame) -> DataFrame:
        """Rows with their ``bucket``, each bucket's in tasks of its own: one, or
        several if the cluster has more cores than the table has buckets."""
        tasks = self.buckets * -(-2 * self.spark.sparkContext.defaultParallelism // self.buckets)
        task = F.pmod(F.xxhash64(F.col(self.key)), F.lit(tasks)).cast("int")
        return df.withColumn("bucket", self.bucket_of()).repartitionById(tasks, task)

    def commit_buckets(self, df: DataFrame, buckets: list[int], sequence: int, append: bool = False) -> int:
        """Replace ``buckets`` with the rows of ``df`` (all of which must fall
        in those buckets), or ``append`` the rows to them, and commit as
        version ``sequence``."""
        import json

        if self.is_committed(sequence):
            return sequence
        self._check_buckets()
        entries = dict(self.manifest(self.previous_sequence(sequence)))
        if not append:
            for b in buckets:
                entries.pop(b, None)
        if buckets:
            name = f"data-{sequence:012d}-{uuid.uuid4().hex}"
            out = f"{self.root}/{name}"
            self._by_bucket(df).write.partitionBy("bucket").parquet(out)
            for child in fs.list_children(self.spark, out):
                if child.startswith("bucket="):
                    b = int(child.split("=", 1)[1])
                    entries[b] = entries.get(b, []) + [f"{name}/{child}"]
        pending = f"{self._manifest_dir()}/.pending-{uuid.uuid4().hex}"
        fs.write_text_file(self.spark, pending, json.dumps({str(k): v for k, v in sorted(entries.items())}))
        fs.rename(self.spark, pending, f"{self._manifest_dir()}/{sequence:012d}")
        return sequence
