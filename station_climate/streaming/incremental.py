"""Exactly-once state kept in a versioned table, advanced by micro-batches.

Each micro-batch is folded into the previous state by a ``step`` function
of (previous state or None, batch) and the result is committed as the
table version numbered by the batch id.  With a bucketed table only the
station buckets a batch touches are read and rewritten, or most batches only
add rows to them.  Spark's checkpoint records which
batches are done; if a run stops after committing a version but before
recording the batch, the replayed batch finds its version committed and
skips it.  So a stopped and restarted stream neither loses nor doubles rows.

Native stateful aggregations (``aggregate_to_table``) keep their state in
Spark's state store and write their complete result the same way.

Sources cap each micro-batch at a number of landed files (64 by default),
which bounds the work of one batch however much has landed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from station_climate.sources import fs
from station_climate.sinks.tables import BucketedVersionedTable, VersionedTable

Step = Callable[[DataFrame | None, DataFrame], DataFrame]

# A bucket that has gained rows this often is rewritten by the next batch that touches it.
FOLDERS_PER_BUCKET = 16


def _start(
    stream: DataFrame,
    writer_setup,
    checkpoint: str,
    available_now: bool,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the query.  A stateful query fixes its number of state
    partitions at its first run from ``spark.sql.shuffle.partitions``; the
    query works on its own copy of the session settings taken at start, so
    the count is set only while starting and the caller's value is restored
    right after."""
    writer = writer_setup(stream.writeStream).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    if state_partitions is None:
        return writer.start()
    conf = stream.sparkSession.conf
    previous = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", previous)


def fold_batch(table: VersionedTable, step: Step, batch: DataFrame, batch_id: int) -> bool:
    """Fold one micro-batch into ``table`` as version ``batch_id + 1``.
    Returns False when that version is already committed (a replay)."""
    sequence = batch_id + 1
    if table.is_committed(sequence):
        return False
    batch = batch.persist()
    try:
        table.commit(step(table.read_before(sequence), batch), sequence)
    finally:
        batch.unpersist()
    return True


def fold_batch_into_buckets(
    table: BucketedVersionedTable, step: Step, batch: DataFrame, batch_id: int, gained: Step | None = None
) -> bool:
    """Like ``fold_batch`` for a bucketed table: only the buckets holding
    the batch's keys are read, merged and rewritten; the others carry over
    unchanged.  ``step`` must keep every key in its bucket (a per-key
    merge does).

    With ``gained``, a function like ``step`` that returns only the rows to
    add, stored rows stay where they are and readers tell which still count.
    ``step`` then rewrites the buckets once they have gathered
    ``FOLDERS_PER_BUCKET`` folders, and drops the rows that no longer do."""
    sequence = batch_id + 1
    if table.is_committed(sequence):
        return False
    touched = sorted(r[0] for r in batch.select(table.bucket_of().alias("_b")).distinct().collect())
    previous = table.read_buckets_before(sequence, touched)
    append = gained is not None and table.folders_before(sequence, touched) < FOLDERS_PER_BUCKET
    table.commit_buckets((gained if append else step)(previous, batch), touched, sequence, append)
    return True


def check_checkpoint(table: VersionedTable | BucketedVersionedTable, checkpoint: str) -> None:
    """Refuse to continue a table that another stream run has written.

    Versions carry batch numbers, and a new checkpoint starts again at the first
    batch.  Its rows would be taken for batches that are already in the table.
    """
    owner, path = f"{table.root}/_checkpoint", checkpoint.rstrip("/")
    if not any(sequence > 0 for sequence in table.sequences()):
        fs.write_text_file(table.spark, owner, path)
        return
    stored = fs.read_text_file(table.spark, owner)
    if stored not in (None, path) or not fs.exists(table.spark, f"{path}/metadata"):
        raise ValueError(f"{table.root} holds the state of checkpoint {stored}; use that one or a new table")


def fold_into_table(
    stream: DataFrame,
    table: VersionedTable | BucketedVersionedTable,
    step: Step,
    checkpoint: str,
    available_now: bool = True,
    gained: Step | None = None,
) -> StreamingQuery:
    """Start a query folding each micro-batch into ``table`` with ``step``, and with
    ``gained`` if the table is bucketed (see ``fold_batch_into_buckets``)."""
    check_checkpoint(table, checkpoint)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if isinstance(table, BucketedVersionedTable):
            fold_batch_into_buckets(table, step, batch, batch_id, gained)
        else:
            fold_batch(table, step, batch, batch_id)

    return _start(stream, lambda w: w.foreachBatch(apply), checkpoint, available_now)


def aggregate_to_table(
    aggregated: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a streaming aggregation whose complete result is committed to
    ``table`` after every micro-batch.  ``state_partitions`` defaults to the
    cluster's core count."""
    check_checkpoint(table, checkpoint)
    if state_partitions is None:
        state_partitions = aggregated.sparkSession.sparkContext.defaultParallelism

    def apply(batch: DataFrame, batch_id: int) -> None:
        sequence = batch_id + 1
        if not table.is_committed(sequence):
            table.commit(batch, sequence)

    return _start(
        aggregated,
        lambda w: w.outputMode("complete").foreachBatch(apply),
        checkpoint,
        available_now,
        state_partitions,
    )


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
