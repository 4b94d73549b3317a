"""Keep each station's current document as documents land.

State: every line of each station's current document with its
``fetched_at``, and the line parsed into an observation when it is a data
line, so the state table is the current observation table.  A micro-batch
is merged by choosing, per station, the latest fetched document among the
stored one and the newly landed ones, so a late older document never
replaces a newer one and a document landing twice changes nothing.

The state is bucketed by station.  A micro-batch adds the lines of the
documents that have become current and leaves stored lines in place, so its
cost follows what landed.  Replaced documents stay in the state until their
bucket is rewritten, every few batches; readers leave them out.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from station_climate.functions.text import is_data_line
from station_climate.operators.cleaning import (
    null_missing_values,
    split_fields,
    strip_annotations,
    type_fields,
)
from station_climate.schema import MEASURE_COLUMNS
from station_climate.sinks.tables import BucketedVersionedTable
from station_climate.sources.documents import current_document_ids, lines_of_documents
from station_climate.streaming.incremental import fold_into_table, run_to_end

STATE_COLUMNS = ["station", "fetch_id", "fetched_at", "line_no", "line"]
PARSED_COLUMNS = ["year", "month"] + MEASURE_COLUMNS


def _with_observations(lines: DataFrame) -> DataFrame:
    """Add ``is_data`` and the parsed observation columns (null on lines
    that are not data lines) to raw document lines."""
    flagged = lines.withColumn("is_data", is_data_line(F.col("line"))).withColumn(
        "_text", F.col("line")
    )
    keep = STATE_COLUMNS + ["is_data"]
    stripped = strip_annotations(flagged, line_col="_text")
    typed = type_fields(null_missing_values(split_fields(stripped, keep, "_text")))
    return typed.select(
        *keep, *[F.when(F.col("is_data"), F.col(c)).alias(c) for c in PARSED_COLUMNS]
    )


def merge_current_documents(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The state after a micro-batch: every line of each station's current
    document, raw and parsed.  Only documents that landed in the batch are
    put together and parsed; the stored lines of all others pass through
    without a shuffle.  The documents are told apart by one id per station,
    which is small next to their lines."""
    landed = batch.select(*STATE_COLUMNS)
    if previous is None:
        return _with_observations(lines_of_documents(landed, current_document_ids(landed)))
    lines = previous.select(*STATE_COLUMNS).unionByName(landed)
    arrived = landed.select("fetch_id", F.lit(True).alias("arrived")).distinct()
    current = current_document_ids(lines).join(arrived, "fetch_id", "left")
    fresh = F.broadcast(current.where("arrived"))
    stored = F.broadcast(current.where("arrived is null").select("fetch_id"))
    merged = _with_observations(lines_of_documents(lines, fresh))
    return previous.join(stored, "fetch_id", "left_semi").select(*merged.columns).unionByName(merged)


def new_document_lines(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The lines, raw and parsed, that a micro-batch adds to the state: those
    of documents that are now their station's current one, without the lines
    that an earlier landing of the same document has stored."""
    landed = batch.select(*STATE_COLUMNS, F.lit(False).alias("stored"))
    lines = landed
    if previous is not None:
        lines = previous.select(*STATE_COLUMNS, F.lit(True).alias("stored")).unionByName(landed)
    documents = lines.groupBy("station", "fetch_id").agg(
        F.max("fetched_at").alias("fetched_at"), F.bool_or(~F.col("stored")).alias("arrived")
    )
    latest = documents.groupBy("station").agg(F.max(F.struct("fetched_at", "fetch_id", "arrived")).alias("latest"))
    arrived = latest.where("latest.arrived").select("latest.fetch_id")
    chosen = lines.join(F.broadcast(arrived), "fetch_id", "left_semi")
    unique = chosen.groupBy(*STATE_COLUMNS).agg(F.bool_or("stored").alias("stored"))
    return _with_observations(unique.where(~F.col("stored")))


def maintain_current_documents(
    spark: SparkSession,
    landing_folder: str,
    schema,
    table: BucketedVersionedTable,
    checkpoint: str,
    files_per_batch: int = 64,
) -> None:
    """Run the document stream over what has landed in ``landing_folder``
    (parquet files of doc_lines rows, processed oldest first) and stop.

    A batch writes the lines of the documents that landed in it; stored
    lines are rewritten only every few batches."""
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_folder)
    )
    run_to_end(fold_into_table(stream, table, merge_current_documents, checkpoint, gained=new_document_lines))


def _current_lines(table: BucketedVersionedTable) -> DataFrame:
    """The state without the documents that newer ones have replaced."""
    state = table.read()
    return state.join(F.broadcast(current_document_ids(state).select("fetch_id")), "fetch_id", "left_semi")


def current_observations(table: BucketedVersionedTable) -> DataFrame:
    """The current observation table: the data lines of each station's
    current document as typed observations."""
    state = _current_lines(table)
    return state.where(F.col("is_data")).select("fetch_id", "line_no", "station", *PARSED_COLUMNS)


def current_record_counts(table: BucketedVersionedTable) -> DataFrame:
    """Data lines in each station's current document (0 when none)."""
    state = _current_lines(table)
    return state.groupBy("station").agg(F.sum(F.col("is_data").cast("long")).alias("n_records"))


def _current_sql() -> str:
    from station_climate.operators.cleaning import PARSE_OBSERVATION_LINES_SQL
    from station_climate.sources.documents import CURRENT_DOCUMENT_LINES_SQL

    parsed = PARSE_OBSERVATION_LINES_SQL.replace("FROM doc_lines", "FROM cur")
    return f"WITH cur AS ({CURRENT_DOCUMENT_LINES_SQL}) {parsed}"


# Reference SQL (DuckDB): the final state equals the batch answers.
CURRENT_OBSERVATIONS_SQL = _current_sql()


def _counts_sql() -> str:
    from station_climate.sources.documents import CURRENT_DOCUMENT_LINES_SQL

    return f"""
WITH cur AS ({CURRENT_DOCUMENT_LINES_SQL})
SELECT station, count(*) FILTER (WHERE regexp_matches(line, '^[\\t\\n\\v\\f\\r ]*(18|19|20)')) AS n_records
FROM cur GROUP BY station
"""


CURRENT_RECORD_COUNTS_SQL = _counts_sql()
