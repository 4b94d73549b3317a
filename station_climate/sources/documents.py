"""Landed station documents.

``doc_lines`` holds every line of every landed document: one document per
``fetch_id``, landed once or twice (identical copies), possibly late.  A
station's current document is its latest fetch by ``fetched_at`` (ties to
the larger ``fetch_id``); landing time and order never matter.

Documents are chosen from a per-document aggregate (partially aggregated
before any shuffle, so a station polled far more often than others does not
concentrate in one task) and the lines are then matched by ``fetch_id``,
which is not skewed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from station_climate.schema import DOCUMENT_SUFFIX


def document_index(doc_lines: DataFrame) -> DataFrame:
    """One row per document: ``station, fetch_id, fetched_at, landed_at``."""
    return doc_lines.groupBy("station", "fetch_id").agg(
        F.max("fetched_at").alias("fetched_at"), F.min("landed_at").alias("landed_at")
    )


def ranked_documents(doc_lines: DataFrame, depth: int = 1) -> DataFrame:
    """Each station's ``depth`` newest documents with ``recency`` 1 (newest), 2, ...

    ``rank <= depth`` lets Spark keep only the top rows per station in each
    partition before the shuffle (a window group limit).
    """
    from pyspark.sql import Window

    docs = document_index(doc_lines)
    newest_first = Window.partitionBy("station").orderBy(F.desc("fetched_at"), F.desc("fetch_id"))
    return docs.withColumn("recency", F.row_number().over(newest_first)).where(
        F.col("recency") <= depth
    )


def current_document_ids(doc_lines: DataFrame) -> DataFrame:
    """``(station, fetch_id)`` of each station's current document."""
    docs = doc_lines.groupBy("station", "fetch_id").agg(F.max("fetched_at").alias("fetched_at"))
    latest = docs.groupBy("station").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("latest"))
    return latest.select("station", F.col("latest.fetch_id").alias("fetch_id"))


def lines_of_documents(doc_lines: DataFrame, documents: DataFrame) -> DataFrame:
    """Lines of the given documents, each ``(fetch_id, line_no)`` once.

    Rows sharing ``(fetch_id, line_no)`` are copies of one landed line, so
    removing whole-row repeats keeps exactly one of each; grouping on all
    columns runs as a hash aggregation (keeping the first of each key
    would sort instead)."""
    chosen = doc_lines.join(documents.select("fetch_id"), "fetch_id", "left_semi")
    return chosen.distinct()


def current_document_lines(doc_lines: DataFrame) -> DataFrame:
    """Every line of each station's current document once:
    ``station, fetch_id, line_no, line`` (lines kept exactly as landed)."""
    lines = lines_of_documents(doc_lines, current_document_ids(doc_lines))
    return lines.select("station", "fetch_id", "line_no", "line")


def split_document_text(text_col: str = "text") -> list:
    """Columns ``line_no`` (from 1) and ``line`` for each line of a document
    text: split at LF, a trailing CR removed; empty text gives no line."""
    pieces = F.when(F.length(text_col) > 0, F.split(F.col(text_col), "\n", -1)).otherwise(
        F.array().cast("array<string>")
    )
    return [F.posexplode(pieces).alias("_pos", "_raw")]


def scan_station_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``<station>data.txt`` file in ``folder``: ``(station, line)``.

    The station is the file name without its ``data.txt`` suffix, case kept.
    Files with other names are ignored; an empty file gives no rows.  Each
    file is one document and is read whole, then split at LF with a
    trailing CR removed, so the lines are exactly those the document was
    written from (an empty last line included).  Files are read in parallel.
    """
    pattern = "^(.*)" + DOCUMENT_SUFFIX.replace(".", "[.]") + "$"
    raw = spark.read.text(folder, wholetext=True, pathGlobFilter=f"*{DOCUMENT_SUFFIX}")
    files = raw.select(
        F.regexp_extract(F.col("_metadata.file_name"), pattern, 1).alias("station"),
        F.col("value").alias("text"),
    )
    lines = files.select("station", *split_document_text("text"))
    return lines.select(
        "station",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace("_raw", "\r$", "").alias("line"),
    )


# Reference SQL (DuckDB) over a ``doc_lines`` view.
CURRENT_DOCUMENT_IDS_SQL = """
SELECT station, fetch_id FROM (
  SELECT station, fetch_id, max(fetched_at) AS f FROM doc_lines GROUP BY station, fetch_id)
QUALIFY row_number() OVER (PARTITION BY station ORDER BY f DESC, fetch_id DESC) = 1
"""

CURRENT_DOCUMENT_LINES_SQL = f"""
SELECT DISTINCT d.station, d.fetch_id, d.line_no, d.line FROM doc_lines d
WHERE d.fetch_id IN (SELECT fetch_id FROM ({CURRENT_DOCUMENT_IDS_SQL}))
"""

SCAN_STATION_FILES_SQL = f"""
SELECT station, regexp_replace(line, '\\r$', '') AS line FROM ({CURRENT_DOCUMENT_LINES_SQL})
"""
