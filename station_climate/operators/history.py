"""Every published value with the time in which it was current."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from station_climate.operators.cleaning import parse_observation_lines
from station_climate.schema import KEY_COLUMNS, MEASURE_COLUMNS
from station_climate.sources.documents import document_index


def observation_history(doc_lines: DataFrame) -> DataFrame:
    """One row per station, month and longest run of successive documents of the station
    that state the month with the same measures: ``station, year, month, version``, the
    measures, ``valid_from`` and ``valid_to``.

    Documents follow each other by ``fetched_at``, then ``fetch_id``, whenever they
    landed.  A value is valid from its first document until the first one that no longer
    states it, and ``valid_to`` is null while the current document does.  A month found on
    several lines of a document isn't stated by it.

    Documents are numbered on one row each.  Lines then need only their own document's
    number, and the rows of one month of a station are as many as it has documents.
    """
    in_order = Window.partitionBy("station").orderBy("fetched_at", "fetch_id")
    documents = document_index(doc_lines).select(
        "fetch_id",
        F.row_number().over(in_order).alias("place"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(in_order).alias("valid_to"),
    )
    lines = parse_observation_lines(doc_lines).where("year is not null and month between 1 and 12").distinct()
    measures = F.struct(*MEASURE_COLUMNS)
    stated = lines.groupBy("fetch_id", *KEY_COLUMNS).agg(F.count("*").alias("lines"), F.first(measures).alias("measures"))
    stated = stated.where("lines = 1").join(documents, "fetch_id")

    month = Window.partitionBy(*KEY_COLUMNS).orderBy("place")
    goes_on = (F.lag("place").over(month) == F.col("place") - 1) & F.lag("measures").over(month).eqNullSafe(F.col("measures"))
    runs = stated.withColumn("starts", F.when(goes_on, 0).otherwise(1))
    runs = runs.withColumn("version", F.sum("starts").over(month).cast("int"))
    ends = F.max(F.struct("place", "valid_to"))
    whole = runs.groupBy(*KEY_COLUMNS, "version").agg(
        F.first("measures").alias("measures"), F.min("valid_from").alias("valid_from"), ends["valid_to"].alias("valid_to")
    )
    return whole.select(*KEY_COLUMNS, "version", "measures.*", "valid_from", "valid_to")


def values_as_of(history: DataFrame, when) -> DataFrame:
    """The observations that were current at a time."""
    valid = (F.col("valid_from") <= when) & (F.col("valid_to").isNull() | (F.col("valid_to") > when))
    return history.where(valid).select(*KEY_COLUMNS, *MEASURE_COLUMNS)


def _history_sql() -> str:
    from station_climate.operators.cleaning import PARSE_OBSERVATION_LINES_SQL

    measures = ", ".join(MEASURE_COLUMNS)
    same = " AND ".join(f"{m} IS NOT DISTINCT FROM lag({m}) OVER w" for m in MEASURE_COLUMNS)
    return f"""
WITH docs AS (SELECT station, fetch_id, max(fetched_at) AS f FROM doc_lines GROUP BY station, fetch_id),
     d AS (SELECT fetch_id, f, row_number() OVER o AS place, lead(f) OVER o AS until
           FROM docs WINDOW o AS (PARTITION BY station ORDER BY f, fetch_id)),
     p AS (SELECT DISTINCT * FROM ({PARSE_OBSERVATION_LINES_SQL}) WHERE year IS NOT NULL AND month BETWEEN 1 AND 12),
     s AS (SELECT p.*, place, f, until FROM p JOIN d USING (fetch_id)
           QUALIFY count(*) OVER (PARTITION BY fetch_id, year, month) = 1),
     r AS (SELECT *, CASE WHEN place = lag(place) OVER w + 1 AND {same} THEN 0 ELSE 1 END AS fresh
           FROM s WINDOW w AS (PARTITION BY station, year, month ORDER BY place)),
     v AS (SELECT *, sum(fresh) OVER (PARTITION BY station, year, month ORDER BY place) AS version FROM r)
SELECT station, year, month, CAST(version AS INTEGER) AS version, {measures},
       min(f) AS valid_from, arg_max(coalesce(until, TIMESTAMP '9999-01-01'), place) AS valid_to
FROM v GROUP BY station, year, month, version, {measures}
"""


# Reference SQL (DuckDB) over a ``doc_lines`` view.
OBSERVATION_HISTORY_SQL = f"""
SELECT * REPLACE (nullif(CAST(valid_to AS TIMESTAMP), TIMESTAMP '9999-01-01') AS valid_to) FROM ({_history_sql()})
"""
