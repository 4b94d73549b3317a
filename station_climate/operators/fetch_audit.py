"""Audits of downloads, landings, rosters and document revisions."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from station_climate.operators.cleaning import parse_observation_lines
from station_climate.schema import MEASURE_COLUMNS
from station_climate.sources.documents import document_index, lines_of_documents, ranked_documents


def fetch_failures(fetch_log: DataFrame) -> DataFrame:
    """Stations whose latest download attempt failed (no response or a
    status other than 200), with that attempt and the station's failure count.

    Attempts logged twice (identical rows) count once.  The latest attempt is the greatest
    ``(requested_at, fetch_id)``; a struct maximum keeps it in a partially
    aggregated group-by.
    """
    attempts = fetch_log.distinct()
    failed = F.col("http_status").isNull() | (F.col("http_status") != 200)
    per_station = attempts.groupBy("station").agg(
        F.max(
            F.struct(
                "requested_at",
                "fetch_id",
                failed.alias("failed"),
                "http_status",
                "error",
            )
        ).alias("_last"),
        F.sum(failed.cast("long")).alias("n_failures"),
    )
    return per_station.where(F.col("_last.failed")).select(
        "station",
        F.col("_last.requested_at").alias("last_requested_at"),
        F.col("_last.http_status").alias("http_status"),
        F.col("_last.error").alias("error"),
        "n_failures",
    )


def count_overtaken(fetched: np.ndarray, landed: np.ndarray) -> np.ndarray:
    """For each document, how many were fetched later and landed earlier.

    Documents sorted by fetch time are merged in runs of growing length, as in a
    merge sort; each left run looks up its landings in the right one.  That takes
    n log^2 n steps, however many documents overlap.
    """
    order = np.lexsort((-landed, fetched))
    times, counts = landed[order], np.zeros(len(order), np.int64)
    place = np.arange(len(order))
    width = 1
    while width < len(order):
        run = place // width
        # Rank landings within each pair of runs; a right run's sorted times follow each other.
        by_time = np.lexsort((times, run))
        right = by_time[run[by_time] % 2 == 1]
        _, rank = np.unique(times, return_inverse=True)
        keys = (run[right] // 2) * len(order) + rank[right]
        left = place[run % 2 == 0]
        pair = run[left] // 2 * len(order)
        counts[left] += np.searchsorted(keys, pair + rank[left]) - np.searchsorted(keys, pair)
        width *= 2
    out = np.zeros(len(order), np.int64)
    out[order] = counts
    # Documents fetched at the same time don't overtake each other: -landed puts the
    # earlier landing last among them, so take those out again.
    same = pd.DataFrame({"fetched": fetched, "landed": landed}).groupby("fetched")["landed"]
    return out - (same.rank(method="min").to_numpy(np.int64) - 1)


def late_landings(doc_lines: DataFrame) -> DataFrame:
    """Documents that landed after a newer document of the same station had
    already landed, with the number of such newer documents.

    One row per document reaches the count, and a station's documents are counted
    together without forming pairs, so a busy station or a backlog that lands at
    once costs little more than a sort.
    """
    docs = document_index(doc_lines).select("fetch_id", "station", "fetched_at", "landed_at")

    def count(station: pd.DataFrame) -> pd.DataFrame:
        fetched, landed = (station[name].to_numpy("datetime64[us]").astype(np.int64) for name in ("fetched_at", "landed_at"))
        out = station.assign(n_newer_landed_before=count_overtaken(fetched, landed))
        return out[out["n_newer_landed_before"] > 0]

    schema = docs.withColumn("n_newer_landed_before", F.lit(0).cast("long")).schema
    timed = docs.where("fetched_at is not null and landed_at is not null")
    return timed.groupBy("station").applyInPandas(count, schema)


def roster_unmatched_stations(manifest: DataFrame, doc_lines: DataFrame) -> DataFrame:
    """Listed names that no landed document carries (exact, case-sensitive),
    with how often each is listed."""
    listed = manifest.groupBy("station").agg(F.count(F.lit(1)).alias("n_listed"))
    landed = doc_lines.select("station").dropDuplicates()
    return listed.join(landed, "station", "left_anti")


def document_revisions(doc_lines: DataFrame) -> DataFrame:
    """Values that changed between each station's previous and current document.

    Both documents are parsed; months that occur more than once in either
    document are skipped.  Output ``(station, year, month, column_name,
    previous_value, current_value, kind)`` with kind changed, added or removed.
    """
    ranked = ranked_documents(doc_lines, depth=2).withColumnRenamed("recency", "_recency")
    two_docs = ranked.groupBy("station").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 2)
    chosen = ranked.join(two_docs.select("station"), "station", "left_semi")
    lines = lines_of_documents(doc_lines, chosen).join(
        chosen.select("fetch_id", "_recency"), "fetch_id"
    )
    parsed = parse_observation_lines(lines, keep=("station", "_recency"))
    parsed = parsed.where(F.col("year").isNotNull() & F.col("month").between(1, 12))
    values = F.struct(*[F.col(m).cast("double").alias(m) for m in MEASURE_COLUMNS])
    is_cur, is_prev = F.col("_recency") == 1, F.col("_recency") == 2
    # One row per (station, year, month) with both documents' values; a
    # month that occurs twice in either document is skipped.
    months = parsed.groupBy("station", "year", "month").agg(
        F.count(F.when(is_cur, 1)).alias("_n_cur"),
        F.count(F.when(is_prev, 1)).alias("_n_prev"),
        F.max(F.when(is_cur, values)).alias("_cur"),
        F.max(F.when(is_prev, values)).alias("_prev"),
    )
    both = months.where((F.col("_n_cur") <= 1) & (F.col("_n_prev") <= 1))
    changed_cells = F.filter(
        F.array(
            *[
                F.when(
                    ~F.col(f"_prev.{m}").eqNullSafe(F.col(f"_cur.{m}")),
                    F.struct(
                        F.lit(m).alias("column_name"),
                        F.col(f"_prev.{m}").alias("previous_value"),
                        F.col(f"_cur.{m}").alias("current_value"),
                    ),
                )
                for m in MEASURE_COLUMNS
            ]
        ),
        lambda cell: cell.isNotNull(),
    )
    empty_cell = F.struct(
        F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("double").alias("previous_value"),
        F.lit(None).cast("double").alias("current_value"),
    )
    kind = (
        F.when(F.col("_n_prev") == 0, F.lit("added"))
        .when(F.col("_n_cur") == 0, F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    cells = F.when((F.col("_n_prev") == 1) & (F.col("_n_cur") == 1), changed_cells).otherwise(
        F.array(empty_cell)
    )
    exploded = both.select("station", "year", "month", kind.alias("kind"), F.explode(cells).alias("_c"))
    return exploded.select(
        "station",
        "year",
        "month",
        "_c.column_name",
        "_c.previous_value",
        "_c.current_value",
        "kind",
    )


# Reference SQL (DuckDB) over ``fetch_log``, ``doc_lines`` and ``roster_lines`` views.

FETCH_FAILURES_SQL = """
WITH a AS (SELECT DISTINCT ON (fetch_id) * FROM fetch_log),
     f AS (SELECT *, http_status IS NULL OR http_status <> 200 AS failed FROM a),
     l AS (SELECT station, requested_at, http_status, error, failed,
                  count(*) FILTER (WHERE failed) OVER (PARTITION BY station) AS n_failures
           FROM f QUALIFY row_number() OVER (PARTITION BY station ORDER BY requested_at DESC, fetch_id DESC) = 1)
SELECT station, requested_at AS last_requested_at, http_status, error, n_failures FROM l WHERE failed
"""

LATE_LANDINGS_SQL = """
WITH docs AS (SELECT station, fetch_id, max(fetched_at) AS fetched_at, min(landed_at) AS landed_at
              FROM doc_lines GROUP BY station, fetch_id)
SELECT d.fetch_id, d.station, d.fetched_at, d.landed_at, count(*) AS n_newer_landed_before
FROM docs d JOIN docs e ON d.station = e.station AND e.fetched_at > d.fetched_at AND e.landed_at < d.landed_at
GROUP BY d.fetch_id, d.station, d.fetched_at, d.landed_at
"""

ROSTER_UNMATCHED_STATIONS_SQL = """
WITH p AS (SELECT unnest(string_split(line, ',')) AS piece FROM roster_lines),
     s AS (SELECT regexp_replace(piece, '^[\\t\\n\\v\\f\\r ]+|[\\t\\n\\v\\f\\r ]+$', '', 'g') AS station FROM p)
SELECT station, count(*) AS n_listed FROM s
WHERE length(station) > 0 AND station NOT IN (SELECT DISTINCT station FROM doc_lines)
GROUP BY station
"""


def _document_revisions_sql() -> str:
    from station_climate.operators.cleaning import PARSE_OBSERVATION_LINES_SQL

    parsed = PARSE_OBSERVATION_LINES_SQL.replace("FROM doc_lines", "FROM lines")
    measures = ["tmax_c", "tmin_c", "af_days", "rain_mm", "sun_hours"]
    picks = ", ".join(
        f"any_value(CAST({m} AS DOUBLE)) FILTER (WHERE recency = 1) AS c_{m}, "
        f"any_value(CAST({m} AS DOUBLE)) FILTER (WHERE recency = 2) AS p_{m}"
        for m in measures
    )
    changed = "\nUNION ALL ".join(
        f"SELECT station, year, month, '{m}' AS column_name, p_{m} AS previous_value, "
        f"c_{m} AS current_value, 'changed' AS kind FROM k "
        f"WHERE nc = 1 AND np = 1 AND p_{m} IS DISTINCT FROM c_{m}"
        for m in measures
    )
    return f"""
WITH docs AS (SELECT station, fetch_id, max(fetched_at) AS f FROM doc_lines GROUP BY station, fetch_id),
     r AS (SELECT *, row_number() OVER (PARTITION BY station ORDER BY f DESC, fetch_id DESC) AS recency FROM docs),
     chosen AS (SELECT fetch_id, station, recency FROM r WHERE recency <= 2 AND station IN
                (SELECT station FROM r GROUP BY station HAVING count(*) >= 2)),
     lines AS (SELECT DISTINCT d.fetch_id, d.line_no, d.station, d.line FROM doc_lines d
               WHERE d.fetch_id IN (SELECT fetch_id FROM chosen)),
     p AS (SELECT x.*, c.recency FROM ({parsed}) x JOIN chosen c ON x.fetch_id = c.fetch_id
           WHERE x.year IS NOT NULL AND x.month BETWEEN 1 AND 12),
     k AS (SELECT station, year, month, count(*) FILTER (WHERE recency = 1) AS nc,
                  count(*) FILTER (WHERE recency = 2) AS np, {picks}
           FROM p GROUP BY station, year, month HAVING nc <= 1 AND np <= 1)
SELECT station, year, month, NULL AS column_name, NULL AS previous_value, NULL AS current_value,
       'added' AS kind FROM k WHERE np = 0
UNION ALL SELECT station, year, month, NULL, NULL, NULL, 'removed' FROM k WHERE nc = 0
UNION ALL {changed}
"""


DOCUMENT_REVISIONS_SQL = _document_revisions_sql()
