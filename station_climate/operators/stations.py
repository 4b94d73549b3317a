"""The station table: coordinates, elevation and closure, from the documents' own
header and footer lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from station_climate.functions.text import strip_ascii
from station_climate.sources.documents import current_document_ids

NUMBER = "[+-]?[0-9]+(?:[.][0-9]+)?"
LOCATION = f"Lat ({NUMBER}) Lon ({NUMBER})"
ELEVATION = "(^|[^0-9.])([+-]?[0-9]+) metres above"
CLOSED = "Site closed"


def station_catalogue(doc_lines: DataFrame) -> DataFrame:
    """One row per station: ``station, latitude, longitude, elevation_m, closed``, read
    from its current document.

    The first line with coordinates counts.  Lines that landed twice change nothing, so
    they need not be removed first; each station comes down to one row before it moves.
    """
    line = F.col("line")
    current = doc_lines.join(current_document_ids(doc_lines).select("fetch_id"), "fetch_id", "left_semi")
    elevation = F.nullif(F.regexp_extract(line, ELEVATION, 2), F.lit("")).try_cast("int")
    location = F.struct(
        "line_no",
        F.regexp_extract(line, LOCATION, 1).try_cast("double").alias("latitude"),
        F.regexp_extract(line, LOCATION, 2).try_cast("double").alias("longitude"),
        elevation.alias("elevation_m"),
    )
    found = current.groupBy("station").agg(
        F.min(F.when(line.rlike(LOCATION), location)).alias("location"),
        F.coalesce(F.max(strip_ascii(line) == CLOSED), F.lit(False)).alias("closed"),
    )
    return found.select("station", "location.latitude", "location.longitude", "location.elevation_m", "closed")


def _catalogue_sql() -> str:
    from station_climate.sources.documents import CURRENT_DOCUMENT_LINES_SQL

    located = f"regexp_matches(line, '{LOCATION}')"
    return f"""
WITH cur AS ({CURRENT_DOCUMENT_LINES_SQL}),
     loc AS (SELECT station, line FROM cur WHERE {located}
             QUALIFY row_number() OVER (PARTITION BY station ORDER BY line_no) = 1),
     s AS (SELECT station, bool_or(regexp_replace(line, '^[\\t\\n\\v\\f\\r ]+|[\\t\\n\\v\\f\\r ]+$', '', 'g') = '{CLOSED}') AS closed
           FROM cur GROUP BY station)
SELECT s.station, CAST(regexp_extract(line, '{LOCATION}', 1) AS DOUBLE) AS latitude,
       CAST(regexp_extract(line, '{LOCATION}', 2) AS DOUBLE) AS longitude,
       TRY_CAST(nullif(regexp_extract(line, '{ELEVATION}', 2), '') AS INTEGER) AS elevation_m, closed
FROM s LEFT JOIN loc USING (station)
"""


# Reference SQL (DuckDB) over a ``doc_lines`` view.
STATION_CATALOGUE_SQL = _catalogue_sql()
