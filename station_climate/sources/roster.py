"""The station roster: comma-separated station names over several text lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from station_climate.functions.text import strip_ascii


def station_manifest(roster_lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per listed name: ``(station)``.

    Each line is split at every comma; pieces are stripped of ASCII
    whitespace and empty pieces dropped.  A name listed twice gives two rows
    and case is kept.  Lines with hundreds of names are exploded in place, so
    no row count or line length is assumed.
    """
    pieces = roster_lines.select(F.explode(F.split(F.col(line_col), ",", -1)).alias("piece"))
    names = pieces.select(strip_ascii(F.col("piece")).alias("station"))
    return names.where(F.length("station") > 0)


def read_roster_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a roster stored as plain text files into ``station_manifest`` rows."""
    return station_manifest(spark.read.text(path), line_col="value")


# Reference SQL (DuckDB) over a ``roster_lines`` view.
STATION_MANIFEST_SQL = """
WITH p AS (SELECT unnest(string_split(line, ',')) AS piece FROM roster_lines),
     s AS (SELECT regexp_replace(piece, '^[\\t\\n\\v\\f\\r ]+|[\\t\\n\\v\\f\\r ]+$', '', 'g') AS station FROM p)
SELECT station FROM s WHERE length(station) > 0
"""
