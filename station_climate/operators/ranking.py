"""Per-station rankings.

Each ranking is a grouped aggregate followed by one ordering.  The
aggregates (count, max, min) are combined partially inside every task
before the shuffle, so a station holding a large share of all rows costs
no more network traffic than any other station.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rank_groups(
    df: DataFrame, keys: list[str], aggregate: Column, out_col: str, descending: bool = True
) -> DataFrame:
    """One row per key with ``aggregate`` as ``out_col``, ordered by it
    (nulls last) and then by the keys ascending."""
    grouped = df.groupBy(*keys).agg(aggregate.alias(out_col))
    order = F.desc_nulls_last(out_col) if descending else F.asc_nulls_last(out_col)
    return grouped.orderBy(order, *[F.asc(k) for k in keys])


def stations_by_record_count(obs: DataFrame) -> DataFrame:
    """``(station, n_records)``: every row counts, repeats and all-null rows too."""
    return rank_groups(obs, ["station"], F.count(F.lit(1)), "n_records")


def stations_by_max_rain(obs: DataFrame) -> DataFrame:
    """``(station, max_rain_mm)``: the wettest single month of each station."""
    return rank_groups(obs, ["station"], F.max("rain_mm"), "max_rain_mm")


def stations_by_max_sun(obs: DataFrame) -> DataFrame:
    """``(station, max_sun_hours)``: the sunniest single month of each station."""
    return rank_groups(obs, ["station"], F.max("sun_hours"), "max_sun_hours")


def stations_by_min_rain(obs: DataFrame) -> DataFrame:
    """``(station, min_rain_mm)``: each station's driest month, ranked descending
    like the other rankings (the driest stations come last)."""
    return rank_groups(obs, ["station"], F.min("rain_mm"), "min_rain_mm")


def station_summary(obs: DataFrame) -> DataFrame:
    """One row per station: record count, rain and sunshine extremes, year range."""
    summary = obs.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.max("rain_mm").alias("max_rain_mm"),
        F.min("rain_mm").alias("min_rain_mm"),
        F.max("sun_hours").alias("max_sun_hours"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    return summary.orderBy(F.desc("n_records"), F.asc("station"))


# Reference SQL (DuckDB) over a ``monthly_obs`` view, used to cross-check the
# DataFrame plans above.

STATIONS_BY_RECORD_COUNT_SQL = """
SELECT station, count(*) AS n_records FROM monthly_obs GROUP BY station
ORDER BY n_records DESC, station
"""

STATIONS_BY_MAX_RAIN_SQL = """
SELECT station, max(rain_mm) AS max_rain_mm FROM monthly_obs GROUP BY station
ORDER BY max_rain_mm DESC NULLS LAST, station
"""

STATIONS_BY_MAX_SUN_SQL = """
SELECT station, max(sun_hours) AS max_sun_hours FROM monthly_obs GROUP BY station
ORDER BY max_sun_hours DESC NULLS LAST, station
"""

STATIONS_BY_MIN_RAIN_SQL = """
SELECT station, min(rain_mm) AS min_rain_mm FROM monthly_obs GROUP BY station
ORDER BY min_rain_mm DESC NULLS LAST, station
"""

STATION_SUMMARY_SQL = """
SELECT station, count(*) AS n_records, max(rain_mm) AS max_rain_mm,
       min(rain_mm) AS min_rain_mm, max(sun_hours) AS max_sun_hours,
       min(year) AS first_year, max(year) AS last_year
FROM monthly_obs GROUP BY station ORDER BY n_records DESC, station
"""
