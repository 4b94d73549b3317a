"""Approximate aggregates built on mergeable sketches.

Quantiles use Spark's percentile sketch and distinct counts a HyperLogLog
sketch; both are combined partially inside each task, so a dominant
station or year never funnels its rows into one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from station_climate.operators.cleaning import filter_month
from station_climate.schema import DEFAULT_MONTH

# Relative rank error of the percentile sketch is about 1 / ACCURACY: 0.1%,
# well inside a 1% rank tolerance, while each group's sketch stays small
# when there are very many stations.
ACCURACY = 1_000
# HyperLogLog precision: 2^14 registers, about 0.8% standard error; small
# counts are held as exact coupon lists.
HLL_LG_K = 14


def approx_rain_quantiles_by_station(obs: DataFrame) -> DataFrame:
    """``(station, p50_rain_mm, p90_rain_mm)`` for stations with rain values."""
    q = obs.groupBy("station").agg(
        F.percentile_approx("rain_mm", [0.5, 0.9], ACCURACY).alias("_q")
    )
    return q.where(F.col("_q").isNotNull()).select(
        "station", F.col("_q")[0].alias("p50_rain_mm"), F.col("_q")[1].alias("p90_rain_mm")
    )


def approx_may_rain_median_by_year(obs: DataFrame, month: int = DEFAULT_MONTH) -> DataFrame:
    """``(year, median_rain_mm)`` over the month's non-null rain; a null year is its own row."""
    rows = filter_month(obs, month).where(F.col("rain_mm").isNotNull())
    return rows.groupBy("year").agg(
        F.percentile_approx("rain_mm", 0.5, ACCURACY).alias("median_rain_mm")
    )


def approx_distinct_stations_by_year(obs: DataFrame) -> DataFrame:
    """``(year, n_stations)``: distinct station names with any row in the year."""
    rows = obs.where(F.col("year").isNotNull())
    sketches = rows.groupBy("year").agg(F.hll_sketch_agg("station", HLL_LG_K).alias("_hll"))
    return sketches.select("year", F.hll_sketch_estimate("_hll").cast("long").alias("n_stations"))
