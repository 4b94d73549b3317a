"""Breaks in station series, such as site moves, and series adjusted at them.

A station's yearly departures from its own climate are compared with the median of all
stations in that year, so that a warming climate or a wet year is no break, and neither is
a break at another station.  What is left is split again and again where the means of both
sides differ most, as long as they differ clearly.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from station_climate.operators import climatology

MEASURES = ["tmax_c", "tmin_c", "rain_mm"]
#: Years on each side of a break.
MIN_SIDE = 5
#: The square of the two-sample t statistic that makes a break.
CRITICAL = 40.0
#: Stations whose median stands for all; years with fewer take that of the next such year.
MIN_STATIONS = 5

SEGMENTS = "starts array<int>, stats array<double>, levels array<double>"


def relative_anomalies(obs: DataFrame) -> DataFrame:
    """``station, measure, year, anomaly``: yearly departures from the station's climate,
    less the network's median departure in that year."""
    yearly = climatology.annual_anomalies(obs, MEASURES)
    network = yearly.groupBy("measure", "year").agg(
        F.when(F.count("*") >= MIN_STATIONS, F.percentile_approx("anomaly", 0.5)).alias("median")
    )
    years = Window.partitionBy("measure").orderBy("year")
    later = F.first("median", ignorenulls=True).over(years.rowsBetween(0, Window.unboundedFollowing))
    earlier = F.last("median", ignorenulls=True).over(years.rowsBetween(Window.unboundedPreceding, 0))
    network = network.select("measure", "year", F.coalesce(later, earlier, F.lit(0.0)).alias("median"))
    # One row per measure and year: the series needn't move to meet it.
    joined = yearly.join(F.broadcast(network), ["measure", "year"])
    return joined.select("station", "measure", "year", (F.col("anomaly") - F.col("median")).alias("anomaly"))


def find_breaks(values: np.ndarray, critical: float = CRITICAL) -> list[tuple[int, float]]:
    """Where the level of a series changes: the place of the first value of each new
    segment, with the standard normal homogeneity statistic of the split."""
    found, open_parts = [], [(0, len(values))]
    while open_parts:
        start, end = open_parts.pop()
        n = end - start
        if n < 2 * MIN_SIDE:
            continue
        part = values[start:end] - values[start:end].mean()
        squares = float((part**2).sum())
        before = np.arange(MIN_SIDE, n - MIN_SIDE + 1)
        between = np.cumsum(part)[before - 1] ** 2 * n / (before * (n - before))
        k = int(np.argmax(between))
        left = max(squares - between[k], 1e-12)
        if squares > 1e-12 and (n - 2) * between[k] / left >= critical:
            middle = start + int(before[k])
            found.append((middle, float(n * between[k] / squares)))
            open_parts += [(start, middle), (middle, end)]
    return sorted(found)


def _segments(critical: float):
    def cut(years: pd.Series, anomalies: pd.Series) -> pd.DataFrame:
        out = []
        for year, values in zip(years, anomalies):
            found = find_breaks(values, critical)
            edges = [0, *(place for place, _ in found), len(values)]
            levels = [float(values[a:b].mean()) for a, b in zip(edges, edges[1:])]
            out.append(([int(year[place]) for place, _ in found], [stat for _, stat in found], levels))
        return pd.DataFrame(out, columns=["starts", "stats", "levels"])

    return F.pandas_udf(cut, SEGMENTS)


def broken_series(obs: DataFrame, critical: float = CRITICAL) -> DataFrame:
    """Every series with a break: ``station, measure, n_years``, the first years of its
    segments but the first (``starts``), the statistics of the splits (``stats``), and each
    segment's mean departure (``levels``).  A series is one value per year, so it is small
    however many rows the station has."""
    series = relative_anomalies(obs).groupBy("station", "measure").agg(
        F.count("*").cast("int").alias("n_years"), F.array_sort(F.collect_list(F.struct("year", "anomaly"))).alias("series")
    )
    found = series.where(F.col("n_years") >= 2 * MIN_SIDE)
    # Plain arrays of numbers reach Python without an object per year.
    found = found.select("station", "measure", "n_years", _segments(critical)("series.year", "series.anomaly").alias("found"))
    return found.where(F.size("found.starts") > 0).select("station", "measure", "n_years", "found.*")


def station_series_breakpoints(obs: DataFrame, critical: float = CRITICAL) -> DataFrame:
    """One row per break: ``station, measure, break_year`` (the first year after it),
    ``n_years`` of the series, ``snht_stat`` and ``shift``, the mean after it minus the
    mean before it up to the neighbouring breaks, in the measure's unit."""
    rows = broken_series(obs, critical).select("*", F.posexplode("starts").alias("k", "break_year"))
    shift = F.get("levels", F.col("k") + 1) - F.get("levels", F.col("k"))
    return rows.select(
        "station", "measure", "break_year", "n_years", F.get("stats", F.col("k")).alias("snht_stat"), shift.alias("shift")
    )


def homogenized_station_series(obs: DataFrame, critical: float = CRITICAL) -> DataFrame:
    """Every value adjusted to the latest segment of its series: ``station, year, month,
    measure, value, segment, adjustment, adjusted_value``, one row per input row with a
    year and a month and measure that it has.

    Temperatures get the difference between the two segments' levels added.  Rain is
    multiplied by the ratio of the levels; there, a level counts as at least a twentieth
    of the station's mean rain, which keeps the factor positive.
    """
    rows = obs.where("year is not null and month between 1 and 12")
    is_rain = F.col("measure") == "rain_mm"
    broken = broken_series(obs, critical).join(rows.groupBy("station").agg(F.avg("rain_mm").alias("mean")), "station")
    latest = F.element_at("levels", -1)

    def rain(level):
        return F.greatest(F.col("mean") + level, F.col("mean") / 20)

    ratios = F.transform("levels", lambda level: rain(latest) / rain(level))
    differences = F.transform("levels", lambda level: latest - level)
    broken = broken.select("station", "measure", "starts", F.when(is_rain, ratios).otherwise(differences).alias("adjustments"))

    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in MEASURES])
    long = rows.select("station", "year", "month", F.explode(values).alias("v")).select("station", "year", "month", "v.*")
    joined = long.where("value is not null").join(broken, ["station", "measure"], "left")
    segment = F.coalesce(F.size(F.filter("starts", lambda start: start <= F.col("year"))), F.lit(0))
    joined = joined.withColumn("segment", F.when(F.col("starts").isNull(), 1).otherwise(segment + 1).cast("int"))
    none = F.when(is_rain, 1.0).otherwise(0.0)
    joined = joined.withColumn("adjustment", F.coalesce(F.get("adjustments", F.col("segment") - 1), none))
    adjusted = F.when(is_rain, F.col("value") * F.col("adjustment")).otherwise(F.col("value") + F.col("adjustment"))
    return joined.select("station", "year", "month", "measure", "value", "segment", "adjustment", adjusted.alias("adjusted_value"))
