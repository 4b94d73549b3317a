"""The standardized precipitation index and the droughts it shows."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from station_climate.functions.numbers import tenths_and_rest, total

#: Months that are added up.
MONTHS = 3
#: Positive totals that a season needs for a fit.
MIN_TOTALS = 30
#: The index stays within these bounds.
EXTREME = 3.0


def _month_number() -> Column:
    return F.col("year").cast("long") * 12 + F.col("month") - 1


def gamma_distribution(x: np.ndarray, shape: np.ndarray) -> np.ndarray:
    """The distribution function of the gamma distribution with scale 1."""
    x, shape = np.asarray(x, float), np.asarray(shape, float)
    out = np.zeros(len(x))
    # For very large shapes the cube root of a gamma variable is normal.
    wide = shape > 1e6
    if wide.any():
        a = shape[wide]
        z = (np.cbrt(x[wide] / a) - 1 + 1 / (9 * a)) * 3 * np.sqrt(a)
        out[wide] = [NormalDist().cdf(value) for value in z]
    few = np.flatnonzero((x > 0) & ~wide)
    factor = np.exp(shape * np.log(np.where(x > 0, x, 1)) - x - [math.lgamma(a) for a in shape])
    low = few[x[few] < shape[few] + 1]
    term = 1 / shape[low]
    value, n = term.copy(), 0
    while len(low) and (term > value * 1e-16).any():
        n += 1
        term = term * x[low] / (shape[low] + n)
        value += term
    out[low] = value * factor[low]
    # The upper tail as a continued fraction, evaluated from the front.
    high = few[x[few] >= shape[few] + 1]
    b = x[high] + 1 - shape[high]
    c, d = np.full(len(high), 1e300), 1 / b
    value, n, change = d.copy(), 0, np.full(len(high), 2.0)
    while len(high) and (np.abs(change - 1) > 1e-15).any() and n < 100_000:
        n += 1
        a, b = -n * (n - shape[high]), b + 2
        d = 1 / np.where(a * d + b == 0, 1e-300, a * d + b)
        c = np.where(b + a / c == 0, 1e-300, b + a / c)
        change = c * d
        value *= change
    out[high] = 1 - value * factor[high]
    return out


def _index(rain: pd.Series, mean: pd.Series, mean_log: pd.Series, dry: pd.Series) -> pd.Series:
    spread = np.log(mean) - mean_log
    shape = (1 + np.sqrt(1 + 4 * spread / 3)) / (4 * spread)
    known = (shape.notna() & np.isfinite(shape) & (shape > 0)).to_numpy()
    out = np.full(len(rain), np.nan)
    some = [column[known].to_numpy(float) for column in (rain, mean, shape, dry)]
    below = some[3] + (1 - some[3]) * gamma_distribution(some[0] * some[2] / some[1], some[2])
    normal = NormalDist()
    ends = normal.cdf(-EXTREME), normal.cdf(EXTREME)
    out[known] = [normal.inv_cdf(p) for p in np.clip(below, *ends)]
    return pd.Series(np.clip(out, -EXTREME, EXTREME)).replace(np.nan, None)


def standardized_rain_index(obs: DataFrame, months: int = MONTHS) -> DataFrame:
    """How wet the last ``months`` months were for the station and season:
    ``station, year, month, rain_total_mm, spi``.

    Rows without a finite ``rain_mm`` of at least 0 don't count.  A month has a value if
    its rows agree, and a total if it and the months just before have one.  A gamma distribution is fitted to
    the station's positive totals that end in the same calendar month, and the share of
    dry ones is added; ``spi`` is the normal quantile of a total's place there.  It is
    null with fewer than ``MIN_TOTALS`` positive totals, or if these are all equal.

    Rows come down to one per station and month first, so a station's whole record is a
    small group, however often its rows repeat.
    """
    if months < 1:
        raise ValueError("at least one month is needed")
    rain = F.col("rain_mm").cast("double")
    rows = obs.where("year is not null and month between 1 and 12").where((rain >= 0) & (rain < float("inf")))
    agree = F.min(rain) == F.max(rain)
    values = rows.groupBy("station", "year", "month").agg(F.min(rain).alias("rain"), agree.alias("agree"))
    values = values.where("agree").withColumn("number", _month_number())
    recent = Window.partitionBy("station").orderBy("number").rangeBetween(1 - months, 0)
    parts = {name: F.sum(part).over(recent) for name, part in tenths_and_rest(F.col("rain")).items()}
    totals = values.select("station", "year", "month", F.count("*").over(recent).alias("n"), F.struct(*[p.alias(n) for n, p in parts.items()]).alias("sums"))
    totals = totals.where(F.col("n") == months).select("station", "year", "month", total(F.col("sums")).alias("rain_total_mm"))

    season = Window.partitionBy("station", "month")
    wet = F.when(F.col("rain_total_mm") > 0, F.col("rain_total_mm"))
    fitted = totals.select(
        "*",
        F.count(wet).over(season).alias("n_wet"),
        (F.min(wet).over(season) < F.max(wet).over(season)).alias("differ"),
        F.avg(wet).over(season).alias("mean"),
        F.avg(F.ln(wet)).over(season).alias("mean_log"),
        (1 - F.count(wet).over(season) / F.count("*").over(season)).alias("dry"),
    )
    enough = (F.col("n_wet") >= MIN_TOTALS) & F.col("differ")
    spi = F.pandas_udf(_index, "double")("rain_total_mm", F.when(enough, F.col("mean")), "mean_log", "dry")
    return fitted.select("station", "year", "month", "rain_total_mm", spi.alias("spi"))


def drought_episodes(index: DataFrame, threshold: float = -1.0) -> DataFrame:
    """Every drought of a station: a longest run of successive months with ``spi`` below 0,
    at least one of them at ``threshold`` or lower.

    ``index`` has the columns of ``standardized_rain_index``; repeated rows change
    nothing, and a month without a row or an index ends a run.  Returns the first and last
    month, their number, the lowest index (``min_spi``) and the sum of all, negated
    (``severity``).
    """
    dry = index.where("spi < 0").select("station", "year", "month", "spi", _month_number().alias("number")).distinct()
    # In a run, the month's number and its rank grow together.
    runs = dry.withColumn("run", F.col("number") - F.row_number().over(Window.partitionBy("station").orderBy("number")))
    found = runs.groupBy("station", "run").agg(
        F.min("number").alias("first"), F.max("number").alias("last"), F.count("*").cast("int").alias("n_months"),
        F.min("spi").alias("min_spi"), (-F.sum("spi")).alias("severity"),
    )
    ends = [
        expression.cast("int").alias(f"{side}_{part}")
        for side, number in (("start", F.col("first")), ("end", F.col("last")))
        for part, expression in (("year", F.floor(number / 12)), ("month", F.pmod(number, F.lit(12)) + 1))
    ]
    return found.where(F.col("min_spi") <= threshold).select("station", *ends, "n_months", "min_spi", "severity")


# Reference SQL (DuckDB) over a ``rain_index`` view with the index of each month.
DROUGHT_EPISODES_SQL = """
WITH d AS (SELECT DISTINCT station, year * 12 + month - 1 AS m, spi FROM rain_index WHERE spi < 0),
     r AS (SELECT *, m - row_number() OVER (PARTITION BY station ORDER BY m) AS run FROM d)
SELECT station, CAST(min(m) // 12 AS INTEGER) AS start_year, CAST(min(m) % 12 + 1 AS INTEGER) AS start_month,
       CAST(max(m) // 12 AS INTEGER) AS end_year, CAST(max(m) % 12 + 1 AS INTEGER) AS end_month,
       CAST(count(*) AS INTEGER) AS n_months, min(spi) AS min_spi, -sum(spi) AS severity
FROM r GROUP BY station, run HAVING min(spi) <= -1
"""
