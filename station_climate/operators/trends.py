"""Whether each station's climate is warming, how fast, and how surely."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Complete years that a trend needs.
MIN_YEARS = 10
#: Temperatures closer than this are equal.
SAME = 1e-6
#: The standard normal quantile beyond which a trend is significant (95%, two-sided).
SIGNIFICANT = 1.96


def pairwise_trend(years: np.ndarray, values: np.ndarray) -> tuple[float, float]:
    """The median slope over all pairs of years, and the standardized count of rising less
    falling pairs, corrected for ties."""
    order = np.argsort(years)
    years, values = np.asarray(years)[order], np.asarray(values, float)[order]
    first, second = np.triu_indices(len(years), 1)
    change = values[second] - values[first]
    slope = float(np.median(change / (years[second] - years[first])))
    score = int((change >= SAME).sum()) - int((change <= -SAME).sum())
    ties = np.diff(np.flatnonzero(np.concatenate([[True], np.diff(np.sort(values)) >= SAME, [True]])))
    n = len(years)
    variance = (n * (n - 1) * (2 * n + 5) - int((ties * (ties - 1) * (2 * ties + 5)).sum())) / 18
    return slope, (score - np.sign(score)) / variance**0.5 if score else 0.0


def _trends(years: pd.Series, values: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([pairwise_trend(*pair) for pair in zip(years, values)], columns=["slope", "z_score"])


def annual_temperatures(obs: DataFrame) -> DataFrame:
    """``station, year, temperature``: the mean over twelve months of the middle of
    ``tmax_c`` and ``tmin_c``.

    A month whose rows differ in either has none, and a year that lacks a month is left
    out; repeated rows change nothing.
    """
    rows = obs.where("year is not null and month between 1 and 12 and tmax_c is not null and tmin_c is not null")
    agree = (F.min("tmax_c") == F.max("tmax_c")) & (F.min("tmin_c") == F.max("tmin_c"))
    months = rows.groupBy("station", "year", "month").agg(
        ((F.min("tmax_c") + F.min("tmin_c")) / 2).alias("temperature"), agree.alias("agree")
    )
    years = months.where("agree").groupBy("station", "year").agg(F.avg("temperature").alias("temperature"), F.count("*").alias("n"))
    return years.where("n = 12").drop("n")


def station_temperature_trends(obs: DataFrame) -> DataFrame:
    """One row per station with at least ``MIN_YEARS`` complete years: ``station, n_years,
    slope_c_per_decade, z_score, significant``.

    Only a station's yearly temperatures meet in one place, one value per year.
    """
    series = annual_temperatures(obs).groupBy("station").agg(
        F.collect_list(F.struct("year", "temperature")).alias("years"), F.count("*").cast("int").alias("n_years")
    )
    trend = F.pandas_udf(_trends, "slope double, z_score double")("years.year", "years.temperature")
    found = series.where(F.col("n_years") >= MIN_YEARS).select("station", "n_years", trend.alias("trend"))
    z_score = F.col("trend.z_score")
    return found.select(
        "station", "n_years", (10 * F.col("trend.slope")).alias("slope_c_per_decade"), z_score.alias("z_score"),
        (F.abs(z_score) > SIGNIFICANT).alias("significant"),
    )


# Reference SQL (DuckDB) over a ``monthly_obs`` view.
STATION_TEMPERATURE_TRENDS_SQL = """
WITH m AS (SELECT station, year, month, (min(tmax_c) + min(tmin_c)) / 2 AS t FROM monthly_obs
           WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 AND tmax_c IS NOT NULL AND tmin_c IS NOT NULL
           GROUP BY ALL HAVING min(tmax_c) = max(tmax_c) AND min(tmin_c) = max(tmin_c)),
     y AS (SELECT station, year, avg(t) AS t FROM m GROUP BY ALL HAVING count(*) = 12),
     n AS (SELECT station, count(*) AS n FROM y GROUP BY station HAVING count(*) >= 10),
     p AS (SELECT a.station, median((b.t - a.t) / (b.year - a.year)) AS slope,
                  count(*) FILTER (WHERE b.t - a.t >= 1e-6) - count(*) FILTER (WHERE a.t - b.t >= 1e-6) AS s
           FROM y a JOIN y b ON a.station = b.station AND a.year < b.year GROUP BY a.station),
     g AS (SELECT station, sum(k * (k - 1) * (2 * k + 5)) AS ties
           FROM (SELECT station, round(t, 6) AS r, count(*) AS k FROM y GROUP BY ALL) GROUP BY station),
     z AS (SELECT station, CAST(n AS INTEGER) AS n_years, 10 * slope AS slope_c_per_decade,
                  (s - sign(s)) / sqrt((n * (n - 1) * (2 * n + 5) - ties) / 18) AS z_score
           FROM n JOIN p USING (station) JOIN g USING (station))
SELECT *, abs(z_score) > 1.96 AS significant FROM z
"""
