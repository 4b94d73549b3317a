"""Cross-station means per year (and calendar month), rounded exactly.

Values have one decimal, so each mean is computed from the exact sum of
tenths and the count, and rounded to 2 places half away from zero with
integer arithmetic.  The result does not depend on summation order,
partitioning or floating-point error, and partial sums combine before the
shuffle.  Any other value is added as a double, so none is lost or rounded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from station_climate.functions.numbers import exact_sum, rounded_mean
from station_climate.operators.cleaning import filter_month
from station_climate.schema import DEFAULT_MONTH


def mean_column(measure: str) -> str:
    return f"mean_{measure}"


def period_means(
    obs: DataFrame, measure: str, by: list[str], drop_empty: bool
) -> DataFrame:
    """Rounded mean of ``measure`` per ``by`` group; nulls do not count.

    With ``drop_empty`` a group without any value gives no row, otherwise
    it stays with a null mean.
    """
    rows = obs.where(F.col(measure).isNotNull()) if drop_empty else obs
    sums = rows.groupBy(*by).agg(exact_sum(F.col(measure)).alias("_sum"), F.count(measure).alias("_n"))
    return sums.select(*by, rounded_mean(F.col("_sum"), F.col("_n")).alias(mean_column(measure)))


def _ordered_by_mean(df: DataFrame, mean: str, leading: list[str] = ()) -> DataFrame:
    return df.orderBy(*leading, F.desc_nulls_last(mean), F.asc("year"))


def may_mean_rain_by_year(obs: DataFrame, month: int = DEFAULT_MONTH, ordered: bool = True) -> DataFrame:
    """``(year, mean_rain_mm)`` over rows of ``month``; all-null years stay (null mean)."""
    means = period_means(filter_month(obs, month), "rain_mm", ["year"], drop_empty=False)
    return _ordered_by_mean(means, "mean_rain_mm") if ordered else means


def may_mean_sun_by_year(obs: DataFrame, month: int = DEFAULT_MONTH, ordered: bool = True) -> DataFrame:
    """``(year, mean_sun_hours)`` over rows of ``month``; years without sunshine drop out."""
    means = period_means(filter_month(obs, month), "sun_hours", ["year"], drop_empty=True)
    return _ordered_by_mean(means, "mean_sun_hours") if ordered else means


def _calendar_rows(obs: DataFrame) -> DataFrame:
    return obs.where(F.col("month").between(1, 12))


def month_mean_rain_by_year(obs: DataFrame, ordered: bool = True) -> DataFrame:
    """``(year, month, mean_rain_mm)`` for every year and calendar month present."""
    means = period_means(_calendar_rows(obs), "rain_mm", ["year", "month"], drop_empty=False)
    means = means.select("year", "month", "mean_rain_mm")
    return _ordered_by_mean(means, "mean_rain_mm", ["month"]) if ordered else means


def month_mean_sun_by_year(obs: DataFrame, ordered: bool = True) -> DataFrame:
    """``(year, month, mean_sun_hours)``; year-months without sunshine give no row."""
    means = period_means(_calendar_rows(obs), "sun_hours", ["year", "month"], drop_empty=True)
    means = means.select("year", "month", "mean_sun_hours")
    return _ordered_by_mean(means, "mean_sun_hours", ["month"]) if ordered else means


def mean_bounds(means: DataFrame, mean: str) -> DataFrame:
    """Exactly one row ``(min_mean, max_mean)`` of the non-null rounded means."""
    return means.agg(F.min(mean).alias("min_mean"), F.max(mean).alias("max_mean"))


def may_mean_rain_release_drift(
    new_obs: DataFrame, old_obs: DataFrame, month: int = DEFAULT_MONTH
) -> DataFrame:
    """Years whose rounded mean rainfall for ``month`` differs between two
    releases: ``(year, mean_new, mean_old, delta)``.  A year missing on one
    side counts as a null mean there; a null year matches a null year."""
    new = may_mean_rain_by_year(new_obs, month, ordered=False).select(
        F.col("year").alias("_year_new"), F.col("mean_rain_mm").alias("mean_new")
    )
    old = may_mean_rain_by_year(old_obs, month, ordered=False).select(
        F.col("year").alias("_year_old"), F.col("mean_rain_mm").alias("mean_old")
    )
    both = new.join(old, new["_year_new"].eqNullSafe(old["_year_old"]), "full_outer")
    drift = both.where(~F.col("mean_new").eqNullSafe(F.col("mean_old"))).select(
        F.coalesce("_year_new", "_year_old").alias("year"),
        "mean_new",
        "mean_old",
        (F.col("mean_new") - F.col("mean_old")).alias("delta"),
    )
    return drift.orderBy(F.asc_nulls_first("year"))


# Reference SQL (DuckDB).  Means are rounded half away from zero with
# integer arithmetic on tenths, matching the exact rounding above.


def rounded_mean_sql(measure: str) -> str:
    tenths_sum = f"sum(CAST(round({measure} * 10) AS BIGINT))"
    n = f"count({measure})"
    return (
        f"CAST(sign({tenths_sum}) * ((20 * abs({tenths_sum}) + {n}) // nullif(2 * {n}, 0))"
        f" AS DOUBLE) / 100"
    )


MAY_MEAN_RAIN_BY_YEAR_SQL = f"""
SELECT year, {rounded_mean_sql('rain_mm')} AS mean_rain_mm
FROM monthly_obs WHERE month = 5 GROUP BY year
ORDER BY mean_rain_mm DESC NULLS LAST, year
"""

MAY_MEAN_SUN_BY_YEAR_SQL = f"""
SELECT year, {rounded_mean_sql('sun_hours')} AS mean_sun_hours
FROM monthly_obs WHERE month = 5 AND sun_hours IS NOT NULL GROUP BY year
ORDER BY mean_sun_hours DESC, year
"""

MAY_RAIN_MEAN_BOUNDS_SQL = f"""
SELECT min(mean_rain_mm) AS min_mean, max(mean_rain_mm) AS max_mean
FROM ({MAY_MEAN_RAIN_BY_YEAR_SQL})
"""

MAY_SUN_MEAN_BOUNDS_SQL = f"""
SELECT min(mean_sun_hours) AS min_mean, max(mean_sun_hours) AS max_mean
FROM ({MAY_MEAN_SUN_BY_YEAR_SQL})
"""


def extreme_year_sql(means_sql: str, mean: str, highest: bool) -> str:
    extreme = "max" if highest else "min"
    return f"""
WITH m AS ({means_sql})
SELECT year, {mean} FROM m WHERE {mean} = (SELECT {extreme}({mean}) FROM m) ORDER BY year
"""


WETTEST_MAY_YEAR_SQL = extreme_year_sql(MAY_MEAN_RAIN_BY_YEAR_SQL, "mean_rain_mm", True)
DRIEST_MAY_YEAR_SQL = extreme_year_sql(MAY_MEAN_RAIN_BY_YEAR_SQL, "mean_rain_mm", False)
SUNNIEST_MAY_YEAR_SQL = extreme_year_sql(MAY_MEAN_SUN_BY_YEAR_SQL, "mean_sun_hours", True)
DULLEST_MAY_YEAR_SQL = extreme_year_sql(MAY_MEAN_SUN_BY_YEAR_SQL, "mean_sun_hours", False)

MONTH_MEAN_RAIN_BY_YEAR_SQL = f"""
SELECT year, month, {rounded_mean_sql('rain_mm')} AS mean_rain_mm
FROM monthly_obs WHERE month BETWEEN 1 AND 12 GROUP BY year, month
ORDER BY month, mean_rain_mm DESC NULLS LAST, year
"""

MONTH_MEAN_SUN_BY_YEAR_SQL = f"""
SELECT year, month, {rounded_mean_sql('sun_hours')} AS mean_sun_hours
FROM monthly_obs WHERE month BETWEEN 1 AND 12 AND sun_hours IS NOT NULL GROUP BY year, month
ORDER BY month, mean_sun_hours DESC, year
"""

WETTEST_YEAR_PER_MONTH_SQL = f"""
WITH m AS ({MONTH_MEAN_RAIN_BY_YEAR_SQL})
SELECT m.month, m.year, m.mean_rain_mm FROM m
JOIN (SELECT month, max(mean_rain_mm) AS best FROM m GROUP BY month) b
  ON m.month = b.month AND m.mean_rain_mm = b.best
ORDER BY m.month, m.year
"""

MAY_MEAN_RAIN_RELEASE_DRIFT_SQL = f"""
WITH n AS (SELECT year, {rounded_mean_sql('rain_mm')} AS mean_new
           FROM monthly_obs WHERE month = 5 GROUP BY year),
     o AS (SELECT year, {rounded_mean_sql('rain_mm')} AS mean_old
           FROM obs_release_prev WHERE month = 5 GROUP BY year)
SELECT coalesce(n.year, o.year) AS year, mean_new, mean_old, mean_new - mean_old AS delta
FROM n FULL OUTER JOIN o ON n.year IS NOT DISTINCT FROM o.year
WHERE mean_new IS DISTINCT FROM mean_old
ORDER BY year NULLS FIRST
"""
