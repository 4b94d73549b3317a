"""Arg-min and arg-max rows with every tie kept.

``group_extreme_rows`` finds each group's extreme with a partially
aggregated group-by (one small row per group) and keeps the rows equal to
it with a semi-join on (group keys, value).  Rows are never moved to one
task per group: adaptive execution broadcasts the extremes when they are
small, and otherwise hash-joins on keys and value, splitting a skewed
partition (say a station whose driest value is shared by a great many rows)
across tasks.  ``extreme_rows`` compares a small table (one row per year)
with its own one-row extreme, broadcast by construction.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from station_climate.operators.means import month_mean_rain_by_year


def group_extreme_rows(
    df: DataFrame, keys: list[str], measure: str, highest: bool, columns: list[str]
) -> DataFrame:
    """Rows of each group whose ``measure`` equals the group's greatest
    (``highest``) or least non-null value; repeats and ties all stay."""
    extreme = F.max(measure) if highest else F.min(measure)
    bounds = df.groupBy(*keys).agg(extreme.alias("_extreme"))
    return rows_at_extremes(df, bounds, keys, measure, "_extreme", columns)


def rows_at_extremes(
    df: DataFrame,
    extremes: DataFrame,
    keys: list[str],
    measure: str,
    extreme_col: str,
    columns: list[str],
) -> DataFrame:
    """Rows of ``df`` whose ``measure`` equals the group's value in
    ``extremes`` (one row per group, e.g. per-station statistics already
    computed for other reports).  A null extreme matches nothing."""
    present = df.where(F.col(measure).isNotNull())
    bounds = extremes.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col(extreme_col).alias("_extreme"))
    match = [present[k] == bounds[f"_k_{k}"] for k in keys] + [present[measure] == bounds["_extreme"]]
    return present.join(bounds, match, "left_semi").select(*columns)


def _station_month_rows(obs: DataFrame, measure: str, highest: bool) -> DataFrame:
    rows = group_extreme_rows(
        obs, ["station"], measure, highest, ["station", "year", "month", measure]
    )
    return rows.orderBy(F.asc("station"), F.asc("year"), F.asc("month"))


def driest_month_per_station(obs: DataFrame) -> DataFrame:
    return _station_month_rows(obs, "rain_mm", highest=False)


def wettest_month_per_station(obs: DataFrame) -> DataFrame:
    return _station_month_rows(obs, "rain_mm", highest=True)


def sunniest_month_per_station(obs: DataFrame) -> DataFrame:
    return _station_month_rows(obs, "sun_hours", highest=True)


def dullest_month_per_station(obs: DataFrame) -> DataFrame:
    return _station_month_rows(obs, "sun_hours", highest=False)


def hottest_month_per_station(obs: DataFrame) -> DataFrame:
    return _station_month_rows(obs, "tmax_c", highest=True)


def coldest_month_per_station(obs: DataFrame) -> DataFrame:
    return _station_month_rows(obs, "tmin_c", highest=False)


def extreme_rows(table: DataFrame, measure: str, highest: bool) -> DataFrame:
    """Rows of ``table`` whose ``measure`` equals its greatest or least
    non-null value, ties kept.  The extreme is a single row, so
    broadcasting it is always safe."""
    extreme = F.max(measure) if highest else F.min(measure)
    bound = table.agg(extreme.alias("_bound"))
    return table.join(F.broadcast(bound), table[measure] == bound["_bound"], "left_semi")


def global_extreme_rows(table: DataFrame, measure: str, highest: bool) -> DataFrame:
    """``extreme_rows`` ordered by year."""
    return extreme_rows(table, measure, highest).orderBy("year")


def wettest_year_per_month(obs: DataFrame) -> DataFrame:
    """For each calendar month, the year(s) with the highest rounded
    cross-station mean rainfall.  At most 12 maxima are broadcast."""
    means = month_mean_rain_by_year(obs, ordered=False)
    best = means.groupBy("month").agg(F.max("mean_rain_mm").alias("_best"))
    hits = means.join(
        F.broadcast(best),
        (means["month"] == best["month"]) & (means["mean_rain_mm"] == best["_best"]),
        "left_semi",
    )
    return hits.select("month", "year", "mean_rain_mm").orderBy("month", "year")


# Reference SQL (DuckDB): each station's extreme rows found with a join to
# the per-station extreme, independent of the window plan above.


def station_extreme_rows_sql(measure: str, highest: bool) -> str:
    extreme = "max" if highest else "min"
    return f"""
SELECT o.station, o.year, o.month, o.{measure}
FROM monthly_obs o
JOIN (SELECT station, {extreme}({measure}) AS m FROM monthly_obs GROUP BY station) s
  ON o.station = s.station AND o.{measure} = s.m
ORDER BY o.station, o.year NULLS FIRST, o.month NULLS FIRST
"""


DRIEST_MONTH_PER_STATION_SQL = station_extreme_rows_sql("rain_mm", highest=False)
WETTEST_MONTH_PER_STATION_SQL = station_extreme_rows_sql("rain_mm", highest=True)
SUNNIEST_MONTH_PER_STATION_SQL = station_extreme_rows_sql("sun_hours", highest=True)
DULLEST_MONTH_PER_STATION_SQL = station_extreme_rows_sql("sun_hours", highest=False)
HOTTEST_MONTH_PER_STATION_SQL = station_extreme_rows_sql("tmax_c", highest=True)
COLDEST_MONTH_PER_STATION_SQL = station_extreme_rows_sql("tmin_c", highest=False)
