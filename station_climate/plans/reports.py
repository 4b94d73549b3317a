"""The eleven reports of the project, computed together.

Individually each report is one operator.  Computed as a suite they share
two compact intermediates instead of scanning the observations once per
report: per-station statistics (count, rain and sunshine extremes, which
also select the driest and sunniest months) and
per-year sums for the chosen month.  Both are small (one row per station or
per year) and are written once before the reports read them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from station_climate.functions.numbers import exact_sum, rounded_mean
from station_climate.operators.cleaning import filter_month
from station_climate.operators.extremes import extreme_rows, rows_at_extremes
from station_climate.schema import DEFAULT_MONTH
from station_climate.sinks.files import materialize

REPORT_NAMES = [
    "stations_by_record_count",
    "stations_by_max_rain",
    "stations_by_max_sun",
    "driest_month_per_station",
    "sunniest_month_per_station",
    "may_mean_rain_by_year",
    "may_mean_sun_by_year",
    "wettest_may_year",
    "driest_may_year",
    "sunniest_may_year",
    "dullest_may_year",
]

def station_statistics(obs: DataFrame) -> DataFrame:
    return obs.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.max("rain_mm").alias("max_rain_mm"),
        F.max("sun_hours").alias("max_sun_hours"),
        F.min("rain_mm").alias("min_rain_mm"),
    )


def year_sums(obs: DataFrame, month: int) -> DataFrame:
    rows = filter_month(obs, month)
    return rows.groupBy("year").agg(
        exact_sum(F.col("rain_mm")).alias("rain_sum"),
        F.count("rain_mm").alias("n_rain"),
        exact_sum(F.col("sun_hours")).alias("sun_sum"),
        F.count("sun_hours").alias("n_sun"),
    )


def report_suite(
    obs: DataFrame,
    month: int = DEFAULT_MONTH,
    stats: DataFrame | None = None,
    sums: DataFrame | None = None,
    ordered: bool = True,
) -> dict[str, DataFrame]:
    """Name -> report DataFrame, for all eleven reports, each in its own
    order unless ``ordered`` is false (stacked results have no order, and
    skipping the sorts saves a range-sampling pass per report).

    ``stats`` and ``sums`` may be passed in already computed (and written)
    when the reports are written one by one.
    """
    stats = station_statistics(obs) if stats is None else stats
    sums = year_sums(obs, month) if sums is None else sums
    rain_means = sums.select(
        "year", rounded_mean(F.col("rain_sum"), F.col("n_rain")).alias("mean_rain_mm")
    )
    sun_means = sums.where(F.col("n_sun") > 0).select(
        "year", rounded_mean(F.col("sun_sum"), F.col("n_sun")).alias("mean_sun_hours")
    )
    def ranked(value: str) -> tuple:
        return stats.select("station", value), [F.desc_nulls_last(value), F.asc("station")]

    def month_rows(measure: str, extreme_col: str) -> tuple:
        columns = ["station", "year", "month", measure]
        rows = rows_at_extremes(obs, stats, ["station"], measure, extreme_col, columns)
        return rows, columns[:3]

    def by_mean(means: DataFrame, mean: str) -> tuple:
        return means, [F.desc_nulls_last(mean), F.asc("year")]

    def extreme_year(means: DataFrame, mean: str, highest: bool) -> tuple:
        return extreme_rows(means, mean, highest), ["year"]

    suite = {
        "stations_by_record_count": ranked("n_records"),
        "stations_by_max_rain": ranked("max_rain_mm"),
        "stations_by_max_sun": ranked("max_sun_hours"),
        "driest_month_per_station": month_rows("rain_mm", "min_rain_mm"),
        "sunniest_month_per_station": month_rows("sun_hours", "max_sun_hours"),
        "may_mean_rain_by_year": by_mean(rain_means, "mean_rain_mm"),
        "may_mean_sun_by_year": by_mean(sun_means, "mean_sun_hours"),
        "wettest_may_year": extreme_year(rain_means, "mean_rain_mm", highest=True),
        "driest_may_year": extreme_year(rain_means, "mean_rain_mm", highest=False),
        "sunniest_may_year": extreme_year(sun_means, "mean_sun_hours", highest=True),
        "dullest_may_year": extreme_year(sun_means, "mean_sun_hours", highest=False),
    }
    return {name: (df.orderBy(*order) if ordered else df) for name, (df, order) in suite.items()}


def _stack_one(name: str, df: DataFrame) -> DataFrame:
    cols = set(df.columns)
    value = next(c for c in df.columns if c not in ("station", "year", "month"))

    def pick(col: str, dtype: str) -> Column:
        return F.col(col).cast(dtype) if col in cols else F.lit(None).cast(dtype)

    return df.select(
        F.lit(name).alias("report"),
        pick("station", "string").alias("station"),
        pick("year", "int").alias("year"),
        pick("month", "int").alias("month"),
        F.col(value).cast("double").alias("value"),
    )


def stack_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """All reports as ``(report, station, year, month, value)``; a report's
    missing columns are null.  Row order is not part of the result."""
    parts = [_stack_one(name, df) for name, df in reports.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def station_year_statistics(obs: DataFrame, month: int) -> DataFrame:
    """What all reports but the extreme months need, with one row per station and year."""
    chosen = F.col("month") == month
    rain, sun = F.when(chosen, F.col("rain_mm")), F.when(chosen, F.col("sun_hours"))
    return obs.groupBy("station", "year").agg(
        F.count("*").alias("n_records"),
        F.max("rain_mm").alias("max_rain_mm"),
        F.max("sun_hours").alias("max_sun_hours"),
        F.min("rain_mm").alias("min_rain_mm"),
        F.count(F.when(chosen, 1)).alias("n_month"),
        exact_sum(rain).alias("rain_sum"),
        F.count(rain).alias("n_rain"),
        exact_sum(sun).alias("sun_sum"),
        F.count(sun).alias("n_sun"),
    )


def _report_rows(df: DataFrame, station: str | None, year: str | None, month: str | None, reports: dict) -> DataFrame:
    """Each row of ``df`` in those ``reports`` (name to condition and value) that it meets."""
    keys = [
        (F.col(name) if name else F.lit(None)).cast(kind).alias(alias)
        for name, kind, alias in ((station, "string", "station"), (year, "int", "year"), (month, "int", "month"))
    ]
    entries = [
        F.when(holds, F.struct(F.lit(name).alias("report"), value.cast("double").alias("value")))
        for name, (holds, value) in reports.items()
    ]
    rows = df.select(*keys, F.explode(F.array_compact(F.array(*entries))).alias("entry"))
    return rows.select("entry.report", "station", "year", "month", "entry.value")


def stacked_report_suite(obs: DataFrame, month: int = DEFAULT_MONTH) -> DataFrame:
    """All reports stacked, as ``stack_reports`` gives them, in two passes over the
    observations.

    The first writes one row per station and year, from which the rankings and the yearly
    means follow.  The second finds the driest and the sunniest months together.
    """
    base = materialize(station_year_statistics(obs, month), "station-year-statistics")
    stats = base.groupBy("station").agg(
        F.sum("n_records").alias("n_records"), F.max("max_rain_mm").alias("max_rain_mm"),
        F.max("max_sun_hours").alias("max_sun_hours"), F.min("min_rain_mm").alias("min_rain_mm"),
    )
    every = F.lit(True)
    rankings = {
        "stations_by_record_count": (every, F.col("n_records")),
        "stations_by_max_rain": (every, F.col("max_rain_mm")),
        "stations_by_max_sun": (every, F.col("max_sun_hours")),
    }
    months = {
        "driest_month_per_station": (F.col("rain_mm") == F.col("min_rain_mm"), F.col("rain_mm")),
        "sunniest_month_per_station": (F.col("sun_hours") == F.col("max_sun_hours"), F.col("sun_hours")),
    }
    extreme = F.greatest(*[F.coalesce(holds, F.lit(False)) for holds, _ in months.values()])
    rows = obs.select("station", "year", "month", "rain_mm", "sun_hours")
    at_extremes = rows.join(stats.select("station", "min_rain_mm", "max_sun_hours"), "station").where(extreme)

    def added(name: str) -> Column:
        return F.struct(F.sum(f"{name}.tenths").alias("tenths"), F.sum(f"{name}.rest").alias("rest"))

    sums = base.where("n_month > 0").groupBy("year").agg(
        added("rain_sum").alias("rain_sum"), F.sum("n_rain").alias("n_rain"), added("sun_sum").alias("sun_sum"), F.sum("n_sun").alias("n_sun")
    )
    means = sums.select(
        "year", "n_sun", rounded_mean(F.col("rain_sum"), F.col("n_rain")).alias("rain"), rounded_mean(F.col("sun_sum"), F.col("n_sun")).alias("sun")
    )
    # One row per year, so all of them can meet.
    years = Window.partitionBy(F.lit(0))
    means = means.select("*", *[f(c).over(years).alias(f"{f.__name__}_{c}") for f in (F.max, F.min) for c in ("rain", "sun")])
    rain, sun = F.col("rain"), F.col("sun")
    yearly = {
        "may_mean_rain_by_year": (every, rain),
        "may_mean_sun_by_year": (F.col("n_sun") > 0, sun),
        "wettest_may_year": (rain == F.col("max_rain"), rain),
        "driest_may_year": (rain == F.col("min_rain"), rain),
        "sunniest_may_year": (sun == F.col("max_sun"), sun),
        "dullest_may_year": (sun == F.col("min_sun"), sun),
    }
    stacked = _report_rows(stats, "station", None, None, rankings)
    stacked = stacked.unionByName(_report_rows(at_extremes, "station", "year", "month", months))
    return stacked.unionByName(_report_rows(means, None, "year", None, yearly))


# Reference SQL (DuckDB): the eleven reports stacked, over any relation with
# the observation columns.


def report_suite_sql(source: str = "monthly_obs") -> str:
    from station_climate.operators import extremes, means, ranking

    parts = {
        "stations_by_record_count": (ranking.STATIONS_BY_RECORD_COUNT_SQL, "station", None, None, "n_records"),
        "stations_by_max_rain": (ranking.STATIONS_BY_MAX_RAIN_SQL, "station", None, None, "max_rain_mm"),
        "stations_by_max_sun": (ranking.STATIONS_BY_MAX_SUN_SQL, "station", None, None, "max_sun_hours"),
        "driest_month_per_station": (extremes.DRIEST_MONTH_PER_STATION_SQL, "station", "year", "month", "rain_mm"),
        "sunniest_month_per_station": (extremes.SUNNIEST_MONTH_PER_STATION_SQL, "station", "year", "month", "sun_hours"),
        "may_mean_rain_by_year": (means.MAY_MEAN_RAIN_BY_YEAR_SQL, None, "year", None, "mean_rain_mm"),
        "may_mean_sun_by_year": (means.MAY_MEAN_SUN_BY_YEAR_SQL, None, "year", None, "mean_sun_hours"),
        "wettest_may_year": (means.WETTEST_MAY_YEAR_SQL, None, "year", None, "mean_rain_mm"),
        "driest_may_year": (means.DRIEST_MAY_YEAR_SQL, None, "year", None, "mean_rain_mm"),
        "sunniest_may_year": (means.SUNNIEST_MAY_YEAR_SQL, None, "year", None, "mean_sun_hours"),
        "dullest_may_year": (means.DULLEST_MAY_YEAR_SQL, None, "year", None, "mean_sun_hours"),
    }
    selects = []
    for name, (sql, station, year, month, value) in parts.items():
        body = sql.replace("monthly_obs", source)
        selects.append(
            f"SELECT '{name}' AS report, "
            f"{'CAST(' + station + ' AS VARCHAR)' if station else 'CAST(NULL AS VARCHAR)'} AS station, "
            f"{'CAST(' + year + ' AS INTEGER)' if year else 'CAST(NULL AS INTEGER)'} AS year, "
            f"{'CAST(' + month + ' AS INTEGER)' if month else 'CAST(NULL AS INTEGER)'} AS month, "
            f"CAST({value} AS DOUBLE) AS value FROM ({body})"
        )
    return "\nUNION ALL ".join(selects)


REPORT_SUITE_SQL = report_suite_sql()
