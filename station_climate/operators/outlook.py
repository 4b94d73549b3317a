"""Outlook for the next twelve months of every station."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from station_climate.sources.tables import rows_by_station

OUTLOOK_MEASURES = ["tmax_c", "tmin_c", "rain_mm", "sun_hours"]
#: Months with a value that a series needs.
LEAST_MONTHS = 120
#: Share of true values that should fall below the range, and above it.
TAIL = 0.1
#: So many years of the whole series' spread are mixed into that of a calendar month.
SHARED_YEARS = 10

SERIES = ["station", "measure"]


def monthly_values(obs: DataFrame) -> DataFrame:
    """One row per station and month, with the mean of each measure's distinct finite
    values.  The rows of a station are in one partition."""
    finite = [F.when(F.abs(name) < float("inf"), F.col(name) + 0.0).alias(name) for name in OUTLOOK_MEASURES]
    rows = rows_by_station(obs.where("year is not null and month between 1 and 12").select("station", "year", "month", *finite))

    def mean(values):
        return F.try_divide(F.aggregate(values, F.lit(0.0), lambda total, value: total + value), F.size(values))

    return rows.groupBy("station", "year", "month").agg(*[mean(F.collect_set(name)).alias(name) for name in OUTLOOK_MEASURES])


def by_measure(rows: DataFrame, value: str) -> DataFrame:
    """One row for each measure that a row has, instead of a column for each."""
    others = [name for name in rows.columns if name not in OUTLOOK_MEASURES]
    cells = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(name).alias(value)) for name in OUTLOOK_MEASURES])
    return rows.select(*others, F.explode(cells).alias("cell")).select(*others, "cell.*").where(F.col(value).isNotNull())


def monthly_series(obs: DataFrame) -> DataFrame:
    """``station, measure, year, month, value``: the mean of a month's distinct finite values."""
    return by_measure(monthly_values(obs), "value").select(*SERIES, "year", "month", "value")


def seasonal_outlook(obs: DataFrame) -> DataFrame:
    """Forecasts for the twelve months after each series' last value: ``station, measure,
    year, month, forecast, low, high``.  The range should hold 80% of true values.

    A forecast is the calendar month's mean, moved along the series' linear trend as far as
    the trend stands out from the noise, and by the median deviation, as rainfall is skewed.
    The range comes from the deviations of the past.  Series with fewer than
    ``LEAST_MONTHS`` months have no forecast.  Rainfall and sunshine are never negative.

    The observations are shuffled once, by station.  Trends come from sums of squares, and
    what they say of each calendar month goes back to the station's rows in one row.
    """
    values = monthly_values(obs)
    months = by_measure(values, "value").groupBy(*SERIES, "month").agg(
        F.count("*").alias("n"),
        F.avg("value").alias("mean"),
        F.avg("year").alias("mid"),
        F.regr_sxx("value", "year").alias("sxx"),
        F.regr_sxy("value", "year").alias("sxy"),
        F.regr_syy("value", "year").alias("syy"),
        F.max(F.col("year") * 12 + F.col("month") - 1).alias("last"),
    )
    total = months.groupBy(*SERIES).agg(
        F.sum("n").alias("months"),
        F.max("last").alias("end"),
        F.avg("mean").alias("level"),
        F.avg("mid").alias("middle"),
        *[F.sum(name).alias(f"all_{name}") for name in ("sxx", "sxy", "syy")],
    )
    total = total.where(F.col("months") >= LEAST_MONTHS)
    slope = F.coalesce(F.try_divide("all_sxy", "all_sxx"), F.lit(0.0))
    total = total.withColumn("noise", F.greatest((F.col("all_syy") - slope * F.col("all_sxy")) / (F.col("months") - 13), F.lit(0.0)))
    # The part of a trend that chance explains is taken off.
    sure = F.greatest(1 - F.coalesce(F.try_divide("noise", slope * F.col("all_sxy")), F.lit(1.0)), F.lit(0.0))
    total = total.withColumn("slope", slope * sure).drop("all_sxx", "all_sxy", "all_syy")

    spread = F.col("syy") - 2 * F.col("slope") * F.col("sxy") + F.col("slope") ** 2 * F.col("sxx")
    spread = F.sqrt(F.greatest((spread + SHARED_YEARS * F.col("noise")) / (F.col("n") - 1 + SHARED_YEARS), F.lit(0.0)))
    months = months.join(total.select(*SERIES, "slope", "noise"), SERIES).withColumn("spread", spread)
    months = months.select(*SERIES, "month", "mean", "mid", "slope", "spread")

    usual = F.struct("month", F.struct("mean", "mid", "slope", "spread"))
    stations = months.groupBy("station").agg(
        *[F.map_from_entries(F.collect_list(F.when(F.col("measure") == name, usual))).alias(f"usual_{name}") for name in OUTLOOK_MEASURES]
    )

    def deviation(name: str):
        month = F.try_element_at(f"usual_{name}", "month")
        expected = month["mean"] + month["slope"] * (F.col("year") - month["mid"])
        known = F.col(name).isNotNull() & month.isNotNull()
        return F.when(known, F.coalesce(F.try_divide(F.col(name) - expected, month["spread"]), F.lit(0.0)))

    shares = F.array(F.lit(TAIL), F.lit(0.5), F.lit(1 - TAIL))
    deviations = values.join(stations.hint("shuffle_hash"), "station").groupBy("station").agg(
        *[F.percentile(deviation(name), shares).alias(name) for name in OUTLOOK_MEASURES]
    )
    deviations = by_measure(deviations, "usual")

    ahead = total.join(deviations, SERIES).withColumn("at", F.explode(F.sequence(F.col("end") + 1, F.col("end") + 12)))
    ahead = ahead.withColumn("year", F.floor(F.col("at") / 12).cast("int")).withColumn("month", (F.pmod("at", F.lit(12)) + 1).cast("int"))
    # A calendar month that never had a value takes the level of the others.
    ahead = ahead.join(months.drop("slope"), [*SERIES, "month"], "left")
    centre = F.coalesce("mean", "level") + F.col("slope") * (F.col("year") - F.coalesce("mid", "middle"))
    floor = F.when(F.col("measure").isin("rain_mm", "sun_hours"), 0.0).otherwise(float("-inf"))

    def value(place: int):
        return F.greatest(centre + F.col("usual")[place] * F.coalesce("spread", F.sqrt("noise")), floor)

    return ahead.select(*SERIES, "year", "month", value(1).alias("forecast"), value(0).alias("low"), value(2).alias("high"))
