"""Invariants: rendering then parsing returns the observations, and results
do not depend on the number of shuffle partitions."""

from pyspark.sql import functions as F

from station_climate.operators import cleaning, reconcile
from station_climate.plans.reports import stacked_report_suite
from station_climate.sources.tables import read_table

from .conftest import multiset


def _render(obs):
    """Archive-style text for each observation, with the dirt the archive
    prints: flags after values, the missing-value sentinel, six-field lines
    and trailing notes."""

    def value(col, flag_month, flag):
        text = F.coalesce(F.col(col).cast("string"), F.lit("---"))
        return F.concat(text, F.when(F.col("month") == flag_month, F.lit(flag)).otherwise(F.lit("")))

    six_fields = F.col("sun_hours").isNull() & (F.pmod(F.col("year"), F.lit(2)) == 0)
    sun = F.when(six_fields, F.lit("")).otherwise(F.concat(F.lit("  "), value("sun_hours", 9, "#")))
    note = (
        F.when(F.col("month") == 6, F.lit("  Provisional"))
        .when(F.col("month") == 7, F.lit("  Change to Monckton Ave"))
        .when(F.col("month") == 8, F.lit("  all data from Whitby"))
        .otherwise(F.lit(""))
    )
    line = F.concat(
        F.lit("   "), F.col("year").cast("string"), F.lit("  "), F.lpad(F.col("month").cast("string"), 2, "0"),
        F.lit("  "), value("tmax_c", 1, "*"), F.lit("  "), value("tmin_c", 2, "$"),
        F.lit("  "), value("af_days", 3, "||"), F.lit("  "), value("rain_mm", 5, "#"),
        sun, note,
    )
    return obs.select("station", "year", "month", "tmax_c", "tmin_c", "af_days", "rain_mm", "sun_hours", line.alias("line"))


def test_render_then_parse_returns_observations(spark, small_dir):
    obs = read_table(spark, small_dir, "monthly_obs").where(
        F.col("year").between(1800, 2099) & F.col("month").between(1, 12)
    )
    rendered = _render(obs).withColumn("fetch_id", F.lit(1).cast("long")).withColumn("line_no", F.lit(1))
    parsed = cleaning.parse_observation_lines(rendered)
    columns = ["station", "year", "month", "tmax_c", "tmin_c", "af_days", "rain_mm", "sun_hours"]
    assert multiset(parsed.select(*columns).collect()) == multiset(obs.select(*columns).collect())


def test_results_do_not_depend_on_partitions(spark, small_dir):
    obs = read_table(spark, small_dir, "monthly_obs")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            suite = multiset(stacked_report_suite(obs.repartition(int(parts))).collect())
            indexed = multiset(reconcile.with_row_index(obs, obs.columns).collect())
            results.append((suite, indexed))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]
