import pytest
from pyspark.sql import functions as F

from station_climate.operators.outlook import monthly_series, seasonal_outlook
from station_climate.schema import OBSERVATION_SCHEMA
from station_climate.sources.tables import read_table


def held_out_errors(obs):
    """Errors on each series' last twelve months, which the forecast hasn't seen."""
    dated = obs.where("year is not null and month between 1 and 12").withColumn("at", F.col("year") * 12 + F.col("month"))
    last = dated.groupBy("station").agg(F.max("at").alias("end"))
    dated = dated.join(last, "station")
    past, truth = dated.where("at <= end - 12"), monthly_series(dated.where("at > end - 12"))
    means = monthly_series(past).groupBy("station", "measure", "month").agg(F.avg("value").alias("mean"))
    both = seasonal_outlook(past).join(truth, ["station", "measure", "year", "month"]).join(means, ["station", "measure", "month"])
    rows = both.groupBy("measure").agg(
        F.count("*").alias("n"),
        F.avg(F.abs(F.col("value") - F.col("forecast"))).alias("error"),
        F.avg(F.abs(F.col("value") - F.col("mean"))).alias("error_of_mean"),
        F.avg(F.col("value").between(F.col("low"), F.col("high")).cast("int")).alias("within"),
    )
    return {row["measure"]: row for row in rows.collect()}


def test_held_out_months(spark, data_root):
    errors = held_out_errors(read_table(spark, f"{data_root}/sf0.01", "monthly_obs"))
    assert set(errors) == {"tmax_c", "tmin_c", "rain_mm", "sun_hours"}
    for row in errors.values():
        assert row["n"] >= 200 and row["error"] <= 1.05 * row["error_of_mean"] and 0.7 <= row["within"] <= 0.9, row


def test_a_trend_is_followed(spark, data_root):
    """Made-up warming of a degree in ten years."""
    obs = read_table(spark, f"{data_root}/sf0.01", "monthly_obs")
    row = held_out_errors(obs.withColumn("tmax_c", F.col("tmax_c") + 0.1 * (F.col("year") - 1900)))["tmax_c"]
    assert row["error"] <= 0.5 * row["error_of_mean"]


def test_constant_short_and_broken_series(spark):
    """Made-up stations: one always alike, one too short, one with values that aren't finite."""
    def months(name, count, value):
        return [(name, 2000 + k // 12, k % 12 + 1, value, None, 0, 0.0, float("nan")) for k in range(count)]

    rows = months("calm", 125, 7.0) * 2 + months("short", 119, 7.0) + months("broken", 200, float("inf"))
    out = seasonal_outlook(spark.createDataFrame(rows, OBSERVATION_SCHEMA)).collect()
    calm = [row for row in out if row["station"] == "calm" and row["measure"] == "tmax_c"]
    assert sorted((row["year"], row["month"]) for row in calm) == [(2010, k) for k in range(6, 13)] + [(2011, k) for k in range(1, 6)]
    assert {(row["low"], row["forecast"], row["high"]) for row in calm} == {(7.0, 7.0, 7.0)}
    assert {(row["station"], row["measure"]) for row in out} == {("calm", "tmax_c"), ("calm", "rain_mm"), ("broken", "rain_mm")}
    assert seasonal_outlook(spark.createDataFrame([], OBSERVATION_SCHEMA)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ranges_hold_their_forecast(spark, data_root, scale):
    out = seasonal_outlook(read_table(spark, f"{data_root}/{scale}", "monthly_obs"))
    wrong = "forecast is null or low > forecast or forecast > high or (measure in ('rain_mm', 'sun_hours') and low < 0)"
    assert out.where(wrong).count() == 0
    assert out.groupBy("station", "measure").count().where("count <> 12").count() == 0
