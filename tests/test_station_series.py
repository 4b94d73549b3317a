"""Breaks, adjusted series, the rain index, droughts and trends."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from station_climate.operators import drought, homogeneity, trends
from station_climate.sources.tables import read_table

from .conftest import duck_for, multiset

SCHEMA = "station string, year int, month int, tmax_c double, tmin_c double, af_days int, rain_mm double, sun_hours double"


@pytest.fixture(scope="module")
def network(spark):
    """A made-up network of twelve stations with a shared warming; s0 jumps by 3 degrees
    in 1980 and back by 2 in 1995, and the gauge of s1 catches half of the rain before 1990."""
    draw, rows = random.Random(8), []
    for s in range(12):
        for year in range(1950, 2010):
            jump = 3.0 * (year >= 1980) - 2.0 * (year >= 1995) if s == 0 else 0.0
            caught = 0.5 if s == 1 and year < 1990 else 1.0
            for month in range(1, 13):
                warm = 10 + month + (year - 1950) / 40 + draw.gauss(0, 1)
                rows.append((f"s{s}", year, month, warm + jump, warm - 5, 0, max(0.0, draw.gauss(80, 15)) * caught, None))
    return spark.createDataFrame(rows + rows[:100], SCHEMA)


def test_breaks_are_found_where_planted_and_nowhere_else(network):
    found = {(r.station, r.measure, r.break_year): r.shift for r in homogeneity.station_series_breakpoints(network).collect()}
    assert set(found) == {("s0", "tmax_c", 1980), ("s0", "tmax_c", 1995), ("s1", "rain_mm", 1990)}
    assert abs(found["s0", "tmax_c", 1980] - 3) < 0.4 and abs(found["s0", "tmax_c", 1995] + 2) < 0.4


def test_series_are_adjusted_to_their_latest_segment(network):
    rows = homogeneity.homogenized_station_series(network)
    assert rows.count() == 3 * network.count()
    segments = rows.where("adjusted_value <> value or segment > 1").groupBy("station", "measure", "segment").agg(
        F.min("adjustment"), F.max("adjustment"), F.min("year"), F.max("year")
    )
    got = {tuple(row[:3]): row[3:] for row in segments.collect()}
    assert set(got) == {("s0", "tmax_c", 1), ("s0", "tmax_c", 2), ("s0", "tmax_c", 3), ("s1", "rain_mm", 1), ("s1", "rain_mm", 2)}
    assert all(low == high for low, high, _, _ in got.values())
    assert abs(got["s0", "tmax_c", 1][0] - 1) < 0.4 and abs(got["s0", "tmax_c", 2][0] + 2) < 0.4
    assert got["s0", "tmax_c", 3][0] == 0 and got["s1", "rain_mm", 2][0] == 1
    assert abs(got["s1", "rain_mm", 1][0] - 2) < 0.2
    assert got["s0", "tmax_c", 2][2:] == (1980, 1994)


def test_gamma_distribution_has_known_values():
    x = np.array([0.0, 0.01, 0.5, 1.0, 3.0, 10.0, 40.0])
    one = np.ones(len(x))
    assert np.allclose(drought.gamma_distribution(x, one), 1 - np.exp(-x), atol=1e-12)
    assert np.allclose(drought.gamma_distribution(x, one / 2), [math.erf(v**0.5) for v in x], atol=1e-12)
    # For whole shapes it is the chance of at least so many events.
    for shape in (7, 60):
        few = [sum(math.exp(-v + k * math.log(v) - math.lgamma(k + 1)) for k in range(shape)) if v else 1 for v in x]
        assert np.allclose(drought.gamma_distribution(x, shape * one), 1 - np.array(few), atol=1e-12)
    near = drought.gamma_distribution(np.array([1.0005e6, 1.0005e6]), np.array([999_999.0, 1_000_001.0]))
    assert abs(near[0] - near[1]) < 2e-3


def test_rain_index_of_a_season(spark):
    """Made-up rain of one station; a month with two values, a gap and repeats."""
    draw = random.Random(2)
    rain = {(year, month): round(draw.gammavariate(2, 30), 1) * (draw.random() > 0.2) for year in range(1950, 1990) for month in range(1, 13)}
    rows = [("a", *key, None, None, None, float(value), None) for key, value in rain.items()]
    rows += rows[:30] + [("a", 1960, 5, None, None, None, 1e3, None), ("a", 1961, 5, None, None, None, math.nan, None), ("a", 1970, None, None, None, None, 3.0, None)]
    rows += [("b", year, month, None, None, None, 5.0, None) for year in range(1950, 1990) for month in (1, 2, 3)]
    got = {(r.station, r.year, r.month): (r.rain_total_mm, r.spi) for r in drought.standardized_rain_index(spark.createDataFrame(rows, SCHEMA)).collect()}

    del rain[1960, 5]
    totals = {}
    for year, month in rain:
        three = [divmod(12 * year + month - 1 - k, 12) for k in range(3)]
        if all((y, m + 1) in rain for y, m in three):
            totals[year, month] = sum(rain[y, m + 1] for y, m in three)
    assert {key[1:] for key in got if key[0] == "a"} == set(totals)
    for (year, month), value in totals.items():
        season = [v for (_, m), v in totals.items() if m == month]
        wet = [v for v in season if v > 0]
        spread = math.log(sum(wet) / len(wet)) - sum(map(math.log, wet)) / len(wet)
        shape = (1 + math.sqrt(1 + 4 * spread / 3)) / (4 * spread)
        scale = sum(wet) / len(wet) / shape
        # The area under the density, in small steps.
        steps = (np.arange(40_000) + 0.5) * value / 40_000
        density = np.exp((shape - 1) * np.log(steps) - steps / scale - math.lgamma(shape) - shape * math.log(scale)) if value else steps
        below = 1 - len(wet) / len(season) * (1 - float(density.sum()) * value / 40_000)
        assert abs(got["a", year, month][0] - value) < 1e-9
        index = min(3, max(-3, got["a", year, month][1]))
        assert abs(0.5 * (1 + math.erf(index / 2**0.5)) - min(0.99865, max(0.00135, below))) < 1e-4
    assert {value for key, value in got.items() if key[0] == "b"} == {(15.0, None)}
    with pytest.raises(ValueError):
        drought.standardized_rain_index(spark.createDataFrame(rows, SCHEMA), 0)


def test_droughts_are_runs_of_months(spark, small_dir):
    index = drought.standardized_rain_index(read_table(spark, small_dir, "monthly_obs"))
    made = [("x", 1999, 11, -0.5), ("x", 1999, 12, -1.0), ("x", 2000, 1, -0.2), ("x", 2000, 3, -2.0), ("x", 2000, 4, None), ("x", 2000, 5, -0.9)]
    made = spark.createDataFrame(made + made[:2], "station string, year int, month int, spi double")
    index = index.select(made.columns).union(made)
    got = drought.drought_episodes(index)
    assert [tuple(r)[1:6] for r in got.where("station = 'x'").orderBy("start_year").collect()] == [(1999, 11, 2000, 1, 3), (2000, 3, 2000, 3, 1)]
    duck = duck_for(small_dir)
    duck.register("rain_index", index.toPandas())
    assert multiset(got.collect()) == multiset(duck.execute(drought.DROUGHT_EPISODES_SQL).fetchall())


def test_trend_counts_ties():
    years = np.array([2003, 2000, 2001, 2002, 2007])
    slope, z_score = trends.pairwise_trend(years, np.array([2.0, 1.0, 1.0 + 1e-9, 0.5, 3.0]))
    slopes = sorted([0.0, -0.25, 1 / 3, 2 / 7, -0.5, 0.5, 1 / 3, 1.5, 0.5, 0.25])
    assert abs(slope - (slopes[4] + slopes[5]) / 2) < 1e-8
    assert abs(z_score - (7 - 2 - 1) / math.sqrt((5 * 4 * 15 - 2 * 1 * 9) / 18)) < 1e-12
    assert trends.pairwise_trend(years, np.ones(5)) == (0.0, 0.0)


def test_series_are_cut_as_plain_arrays_of_numbers():
    import numpy as np
    import pandas as pd

    from station_climate.operators import homogeneity

    years = pd.Series([np.arange(1980, 2020, dtype=np.int32)])
    anomalies = pd.Series([np.repeat([0.0, 3.0], 20)])
    cut = homogeneity._segments(homogeneity.CRITICAL).func(years, anomalies)
    assert cut["starts"].tolist() == [[2000]] and cut["levels"].tolist() == [[0.0, 3.0]]
