"""The eleven reports on a small table with ties, nulls and empty years."""

import pytest

from station_climate.operators import climatology, extremes, means, ranking
from station_climate.plans.reports import REPORT_NAMES, report_suite, stacked_report_suite

from .conftest import ordered

SCHEMA = (
    "station string, year int, month int, tmax_c double, tmin_c double, "
    "af_days int, rain_mm double, sun_hours double"
)
ROWS = [
    ("alpha", 1990, 5, 10.0, 200.0),
    ("alpha", 1991, 5, 0.0, 200.0),
    ("alpha", 1991, 6, 0.0, 150.0),
    ("alpha", 1992, 5, None, None),
    ("beta", 1990, 5, 20.0, 100.0),
    ("beta", 1991, 5, 30.0, 120.5),
    ("beta", 1993, 5, 4.0, None),
    ("gamma", 1993, 5, 5.1, None),
    ("gamma", None, None, None, None),
]


@pytest.fixture(scope="module")
def obs(spark):
    rows = [(s, y, m, None, None, None, r, u) for s, y, m, r, u in ROWS]
    return spark.createDataFrame(rows, SCHEMA)


def test_rankings(obs):
    assert ordered(ranking.stations_by_record_count(obs).collect()) == [("alpha", 4), ("beta", 3), ("gamma", 2)]
    assert ordered(ranking.stations_by_max_rain(obs).collect()) == [("beta", 30.0), ("alpha", 10.0), ("gamma", 5.1)]
    assert ordered(ranking.stations_by_max_sun(obs).collect()) == [("alpha", 200.0), ("beta", 120.5), ("gamma", None)]
    assert ordered(ranking.stations_by_min_rain(obs).collect()) == [("gamma", 5.1), ("beta", 4.0), ("alpha", 0.0)]


def test_means_and_bounds(obs):
    assert ordered(means.may_mean_rain_by_year(obs).collect()) == [
        (1990, 15.0), (1991, 15.0), (1993, 4.55), (1992, None)
    ]
    assert ordered(means.may_mean_sun_by_year(obs).collect()) == [(1991, 160.25), (1990, 150.0)]
    rain = means.may_mean_rain_by_year(obs, ordered=False)
    assert ordered(means.mean_bounds(rain, "mean_rain_mm").collect()) == [(4.55, 15.0)]


def test_extreme_rows(obs):
    assert ordered(extremes.driest_month_per_station(obs).collect()) == [
        ("alpha", 1991, 5, 0.0), ("alpha", 1991, 6, 0.0), ("beta", 1993, 5, 4.0), ("gamma", 1993, 5, 5.1)
    ]
    assert ordered(extremes.sunniest_month_per_station(obs).collect()) == [
        ("alpha", 1990, 5, 200.0), ("alpha", 1991, 5, 200.0), ("beta", 1991, 5, 120.5)
    ]
    rain = means.may_mean_rain_by_year(obs, ordered=False)
    sun = means.may_mean_sun_by_year(obs, ordered=False)
    assert ordered(extremes.global_extreme_rows(rain, "mean_rain_mm", True).collect()) == [(1990, 15.0), (1991, 15.0)]
    assert ordered(extremes.global_extreme_rows(rain, "mean_rain_mm", False).collect()) == [(1993, 4.55)]
    assert ordered(extremes.global_extreme_rows(sun, "mean_sun_hours", True).collect()) == [(1991, 160.25)]
    assert ordered(extremes.global_extreme_rows(sun, "mean_sun_hours", False).collect()) == [(1990, 150.0)]


def test_repeated_rows_are_kept(spark):
    rows = [("a", 2000, 1, None, None, None, 1.0, None)] * 2 + [("a", 2000, 2, None, None, None, 2.0, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert len(extremes.driest_month_per_station(df).collect()) == 2


def test_half_way_means_round_up(spark):
    # 0.1, 0.1, 0.1, 0.2 average 0.125 exactly; 1.005-style cases come from sums of tenths.
    rows = [("s", 2000, 5, None, None, None, v, None) for v in (0.1, 0.1, 0.1, 0.2)]
    rows += [("s", 2001, 5, None, None, None, v, None) for v in (2.0, 0.1, 0.0, 0.0)]
    rows += [("s", 2002, 5, None, None, None, v, None) for v in (-0.1, -0.1, -0.1, -0.2)]
    got = dict(means.may_mean_rain_by_year(spark.createDataFrame(rows, SCHEMA), ordered=False).collect())
    assert got == {2000: 0.13, 2001: 0.53, 2002: -0.13}


def test_suite_matches_single_reports(obs):
    suite = report_suite(obs)
    assert list(suite) == REPORT_NAMES
    stacked = stacked_report_suite(obs).collect()
    counts = {}
    for r in stacked:
        counts[r.report] = counts.get(r.report, 0) + 1
    assert counts == {name: df.count() for name, df in suite.items()}
    assert ordered(suite["stations_by_max_sun"].collect()) == [("alpha", 200.0), ("beta", 120.5), ("gamma", None)]


def test_month_means_and_wettest_year(spark):
    rows = [
        ("a", 2000, 1, None, None, None, 10.0, 5.0),
        ("b", 2000, 1, None, None, None, 20.0, None),
        ("a", 2001, 1, None, None, None, 15.0, 1.0),
        ("a", 2000, 2, None, None, None, None, None),
        ("a", 2000, 13, None, None, None, 99.0, 99.0),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    assert ordered(means.month_mean_rain_by_year(df).collect()) == [(2000, 1, 15.0), (2001, 1, 15.0), (2000, 2, None)]
    assert ordered(means.month_mean_sun_by_year(df).collect()) == [(2000, 1, 5.0), (2001, 1, 1.0)]
    assert ordered(extremes.wettest_year_per_month(df).collect()) == [(1, 2000, 15.0), (1, 2001, 15.0)]


def test_every_value_counts_in_means_and_totals(spark):
    # Made-up values: huge ones, two decimals, and means half way between hundredths.
    years = {2000: (1e18, 2.0), 2001: (5e17, 5e17), 2002: (1.25,), 2003: (0.1, 0.1, 0.1, 0.2), 2004: (-0.1, -0.1, -0.1, -0.2)}
    rows = [("s", year, 5, None, None, None, v, None) for year, values in years.items() for v in values]
    obs = spark.createDataFrame([*rows, ("s", 2002, 6, None, None, None, 0.5, None)], SCHEMA)
    got = dict(means.may_mean_rain_by_year(obs, ordered=False).collect())
    assert got == {2000: 5e17, 2001: 5e17, 2002: 1.25, 2003: 0.13, 2004: -0.13}
    totals = {row["year"]: row["total_rain_mm"] for row in climatology.annual_rain_totals_by_station(obs).collect()}
    assert totals[2002] == 1.75 and totals[2000] == 1e18
