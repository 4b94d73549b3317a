"""Quality checks against brute-force versions."""

import numpy as np

from station_climate.operators import approx, quality
from station_climate.sources.tables import read_table


def _brute_force_flags(values, sigmas=4.0, max_rounds=20, min_values=3):
    values = np.asarray(values, dtype=float)
    flagged = np.zeros(len(values), dtype=int)
    for round_no in range(1, max_rounds + 1):
        active = flagged == 0
        if active.sum() < min_values:
            break
        mean, std = values[active].mean(), values[active].std()
        if std == 0:
            break
        new = active & (np.abs(values - mean) > sigmas * std)
        if not new.any():
            break
        flagged[new] = round_no
    return flagged


def _expected_flags(pdf):
    pdf = pdf[pdf.rain_mm.notna() & pdf.month.between(1, 12)]
    out = []
    for _, group in pdf.groupby(["station", "month"]):
        flags = _brute_force_flags(group.rain_mm.to_numpy())
        for (_, row), f in zip(group.iterrows(), flags):
            if f:
                out.append((row.station, None if row.year != row.year else int(row.year), int(row.month), float(row.rain_mm), int(f)))
    return sorted(out, key=repr)


def test_outlier_flags_match_brute_force(spark, small_dir, odd_dir):
    for tables_dir in (small_dir, odd_dir):
        obs = read_table(spark, tables_dir, "monthly_obs")
        got = sorted((tuple(r) for r in quality.iterative_outlier_flags(obs).collect()), key=repr)
        assert got == _expected_flags(obs.toPandas())


def test_outlier_flags_on_planted_values(spark):
    schema = "station string, year int, month int, tmax_c double, tmin_c double, af_days int, rain_mm double, sun_hours double"
    rows = [("s", 1900 + i, 1, None, None, None, 50.0 + (i % 5), None) for i in range(40)]
    rows += [("s", 1990, 1, None, None, None, 900.0, None)] * 2
    got = quality.iterative_outlier_flags(spark.createDataFrame(rows, schema)).collect()
    assert [(r.rain_mm, r.flag_round) for r in got] == [(900.0, 1), (900.0, 1)]


def test_range_rules(spark):
    schema = "station string, year int, month int, tmax_c double, tmin_c double, af_days int, rain_mm double, sun_hours double"
    rows = [
        ("a", 2000, 13, 5.0, 6.0, 32, -1.0, -2.0),
        ("a", 2000, 1, None, 6.0, None, None, None),
        ("a", None, None, None, None, None, None, None),
    ]
    got = sorted(r.rule for r in quality.observation_range_violations(spark.createDataFrame(rows, schema)).collect())
    assert got == ["frost_days_range", "month_range", "negative_rain", "negative_sun", "tmin_above_tmax"]


def test_approximations_within_tolerance(spark, small_dir, odd_dir):
    for tables_dir in (small_dir, odd_dir):
        obs = read_table(spark, tables_dir, "monthly_obs")
        pdf = obs.toPandas()
        exact = pdf[pdf.year.notna()].groupby("year").station.nunique()
        for r in approx.approx_distinct_stations_by_year(obs).collect():
            want = exact[r.year]
            assert r.n_stations == want if want <= 100 else abs(r.n_stations - want) <= 0.05 * want
        for r in approx.approx_rain_quantiles_by_station(obs).collect():
            v = np.sort(pdf[(pdf.station == r.station) & pdf.rain_mm.notna()].rain_mm.to_numpy())
            for q, got in ((0.5, r.p50_rain_mm), (0.9, r.p90_rain_mm)):
                rank = int(np.ceil(q * len(v)))
                ranks = np.nonzero(v == got)[0] + 1
                assert ranks.size and (np.min(np.abs(ranks - rank)) <= 0.01 * len(v) or abs(got - v[rank - 1]) <= 0.05 * abs(v[rank - 1]))
