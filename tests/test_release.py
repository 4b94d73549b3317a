import pytest

from station_climate.operators.quality import iterative_outlier_flags
from station_climate.plans import release
from station_climate.schema import OBSERVATION_SCHEMA
from station_climate.sinks.tables import VersionedTable
from station_climate.sources.tables import read_table

from .conftest import duck_for, multiset

FIRST_THREE_CHECKS_SQL = """
WITH d AS (SELECT DISTINCT * FROM monthly_obs),
     r AS (SELECT *, CASE
             WHEN year IS NULL OR month IS NULL OR month NOT BETWEEN 1 AND 12 THEN 'month'
             WHEN NOT (coalesce(isfinite(tmax_c), true) AND coalesce(isfinite(tmin_c), true)
                       AND coalesce(isfinite(rain_mm), true) AND coalesce(isfinite(sun_hours), true))
               OR rain_mm < 0 OR sun_hours < 0 OR af_days NOT BETWEEN 0 AND 31 OR tmin_c > tmax_c THEN 'range' END AS reason
           FROM d)
SELECT * REPLACE (CASE WHEN reason IS NULL AND count(*) FILTER (WHERE reason IS NULL)
                  OVER (PARTITION BY station, year, month) > 1 THEN 'conflict' ELSE reason END AS reason) FROM r
"""


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reasons(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = [tuple(row) for row in release.checked_observations(read_table(spark, folder, "monthly_obs")).collect()]
    without_outliers = [(*row[:-1], None if row[-1] == "outlier" else row[-1]) for row in got]
    assert multiset(without_outliers) == multiset(duck_for(folder).execute(FIRST_THREE_CHECKS_SQL).fetchall())
    passed = spark.createDataFrame([row[:-1] for row in got if row[-1] in (None, "outlier")], OBSERVATION_SCHEMA)
    flagged = {tuple(row)[:4] for row in iterative_outlier_flags(passed).collect()}
    assert {(*row[:3], row[6]) for row in got if row[-1] == "outlier"} == flagged


def test_a_stopped_run_is_completed(spark, workdir, monkeypatch):
    """Made-up rainfall of one station with one month far off."""
    rows = [("hill", 1900 + k, 5, 9.0, 2.0, 0, 50.0 + k % 5, None) for k in range(60)]
    rows += [("hill", 1970, 5, 9.0, 2.0, 0, 900.0, None), ("hill", 1971, 13, 9.0, 2.0, 0, 1.0, None), rows[0]]
    obs = spark.createDataFrame(rows, OBSERVATION_SCHEMA)
    commit = VersionedTable.commit

    def stop_before_release(table, *args):
        if table.root.endswith("release"):
            raise RuntimeError("stopped")
        return commit(table, *args)

    monkeypatch.setattr(VersionedTable, "commit", stop_before_release)
    with pytest.raises(RuntimeError):
        release.publish_clean_release(spark, obs, workdir, 1)
    assert VersionedTable(spark, f"{workdir}/release").read() is None
    monkeypatch.undo()
    for _ in range(2):
        good, aside = release.publish_clean_release(spark, obs, workdir, 1)
        assert good.count() == 60
        assert {(row["year"], row["reason"]) for row in aside.collect()} == {(1970, "outlier"), (1971, "month")}
