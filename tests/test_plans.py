"""Physical plan checks: pushdown, pruning, no Python in native paths,
bounded broadcasts and pre-shuffle limits."""

import contextlib
import io

from station_climate.operators import cleaning, climatology, extremes, outlook, reconcile
from station_climate.plans import jobs
from station_climate.sources.tables import read_table


def _plan(df, mode="simple"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_month_filter_reaches_scan(spark, small_dir):
    plan = _plan(cleaning.filter_month(read_table(spark, small_dir, "monthly_obs")).select("station"))
    assert "PushedFilters: [IsNotNull(month), EqualTo(month,5)]" in plan
    assert "ReadSchema: struct<station:string,month:int>" in plan


def test_parsing_runs_without_python(spark, small_dir):
    for job in (
        jobs.keep_data_lines, jobs.strip_annotations, jobs.split_fields, jobs.null_missing_values, jobs.parse_observation_lines
    ):
        plan = _plan(job(spark, small_dir))
        assert "Python" not in plan and "ArrowEval" not in plan and "Exchange" not in plan


def test_report_suite_reads_observations_twice_more(spark, small_dir):
    plan = _plan(jobs.report_suite(spark, small_dir))
    assert plan.count("monthly_obs.parquet") <= 2


def test_extreme_rows_join_on_group_and_value(spark, small_dir):
    obs = read_table(spark, small_dir, "monthly_obs")
    plan = _plan(extremes.driest_month_per_station(obs))
    assert "Window" not in plan
    assert "LeftSemi" in plan
    assert "partial_min(rain_mm" in plan


def test_row_index_broadcasts_only_offsets(spark, small_dir):
    obs = read_table(spark, small_dir, "monthly_obs")
    df = reconcile.with_row_index(obs, obs.columns)
    text = _plan(df, mode="extended")
    assert "BroadcastHashJoin" in text or "broadcast" in text.lower()
    assert df.count() == obs.count()


def test_yearly_anomalies_shuffle_observations_once(spark, small_dir):
    yearly = climatology.annual_anomalies(read_table(spark, small_dir, "monthly_obs"), ["tmax_c", "rain_mm"])
    assert _plan(yearly).count("Exchange") == 1


def test_monthly_series_shuffle_observations_once(spark, small_dir):
    months = outlook.monthly_series(read_table(spark, small_dir, "monthly_obs")).groupBy("station", "measure", "month").count()
    assert _plan(months).count("Exchange") == 1
