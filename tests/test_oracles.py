"""Operators against independent DuckDB SQL over the given tables: the
smallest scale and the small copy with nulls, repeated rows and keys."""

import pytest

from station_climate.operators import (
    climatology,
    cleaning,
    extremes,
    fetch_audit,
    history,
    means,
    merge,
    quality,
    ranking,
    reconcile,
    records,
    stations,
    trends,
)
from station_climate.plans import pipeline, reports
from station_climate.sources import documents, roster
from station_climate.sources.tables import read_table

from .conftest import duck_for, multiset


def _obs(spark, d):
    return read_table(spark, d, "monthly_obs")


def _docs(spark, d):
    return read_table(spark, d, "doc_lines")


def _lines(spark, d):
    return _docs(spark, d).select("fetch_id", "line_no", "station", "line")


CASES = {
    "stations_by_record_count": (lambda s, d: ranking.stations_by_record_count(_obs(s, d)), ranking.STATIONS_BY_RECORD_COUNT_SQL),
    "stations_by_max_rain": (lambda s, d: ranking.stations_by_max_rain(_obs(s, d)), ranking.STATIONS_BY_MAX_RAIN_SQL),
    "stations_by_max_sun": (lambda s, d: ranking.stations_by_max_sun(_obs(s, d)), ranking.STATIONS_BY_MAX_SUN_SQL),
    "stations_by_min_rain": (lambda s, d: ranking.stations_by_min_rain(_obs(s, d)), ranking.STATIONS_BY_MIN_RAIN_SQL),
    "station_summary": (lambda s, d: ranking.station_summary(_obs(s, d)), ranking.STATION_SUMMARY_SQL),
    "driest_month_per_station": (lambda s, d: extremes.driest_month_per_station(_obs(s, d)), extremes.DRIEST_MONTH_PER_STATION_SQL),
    "wettest_month_per_station": (lambda s, d: extremes.wettest_month_per_station(_obs(s, d)), extremes.WETTEST_MONTH_PER_STATION_SQL),
    "sunniest_month_per_station": (lambda s, d: extremes.sunniest_month_per_station(_obs(s, d)), extremes.SUNNIEST_MONTH_PER_STATION_SQL),
    "dullest_month_per_station": (lambda s, d: extremes.dullest_month_per_station(_obs(s, d)), extremes.DULLEST_MONTH_PER_STATION_SQL),
    "hottest_month_per_station": (lambda s, d: extremes.hottest_month_per_station(_obs(s, d)), extremes.HOTTEST_MONTH_PER_STATION_SQL),
    "coldest_month_per_station": (lambda s, d: extremes.coldest_month_per_station(_obs(s, d)), extremes.COLDEST_MONTH_PER_STATION_SQL),
    "may_mean_rain_by_year": (lambda s, d: means.may_mean_rain_by_year(_obs(s, d)), means.MAY_MEAN_RAIN_BY_YEAR_SQL),
    "may_mean_sun_by_year": (lambda s, d: means.may_mean_sun_by_year(_obs(s, d)), means.MAY_MEAN_SUN_BY_YEAR_SQL),
    "wettest_may_year": (lambda s, d: extremes.global_extreme_rows(means.may_mean_rain_by_year(_obs(s, d), ordered=False), "mean_rain_mm", True), means.WETTEST_MAY_YEAR_SQL),
    "dullest_may_year": (lambda s, d: extremes.global_extreme_rows(means.may_mean_sun_by_year(_obs(s, d), ordered=False), "mean_sun_hours", False), means.DULLEST_MAY_YEAR_SQL),
    "month_mean_rain_by_year": (lambda s, d: means.month_mean_rain_by_year(_obs(s, d)), means.MONTH_MEAN_RAIN_BY_YEAR_SQL),
    "month_mean_sun_by_year": (lambda s, d: means.month_mean_sun_by_year(_obs(s, d)), means.MONTH_MEAN_SUN_BY_YEAR_SQL),
    "wettest_year_per_month": (lambda s, d: extremes.wettest_year_per_month(_obs(s, d)), means.WETTEST_YEAR_PER_MONTH_SQL),
    "may_mean_rain_release_drift": (lambda s, d: means.may_mean_rain_release_drift(_obs(s, d), read_table(s, d, "obs_release_prev")), means.MAY_MEAN_RAIN_RELEASE_DRIFT_SQL),
    "report_suite": (lambda s, d: reports.stacked_report_suite(_obs(s, d)), reports.REPORT_SUITE_SQL),
    "station_month_climatology": (lambda s, d: climatology.station_month_climatology(_obs(s, d)), climatology.STATION_MONTH_CLIMATOLOGY_SQL),
    "monthly_rain_anomalies": (lambda s, d: climatology.monthly_rain_anomalies(_obs(s, d)), climatology.MONTHLY_RAIN_ANOMALIES_SQL),
    "annual_rain_totals_by_station": (lambda s, d: climatology.annual_rain_totals_by_station(_obs(s, d)), climatology.ANNUAL_RAIN_TOTALS_BY_STATION_SQL),
    "station_record_span": (lambda s, d: climatology.station_record_span(_obs(s, d)), climatology.STATION_RECORD_SPAN_SQL),
    "frost_days_by_station_year": (lambda s, d: climatology.frost_days_by_station_year(_obs(s, d)), climatology.FROST_DAYS_BY_STATION_YEAR_SQL),
    "annual_temperature_anomalies_by_year": (lambda s, d: climatology.annual_temperature_anomalies_by_year(_obs(s, d)), climatology.ANNUAL_TEMPERATURE_ANOMALIES_BY_YEAR_SQL),
    "station_temperature_trends": (lambda s, d: trends.station_temperature_trends(_obs(s, d)), trends.STATION_TEMPERATURE_TRENDS_SQL),
    "station_catalogue": (lambda s, d: stations.station_catalogue(_docs(s, d)), stations.STATION_CATALOGUE_SQL),
    "observation_history": (lambda s, d: history.observation_history(_docs(s, d)), history.OBSERVATION_HISTORY_SQL),
    "extremes_since": (lambda s, d: records.extremes_since(_obs(s, d)), records.EXTREMES_SINCE_SQL),
    "dedupe_observations": (lambda s, d: quality.dedupe_observations(_obs(s, d)), quality.DEDUPE_OBSERVATIONS_SQL),
    "observation_key_conflicts": (lambda s, d: quality.observation_key_conflicts(_obs(s, d)), quality.OBSERVATION_KEY_CONFLICTS_SQL),
    "observation_range_violations": (lambda s, d: quality.observation_range_violations(_obs(s, d)), quality.OBSERVATION_RANGE_VIOLATIONS_SQL),
    "with_row_index": (lambda s, d: reconcile.with_row_index(_obs(s, d), _obs(s, d).columns), reconcile.WITH_ROW_INDEX_SQL),
    "diff_tables": (lambda s, d: reconcile.diff_tables(_obs(s, d), read_table(s, d, "obs_release_prev")), reconcile.DIFF_TABLES_SQL),
    "diff_releases_by_key": (lambda s, d: reconcile.diff_releases_by_key(_obs(s, d), read_table(s, d, "obs_release_prev")), reconcile.DIFF_RELEASES_BY_KEY_SQL),
    "merge_release": (lambda s, d: merge.upsert_by_key(read_table(s, d, "obs_release_prev"), _obs(s, d)), merge.MERGE_RELEASE_SQL),
    "station_manifest": (lambda s, d: roster.station_manifest(read_table(s, d, "roster_lines")), roster.STATION_MANIFEST_SQL),
    "current_document_lines": (lambda s, d: documents.current_document_lines(_docs(s, d)), documents.CURRENT_DOCUMENT_LINES_SQL),
    "keep_data_lines": (lambda s, d: cleaning.keep_data_lines(_lines(s, d)), cleaning.KEEP_DATA_LINES_SQL),
    "strip_annotations": (lambda s, d: cleaning.strip_annotations(_lines(s, d)), cleaning.STRIP_ANNOTATIONS_SQL),
    "null_missing_values": (lambda s, d: cleaning.null_missing_values(cleaning.split_fields(cleaning.strip_annotations(cleaning.keep_data_lines(_lines(s, d))))), cleaning.NULL_MISSING_VALUES_SQL),
    "parse_observation_lines": (lambda s, d: cleaning.parse_observation_lines(_docs(s, d)), cleaning.PARSE_OBSERVATION_LINES_SQL),
    "quarantine_unparsed_lines": (lambda s, d: cleaning.quarantine_unparsed_lines(_docs(s, d)), cleaning.QUARANTINE_UNPARSED_LINES_SQL),
    "extract_observations": (lambda s, d: pipeline.observations_from_roster(read_table(s, d, "roster_lines"), _docs(s, d)), pipeline.EXTRACT_OBSERVATIONS_SQL),
    "fetch_failures": (lambda s, d: fetch_audit.fetch_failures(read_table(s, d, "fetch_log")), fetch_audit.FETCH_FAILURES_SQL),
    "late_landings": (lambda s, d: fetch_audit.late_landings(_docs(s, d)), fetch_audit.LATE_LANDINGS_SQL),
    "document_revisions": (lambda s, d: fetch_audit.document_revisions(_docs(s, d)), fetch_audit.DOCUMENT_REVISIONS_SQL),
    "roster_unmatched_stations": (lambda s, d: fetch_audit.roster_unmatched_stations(roster.station_manifest(read_table(s, d, "roster_lines")), _docs(s, d)), fetch_audit.ROSTER_UNMATCHED_STATIONS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, scale, name):
    tables_dir = f"{data_root}/{scale}"
    build, sql = CASES[name]
    got = multiset(build(spark, tables_dir).collect())
    want = multiset(duck_for(tables_dir).execute(sql).fetchall())
    assert got == want
