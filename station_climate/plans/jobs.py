"""Query entry points: each takes a session and a folder holding the
project's tables as ``<name>.parquet`` and returns the query's DataFrame.

These are what a scheduler or notebook calls; the operators they wrap take
DataFrames and can be composed freely.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from station_climate.operators import (
    approx,
    cleaning,
    climatology,
    drought,
    extremes,
    fetch_audit,
    gridding,
    history,
    homogeneity,
    means,
    merge,
    modeling,
    outlook,
    quality,
    ranking,
    reconcile,
    records,
    stations,
    trends,
)
from station_climate.plans import pipeline, release, reports
from station_climate.schema import OBSERVATION_SCHEMA
from station_climate.session import scratch_path
from station_climate.sinks import csv_reports
from station_climate.sinks.files import write_parquet
from station_climate.sinks.tables import VersionedTable
from station_climate.sources import documents, roster
from station_climate.sources.tables import read_table, split_sized_partitions


def _obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "monthly_obs")


def _prev(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "obs_release_prev")


def _doc_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "doc_lines")


def _doc_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document lines for per-line text work."""
    return _doc_lines(spark, tables_dir).select("fetch_id", "line_no", "station", "line")


def _roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "roster_lines")


# Rankings and extremes over the observation table.


def stations_by_record_count(spark, tables_dir):
    """Stations ranked by how many monthly rows they have."""
    return ranking.stations_by_record_count(_obs(spark, tables_dir))


def stations_by_max_rain(spark, tables_dir):
    """Stations ranked by their wettest single month."""
    return ranking.stations_by_max_rain(_obs(spark, tables_dir))


def stations_by_max_sun(spark, tables_dir):
    """Stations ranked by their sunniest single month."""
    return ranking.stations_by_max_sun(_obs(spark, tables_dir))


def stations_by_min_rain(spark, tables_dir):
    """Each station's driest monthly rainfall, ranked descending."""
    return ranking.stations_by_min_rain(_obs(spark, tables_dir))


def station_summary(spark, tables_dir):
    """Per station: record count, rain and sunshine extremes, year range."""
    return ranking.station_summary(_obs(spark, tables_dir))


def driest_month_per_station(spark, tables_dir):
    """Every month at each station's lowest rainfall, ties and repeats kept."""
    return extremes.driest_month_per_station(_obs(spark, tables_dir))


def wettest_month_per_station(spark, tables_dir):
    """Every month at each station's highest rainfall, ties kept."""
    return extremes.wettest_month_per_station(_obs(spark, tables_dir))


def sunniest_month_per_station(spark, tables_dir):
    """Every month at each station's highest sunshine, ties kept."""
    return extremes.sunniest_month_per_station(_obs(spark, tables_dir))


def dullest_month_per_station(spark, tables_dir):
    """Every month at each station's lowest sunshine, ties kept."""
    return extremes.dullest_month_per_station(_obs(spark, tables_dir))


def hottest_month_per_station(spark, tables_dir):
    """Every month at each station's highest mean maximum temperature, ties kept."""
    return extremes.hottest_month_per_station(_obs(spark, tables_dir))


def coldest_month_per_station(spark, tables_dir):
    """Every month at each station's lowest mean minimum temperature, ties kept."""
    return extremes.coldest_month_per_station(_obs(spark, tables_dir))


# Yearly cross-station means and their extreme years.


def may_mean_rain_by_year(spark, tables_dir):
    """Cross-station mean May rainfall per year, rounded exactly to 2 places."""
    return means.may_mean_rain_by_year(_obs(spark, tables_dir))


def may_mean_sun_by_year(spark, tables_dir):
    """Cross-station mean May sunshine per year, rounded exactly to 2 places."""
    return means.may_mean_sun_by_year(_obs(spark, tables_dir))


def may_rain_mean_bounds(spark, tables_dir):
    """Lowest and highest rounded yearly May rain means."""
    rain = means.may_mean_rain_by_year(_obs(spark, tables_dir), ordered=False)
    return means.mean_bounds(rain, "mean_rain_mm")


def may_sun_mean_bounds(spark, tables_dir):
    """Lowest and highest rounded yearly May sunshine means."""
    sun = means.may_mean_sun_by_year(_obs(spark, tables_dir), ordered=False)
    return means.mean_bounds(sun, "mean_sun_hours")


def wettest_may_year(spark, tables_dir):
    """The year(s) with the highest mean May rainfall."""
    rain = means.may_mean_rain_by_year(_obs(spark, tables_dir), ordered=False)
    return extremes.global_extreme_rows(rain, "mean_rain_mm", highest=True)


def driest_may_year(spark, tables_dir):
    """The year(s) with the lowest mean May rainfall."""
    rain = means.may_mean_rain_by_year(_obs(spark, tables_dir), ordered=False)
    return extremes.global_extreme_rows(rain, "mean_rain_mm", highest=False)


def sunniest_may_year(spark, tables_dir):
    """The year(s) with the highest mean May sunshine."""
    sun = means.may_mean_sun_by_year(_obs(spark, tables_dir), ordered=False)
    return extremes.global_extreme_rows(sun, "mean_sun_hours", highest=True)


def dullest_may_year(spark, tables_dir):
    """The year(s) with the lowest mean May sunshine."""
    sun = means.may_mean_sun_by_year(_obs(spark, tables_dir), ordered=False)
    return extremes.global_extreme_rows(sun, "mean_sun_hours", highest=False)


def month_mean_rain_by_year(spark, tables_dir):
    """Rounded cross-station mean rainfall for every year and calendar month."""
    return means.month_mean_rain_by_year(_obs(spark, tables_dir))


def month_mean_sun_by_year(spark, tables_dir):
    """Rounded cross-station mean sunshine for every year and calendar month."""
    return means.month_mean_sun_by_year(_obs(spark, tables_dir))


def wettest_year_per_month(spark, tables_dir):
    """For each calendar month, the year(s) with the highest mean rainfall."""
    return extremes.wettest_year_per_month(_obs(spark, tables_dir))


def may_mean_rain_release_drift(spark, tables_dir):
    """Years whose rounded May mean rainfall changed between releases."""
    return means.may_mean_rain_release_drift(_obs(spark, tables_dir), _prev(spark, tables_dir))


def report_suite(spark, tables_dir):
    """The eleven reports over the observation table, stacked."""
    return reports.stacked_report_suite(_obs(spark, tables_dir))


# Observation filters.


def filter_month(spark, tables_dir):
    """Observations of May."""
    return cleaning.filter_month(_obs(spark, tables_dir))


def drop_missing_measure(spark, tables_dir):
    """Observations that have a sunshine value."""
    return cleaning.drop_missing_measure(_obs(spark, tables_dir))


# Document cleaning and parsing.


def station_manifest(spark, tables_dir):
    """One row per station name listed in the roster."""
    return roster.station_manifest(_roster(spark, tables_dir))


def current_document_lines(spark, tables_dir):
    """Every line of each station's newest fetched document, once."""
    return documents.current_document_lines(_doc_lines(spark, tables_dir))


def keep_data_lines(spark, tables_dir):
    """Document lines that start with a year of the 1800s, 1900s or 2000s."""
    return cleaning.keep_data_lines(_doc_text(spark, tables_dir))


def strip_annotations(spark, tables_dir):
    """Document lines with the archive's flag and note markers deleted."""
    return cleaning.strip_annotations(_doc_text(spark, tables_dir))


def split_fields(spark, tables_dir):
    """Data lines split into the seven raw fields of a monthly record."""
    lines = _doc_text(spark, tables_dir)
    return cleaning.split_fields(cleaning.strip_annotations(cleaning.keep_data_lines(lines)))


def null_missing_values(spark, tables_dir):
    """Raw fields with the missing-value sentinel turned into null."""
    fields = split_fields(spark, tables_dir)
    return cleaning.null_missing_values(fields)


def parse_observation_lines(spark, tables_dir):
    """Every landed data line as a typed monthly observation."""
    return cleaning.parse_observation_lines(_doc_text(spark, tables_dir))




# Climatology and station records.


def station_month_climatology(spark, tables_dir):
    """Mean of each measure per station and calendar month."""
    return climatology.station_month_climatology(_obs(spark, tables_dir))


def monthly_rain_anomalies(spark, tables_dir):
    """Monthly rainfall as a departure from the station's calendar-month mean."""
    return climatology.monthly_rain_anomalies(_obs(spark, tables_dir))


def annual_rain_totals_by_station(spark, tables_dir):
    """Yearly rainfall totals per station with the months they cover."""
    return climatology.annual_rain_totals_by_station(_obs(spark, tables_dir))


def station_record_span(spark, tables_dir):
    """Each station's first and last month and the months missing between."""
    return climatology.station_record_span(_obs(spark, tables_dir))


# Approximate aggregates.


def approx_rain_quantiles_by_station(spark, tables_dir):
    """Sketch-based median and 90th percentile of monthly rain per station."""
    return approx.approx_rain_quantiles_by_station(_obs(spark, tables_dir))


def approx_may_rain_median_by_year(spark, tables_dir):
    """Sketch-based median May rainfall across stations per year."""
    return approx.approx_may_rain_median_by_year(_obs(spark, tables_dir))


def approx_distinct_stations_by_year(spark, tables_dir):
    """Sketch-based count of stations reporting in each year."""
    return approx.approx_distinct_stations_by_year(_obs(spark, tables_dir))


# Data quality.  Jobs that set rows aside write them to a new folder under
# the session's checkpoint folder and return what was written.


def dedupe_observations(spark, tables_dir):
    """The observation table without exact repeated rows, written out."""
    out = scratch_path(spark, "deduplicated-observations")
    write_parquet(quality.dedupe_observations(_obs(spark, tables_dir)), out)
    return spark.read.parquet(out)


def observation_key_conflicts(spark, tables_dir):
    """Station-months recorded more than once with different values."""
    return quality.observation_key_conflicts(_obs(spark, tables_dir))


def observation_range_violations(spark, tables_dir):
    """Rows breaking a physical rule, one row per rule; violating rows set aside."""
    obs = _obs(spark, tables_dir)
    write_parquet(
        quality.observations_violating_rules(obs), scratch_path(spark, "quarantined-observations")
    )
    return quality.observation_range_violations(obs)


def iterative_outlier_flags(spark, tables_dir):
    """Monthly rainfall flagged by repeated 4-sigma trimming per station and month."""
    return quality.iterative_outlier_flags(_obs(spark, tables_dir))


def quarantine_unparsed_lines(spark, tables_dir):
    """Data lines without a usable year and month, with the reason; set aside."""
    out = scratch_path(spark, "quarantined-lines")
    write_parquet(cleaning.quarantine_unparsed_lines(_doc_text(spark, tables_dir)), out)
    return spark.read.parquet(out)


# Reconciliation and merging.


def with_row_index(spark, tables_dir):
    """The observation table numbered from 0 in the order of all its columns."""
    obs = _obs(spark, tables_dir)
    return reconcile.with_row_index(obs, obs.columns, partitions=split_sized_partitions(obs))


def diff_tables(spark, tables_dir):
    """Cell-by-cell differences of the two releases paired by position."""
    new, old = _obs(spark, tables_dir), _prev(spark, tables_dir)
    return reconcile.diff_tables(new, old, partitions=split_sized_partitions(new, old))


def diff_releases_by_key(spark, tables_dir):
    """Station-months whose rows differ between the two releases."""
    return reconcile.diff_releases_by_key(_obs(spark, tables_dir), _prev(spark, tables_dir))


# Downloads, landings and the roster.


def fetch_failures(spark, tables_dir):
    """Stations whose latest download failed; written out as a retry list."""
    failures = fetch_audit.fetch_failures(read_table(spark, tables_dir, "fetch_log"))
    out = scratch_path(spark, "retry-queue")
    write_parquet(failures, out)
    return spark.read.parquet(out)


def late_landings(spark, tables_dir):
    """Documents that landed after a newer document of the same station."""
    return fetch_audit.late_landings(_doc_lines(spark, tables_dir))


def roster_unmatched_stations(spark, tables_dir):
    """Roster names that no landed document carries."""
    manifest = roster.station_manifest(_roster(spark, tables_dir))
    return fetch_audit.roster_unmatched_stations(manifest, _doc_lines(spark, tables_dir))


def document_revisions(spark, tables_dir):
    """Values changed between each station's previous and current document."""
    return fetch_audit.document_revisions(_doc_lines(spark, tables_dir))


# Extraction, the batch report job and report files.


def extract_observations(spark, tables_dir):
    """The listed stations' current documents as typed observations, written out."""
    obs = pipeline.observations_from_roster(_roster(spark, tables_dir), _doc_lines(spark, tables_dir))
    out = scratch_path(spark, "observations")
    write_parquet(obs, out)
    return spark.read.schema(OBSERVATION_SCHEMA).parquet(out)


def weather_report_run(spark, tables_dir):
    """The whole batch job: roster and documents to eleven CSV report folders."""
    out = scratch_path(spark, "weather-reports")
    return pipeline.weather_report_run(
        _roster(spark, tables_dir), _doc_lines(spark, tables_dir), out
    )


def write_reports_csv(spark, tables_dir):
    """Two reports written as CSV folders and read back with their row positions."""
    obs = _obs(spark, tables_dir)
    named = {
        "stations_by_max_rain": ranking.stations_by_max_rain(obs),
        "may_mean_rain_by_year": means.may_mean_rain_by_year(obs),
    }
    root = scratch_path(spark, "report-files")
    csv_reports.write_reports_csv(named, root)
    return csv_reports.read_back_keyed(spark, root, list(named))


# Models.


def sunshine_gap_fill(spark, tables_dir):
    """Estimates for missing monthly sunshine."""
    return modeling.sunshine_gap_fill(_obs(spark, tables_dir))


def station_climate_clusters(spark, tables_dir):
    """Stations grouped by seasonal climate profile."""
    return modeling.station_climate_clusters(_obs(spark, tables_dir))


def station_series_breakpoints(spark, tables_dir):
    """Breaks in station series found with a relative homogeneity test."""
    return homogeneity.station_series_breakpoints(_obs(spark, tables_dir))


def frost_days_by_station_year(spark, tables_dir):
    """Yearly air-frost days per station with the months they cover."""
    return climatology.frost_days_by_station_year(_obs(spark, tables_dir))


def annual_temperature_anomalies_by_year(spark, tables_dir):
    """The network's yearly temperature departure from station normals."""
    return climatology.annual_temperature_anomalies_by_year(_obs(spark, tables_dir))


def homogenized_station_series(spark, tables_dir):
    """Temperatures and rainfall adjusted at the breaks of their station's series."""
    return homogeneity.homogenized_station_series(_obs(spark, tables_dir))


def station_temperature_trends(spark, tables_dir):
    """How fast each station warms, and whether that is significant."""
    return trends.station_temperature_trends(_obs(spark, tables_dir))


def standardized_rain_index(spark, tables_dir):
    """How dry or wet the last three months were for the station and season."""
    return drought.standardized_rain_index(_obs(spark, tables_dir))


def drought_episodes(spark, tables_dir):
    """Every drought of each station with its length, depth and severity."""
    return drought.drought_episodes(drought.standardized_rain_index(_obs(spark, tables_dir)))


# Stations, their history and the map grid.


def station_catalogue(spark, tables_dir):
    """Coordinates, elevation and closure of each station, from its current document."""
    return stations.station_catalogue(_doc_lines(spark, tables_dir))


def observation_history(spark, tables_dir):
    """Every published value with the time in which it was current, written out."""
    out = scratch_path(spark, "observation-history")
    write_parquet(history.observation_history(_doc_lines(spark, tables_dir)), out)
    return spark.read.parquet(out)


def gridded_monthly_climate(spark, tables_dir):
    """The current observations on half-degree cells, written out; stations without
    usable coordinates are set aside."""
    lines = _doc_lines(spark, tables_dir)
    catalogue = gridding.has_coordinates(stations.station_catalogue(lines))
    write_parquet(catalogue.where("not usable"), scratch_path(spark, "stations-without-coordinates"))
    obs = cleaning.parse_observation_lines(documents.current_document_lines(lines))
    out = scratch_path(spark, "climate-grid")
    write_parquet(gridding.gridded_monthly_climate(catalogue, obs), out)
    return spark.read.parquet(out)


def expire_archive_versions(spark, tables_dir, keep=2):
    """An archive of three versions (previous release, current one, both merged) of which
    only the newest stay in storage."""
    archive = VersionedTable(spark, scratch_path(spark, "observation-archive"))
    archive.commit(_prev(spark, tables_dir), 1)
    archive.commit(_obs(spark, tables_dir), 2)
    archive.commit(merge.upsert_by_key(archive.read(1), archive.read(2)), 3)
    archive.expire(keep)
    return archive.describe_versions()


def extremes_since(spark, tables_dir):
    """How long ago each month's value was last reached at its station."""
    return records.extremes_since(_obs(spark, tables_dir))


def seasonal_outlook(spark, tables_dir):
    """The next twelve months of every station, each with a likely range."""
    return outlook.seasonal_outlook(_obs(spark, tables_dir))


def publish_clean_release(spark, tables_dir):
    """The observations published as a release of rows that pass every check; the others
    are set aside with the reason, and come back with it here."""
    root = scratch_path(spark, "clean-release")
    good, aside = release.publish_clean_release(spark, _obs(spark, tables_dir), root, 1)
    return good.withColumn("reason", F.lit(None).cast("string")).unionByName(aside)
