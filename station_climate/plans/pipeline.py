"""The batch job: roster and landed documents in, eleven CSV reports out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from station_climate.operators.cleaning import parse_observation_lines
from station_climate.plans.reports import (
    report_suite,
    stack_reports,
    station_statistics,
    year_sums,
)
from station_climate.schema import DEFAULT_MONTH, OBSERVATION_SCHEMA
from station_climate.session import scratch_path
from station_climate.sinks.csv_reports import write_report_set
from station_climate.sinks.files import check_writable, write_parquet
from station_climate.sources import fs
from station_climate.sources.csv_reports import read_report_csv
from station_climate.sources.documents import current_document_ids


def _typed(df: DataFrame) -> DataFrame:
    """Project to the declared observation schema, column by column."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in OBSERVATION_SCHEMA])


def extract_observations(manifest: DataFrame, doc_lines: DataFrame) -> DataFrame:
    """Typed observations of the listed stations' current documents.

    A name listed n times contributes its rows n times; names are matched
    exactly; listed names without documents and unlisted documents give no
    rows.  Data lines whose fields do not parse still give a row.  Each
    station's current document contributes once even if it landed twice.

    The roster is reduced to listing counts per station and matched with the
    current document of each station (both small), so only listed stations'
    current lines are selected and parsed, and the count travels with the
    lines: rows are repeated after parsing, with no join on the parsed rows.
    """
    listings = manifest.groupBy("station").agg(F.count(F.lit(1)).alias("_copies"))
    chosen = current_document_ids(doc_lines).join(listings, "station")
    lines = doc_lines.select("fetch_id", "line_no", "station", "line").join(
        chosen.select("fetch_id", "_copies"), "fetch_id"
    )
    parsed = parse_observation_lines(lines.distinct(), keep=("station", "_copies"))
    repeated = parsed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int"))))
    return _typed(repeated)


def extract_from_lines(lines: DataFrame) -> DataFrame:
    """Typed observations from ``(station, line)`` rows as the download or
    file-scan sources give them (one document per station).  Error rows of
    failed downloads carry no line and give no observation."""
    present = lines.where(F.col("line").isNotNull())
    return _typed(parse_observation_lines(present, keep=("station",)))


def observations_from_roster(
    roster_lines: DataFrame, doc_lines: DataFrame, line_col: str = "line"
) -> DataFrame:
    from station_climate.sources.roster import station_manifest

    return extract_observations(station_manifest(roster_lines, line_col), doc_lines)


def read_back_schemas(spark: SparkSession, root: str, schemas: dict) -> DataFrame:
    """Read a written report set back, each report under its schema, and stack it."""
    read = {
        name: read_report_csv(spark, f"{root.rstrip('/')}/{name}", schema)
        for name, schema in schemas.items()
    }
    return stack_reports(read)


def read_back_reports(spark: SparkSession, root: str, reports: dict[str, DataFrame]) -> DataFrame:
    """Read a written report set back under each report's own schema and stack it."""
    return read_back_schemas(spark, root, {name: df.schema for name, df in reports.items()})


def write_report_run(
    observations: DataFrame,
    output_root: str,
    month: int = DEFAULT_MONTH,
    mode: str = "errorifexists",
) -> DataFrame:
    """Compute the eleven reports over ``observations`` and write each to
    ``<output_root>/<report>/`` as CSV with a header; returns the written
    reports read back and stacked.

    An existing ``output_root`` fails the run before any work unless
    ``mode='overwrite'``.  The observations are written once to the shared
    checkpoint folder, so every report reads them instead of recomputing
    them, and so are the two small intermediates the reports share (one row
    per station, one per year); written tables survive the loss of an
    executor, unlike cached blocks.  The set is committed with one rename,
    so the output never mixes two runs.
    """
    spark = observations.sparkSession
    check_writable(spark, output_root, mode)
    scratch = []

    def materialize(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        scratch.append(path)
        with fs.making(path):
            write_parquet(df, path)
        return spark.read.parquet(path)

    try:
        obs = materialize(observations, "observations")
        stats = materialize(station_statistics(obs), "station-statistics")
        sums = materialize(year_sums(obs, month), "year-sums")
        reports = report_suite(obs, month, stats=stats, sums=sums)
        write_report_set(reports, output_root, mode)
        schemas = {name: df.schema for name, df in reports.items()}
    finally:
        # The result is read from the written reports; the intermediates
        # this run made are no longer needed.
        for path in scratch:
            fs.delete_own(spark, path)
    return read_back_schemas(spark, output_root, schemas)


def fetched_report_run(
    manifest: DataFrame,
    url_template: str,
    output_root: str,
    month: int = DEFAULT_MONTH,
    mode: str = "errorifexists",
) -> DataFrame:
    """Download every listed station's document, land the lines once (a
    retried task must not download different content into the same run),
    extract observations and write the eleven reports.  Failed downloads
    are kept in the landed lines as error rows and give no observations."""
    from station_climate.sources.fetch import fetch_station_lines

    spark = manifest.sparkSession
    check_writable(spark, output_root, mode)
    landed = scratch_path(spark, "fetched-lines")
    try:
        with fs.making(landed):
            write_parquet(fetch_station_lines(manifest, url_template), landed)
        observations = extract_from_lines(spark.read.parquet(landed))
        return write_report_run(observations, output_root, month, mode)
    finally:
        fs.delete_own(spark, landed)


def weather_report_run(
    roster_lines: DataFrame,
    doc_lines: DataFrame,
    output_root: str,
    month: int = DEFAULT_MONTH,
    mode: str = "errorifexists",
) -> DataFrame:
    """The whole batch job: roster and landed documents in, the listed
    stations' observations extracted, eleven CSV report folders out (see
    ``write_report_run``)."""
    check_writable(doc_lines.sparkSession, output_root, mode)
    observations = observations_from_roster(roster_lines, doc_lines)
    return write_report_run(observations, output_root, month, mode)


# Reference SQL (DuckDB) over ``roster_lines`` and ``doc_lines`` views.


def _extract_sql() -> str:
    from station_climate.operators.cleaning import PARSE_OBSERVATION_LINES_SQL
    from station_climate.sources.documents import CURRENT_DOCUMENT_LINES_SQL
    from station_climate.sources.roster import STATION_MANIFEST_SQL

    parsed = PARSE_OBSERVATION_LINES_SQL.replace("FROM doc_lines", "FROM cur")
    return f"""
WITH cur AS ({CURRENT_DOCUMENT_LINES_SQL}),
     parsed AS ({parsed}),
     manifest AS ({STATION_MANIFEST_SQL})
SELECT p.station, p.year, p.month, p.tmax_c, p.tmin_c, p.af_days, p.rain_mm, p.sun_hours
FROM parsed p JOIN manifest m ON p.station = m.station
"""


EXTRACT_OBSERVATIONS_SQL = _extract_sql()


def _weather_report_run_sql() -> str:
    from station_climate.plans.reports import report_suite_sql

    return f"WITH extracted AS ({EXTRACT_OBSERVATIONS_SQL})\n" + report_suite_sql("extracted")


WEATHER_REPORT_RUN_SQL = _weather_report_run_sql()
