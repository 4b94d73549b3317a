"""Write reports as CSV folders with a header, keeping each report's row order."""

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from station_climate.sinks.files import check_writable, commit_folder, staging_path
from station_climate.sources import fs


def write_report_csv(df: DataFrame, path: str) -> None:
    """Write one ordered report as a single CSV file with a header into a new folder.

    Reports are small reductions.  Their rows are numbered in sorted order and
    sorted by that number again in the one output partition, so the file keeps
    the report's order.  Nulls become empty fields and empty text a quoted one;
    text keeps its outer spaces.
    """
    (
        df.withColumn("_order", F.monotonically_increasing_id())
        .repartition(1)
        .sortWithinPartitions("_order")
        .drop("_order")
        .write.mode("errorifexists")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_reports_csv(
    reports: dict[str, DataFrame], root: str, mode: str = "errorifexists"
) -> dict[str, str]:
    """Write each named report to ``<root>/<name>/``; one folder per report.

    Each report is written to a staging folder and moved into place only
    when complete.  With ``errorifexists`` an existing report folder is left
    unchanged and that report fails (the others are still written; the
    failures are raised together at the end).  Returns name -> path.
    """
    if not reports:
        return {}
    spark = next(iter(reports.values())).sparkSession
    written, failures = {}, {}
    for name, df in reports.items():
        target = f"{root.rstrip('/')}/{name}"
        try:
            check_writable(spark, target, mode)
            staged = staging_path(target)
            write_report_csv(df, staged)
            commit_folder(spark, staged, target, mode)
            written[name] = target
        except FileExistsError as exc:
            failures[name] = exc
    if failures:
        raise FileExistsError(f"reports not written: {sorted(failures)}")
    return written


def write_report_set(
    reports: dict[str, DataFrame], root: str, mode: str = "errorifexists"
) -> str | None:
    """Write all reports as one unit: ``<root>/<name>/`` for every report.

    The whole set is staged next to ``root`` and moved in with one rename, so
    ``root`` never holds reports of two runs and a stopped run leaves any
    previous complete set in place.  ``errorifexists`` refuses an existing
    ``root`` before computing anything.  Returns the folder the previous set
    was moved to on overwrite, if any.
    """
    if not reports:
        raise ValueError("no reports to write")
    spark: SparkSession = next(iter(reports.values())).sparkSession
    check_writable(spark, root, mode)
    staged = f"{root.rstrip('/')}.staging-{uuid.uuid4().hex}"
    # The reports are independent small jobs; submitting them together lets
    # the scheduler run their stages side by side.
    with ThreadPoolExecutor(max_workers=min(len(reports), 8)) as pool:
        futures = [
            pool.submit(write_report_csv, df, f"{staged}/{name}") for name, df in reports.items()
        ]
        for future in futures:
            future.result()
    if not all(fs.exists(spark, f"{staged}/{name}") for name in reports):
        raise OSError("report set incomplete; nothing committed")
    return commit_folder(spark, staged, root, mode)


def read_back_keyed(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """Read two-column reports (key, number) back from ``<root>/<name>/``:
    ``(report, row_no, key_text, value)`` with ``row_no`` the 1-based line
    position in the file."""
    from station_climate.sources.csv_reports import read_report_csv

    parts = []
    for name in names:
        df = read_report_csv(
            spark, f"{root.rstrip('/')}/{name}", "key_text string, value double", position_col="row_no"
        )
        parts.append(
            df.select(F.lit(name).alias("report"), F.col("row_no").cast("long"), "key_text", "value")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Reference SQL (DuckDB): what the two written reports read back as.
WRITE_REPORTS_CSV_SQL = """
SELECT 'stations_by_max_rain' AS report,
       row_number() OVER (ORDER BY max(rain_mm) DESC NULLS LAST, station) AS row_no,
       station AS key_text, max(rain_mm) AS value
FROM monthly_obs GROUP BY station
UNION ALL
SELECT 'may_mean_rain_by_year', row_number() OVER (ORDER BY mean_rain_mm DESC NULLS LAST, year),
       CAST(year AS VARCHAR), mean_rain_mm
FROM (SELECT year, CAST(sign(sum(CAST(round(rain_mm * 10) AS BIGINT)))
             * ((20 * abs(sum(CAST(round(rain_mm * 10) AS BIGINT))) + count(rain_mm))
                // nullif(2 * count(rain_mm), 0)) AS DOUBLE) / 100 AS mean_rain_mm
      FROM monthly_obs WHERE month = 5 GROUP BY year)
"""
