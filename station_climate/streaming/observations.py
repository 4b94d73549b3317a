"""Streams over arriving observation rows: yearly means and driest months."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from station_climate.functions.numbers import exact_sum, rounded_mean
from station_climate.operators.extremes import group_extreme_rows
from station_climate.schema import DEFAULT_MONTH
from station_climate.sinks.tables import VersionedTable
from station_climate.streaming.incremental import aggregate_to_table, fold_into_table, run_to_end


def _source(spark: SparkSession, folder: str, schema, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def maintain_month_rain_sums(
    spark: SparkSession,
    landing_folder: str,
    schema,
    table: VersionedTable,
    checkpoint: str,
    month: int = DEFAULT_MONTH,
    files_per_batch: int = 64,
) -> None:
    """Running per-year sums (rain, rain count, row count) of the
    month's rows, kept in Spark's state store.  Only exact sums are kept;
    the mean is rounded when read, never from partial means."""
    rows = _source(spark, landing_folder, schema, files_per_batch).where(F.col("month") == month)
    sums = rows.groupBy("year").agg(
        exact_sum(F.col("rain_mm")).alias("rain_sum"),
        F.count("rain_mm").alias("n_rain"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    run_to_end(aggregate_to_table(sums, table, checkpoint))


def mean_rain_from_sums(table: VersionedTable) -> DataFrame:
    sums = table.read()
    means = sums.select(
        "year", rounded_mean(F.col("rain_sum"), F.col("n_rain")).alias("mean_rain_mm")
    )
    return means.orderBy(F.desc_nulls_last("mean_rain_mm"), F.asc("year"))


def _driest_rows(rows: DataFrame) -> DataFrame:
    return group_extreme_rows(
        rows, ["station"], "rain_mm", highest=False, columns=["station", "year", "month", "rain_mm"]
    )


def merge_driest_rows(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The driest rows of (stored driest rows + new rows): a station's
    extreme over everything seen is the extreme of the two parts."""
    rows = batch.select("station", "year", "month", "rain_mm")
    if previous is not None:
        rows = previous.unionByName(rows)
    return _driest_rows(rows)


def maintain_driest_months(
    spark: SparkSession,
    landing_folder: str,
    schema,
    table: VersionedTable,
    checkpoint: str,
    files_per_batch: int = 64,
) -> None:
    stream = _source(spark, landing_folder, schema, files_per_batch)
    run_to_end(fold_into_table(stream, table, merge_driest_rows, checkpoint))


def driest_months(table: VersionedTable) -> DataFrame:
    return table.read().orderBy("station", "year", "month")
