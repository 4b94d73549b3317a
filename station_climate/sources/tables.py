"""Read the project's tables from a folder of ``<name>.parquet`` datasets."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def input_splits(df: DataFrame) -> int:
    """Number of input splits of a DataFrame read straight from files.
    Cheap for a plain read; do not use on a plan with shuffles, where
    asking for partitions runs the shuffle stages."""
    return df.rdd.getNumPartitions()


def split_sized_partitions(*tables: DataFrame) -> int:
    """A partition count for repartitioning plain reads: the session's
    shuffle partitions, or more when the inputs have more splits."""
    spark = tables[0].sparkSession
    return max([int(spark.conf.get("spark.sql.shuffle.partitions"))] + [input_splits(t) for t in tables])


def rows_by_station(rows: DataFrame) -> DataFrame:
    """The rows with those of a station in one partition.  All shuffle partitions of the
    session are used, as merged ones would need more memory the larger the table is."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "station")
