"""Read report CSV files under a declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_report_csv(
    spark: SparkSession, path: str, schema: T.StructType | str, position_col: str | None = None
) -> DataFrame:
    """Read CSV with one header line under ``schema``, no inference.

    Fields that do not parse as their declared type become null, as do empty
    ones; a quoted empty field is empty text.  With
    ``position_col`` each row also gets its 1-based position in file order
    (files in name order), numbered without moving rows to one task.
    """
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        # No field equals this, so only an unquoted empty field is null.
        .option("nullValue", "\x00")
        .csv(path)
    )
    if position_col is None:
        return df
    from station_climate.operators.reconcile import with_row_index

    names = df.columns
    tagged = df.select(
        *names,
        F.col("_metadata.file_name").alias("_file"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    indexed = with_row_index(tagged, ["_file", "_seq"], index_col="_index")
    return indexed.select((F.col("_index") + 1).alias(position_col), *names)
