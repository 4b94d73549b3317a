"""Publish a release of observations in which every row has passed all checks."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from station_climate.operators.quality import iterative_outlier_flags, range_rules
from station_climate.schema import KEY_COLUMNS, OBSERVATION_COLUMNS
from station_climate.session import checkpoint_root
from station_climate.sinks.tables import VersionedTable

_REAL_MEASURES = ["tmax_c", "tmin_c", "rain_mm", "sun_hours"]


def checked_observations(obs: DataFrame) -> DataFrame:
    """The distinct observations with ``reason``, the first check each one fails:

    - ``month``: year or month is missing, or the month isn't one of the twelve;
    - ``range``: a measure isn't finite or breaks a physical rule;
    - ``conflict``: the station has another row for the month, so neither can be trusted;
    - ``outlier``: the rainfall is far from the station's other values of the calendar month.

    Each check sees only rows that passed the ones before it.  ``reason`` is null for rows
    that pass them all, at most one per station and month.
    """
    checkpoint_root(obs.sparkSession)
    undated = F.col("year").isNull() | ~F.coalesce(F.col("month").between(1, 12), F.lit(False))
    broken = [F.isnan(name) | (F.abs(name) == float("inf")) for name in _REAL_MEASURES]
    broken += [condition for _, condition in range_rules()]
    out_of_range = reduce(lambda one, other: one | other, [F.coalesce(condition, F.lit(False)) for condition in broken])
    rows = obs.select(*OBSERVATION_COLUMNS).dropDuplicates()
    rows = rows.withColumn("reason", F.when(undated, "month").when(out_of_range, "range"))

    same_month = F.count(F.when(F.col("reason").isNull(), 1)).over(Window.partitionBy(*KEY_COLUMNS))
    rows = rows.withColumn("rivals", same_month)
    rows = rows.withColumn("reason", F.when(F.col("reason").isNull() & (F.col("rivals") > 1), "conflict").otherwise(F.col("reason")))
    rows = rows.drop("rivals").checkpoint()

    # Rows without a reason have a station and month of their own by now.
    flagged = iterative_outlier_flags(rows.where("reason is null")).select(*KEY_COLUMNS, F.lit("outlier").alias("outlier"))
    kept = rows.where("reason is null").join(flagged, KEY_COLUMNS, "left")
    kept = kept.select(*OBSERVATION_COLUMNS, F.col("outlier").alias("reason"))
    return kept.unionByName(rows.where("reason is not null"))


def publish_clean_release(spark: SparkSession, obs: DataFrame, root: str, number: int) -> tuple[DataFrame, DataFrame]:
    """Write release ``number`` and the rows set aside for it below ``root``, and return both.

    The release becomes visible last and as a whole.  Publishing the same number again
    completes a run that was stopped and changes nothing after one that wasn't.
    """
    release, quarantine = VersionedTable(spark, f"{root}/release"), VersionedTable(spark, f"{root}/quarantine")
    if not release.is_committed(number):
        checked = checked_observations(obs).checkpoint()
        quarantine.commit(checked.where("reason is not null"), number)
        release.commit(checked.where("reason is null").drop("reason"), number)
    return release.read(number), quarantine.read(number)
