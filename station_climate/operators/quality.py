"""Data-quality operators: repeated rows, key conflicts, range rules and
iterative outlier trimming."""

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from station_climate.schema import KEY_COLUMNS, OBSERVATION_COLUMNS


def dedupe_observations(obs: DataFrame) -> DataFrame:
    """One row per distinct row (all columns equal, null equal to null).
    Copies collapse inside each task before the shuffle."""
    return obs.dropDuplicates()


def observation_key_conflicts(obs: DataFrame) -> DataFrame:
    """Station-months with at least two distinct rows: ``n_rows`` (repeats
    included) and ``n_distinct``.  A null year or month is a key value."""
    copies = obs.groupBy(*OBSERVATION_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    keys = copies.groupBy(*KEY_COLUMNS).agg(
        F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    return keys.where(F.col("n_distinct") >= 2)


def range_rules():
    """Physical rules: name and the condition a row violates.  A null value
    makes the condition null, so it violates nothing."""
    return [
        ("month_range", ~F.col("month").between(1, 12)),
        ("negative_rain", F.col("rain_mm") < 0),
        ("negative_sun", F.col("sun_hours") < 0),
        ("frost_days_range", ~F.col("af_days").between(0, 31)),
        ("tmin_above_tmax", F.col("tmin_c") > F.col("tmax_c")),
    ]


def observation_range_violations(obs: DataFrame) -> DataFrame:
    """One row per (input row, violated rule): ``station, year, month, rule``."""
    hits = F.filter(
        F.array(*[F.when(condition, F.lit(name)) for name, condition in range_rules()]),
        lambda rule: rule.isNotNull(),
    )
    return obs.select("station", "year", "month", F.explode(hits).alias("rule"))


def observations_violating_rules(obs: DataFrame) -> DataFrame:
    """Whole rows that break at least one rule, for quarantine."""
    broken = F.lit(False)
    for _, condition in range_rules():
        broken = broken | F.coalesce(condition, F.lit(False))
    return obs.where(broken)


OUTLIER_SIGMAS = 4.0
OUTLIER_MAX_ROUNDS = 20
OUTLIER_MIN_VALUES = 3

_FLAG_SCHEMA = "station string, month int, rain_mm double, flag_round int"


def _trim_values(values, counts, sigmas: float, max_rounds: int, min_values: int):
    """The flagging rounds for one (station, month): values with their
    counts in, the round that flagged each value (0 for none) out."""
    import numpy as np

    flagged = np.zeros(len(values), dtype="int32")
    for round_no in range(1, max_rounds + 1):
        active = flagged == 0
        n = counts[active].sum()
        if n < min_values:
            break
        mean = (values[active] * counts[active]).sum() / n
        std = np.sqrt((counts[active] * (values[active] - mean) ** 2).sum() / n)
        if std == 0:
            break
        new = active & (np.abs(values - mean) > sigmas * std)
        if not new.any():
            break
        flagged[new] = round_no
    return flagged


def _trim_station(pdf, sigmas: float, max_rounds: int, min_values: int):
    """Runs on the executors for one station's histogram of (month, value,
    count); returns the flagged values of every calendar month."""
    import numpy as np
    import pandas as pd

    parts = []
    for month, group in pdf.groupby("month", sort=False):
        values = group["rain_mm"].to_numpy(dtype="float64")
        flags = _trim_values(values, group["n"].to_numpy(dtype="float64"), sigmas, max_rounds, min_values)
        keep = flags > 0
        if keep.any():
            parts.append(
                pd.DataFrame(
                    {
                        "station": group["station"].to_numpy()[keep],
                        "month": np.full(int(keep.sum()), month, dtype="int32"),
                        "rain_mm": values[keep],
                        "flag_round": flags[keep],
                    }
                )
            )
    if not parts:
        return pd.DataFrame({"station": [], "month": [], "rain_mm": [], "flag_round": []}).astype(
            {"station": "object", "month": "int32", "rain_mm": "float64", "flag_round": "int32"}
        )
    return pd.concat(parts, ignore_index=True)


def iterative_outlier_flags(
    obs: DataFrame,
    sigmas: float = OUTLIER_SIGMAS,
    max_rounds: int = OUTLIER_MAX_ROUNDS,
    min_values: int = OUTLIER_MIN_VALUES,
) -> DataFrame:
    """Flag monthly rain values by repeated trimming per (station, calendar month).

    Each round takes the mean and population standard deviation of the
    unflagged values and flags those farther than ``sigmas`` deviations;
    rounds stop when nothing new is flagged, when fewer than ``min_values``
    remain, or after ``max_rounds``.  Output: one row per flagged
    occurrence with ``flag_round``.

    The rounds need only the multiset of values, so each group is first
    reduced to (value, count) pairs by a partially aggregated group-by.  A
    group then holds at most one row per distinct one-decimal value, however
    many rows the station has, and the per-group loop runs on that small
    histogram (one Python call per station covers its twelve months).
    Flagged values are joined back to emit every occurrence.
    """
    rows = obs.where(F.col("rain_mm").isNotNull() & F.col("month").between(1, 12))
    histogram = rows.groupBy("station", "month", "rain_mm").agg(F.count(F.lit(1)).alias("n"))

    def trim(pdf):
        return _trim_station(pdf, sigmas, max_rounds, min_values)

    flags = histogram.groupBy("station").applyInPandas(trim, _FLAG_SCHEMA)
    hits = rows.join(flags, ["station", "month", "rain_mm"])
    return hits.select("station", "year", "month", "rain_mm", "flag_round")


# Executors need not have this package installed: ship this module's code by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Reference SQL (DuckDB) over a ``monthly_obs`` view.

DEDUPE_OBSERVATIONS_SQL = "SELECT DISTINCT * FROM monthly_obs"

OBSERVATION_KEY_CONFLICTS_SQL = """
WITH c AS (SELECT station, year, month, tmax_c, tmin_c, af_days, rain_mm, sun_hours,
                  count(*) AS copies
           FROM monthly_obs GROUP BY ALL)
SELECT station, year, month, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_distinct
FROM c GROUP BY station, year, month HAVING count(*) >= 2
"""

OBSERVATION_RANGE_VIOLATIONS_SQL = """
SELECT station, year, month, 'month_range' AS rule FROM monthly_obs WHERE month NOT BETWEEN 1 AND 12
UNION ALL SELECT station, year, month, 'negative_rain' FROM monthly_obs WHERE rain_mm < 0
UNION ALL SELECT station, year, month, 'negative_sun' FROM monthly_obs WHERE sun_hours < 0
UNION ALL SELECT station, year, month, 'frost_days_range' FROM monthly_obs WHERE af_days NOT BETWEEN 0 AND 31
UNION ALL SELECT station, year, month, 'tmin_above_tmax' FROM monthly_obs WHERE tmin_c > tmax_c
"""
