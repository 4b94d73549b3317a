"""Every month against the earlier years of its station."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from station_climate.schema import KEY_COLUMNS

RECORD_MEASURES = ["tmax_c", "tmin_c", "rain_mm", "sun_hours"]

_SCHEMA = (
    "station string, year int, month int, measure string, value double, higher_year int, lower_year int, first_year int"
)


def agreed_values(obs: DataFrame) -> DataFrame:
    """One row per station and month with the value of each measure on which all its
    rows agree; a measure without one, or with one that isn't finite, is null."""

    def agreed(name: str):
        value = F.min(name)
        finite = ~F.isnan(value) & (F.abs(value) < float("inf"))
        return F.when((value == F.max(name)) & finite, value).alias(name)

    dated = obs.where("year is not null and month between 1 and 12")
    return dated.groupBy(*KEY_COLUMNS).agg(*[agreed(name) for name in RECORD_MEASURES])


def _latest_reached(values: np.ndarray, years: np.ndarray) -> np.ndarray:
    """For each year and series the latest earlier year with a value at least as high,
    NaN where there is none.  ``values`` has a row per year and NaN for a missing value."""
    found = np.full(values.shape, -1)
    for row in range(1, len(values)):
        reached = values[:row] >= values[row]
        last = row - 1 - np.argmax(reached[::-1], axis=0)
        found[row] = np.where(reached.any(axis=0), last, -1)
    return np.where(found < 0, np.nan, years[found])


def _station_records(months: pd.DataFrame) -> pd.DataFrame:
    years, row = np.unique(months["year"], return_inverse=True)
    values = np.full((len(years), 12, len(RECORD_MEASURES)), np.nan)
    values[row, months["month"] - 1] = months[RECORD_MEASURES].to_numpy(float)
    present = ~np.isnan(values)
    year, month, measure = np.nonzero(present)
    first = years[np.argmax(present, axis=0)]
    higher, lower = (_latest_reached(some, years)[present] for some in (values, -values))
    return pd.DataFrame(
        {
            "station": months["station"].iloc[0],
            "year": years[year],
            "month": month + 1,
            "measure": np.array(RECORD_MEASURES, object)[measure],
            "value": values[present],
            "higher_year": pd.array(higher, "Int32"),
            "lower_year": pd.array(lower, "Int32"),
            "first_year": first[month, measure],
        }
    )


def extremes_since(obs: DataFrame) -> DataFrame:
    """How long ago each month's value was last reached, as in "the wettest May here in
    thirty years".

    One row per station, month and measure with a value: ``higher_year`` is the latest
    earlier year in which the same calendar month was at least as high, ``lower_year`` at
    least as low, null for a record so far; ``first_year`` is the first year with a value.
    Months whose rows disagree have no value.

    Rows are first reduced to one per station and month, so a station's group is as large
    as its record is long, whatever the number of its rows.
    """
    return agreed_values(obs).groupBy("station").applyInPandas(_station_records, _SCHEMA)


# Executors need not have this package installed: ship this module's code by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _extremes_since_sql() -> str:
    values = " UNION ALL ".join(
        f"""SELECT station, year, month, '{name}' AS measure, min({name}) AS value FROM monthly_obs
        WHERE year IS NOT NULL AND month BETWEEN 1 AND 12
        GROUP BY ALL HAVING min({name}) = max({name}) AND isfinite(min({name}))"""
        for name in RECORD_MEASURES
    )
    return f"""
WITH v AS ({values})
SELECT v.station, v.year, v.month, v.measure, v.value,
       max(e.year) FILTER (WHERE e.value >= v.value) AS higher_year,
       max(e.year) FILTER (WHERE e.value <= v.value) AS lower_year,
       coalesce(min(e.year), v.year) AS first_year
FROM v LEFT JOIN v e ON e.station = v.station AND e.month = v.month AND e.measure = v.measure AND e.year < v.year
GROUP BY v.station, v.year, v.month, v.measure, v.value
"""


# Reference SQL (DuckDB) over a ``monthly_obs`` view.
EXTREMES_SINCE_SQL = _extremes_since_sql()
