"""Interpolate station observations onto a grid of half-degree cells.

Which cells a station reaches follows from its coordinates alone.  So each station lists
its cells, and stations are never compared with cells or with each other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from station_climate.schema import MEASURE_COLUMNS

EARTH_KM = 6371.0
#: How far a station counts.
REACH_KM = 100.0
CELL = 0.5
ROWS, COLUMNS = 360, 720


def has_coordinates(stations: DataFrame) -> DataFrame:
    """``stations`` with ``usable``: whether latitude and longitude are known and lie on
    the globe."""
    known = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    return stations.withColumn("usable", F.coalesce(known, F.lit(False)))


def _half_chord(angle: Column) -> Column:
    """The square of half the chord of an angle in degrees."""
    return F.pow(F.sin(F.radians(angle) / 2), 2)


def cells_in_reach(stations: DataFrame, reach_km: float = REACH_KM) -> DataFrame:
    """``station, cell_lat, cell_lon, distance_km`` for every cell whose centre lies
    within ``reach_km`` of a station (``station, latitude, longitude``).

    Rows of cells are listed first.  On each of them, the reach spans a range of longitudes
    that grows towards the poles, where it is the whole row, and goes on across the date
    line.
    """
    latitude, longitude = F.col("latitude"), F.col("longitude")
    degrees = F.lit(reach_km / EARTH_KM) * (180 / 3.141592653589793)
    first = F.greatest(F.floor((latitude - degrees + 90) / CELL), F.lit(0))
    last = F.least(F.floor((latitude + degrees + 90) / CELL), F.lit(ROWS - 1))
    rows = stations.select("station", "latitude", "longitude", F.explode(F.sequence(first, last)).alias("row"))
    rows = rows.withColumn("cell_lat", (F.col("row") + 0.5) * CELL - 90)

    narrow = F.cos(F.radians("latitude")) * F.cos(F.radians("cell_lat"))
    left = _half_chord(degrees) - _half_chord(F.col("cell_lat") - latitude)
    part = F.when(left >= narrow, 1.0).otherwise(F.greatest(left, F.lit(0.0)) / narrow)
    width = 2 * F.degrees(F.asin(F.sqrt(part)))
    west, east = (F.floor((longitude + side * width + 180) / CELL) for side in (-1, 1))
    whole = east - west >= COLUMNS - 1
    span = F.sequence(F.when(whole, 0).otherwise(west), F.when(whole, COLUMNS - 1).otherwise(east))
    cells = rows.select("*", F.explode(span).alias("column"))
    cells = cells.withColumn("cell_lon", (F.pmod("column", F.lit(COLUMNS)) + 0.5) * CELL - 180)

    apart = _half_chord(F.col("cell_lat") - latitude) + narrow * _half_chord(F.col("cell_lon") - longitude)
    distance = 2 * EARTH_KM * F.asin(F.sqrt(F.least(apart, F.lit(1.0))))
    near = cells.select("station", "cell_lat", "cell_lon", distance.alias("distance_km"))
    return near.where(F.col("distance_km") <= reach_km)


def gridded_monthly_climate(stations: DataFrame, obs: DataFrame, reach_km: float = REACH_KM) -> DataFrame:
    """One row per cell, month and measure with a value in reach: ``cell_lat, cell_lon,
    year, month, measure, value, n_stations``.

    ``value`` is the mean of all values of stations in reach, weighted by
    1 / (1 + distance in km squared).  ``stations`` has one row per station; those without
    usable coordinates are left out, as are observations without a year and month.  A
    station's values of a month are added up before they go to its cells.
    """
    located = has_coordinates(stations).where("usable")
    rows = obs.where("year is not null and month between 1 and 12")
    sums = [F.struct(F.sum(m).cast("double").alias("sum"), F.count(m).alias("n")).alias(m) for m in MEASURE_COLUMNS]
    months = rows.groupBy("station", "year", "month").agg(*sums)
    weight = 1 / (1 + F.pow("distance_km", F.lit(2.0)))
    cells = cells_in_reach(located, reach_km).select("station", "cell_lat", "cell_lon", weight.alias("weight"))
    parts = [
        F.struct(
            F.sum(F.col("weight") * F.col(m)["sum"]).alias("sum"),
            F.sum(F.col("weight") * F.col(m)["n"]).alias("weights"),
            F.count(F.when(F.col(m)["n"] > 0, 1)).alias("n_stations"),
            F.lit(m).alias("measure"),
        )
        for m in MEASURE_COLUMNS
    ]
    found = months.join(cells, "station").groupBy("cell_lat", "cell_lon", "year", "month").agg(F.array(*parts).alias("parts"))
    measures = found.select("cell_lat", "cell_lon", "year", "month", F.explode("parts").alias("part")).where("part.n_stations > 0")
    value = F.col("part.sum") / F.col("part.weights")
    return measures.select(
        "cell_lat", "cell_lon", "year", "month", "part.measure", value.alias("value"), "part.n_stations"
    )


# Reference SQL (DuckDB) over views ``stations`` and ``obs``: every station against every
# cell.
GRIDDED_MONTHLY_CLIMATE_SQL = """
WITH c AS (SELECT (r.range + 0.5) / 2 - 90 AS cell_lat, (k.range + 0.5) / 2 - 180 AS cell_lon
           FROM range(360) r, range(720) k),
     d AS (SELECT station, cell_lat, cell_lon,
                  6371 * acos(least(1, sin(radians(latitude)) * sin(radians(cell_lat))
                    + cos(radians(latitude)) * cos(radians(cell_lat)) * cos(radians(longitude - cell_lon)))) AS d
           FROM stations, c WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
     v AS (UNPIVOT (SELECT station, year, month, tmax_c, tmin_c, CAST(af_days AS DOUBLE) AS af_days, rain_mm, sun_hours
                    FROM obs WHERE year IS NOT NULL AND month BETWEEN 1 AND 12)
           ON tmax_c, tmin_c, af_days, rain_mm, sun_hours INTO NAME measure VALUE value)
SELECT cell_lat, cell_lon, year, month, measure, sum(value / (1 + d * d)) / sum(1 / (1 + d * d)) AS value,
       count(DISTINCT station) AS n_stations
FROM v JOIN d USING (station) WHERE d <= 100 GROUP BY ALL
"""
