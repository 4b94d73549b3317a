"""Station climatologies, anomalies, yearly totals and record spans."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from station_climate.functions.numbers import exact_sum, total
from station_climate.schema import MEASURE_COLUMNS
from station_climate.sources.tables import rows_by_station


def _calendar_rows(obs: DataFrame) -> DataFrame:
    return obs.where(F.col("month").between(1, 12))


def station_month_climatology(obs: DataFrame) -> DataFrame:
    """One row per (station, calendar month): row count and the unrounded
    mean of each measure over its non-null values."""
    return _calendar_rows(obs).groupBy("station", "month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.avg(F.col(m).cast("double")).alias(f"mean_{m}") for m in MEASURE_COLUMNS],
    )


def monthly_rain_anomalies(obs: DataFrame) -> DataFrame:
    """Every row with rain and a calendar month, with its departure from the
    station's mean rain for that month.

    The climatology has one row per station and month; it is joined back on
    (station, month).  Spark broadcasts it when small and otherwise splits
    a station that dominates the table with its skew-join handling.
    """
    normals = station_month_climatology(obs).select("station", "month", "mean_rain_mm")
    rows = _calendar_rows(obs).where(F.col("rain_mm").isNotNull())
    joined = rows.join(normals, ["station", "month"])
    return joined.select(
        "station",
        "year",
        "month",
        "rain_mm",
        (F.col("rain_mm") - F.col("mean_rain_mm")).alias("rain_anomaly_mm"),
    )


def annual_rain_totals_by_station(obs: DataFrame) -> DataFrame:
    """Yearly rain total per station with the number of months it covers.

    Exact repeated rows count once; differing rows of one month all count.
    Totals are exact for one-decimal values.
    """
    rows = _calendar_rows(obs).where(F.col("year").isNotNull()).dropDuplicates()
    totals = rows.groupBy("station", "year").agg(
        exact_sum(F.col("rain_mm")).alias("_sum"),
        F.count_distinct(F.when(F.col("rain_mm").isNotNull(), F.col("month"))).alias("_months"),
    )
    return totals.select(
        "station",
        "year",
        total(F.col("_sum")).alias("total_rain_mm"),
        F.col("_months").cast("int").alias("n_months"),
        (F.col("_months") == 12).alias("complete"),
    )


def station_record_span(obs: DataFrame) -> DataFrame:
    """First and last recorded month of each station and the months missing
    in between.  Distinct (year, month) pairs are found first, so repeats
    cost nothing further."""
    months = (
        _calendar_rows(obs)
        .where(F.col("year").isNotNull())
        .select("station", "year", "month")
        .dropDuplicates()
    )
    span = months.groupBy("station").agg(
        F.min(F.struct("year", "month")).alias("_first"),
        F.max(F.struct("year", "month")).alias("_last"),
        F.count(F.lit(1)).alias("n_months"),
    )
    first_index = F.col("_first.year").cast("long") * 12 + F.col("_first.month")
    last_index = F.col("_last.year").cast("long") * 12 + F.col("_last.month")
    return span.select(
        "station",
        F.col("_first.year").alias("first_year"),
        F.col("_first.month").alias("first_month"),
        F.col("_last.year").alias("last_year"),
        F.col("_last.month").alias("last_month"),
        "n_months",
        (last_index - first_index + 1 - F.col("n_months")).alias("n_gap_months"),
    )


# A year counts in annual figures when this many of its months have a value.
MIN_MONTHS_PER_YEAR = 6


def annual_anomalies(
    obs: DataFrame, measures: list[str], min_months: int = MIN_MONTHS_PER_YEAR
) -> DataFrame:
    """``(station, measure, year, anomaly)``: the mean over a year's months
    of each measure's departure from the station's calendar-month normal,
    for years with enough months.

    The rows are shuffled once, by station, and a year stays one row until its
    means are known, so a task needs memory for its own stations only.
    """
    rows = _calendar_rows(obs).where(F.col("year").isNotNull() & F.col("station").isNotNull())
    rows = rows_by_station(rows.select("station", "year", "month", *measures))
    same_month = Window.partitionBy("station", "month")
    departures = rows.select("station", "year", *[(F.col(c) - F.avg(c).over(same_month)).alias(c) for c in measures])
    yearly = departures.groupBy("station", "year").agg(
        *[F.struct(F.lit(c).alias("measure"), F.avg(c).alias("anomaly"), F.count(c).alias("months")).alias(c) for c in measures]
    )
    cells = yearly.select("station", "year", F.explode(F.array(*measures)).alias("_m"))
    return cells.where((F.col("_m.months") >= min_months) & F.col("_m.anomaly").isNotNull()).select("station", "_m.measure", "year", "_m.anomaly")


def annual_temperature_anomalies_by_year(obs: DataFrame) -> DataFrame:
    """Network climate signal: for each year and temperature measure, the
    mean over stations of their annual departure from their own monthly
    normals (years with at least six months), and how many stations count.
    Departures remove each station's own climate, so stations entering or
    leaving the network do not bias the yearly figure."""
    yearly = annual_anomalies(obs, ["tmax_c", "tmin_c"])
    return yearly.groupBy("year", "measure").agg(
        F.avg("anomaly").alias("mean_anomaly_c"), F.count(F.lit(1)).alias("n_stations")
    )


def frost_days_by_station_year(obs: DataFrame) -> DataFrame:
    """Yearly air-frost days per station with the months they cover; exact
    repeated rows count once, as for yearly rain totals."""
    rows = _calendar_rows(obs).where(F.col("year").isNotNull()).dropDuplicates()
    totals = rows.groupBy("station", "year").agg(
        F.sum("af_days").alias("_days"),
        F.count_distinct(F.when(F.col("af_days").isNotNull(), F.col("month"))).alias("_months"),
    )
    return totals.select(
        "station",
        "year",
        F.col("_days").cast("long").alias("frost_days"),
        F.col("_months").cast("int").alias("n_months"),
        (F.col("_months") == 12).alias("complete"),
    )


# Reference SQL (DuckDB) over a ``monthly_obs`` view.

STATION_MONTH_CLIMATOLOGY_SQL = """
SELECT station, month, count(*) AS n_rows,
       avg(tmax_c) AS mean_tmax_c, avg(tmin_c) AS mean_tmin_c,
       avg(CAST(af_days AS DOUBLE)) AS mean_af_days, avg(rain_mm) AS mean_rain_mm,
       avg(sun_hours) AS mean_sun_hours
FROM monthly_obs WHERE month BETWEEN 1 AND 12 GROUP BY station, month
"""

MONTHLY_RAIN_ANOMALIES_SQL = """
SELECT o.station, o.year, o.month, o.rain_mm, o.rain_mm - c.mean_rain_mm AS rain_anomaly_mm
FROM monthly_obs o
JOIN (SELECT station, month, avg(rain_mm) AS mean_rain_mm FROM monthly_obs
      WHERE month BETWEEN 1 AND 12 GROUP BY station, month) c
  ON o.station = c.station AND o.month = c.month
WHERE o.rain_mm IS NOT NULL
"""

ANNUAL_RAIN_TOTALS_BY_STATION_SQL = """
WITH d AS (SELECT DISTINCT * FROM monthly_obs WHERE year IS NOT NULL AND month BETWEEN 1 AND 12)
SELECT station, year, CAST(sum(CAST(round(rain_mm * 10) AS BIGINT)) AS DOUBLE) / 10 AS total_rain_mm,
       CAST(count(DISTINCT month) FILTER (WHERE rain_mm IS NOT NULL) AS INTEGER) AS n_months,
       count(DISTINCT month) FILTER (WHERE rain_mm IS NOT NULL) = 12 AS complete
FROM d GROUP BY station, year
"""

STATION_RECORD_SPAN_SQL = """
WITH d AS (SELECT DISTINCT station, year * 12 + month - 1 AS m FROM monthly_obs
           WHERE year IS NOT NULL AND month BETWEEN 1 AND 12),
     s AS (SELECT station, min(m) AS f, max(m) AS l, count(*) AS n FROM d GROUP BY station)
SELECT station, CAST(f // 12 AS INTEGER) AS first_year, CAST(f % 12 + 1 AS INTEGER) AS first_month,
       CAST(l // 12 AS INTEGER) AS last_year, CAST(l % 12 + 1 AS INTEGER) AS last_month,
       n AS n_months, CAST(l - f + 1 - n AS BIGINT) AS n_gap_months
FROM s
"""

FROST_DAYS_BY_STATION_YEAR_SQL = """
WITH d AS (SELECT DISTINCT * FROM monthly_obs WHERE year IS NOT NULL AND month BETWEEN 1 AND 12)
SELECT station, year, CAST(sum(af_days) AS BIGINT) AS frost_days,
       CAST(count(DISTINCT month) FILTER (WHERE af_days IS NOT NULL) AS INTEGER) AS n_months,
       count(DISTINCT month) FILTER (WHERE af_days IS NOT NULL) = 12 AS complete
FROM d GROUP BY station, year
"""

ANNUAL_TEMPERATURE_ANOMALIES_BY_YEAR_SQL = """
WITH r AS (SELECT * FROM monthly_obs WHERE month BETWEEN 1 AND 12 AND year IS NOT NULL),
     n AS (SELECT station, month, avg(tmax_c) AS n_tmax, avg(tmin_c) AS n_tmin FROM r GROUP BY station, month),
     d AS (SELECT r.station, r.year, 'tmax_c' AS measure, r.tmax_c - n.n_tmax AS dep FROM r JOIN n USING (station, month)
           UNION ALL
           SELECT r.station, r.year, 'tmin_c', r.tmin_c - n.n_tmin FROM r JOIN n USING (station, month)),
     y AS (SELECT station, measure, year, avg(dep) AS anomaly FROM d WHERE dep IS NOT NULL
           GROUP BY station, measure, year HAVING count(*) >= 6)
SELECT year, measure, avg(anomaly) AS mean_anomaly_c, count(*) AS n_stations FROM y GROUP BY year, measure
"""
