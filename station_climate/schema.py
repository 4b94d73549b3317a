"""Column names, types and fixed values shared by every operator."""

from pyspark.sql import types as T

# Observation columns in table order.
STATION = "station"
KEY_COLUMNS = ["station", "year", "month"]
MEASURE_COLUMNS = ["tmax_c", "tmin_c", "af_days", "rain_mm", "sun_hours"]
OBSERVATION_COLUMNS = KEY_COLUMNS + MEASURE_COLUMNS

OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType(), False),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("tmax_c", T.DoubleType(), True),
        T.StructField("tmin_c", T.DoubleType(), True),
        T.StructField("af_days", T.IntegerType(), True),
        T.StructField("rain_mm", T.DoubleType(), True),
        T.StructField("sun_hours", T.DoubleType(), True),
    ]
)

# Raw text fields of a data line, in line order, and the typed column each becomes.
FIELD_COLUMNS = ["f_year", "f_month", "f_tmax", "f_tmin", "f_af", "f_rain", "f_sun"]
FIELD_TO_COLUMN = dict(zip(FIELD_COLUMNS, ["year", "month"] + MEASURE_COLUMNS))
INTEGER_FIELDS = {"f_year", "f_month", "f_af"}

# Annotation markers the station archive appends to values or lines, deleted
# literally and case-sensitively in this order.
DEFAULT_MARKERS = (
    "*",
    "#",
    "Provisional",
    "Change to Monckton Ave",
    "||",
    "$",
    "all data from Whitby",
)

# Text the archive prints for a missing value.
MISSING_SENTINEL = "---"

# Leading characters of a data line: a year of the 1800s, 1900s or 2000s.
DATA_LINE_PREFIXES = ("18", "19", "20")

# The calendar month the yearly reports look at.
DEFAULT_MONTH = 5

# Document file naming used by the station archive: <station>data.txt.
DOCUMENT_SUFFIX = "data.txt"

DOC_LINE_COLUMNS = ["fetch_id", "line_no", "station", "line"]
