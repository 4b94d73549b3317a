"""From raw document lines to typed monthly observations.

The steps run in this order, because each relies on the one before: keep
data lines, delete annotation markers (a trailing note must go before
fields are counted, and ``---*`` must become ``---``), split into fields,
turn the missing-value sentinel into null, and type the fields.  All steps
are native column expressions, so the chain is one narrow, code-generated
stage with no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from station_climate.functions.numbers import parse_decimal, parse_int
from station_climate.functions.text import delete_literals, is_data_line, tokens
from station_climate.schema import (
    DEFAULT_MARKERS,
    DEFAULT_MONTH,
    FIELD_COLUMNS,
    FIELD_TO_COLUMN,
    INTEGER_FIELDS,
    MISSING_SENTINEL,
    OBSERVATION_COLUMNS,
)


def keep_data_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Keep lines that start, after leading ASCII whitespace, with 18, 19 or 20."""
    return lines.where(is_data_line(F.col(line_col)))


def strip_annotations(
    lines: DataFrame, markers: Sequence[str] = DEFAULT_MARKERS, line_col: str = "line"
) -> DataFrame:
    """Delete each marker literally, every occurrence, in the given order."""
    return lines.withColumn(line_col, delete_literals(F.col(line_col), markers))


def _with_tokens(lines: DataFrame, line_col: str) -> DataFrame:
    """Add the token array as its own column, computed once per line.

    The array is produced by a generator (one element, so one output row per
    line).  Filters on parsed values cannot be pushed below a generator, so
    the optimizer never copies the tokenizing regex into each field or
    predicate that reads a token.
    """
    return lines.select("*", F.explode(F.array(tokens(F.col(line_col)))).alias("_tok"))


def _raw_fields() -> list[Column]:
    """The seven fields from ``_tok``: all null below six tokens, sunshine null at six."""
    toks = F.col("_tok")
    n = F.size(toks)
    return [
        F.when(n >= (7 if name == "f_sun" else 6), F.get(toks, i))
        for i, name in enumerate(FIELD_COLUMNS)
    ]


def split_fields(
    lines: DataFrame, keep: Sequence[str] = ("fetch_id", "line_no", "station"), line_col: str = "line"
) -> DataFrame:
    """Split each line into the seven raw fields of a monthly record.

    Seven or more tokens: the first seven; six: sunshine null; fewer: all
    seven null and the row stays.
    """
    fields = [value.alias(name) for value, name in zip(_raw_fields(), FIELD_COLUMNS)]
    return _with_tokens(lines, line_col).select(*keep, *fields)


def null_missing_values(fields: DataFrame, sentinel: str = MISSING_SENTINEL) -> DataFrame:
    """Every field exactly equal to the sentinel becomes null."""
    return fields.select(
        *[
            F.nullif(F.col(c), F.lit(sentinel)).alias(c) if c in FIELD_COLUMNS else F.col(c)
            for c in fields.columns
        ]
    )


def type_fields(fields: DataFrame) -> DataFrame:
    """Typed columns from raw fields: integers for year, month and frost days,
    doubles for the rest; anything that is not a plain numeral is null."""
    out = []
    for c in fields.columns:
        if c in FIELD_COLUMNS:
            parse = parse_int if c in INTEGER_FIELDS else parse_decimal
            out.append(parse(F.col(c)).alias(FIELD_TO_COLUMN[c]))
        else:
            out.append(F.col(c))
    return fields.select(*out)


def parse_observation_lines(
    lines: DataFrame,
    keep: Sequence[str] = ("fetch_id", "line_no", "station"),
    markers: Sequence[str] = DEFAULT_MARKERS,
    sentinel: str = MISSING_SENTINEL,
    line_col: str = "line",
) -> DataFrame:
    """Data lines to typed observations: the whole chain in one projection."""
    data = keep_data_lines(lines, line_col)
    stripped = strip_annotations(data, markers, line_col)
    fields = null_missing_values(split_fields(stripped, keep, line_col), sentinel)
    return type_fields(fields)


def quarantine_unparsed_lines(
    lines: DataFrame,
    keep: Sequence[str] = ("fetch_id", "line_no", "station"),
    markers: Sequence[str] = DEFAULT_MARKERS,
    sentinel: str = MISSING_SENTINEL,
) -> DataFrame:
    """Data lines without a usable year and month, with the reason.

    ``short_line``: fewer than six tokens after markers are deleted;
    ``bad_year``: the year does not parse; ``bad_month``: the month does not
    parse or lies outside 1..12.
    """
    data = keep_data_lines(lines).withColumn("_stripped", delete_literals(F.col("line"), markers))
    tokenized = _with_tokens(data, "_stripped")
    fields = _raw_fields()
    year = parse_int(F.nullif(fields[0], F.lit(sentinel)))
    month = parse_int(F.nullif(fields[1], F.lit(sentinel)))
    reason = (
        F.when(F.size("_tok") < 6, F.lit("short_line"))
        .when(year.isNull(), F.lit("bad_year"))
        .when(month.isNull() | ~month.between(1, 12), F.lit("bad_month"))
    )
    tagged = tokenized.select(*keep, "line", reason.alias("reason"))
    return tagged.where(F.col("reason").isNotNull())


def filter_month(obs: DataFrame, month: int = DEFAULT_MONTH) -> DataFrame:
    """Observations of one calendar month; a null month never matches."""
    return obs.where(F.col("month") == F.lit(month))


def drop_missing_measure(obs: DataFrame, columns: Sequence[str] = ("sun_hours",)) -> DataFrame:
    """Drop rows in which every listed column is null."""
    return obs.dropna(how="all", subset=list(columns))


def observations_only(obs: DataFrame) -> DataFrame:
    return obs.select(*OBSERVATION_COLUMNS)


# Reference SQL (DuckDB) over a ``doc_lines`` or ``monthly_obs`` view.  RE2
# has no \s for vertical tab, so ASCII whitespace is spelled out.

_SQL_SPACE = "[\\t\\n\\v\\f\\r ]"

KEEP_DATA_LINES_SQL = f"""
SELECT fetch_id, line_no, station, line FROM doc_lines
WHERE regexp_matches(line, '^{_SQL_SPACE}*(18|19|20)')
"""

_STRIPPED_SQL = (
    "replace(replace(replace(replace(replace(replace(replace(line, '*', ''), '#', ''),"
    " 'Provisional', ''), 'Change to Monckton Ave', ''), '||', ''), '$', ''),"
    " 'all data from Whitby', '')"
)

STRIP_ANNOTATIONS_SQL = f"""
SELECT fetch_id, line_no, station, {_STRIPPED_SQL} AS line FROM doc_lines
"""

SPLIT_FIELDS_SQL = f"""
WITH t AS (SELECT fetch_id, line_no, station,
                  regexp_extract_all({_STRIPPED_SQL}, '[^\\t\\n\\v\\f\\r ]+') AS tok
           FROM doc_lines WHERE regexp_matches(line, '^{_SQL_SPACE}*(18|19|20)'))
SELECT fetch_id, line_no, station,
       CASE WHEN len(tok) >= 6 THEN tok[1] END AS f_year,
       CASE WHEN len(tok) >= 6 THEN tok[2] END AS f_month,
       CASE WHEN len(tok) >= 6 THEN tok[3] END AS f_tmax,
       CASE WHEN len(tok) >= 6 THEN tok[4] END AS f_tmin,
       CASE WHEN len(tok) >= 6 THEN tok[5] END AS f_af,
       CASE WHEN len(tok) >= 6 THEN tok[6] END AS f_rain,
       CASE WHEN len(tok) >= 7 THEN tok[7] END AS f_sun
FROM t
"""

NULL_MISSING_VALUES_SQL = f"""
SELECT fetch_id, line_no, station,
       nullif(f_year, '---') AS f_year, nullif(f_month, '---') AS f_month,
       nullif(f_tmax, '---') AS f_tmax, nullif(f_tmin, '---') AS f_tmin,
       nullif(f_af, '---') AS f_af, nullif(f_rain, '---') AS f_rain,
       nullif(f_sun, '---') AS f_sun
FROM ({SPLIT_FIELDS_SQL})
"""


def _int_sql(field: str) -> str:
    return f"CASE WHEN regexp_matches({field}, '^[+-]?[0-9]+$') THEN TRY_CAST({field} AS INTEGER) END"


def _dec_sql(field: str) -> str:
    return (
        f"CASE WHEN regexp_matches({field}, '^[+-]?[0-9]+([.][0-9]+)?$')"
        f" THEN TRY_CAST({field} AS DOUBLE) END"
    )


PARSE_OBSERVATION_LINES_SQL = f"""
SELECT fetch_id, line_no, station,
       {_int_sql('f_year')} AS year, {_int_sql('f_month')} AS month,
       {_dec_sql('f_tmax')} AS tmax_c, {_dec_sql('f_tmin')} AS tmin_c,
       {_int_sql('f_af')} AS af_days, {_dec_sql('f_rain')} AS rain_mm,
       {_dec_sql('f_sun')} AS sun_hours
FROM ({NULL_MISSING_VALUES_SQL})
"""

QUARANTINE_UNPARSED_LINES_SQL = f"""
WITH t AS (SELECT fetch_id, line_no, station, line,
                  regexp_extract_all({_STRIPPED_SQL}, '[^\\t\\n\\v\\f\\r ]+') AS tok
           FROM doc_lines WHERE regexp_matches(line, '^{_SQL_SPACE}*(18|19|20)')),
     f AS (SELECT *, CASE WHEN len(tok) >= 6 THEN nullif(tok[1], '---') END AS fy,
                     CASE WHEN len(tok) >= 6 THEN nullif(tok[2], '---') END AS fm FROM t),
     p AS (SELECT *, {_int_sql('fy')} AS year, {_int_sql('fm')} AS month FROM f)
SELECT fetch_id, line_no, station, line,
       CASE WHEN len(tok) < 6 THEN 'short_line' WHEN year IS NULL THEN 'bad_year'
            ELSE 'bad_month' END AS reason
FROM p WHERE year IS NULL OR month IS NULL OR month NOT BETWEEN 1 AND 12
"""

FILTER_MONTH_SQL = "SELECT * FROM monthly_obs WHERE month = 5"

DROP_MISSING_MEASURE_SQL = "SELECT * FROM monthly_obs WHERE sun_hours IS NOT NULL"
