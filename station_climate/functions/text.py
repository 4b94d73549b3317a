"""String expressions for station documents.

Spark's ``trim`` strips only spaces and its ``split`` keeps trailing empty
tokens, so whitespace handling here uses explicit ASCII-whitespace regexes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from station_climate.schema import DATA_LINE_PREFIXES

# ASCII whitespace: space, tab, LF, VT, FF, CR.  A no-break space is not in it.
ASCII_SPACE = "[ \\t\\n\\x0B\\f\\r]"
TOKEN_PATTERN = "[^ \\t\\n\\x0B\\f\\r]+"


def strip_ascii(col: Column) -> Column:
    """Remove leading and trailing ASCII whitespace."""
    return F.regexp_replace(col, f"^{ASCII_SPACE}+|{ASCII_SPACE}+$", "")


def is_data_line(col: Column) -> Column:
    """True when the line, after leading ASCII whitespace, starts with a year prefix."""
    prefixes = "|".join(DATA_LINE_PREFIXES)
    return col.rlike(f"^{ASCII_SPACE}*({prefixes})")


def tokens(col: Column) -> Column:
    """Array of the runs of non-whitespace characters; indentation gives no token."""
    return F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0)


def delete_literals(col: Column, literals) -> Column:
    """Delete every occurrence of each literal, one after the other."""
    out = col
    for literal in literals:
        out = F.replace(out, F.lit(literal), F.lit(""))
    return out


def strip_trailing_cr(col: Column) -> Column:
    return F.regexp_replace(col, "\\r$", "")
