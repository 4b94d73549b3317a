"""Strict numeric parsing, exact rounding of one-decimal means, and value text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = "^[+-]?[0-9]+$"
DECIMAL_PATTERN = "^[+-]?[0-9]+([.][0-9]+)?$"


def parse_int(col: Column) -> Column:
    """Signed decimal digits that fit 32 bits, else null (``05`` is 5)."""
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("int"))


def parse_decimal(col: Column) -> Column:
    """A plain decimal numeral as double, else null; words, NaN and Infinity are null."""
    return F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("double"))


# Below this size a sum of tenths stays exact in 64 bits for billions of rows.
EXACT_LIMIT = 1e8


def tenths_and_rest(col: Column) -> dict[str, Column]:
    """A measure in two parts, one of them null: ``tenths`` as whole number if it has
    one decimal, else ``rest``."""
    one_decimal = (F.round(col * 10) / 10 == col) & (F.abs(col) < EXACT_LIMIT)
    return {
        "tenths": F.when(one_decimal, F.round(col * 10).cast("bigint")),
        "rest": F.when(~one_decimal, col.cast("double")),
    }


def exact_sum(col: Column) -> Column:
    """Sum of a measure in two parts: ``tenths`` adds the values that have one
    decimal, exactly and in any order; ``rest`` adds all others as doubles."""
    return F.struct(*[F.sum(part).alias(name) for name, part in tenths_and_rest(col).items()])


def total(sums: Column) -> Column:
    """The total of an ``exact_sum``; null when no value was summed."""
    exact, rest = sums["tenths"] / F.lit(10.0), sums["rest"]
    return F.when(rest.isNull(), exact).otherwise(rest + F.coalesce(exact, F.lit(0.0)))


def rounded_mean(sums: Column, n: Column) -> Column:
    """Mean of ``n`` values given their ``exact_sum``, rounded to 2 places half
    away from zero.  Null when ``n`` is 0.

    For one-decimal values it uses integer arithmetic only (in 38-digit decimals,
    once per group): ``mean * 100 = 10 * tenths / n``, and rounding half up is
    ``floor((20 * |tenths| + n) / (2 * n))``.
    """
    s = sums["tenths"].cast("decimal(38,0)")
    count = n.cast("decimal(38,0)")
    numerator = F.lit(20).cast("decimal(38,0)") * F.abs(s) + count
    denominator = F.lit(2).cast("decimal(38,0)") * count
    # Exact integer floor division: subtract the remainder, then divide.
    quotient = F.floor((numerator - numerator % denominator) / denominator)
    hundredths = quotient.cast("double") * F.signum(s.cast("double"))
    exact = hundredths / F.lit(100.0)
    return F.when(n > 0, F.when(sums["rest"].isNull(), exact).otherwise(F.round(total(sums) / n, 2)))


def value_text(col: Column, dtype: str) -> Column:
    """Render a value as text: integers plainly, doubles in shortest round-trip form."""
    if dtype in ("double", "float"):
        return col.cast("double").cast("string")
    return col.cast("string")
