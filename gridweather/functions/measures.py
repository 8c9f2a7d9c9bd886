"""Unit conversion and exact rounding.

Weather measures arrive as integers in tenths.  Rounded outputs round half
away from zero on the exact value: weather aggregates sum integer tenths as
longs (cheap, inside whole-stage codegen) and divide once per group in
decimal arithmetic; demand values and already-rounded doubles are summed as
decimals.  No floating-point sum is ever rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type for demand values and already-rounded doubles.
FINE = "decimal(22,6)"
COUNT_DEC = "decimal(20,0)"


def tenths_to_unit(raw: Column) -> Column:
    """Raw integer tenths to the unit, as a double (exact decimal value)."""
    return raw / F.lit(10.0)


def as_fine(value: Column) -> Column:
    """A double holding a short decimal value, as an exact decimal."""
    return value.cast(FINE)


def half_up(value: Column, places: int) -> Column:
    """Round half away from zero to ``places`` and return a double.

    ``value`` should be a decimal column so the rounding sees the exact value.
    """
    return F.round(value, places).cast("double")


def exact_mean(value: Column, places: int | None = None) -> Column:
    """Aggregate: mean of the non-null decimal ``value``.

    The sum is exact and is divided once by the count, so rounding to
    ``places`` sees the exact mean.  Null when no value is present.
    """
    mean = F.try_divide(F.sum(value), F.count(value).cast(COUNT_DEC))
    if places is None:
        return mean.cast("double")
    return half_up(mean, places)


def exact_sum(value: Column, places: int | None = None) -> Column:
    """Aggregate: exact sum of a decimal column, optionally rounded."""
    total = F.sum(value)
    if places is None:
        return total.cast("double")
    return half_up(total, places)


def to_tenths(value: Column) -> Column:
    """A double holding a one-decimal value, as a long count of tenths."""
    return F.rint(value * F.lit(10.0)).cast("long")


def scaled_ratio(numerator: Column, denominator: Column, places: int | None = None) -> Column:
    """Exact quotient of two integer columns, rounded half away from zero.

    Both sides are whole numbers (sums and counts); the quotient is taken
    in decimal arithmetic once per row or group.  Null when the
    denominator is zero or null.
    """
    q = F.try_divide(numerator.cast(COUNT_DEC), denominator.cast(COUNT_DEC))
    if places is None:
        return q.cast("double")
    return half_up(q, places)


def completeness_score(*measures: Column) -> Column:
    """Number of non-null values among ``measures``."""
    score = F.lit(0)
    for m in measures:
        score = score + m.isNotNull().cast("int")
    return score


_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def parse_decimal_number(text: Column) -> Column:
    """A decimal number written as text, as a double; null when not a number.

    Null, empty, blank and non-numeric text such as ``n/a`` give null.
    Leading or trailing spaces around a number are tolerated.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_NUMBER), trimmed.try_cast("double"))
