"""Exact rounding of decimal means.

Snapshot metrics are exact decimals with six fractional digits. A mean rounded half away
from zero must not go through a double, and must not be rounded twice (Spark's decimal
``avg`` stops at ten fractional digits, which can move a value sitting just below a half
once a group holds more than twenty thousand rows). The helpers here compute the rounded
mean from the exact sum and count with integer arithmetic, so the result is exact for any
group size. They work both as aggregate finishers and over window frames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SOURCE_SCALE = 6
_INT = "decimal(38,0)"


def rounded_mean(total: Column, count: Column, scale: int) -> Column:
    """``round(total / count, scale)`` half away from zero, exactly, as decimal(18, scale).

    ``total`` is the exact sum of decimal(18,6) values and ``count`` the number of non-null
    values summed. Null when ``count`` is zero.
    """
    units = (total * F.lit(10**SOURCE_SCALE)).cast(_INT)
    step = (count * F.lit(10 ** (SOURCE_SCALE - scale))).cast(_INT)
    num = (F.abs(units) * 2 + step).cast(_INT)
    den = (step * 2).cast(_INT)
    quotient = ((num - F.pmod(num, den)) / den).cast(_INT)
    signed = F.when(units < 0, -quotient).otherwise(quotient)
    value = (signed / F.lit(10**scale)).cast(f"decimal(18,{scale})")
    return F.when(count > 0, value)


def mean_parts(value: Column) -> tuple[Column, Column]:
    """Sum and non-null count of a decimal column, for :func:`rounded_mean`."""
    return F.sum(value.cast("decimal(38,6)")), F.count(value)


def exact_mean(value: Column, scale: int) -> Column:
    """Aggregate: exact mean of a decimal column rounded half away from zero."""
    total, count = mean_parts(value)
    return rounded_mean(total, count, scale)


def half_even_text(value: Column, scale: int, missing: str = "n/a") -> Column:
    """Decimal rounded half to even and printed with ``scale`` places; ``missing`` if null."""
    return F.coalesce(F.bround(value, scale).cast(f"decimal(18,{scale})").cast("string"), F.lit(missing))
