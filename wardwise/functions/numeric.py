"""Exact decimal means and rounding as aggregate expressions.

Spark's ``avg`` of an integer is a double and rounding a decimal mean can round
twice.  These helpers build the mean from the exact sum and count and round
once, half away from zero, with integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integral_divide(a: Column, b: Column) -> Column:
    """``a div b``: exact division truncated toward zero, as a bigint."""
    return F.call_function("div", a, b)


def rounded_ratio(total: Column, count: Column, decimals: int, out_type: str) -> Column:
    """round(total / count, decimals), half away from zero; NULL when count is 0 or NULL.

    ``total`` is an integer or a decimal with scale at most ``decimals``.
    """
    scaled = total.cast("decimal(38,6)") * F.lit(10**decimals).cast("decimal(20,0)")
    magnitude = F.abs(scaled)
    den = count.cast("decimal(20,0)")
    quotient = integral_divide(magnitude * 2 + den, den * 2)
    signed = F.when(scaled < 0, -quotient).otherwise(quotient)
    value = signed.cast("decimal(38,0)") / F.lit(10**decimals).cast("decimal(20,0)")
    return F.when(count > 0, value).cast(out_type)


def exact_mean(values: Column | str, decimals: int, out_type: str) -> Column:
    """Mean of the non-NULL values, rounded half away from zero to ``decimals``."""
    v = _c(values)
    return rounded_ratio(F.sum(v), F.count(v), decimals, out_type)


def weighted_mean(values: Column | str, weight: Column | str, decimals: int, out_type: str) -> Column:
    """Mean over rows repeated ``weight`` times, computed from a pre-aggregated input."""
    v, w = _c(values), _c(weight)
    return rounded_ratio(F.sum(v * w), F.sum(F.when(v.isNotNull(), w).otherwise(0)), decimals, out_type)


def truncated_mean(values: Column | str) -> Column:
    """Integer mean truncated toward zero (10 and 15 give 12); NULL over nothing."""
    v = _c(values)
    n = F.count(v)
    return F.when(n > 0, integral_divide(F.sum(v), n)).cast("int")
