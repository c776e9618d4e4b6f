"""Exact decimal arithmetic for money and ratios.

Spark's decimal division keeps only six fractional digits before a later
``round`` rounds again, which can move a result by one cent. The helpers here
turn both operands into whole numbers (cents or counts) and round the ratio
once with integral division, so every ratio is rounded exactly once, half
away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_units(c: Column | str, scale: int) -> Column:
    """A decimal with ``scale`` fractional digits as a whole number of its smallest unit."""
    return (_col(c) * F.lit(10**scale)).cast(WHOLE)


def round_ratio(
    numerator: Column | str,
    denominator: Column | str,
    num_scale: int = 0,
    den_scale: int = 0,
    scale: int = 2,
    precision: int = 38,
) -> Column:
    """numerator / denominator rounded once, half away from zero, to ``scale`` digits.

    ``num_scale`` and ``den_scale`` are the number of fractional digits of the
    operands (2 for money, 0 for counts). The result is NULL when either side
    is NULL or the denominator is not positive.
    """
    shift = scale + den_scale - num_scale
    if shift < 0:
        raise ValueError("result scale must not be below the numerator's scale minus the denominator's")
    n = as_units(numerator, num_scale) * F.lit(10**shift).cast(WHOLE)
    d = as_units(denominator, den_scale)
    units = F.signum(n).cast("long") * F.call_function(
        "div", F.abs(n) * F.lit(2) + d, d * F.lit(2)
    )
    value = (units.cast(WHOLE) / F.lit(10**scale)).cast(f"decimal({precision},{scale})")
    return F.when(d > 0, value)


def exact_mean(values: Column | str, value_scale: int = 2, scale: int = 2, precision: int = 38) -> Column:
    """Aggregate: mean of the non-NULL values, rounded once half away from zero."""
    return round_ratio(F.sum(values), F.count(values), value_scale, 0, scale, precision)
