"""Money and rate expressions.

Money stays DECIMAL inside a job so sums are exact and independent of partition
order; it becomes DOUBLE only in report columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_cents(c) -> Column:
    """Round a decimal amount to cents, half to even."""
    return F.bround(_col(c), 2)


def as_double(c) -> Column:
    return _col(c).cast("double")


def rate(numerator, denominator) -> Column:
    """100 x numerator / denominator rounded half to even to 2 places; null when the
    denominator is 0 or null."""
    x = F.try_divide(as_double(numerator) * F.lit(100.0), as_double(denominator))
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def shares_rate(part, total) -> Column:
    """Share of part in total as a rounded percentage, 0 unless the total is positive."""
    return F.when(as_double(total) > 0, rate(part, total)).otherwise(F.lit(0.0))
