"""Comparisons used by the trading signals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two averages of a flat series differ by rounding noise of about 1e-15
# relative; gaps at or below this relative size count as equality.
RELATIVE_TOLERANCE = 1e-12


def strictly_greater(a: Column, b: Column, tol: float = RELATIVE_TOLERANCE) -> Column:
    """``a > b`` beyond a relative tolerance; False when either side is NULL."""
    gap = a - b > F.lit(tol) * F.greatest(F.abs(a), F.abs(b))
    return F.coalesce(gap, F.lit(False))


def strictly_less(a: Column, b: Column, tol: float = RELATIVE_TOLERANCE) -> Column:
    return strictly_greater(b, a, tol)
