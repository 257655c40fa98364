"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, digits: int) -> Column:
    """Round to ``digits`` decimals by scaling and rounding half to even.

    This is the scale-then-``rint`` rule of NumPy, which Spark's ``round``
    (half up) and ``bround`` (decimal arithmetic) do not reproduce on doubles.
    """
    scale = float(10**digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def share(part: Column, whole: Column, digits: int, percent: bool = False) -> Column:
    """``part / whole``, or its percentage, rounded half to even to ``digits`` decimals.

    Both are whole numbers, and the one division comes after scaling, so a value exactly
    between two results is seen as such.
    """
    scale = 10**digits
    return F.rint(part * F.lit(scale * (100 if percent else 1)) / whole) / F.lit(float(scale))


def safe_double(col: Column) -> Column:
    """A double column with NaN turned into NULL (Spark counts NaN as present)."""
    return F.nanvl(col.cast("double"), F.lit(None).cast("double"))
