"""Numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column | str) -> Column:
    """Cast to double and turn NaN into NULL, so NaN never becomes a bound or a rank."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def round_half_even(col: Column | str, digits: int) -> Column:
    """Round like NumPy: scale by 10**digits, round half to even, unscale.

    Spark's ``round`` and ``bround`` work on the decimal expansion and disagree with
    this for values such as 1.015 at two places; ``rint`` on the scaled double
    matches the binary arithmetic used by array libraries.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """NULL instead of an error (ANSI mode) when the denominator is zero or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
