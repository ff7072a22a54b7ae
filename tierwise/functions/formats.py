"""Display formats for report exports. Jobs return numbers; format only for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierwise.functions.numeric import round_half_even


def percent(fraction: Column | str, digits: int = 1) -> Column:
    """A fraction as text like '29.5%' (half-even rounding; NULL stays NULL)."""
    c = F.col(fraction) if isinstance(fraction, str) else fraction
    return F.format_string(f"%.{digits}f%%", round_half_even(c * F.lit(100.0), digits))


def multiplier(ratio: Column | str, digits: int = 2) -> Column:
    """A ratio as text like '2.95x' (half-even rounding; NULL stays NULL)."""
    c = F.col(ratio) if isinstance(ratio, str) else ratio
    return F.format_string(f"%.{digits}fx", round_half_even(c, digits))
