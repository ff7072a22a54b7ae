"""Reproducible pseudo-random ordering keys.

Random draws in an audience or a split must not change when Spark re-runs a
task or repartitions its input, so the library never uses ``rand()`` for them.
Instead each row gets the lower-case hexadecimal MD5 of ``"{seed}:{purpose}:{id}"``.
Ordering by that text, then by the id, is a uniform random permutation that any
engine with MD5 can reproduce. Different purposes give independent orders.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_key(id_col: Column | str, seed: int, purpose: str) -> Column:
    """Hex MD5 of ``seed:purpose:id``; the id is rendered as decimal text."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.md5(F.concat(F.lit(f"{seed}:{purpose}:"), c.cast("string")))
