"""Descriptive statistics of numeric columns (a distributed ``describe``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.functions.numeric import nan_to_null, round_half_even
from tierwise.operators.ranking import exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)


def describe(df: DataFrame, cols: list[str], digits: int = 3) -> DataFrame:
    """One row per column: n, mean, std (n - 1), min, q25, median, q75, max.

    NaN counts as NULL and NULLs are ignored. Quartiles are exact and linearly
    interpolated. Every statistic except n is rounded half to even.
    """
    clean = df.select(*[nan_to_null(F.col(c)).alias(c) for c in cols])
    quart, _ = exact_quantiles(clean, cols, QUARTILES)
    aggs = []
    for i, c in enumerate(cols):
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.avg(c).alias(f"mean{i}"),
            F.stddev_samp(c).alias(f"std{i}"),
            F.min(c).alias(f"min{i}"),
            F.max(c).alias(f"max{i}"),
        ]
    wide = clean.agg(*aggs)
    parts = []
    for i, c in enumerate(cols):
        q = quart[c]

        def lit(v):
            return F.lit(None).cast("double") if v is None else F.lit(float(v))

        parts.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").cast("long").alias("n"),
                F.col(f"mean{i}").cast("double").alias("mean"),
                F.when(F.col(f"n{i}") >= 2, F.col(f"std{i}")).cast("double").alias("std"),
                F.col(f"min{i}").cast("double").alias("min"),
                lit(q[0.25]).alias("q25"),
                lit(q[0.5]).alias("median"),
                lit(q[0.75]).alias("q75"),
                F.col(f"max{i}").cast("double").alias("max"),
            )
        )
    long = wide.select(F.explode(F.array(*parts)).alias("s")).select("s.*")
    stats = ["mean", "std", "min", "q25", "median", "q75", "max"]
    return long.select(
        "column_name",
        "n",
        *[round_half_even(F.col(s), digits).alias(s) for s in stats],
    )
