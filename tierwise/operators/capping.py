"""Percentile capping (winsorising) of model features.

Bounds are exact, linearly interpolated 2nd and 98th percentiles of each
feature, NULL and NaN ignored. Binary flags are capped like any other feature,
so a flag set in under 2% of rows collapses to 0. Clipping keeps NULL as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwise.functions.numeric import nan_to_null
from tierwise.operators.ranking import exact_quantiles
from tierwise.operators.scoring import FEATURES, clip

LOWER_PERCENTILE = 0.02
UPPER_PERCENTILE = 0.98

BOUNDS_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType(), False),
        T.StructField("lower", T.DoubleType(), True),
        T.StructField("upper", T.DoubleType(), True),
        T.StructField("is_binary", T.BooleanType(), False),
    ]
)


def fit_bounds(
    df: DataFrame,
    features: tuple[str, ...] | list[str] = FEATURES,
    lower: float = LOWER_PERCENTILE,
    upper: float = UPPER_PERCENTILE,
) -> dict[str, tuple[float | None, float | None]]:
    """Exact (lower, upper) percentile caps per feature, from one ranking pass."""
    q, _ = exact_quantiles(df, list(features), [lower, upper])
    return {f: (q[f][lower], q[f][upper]) for f in features}


def bounds_frame(
    spark: SparkSession, bounds: dict[str, tuple[float | None, float | None]]
) -> DataFrame:
    """The bounds as a small table; caps of exactly (0, 1) are flagged binary."""
    rows = [
        (f, lo, hi, lo is not None and hi is not None and lo == 0.0 and hi == 1.0)
        for f, (lo, hi) in bounds.items()
    ]
    return spark.createDataFrame(rows, BOUNDS_SCHEMA)


def approx_bounds(
    df: DataFrame,
    features: tuple[str, ...] | list[str] = FEATURES,
    lower: float = LOWER_PERCENTILE,
    upper: float = UPPER_PERCENTILE,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate caps per feature in one ``percentile_approx`` pass.

    Returns the bounds table (feature, lower, upper, is_binary); rank error is
    about m / accuracy for m values.
    """
    aggs = [
        F.percentile_approx(nan_to_null(f), [lower, upper], accuracy).alias(f"q{i}")
        for i, f in enumerate(features)
    ]
    wide = df.agg(*aggs)
    parts = []
    for i, f in enumerate(features):
        q = F.col(f"q{i}")
        parts.append(
            F.struct(
                F.lit(f).alias("feature"),
                q.getItem(0).cast("double").alias("lower"),
                q.getItem(1).cast("double").alias("upper"),
            )
        )
    return (
        wide.select(F.explode(F.array(*parts)).alias("b"))
        .select("b.*")
        .withColumn(
            "is_binary",
            F.coalesce((F.col("lower") == 0.0) & (F.col("upper") == 1.0), F.lit(False)),
        )
    )


def winsorize(
    df: DataFrame,
    bounds: dict[str, tuple[float | None, float | None]],
) -> DataFrame:
    """Clip each bounded column present in ``df``; other columns pass through.

    Bounded columns become double with NaN as NULL. Clipping twice equals
    clipping once.
    """
    cols = []
    for name in df.columns:
        if name in bounds:
            lo, hi = bounds[name]
            cols.append(clip(nan_to_null(F.col(name)), lo, hi).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)
