"""Exact ranks, order statistics and quantiles at cluster scale.

Exact quantiles need the position of values in sorted order. Sorting a whole
column into one task, or a window without a partition, does not scale, and
Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer. Instead:

1. values are split into ordered buckets, either on a fixed grid (when the
   value range is known) or at approximate cut points from one
   ``percentile_approx`` pass, using ``Bucketizer`` (a JVM binary search);
2. the values are reduced to a histogram of distinct values per bucket with
   their counts (partial aggregation, so a value repeated in a third of all
   rows is one histogram row and never a hot task);
3. the bucket totals, at most ``len(cols) * (buckets + 1)`` rows, reach the
   driver, which turns them into bucket offsets;
4. a window within one (column, bucket) plus the bucket's offset gives each
   distinct value the exact number of values strictly below it. To find a
   given rank only the bucket that holds it is ranked.

Approximation only decides how work is split; every result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.functions.numeric import nan_to_null

DEFAULT_BUCKETS = 256
# Bucket width for probabilities rounded to 6 dp: under 1,000 distinct values per bucket.
SCORE_GRID = 1.0 / 1024


def _cut_splits(cuts: Iterable[float] | None) -> list[float]:
    finite = sorted({float(c) for c in (cuts or []) if c is not None and math.isfinite(c)})
    if not finite:
        finite = [0.0]
    return [-math.inf, *finite, math.inf]


@dataclass
class RankedValues:
    """Distinct values of some columns with exact counts and ranks.

    ``hist`` has one row per (column_name, bucket, value) with ``n`` (rows
    holding the value) and one sum per extra weight. ``totals`` maps
    (column, bucket) to the bucket's row count, distinct values and weight
    sums; buckets are value ranges in ascending order. ``counts`` maps a column
    to its number of non-NULL values.
    """

    hist: DataFrame
    totals: dict[str, list[tuple[int, int, int, dict[str, int]]]]
    counts: dict[str, int]
    weights: tuple[str, ...] = ()

    def unpersist(self) -> None:
        self.hist.unpersist()

    def _offsets(self, col: str) -> list[tuple[int, int, int]]:
        """(bucket, rows before the bucket, rows in the bucket) in bucket order."""
        out, before = [], 0
        for bucket, n, _, _ in self.totals.get(col, []):
            out.append((bucket, before, n))
            before += n
        return out

    def _ranked(self, hist: DataFrame) -> DataFrame:
        """Every histogram row with exact running totals below it.

        Bucket offsets come from a window over the bucket totals (at most one
        row per bucket and column, broadcast), and running totals within a
        bucket from a window partitioned by (column, bucket).
        """
        measures = ["n", *self.weights]
        totals = hist.groupBy("column_name", "bucket").agg(
            *[F.sum(m).alias(f"t_{m}") for m in measures]
        )
        before_bucket = (
            Window.partitionBy("column_name")
            .orderBy("bucket")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = totals.select(
            "column_name",
            "bucket",
            *[
                F.coalesce(F.sum(f"t_{m}").over(before_bucket), F.lit(0)).alias(f"o_{m}")
                for m in measures
            ],
        )
        before_value = (
            Window.partitionBy("column_name", "bucket")
            .orderBy("value")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return hist.join(F.broadcast(offsets), ["column_name", "bucket"]).select(
            "column_name",
            "value",
            *measures,
            *[
                (
                    F.col(f"o_{m}") + F.coalesce(F.sum(m).over(before_value), F.lit(0))
                ).alias(f"{m}_below")
                for m in measures
            ],
        )

    @property
    def frame(self) -> DataFrame:
        """Every distinct value with ``n``, ``n_below`` and each weight and its ``_below``."""
        return self._ranked(self.hist)

    def _refine(self, part: DataFrame, lo_rank: int, ranks, limit: int, fanout: int):
        """Cut an oversized bucket at approximate quantiles of its distinct values.

        Returns (piece, offset, ranks) triples whose pieces each hold at most
        ``limit`` distinct values (or a single value), reading only the persisted
        histogram rows of that bucket.
        """
        probs = [i / fanout for i in range(1, fanout)]
        cuts = part.agg(F.percentile_approx("value", probs, 10 * fanout)).first()[0]
        sub = (
            Bucketizer(
                splits=_cut_splits(cuts), inputCol="value", outputCol="__sub", handleInvalid="keep"
            )
            .transform(part)
            .withColumn("__sub", F.col("__sub").cast("int"))
        )
        totals = sorted(
            (int(r["__sub"]), int(r["t"]), int(r["d"]))
            for r in sub.groupBy("__sub")
            .agg(F.sum("n").alias("t"), F.count(F.lit(1)).alias("d"))
            .collect()
        )
        out = []
        start = lo_rank
        for b, n, d in totals:
            inside = [r for r in ranks if start <= r < start + n]
            if inside:
                piece = sub.where(F.col("__sub") == F.lit(b)).drop("__sub")
                if d > limit and len(totals) > 1:
                    out += self._refine(piece, start, inside, limit, fanout)
                else:
                    out.append((piece, start, inside))
            start += n
        return out

    def rows_at(
        self,
        requests: Mapping[str, Iterable[int]],
        max_bucket_values: int = 2_000_000,
        fanout: int = 256,
    ) -> dict[tuple[str, int], dict]:
        """Histogram rows holding the given 0-based ranks, keyed by (column, rank).

        Each result carries ``value``, ``n`` and ``n_below``. The bucket of each
        rank is known from the bucket totals, so only those buckets are ranked,
        in one window partitioned by bucket, and only the matching rows (one per
        requested rank) reach the driver. A bucket with more than
        ``max_bucket_values`` distinct values is cut again first, so no window
        partition grows with the data.
        """
        spark = self.hist.sparkSession
        simple, refined = [], []
        for col, ranks in requests.items():
            ranks = sorted({int(r) for r in ranks})
            start = 0
            for bucket, n, d, _ in self.totals.get(col, []):
                inside = [r for r in ranks if start <= r < start + n]
                if inside:
                    if d > max_bucket_values:
                        part = self.hist.where(
                            (F.col("column_name") == F.lit(col)) & (F.col("bucket") == F.lit(bucket))
                        ).select("value", "n")
                        for piece, offset, sub_ranks in self._refine(
                            part, start, inside, max_bucket_values, fanout
                        ):
                            refined.append((col, piece, offset, sub_ranks))
                    else:
                        simple += [(col, bucket, start, r) for r in inside]
                start += n
        frames = []
        if simple:
            wanted = spark.createDataFrame(
                simple, "column_name string, bucket int, offset long, rank long"
            )
            buckets = wanted.select("column_name", "bucket", "offset").distinct()
            within = (
                Window.partitionBy("column_name", "bucket")
                .orderBy("value")
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            ranked = self.hist.join(F.broadcast(buckets), ["column_name", "bucket"]).select(
                "column_name",
                "bucket",
                "value",
                "n",
                (F.col("offset") + F.coalesce(F.sum("n").over(within), F.lit(0))).alias("n_below"),
            )
            frames.append(
                ranked.join(F.broadcast(wanted.drop("offset")), ["column_name", "bucket"])
                .where(
                    (F.col("n_below") <= F.col("rank"))
                    & (F.col("n_below") + F.col("n") > F.col("rank"))
                )
                .select("column_name", "rank", "value", "n", "n_below")
            )
        for col, piece, offset, sub_ranks in refined:
            # One refined piece holds at most max_bucket_values distinct values,
            # so ranking it in a single window partition is bounded.
            ordered = Window.orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
            wanted = spark.createDataFrame([(r,) for r in sub_ranks], "rank long")
            ranked = piece.select(
                "value",
                "n",
                (F.lit(offset) + F.coalesce(F.sum("n").over(ordered), F.lit(0))).alias("n_below"),
            )
            frames.append(
                ranked.join(F.broadcast(wanted), (F.col("n_below") <= F.col("rank"))
                            & (F.col("n_below") + F.col("n") > F.col("rank")))
                .select(F.lit(col).alias("column_name"), "rank", "value", "n", "n_below")
            )
        out: dict[tuple[str, int], dict] = {}
        for frame in frames:
            for row in frame.collect():
                out[(row["column_name"], int(row["rank"]))] = {
                    "value": row["value"],
                    "n": row["n"],
                    "n_below": row["n_below"],
                }
        return out

    def values_at(self, requests: Mapping[str, Iterable[int]]) -> dict[tuple[str, int], float]:
        return {k: v["value"] for k, v in self.rows_at(requests).items()}

    def quantiles(self, probs: Iterable[float]) -> dict[str, dict[float, float | None]]:
        """Linearly interpolated quantiles of every column.

        With m values sorted as x[0..m-1], the p-quantile is
        x[j] + f * (x[j+1] - x[j]) where j + f = (m - 1) * p.
        Columns without values get NULL.
        """
        probs = list(probs)
        plan: dict[str, dict[float, tuple[int, int, float]]] = {}
        requests: dict[str, set[int]] = {}
        for col, m in self.counts.items():
            if m <= 0:
                continue
            plan[col] = {}
            for p in probs:
                pos = (m - 1) * p
                j = int(math.floor(pos))
                f = pos - j
                j = min(max(j, 0), m - 1)
                j1 = min(j + 1, m - 1)
                plan[col][p] = (j, j1, f)
                requests.setdefault(col, set()).update({j, j1})
        values = self.values_at(requests)
        result: dict[str, dict[float, float | None]] = {}
        for col in self.counts:
            result[col] = {}
            for p in probs:
                if col not in plan:
                    result[col][p] = None
                    continue
                j, j1, f = plan[col][p]
                lo = values[(col, j)]
                hi = values[(col, j1)]
                result[col][p] = lo if f == 0 else lo + f * (hi - lo)
        return result


def ranked_values(
    df: DataFrame,
    cols: list[str],
    weights: Mapping[str, Column] | None = None,
    buckets: int = DEFAULT_BUCKETS,
    grid: Mapping[str, float] | None = None,
) -> RankedValues:
    """Histogram the non-NULL values of ``cols`` (NaN counts as NULL) for exact ranking.

    ``grid`` gives a fixed bucket width for columns whose range is known (for
    scores in [0, 1] at 6 dp a width of 1/1024 bounds every bucket to under
    1,000 distinct values), which saves the approximate cut-point pass. Other
    columns are bucketed at ``percentile_approx`` cut points.

    The histogram is persisted; call ``unpersist()`` when done.
    """
    weights = dict(weights or {})
    grid = dict(grid or {})
    alias = {c: f"__v{i}" for i, c in enumerate(cols)}
    clean = df.select(
        *[nan_to_null(F.col(c)).alias(alias[c]) for c in cols],
        *[w.cast("long").alias(f"__w_{name}") for name, w in weights.items()],
    )
    bucket_cols = [f"__b{i}" for i in range(len(cols))]
    cut_cols = [c for c in cols if c not in grid]
    if cut_cols:
        probs = [i / buckets for i in range(1, buckets)]
        summary = clean.agg(
            *[
                F.percentile_approx(alias[c], probs, 10_000).alias(f"q{i}")
                for i, c in enumerate(cut_cols)
            ],
        ).first()
        splits = [_cut_splits(summary[f"q{i}"]) for i in range(len(cut_cols))]
        clean = Bucketizer(
            splitsArray=splits,
            inputCols=[alias[c] for c in cut_cols],
            outputCols=[bucket_cols[cols.index(c)] for c in cut_cols],
            handleInvalid="keep",
        ).transform(clean)
    for c in grid:
        clean = clean.withColumn(
            bucket_cols[cols.index(c)], F.floor(F.col(alias[c]) / F.lit(float(grid[c])))
        )

    stack_args = ", ".join(
        f"'{c}', {alias[c]}, CAST({b} AS INT)" for c, b in zip(cols, bucket_cols)
    )
    weight_names = [f"__w_{name}" for name in weights]
    long = clean.select(
        F.expr(f"stack({len(cols)}, {stack_args}) AS (column_name, value, bucket)"),
        *weight_names,
    ).where(F.col("value").isNotNull())

    hist = (
        long.groupBy("column_name", "bucket", "value")
        .agg(
            F.count(F.lit(1)).alias("n"),
            *[F.sum(w).alias(name) for w, name in zip(weight_names, weights)],
        )
        .persist()
    )
    total_rows = (
        hist.groupBy("column_name", "bucket")
        .agg(
            F.sum("n").alias("t"),
            F.count(F.lit(1)).alias("d"),
            *[F.sum(w).alias(f"t_{w}") for w in weights],
        )
        .collect()
    )
    totals: dict[str, list] = {c: [] for c in cols}
    for r in sorted(total_rows, key=lambda r: (r["column_name"], r["bucket"])):
        totals[r["column_name"]].append(
            (int(r["bucket"]), int(r["t"]), int(r["d"]), {w: int(r[f"t_{w}"] or 0) for w in weights})
        )
    counts = {c: sum(t[1] for t in totals[c]) for c in cols}
    return RankedValues(hist=hist, totals=totals, counts=counts, weights=tuple(weights))


def exact_quantiles(
    df: DataFrame,
    cols: list[str],
    probs: Iterable[float],
    buckets: int = DEFAULT_BUCKETS,
    grid: Mapping[str, float] | None = None,
) -> tuple[dict[str, dict[float, float | None]], dict[str, int]]:
    """Exact linearly interpolated quantiles of several columns, and their counts."""
    ranked = ranked_values(df, cols, buckets=buckets, grid=grid)
    try:
        return ranked.quantiles(probs), ranked.counts
    finally:
        ranked.unpersist()


def with_positions(
    df: DataFrame,
    order: list[Column],
    position_col: str = "list_position",
) -> DataFrame:
    """Number rows 1..n in ``order`` without pulling them into one partition.

    Spark's range-partitioned sort spreads the rows over many tasks; a column
    from ``monotonically_increasing_id`` taken before the sort is the last sort
    key, so even identical rows have distinct keys and a repeated row cannot pile
    up in one range. The sorted rows are checkpointed, which fixes their
    partition and order for the two passes that follow and survives lost
    executors: one pass counts rows per partition (a table of at most one row
    per partition), the other adds each partition's offset to the row's index
    within its partition.
    """
    from tierwise.sources.storage import checkpoint_root

    spark = df.sparkSession
    checkpoint_root(spark)
    tie = "__tie"
    sorted_rows = (
        df.withColumn(tie, F.monotonically_increasing_id())
        .orderBy(*order, F.col(tie))
        .drop(tie)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id puts the partition in the upper 31 bits and
    # the row's index within the partition in the lower 33 bits.
    index = F.col("__row") - F.shiftleft(F.col("__part").cast("long"), 33)
    sizes = sorted_rows.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "__part", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset")
    )
    return (
        sorted_rows.join(F.broadcast(offsets), "__part")
        .withColumn(position_col, (F.col("__offset") + index + F.lit(1)).cast("long"))
        .drop("__part", "__row", "__offset")
    )
