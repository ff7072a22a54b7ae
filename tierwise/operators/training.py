"""Training the class-balanced logistic propensity model.

Steps: an exact, seeded, stratified holdout split; percentile caps fitted on
the training rows only; balanced class weights; and a weighted L2-regularised
logistic regression from MLlib (a distributed L-BFGS, one aggregation over the
training rows per iteration).

The objective is ``C * sum(w_i * logloss_i) + 0.5 * |beta|^2`` with an
unpenalised intercept on unscaled features. MLlib minimises
``sum(w_i * logloss_i) / sum(w_i) + regParam / 2 * |beta|^2``, so the two agree
with ``regParam = 1 / (C * sum(w_i))``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.functions.hashing import seeded_key
from tierwise.functions.numeric import nan_to_null
from tierwise.operators.capping import fit_bounds, winsorize
from tierwise.operators.scoring import FEATURE_GROUPS, FEATURES, LABEL, ScoringModel

SPLIT_SEED = 42
HOLDOUT_FRACTION = 0.2
# Hex digits of the split key by which rows are counted at a time, and all its digits.
_KEY_PREFIX, _KEY_DIGITS = 3, 32
# Rows of a key range that are ranked in one task.
RANKED_ROWS = 1_000_000


def eligible_rows(
    df: DataFrame, features: tuple[str, ...] = FEATURES, label: str = LABEL
) -> DataFrame:
    """Rows whose features and label are all present and not NaN (features as double)."""
    cond = F.col(label).isNotNull()
    for f in features:
        cond = cond & nan_to_null(F.col(f)).isNotNull()
    return df.where(cond).withColumns({f: F.col(f).cast("double") for f in features})


@dataclass(frozen=True)
class SplitPlan:
    """Holdout quota per class for an exact stratified split."""

    class_sizes: dict[int, int]
    quotas: dict[int, int]

    @property
    def n(self) -> int:
        return sum(self.class_sizes.values())

    @property
    def n_holdout(self) -> int:
        return sum(self.quotas.values())

    def train_sizes(self) -> dict[int, int]:
        return {c: self.class_sizes[c] - self.quotas[c] for c in self.class_sizes}


def split_quotas(class_sizes: dict[int, int], fraction: float = HOLDOUT_FRACTION) -> SplitPlan:
    """Holdout sizes: ceil(fraction * n) in total, shared by largest remainder.

    Each class first gets floor(fraction * n_c); the rows left over go one each
    to the classes with the largest fractional parts, the smaller label first
    on a tie.
    """
    frac = Fraction(str(fraction))
    n = sum(class_sizes.values())
    total = math.ceil(frac * n)
    quotas = {c: math.floor(frac * m) for c, m in class_sizes.items()}
    left = total - sum(quotas.values())
    order = sorted(class_sizes, key=lambda c: (-(frac * class_sizes[c] - quotas[c]), c))
    for c in order[:left]:
        quotas[c] += 1
    return SplitPlan(dict(class_sizes), quotas)


def _boundary_ranges(
    keyed: DataFrame, label: str, fraction: float
) -> tuple[SplitPlan, dict[int, tuple[str, int]]]:
    """The split plan, and per class the key prefix in which its holdout ends.

    Beside the prefix stands how many holdout rows lie within it. Only counts per
    prefix reach the driver, at most ``16**_KEY_PREFIX`` per class; a range with too
    many rows to rank is cut again by further digits.
    """

    def counts(rows: DataFrame, length: int) -> dict[int, list[tuple[str, int]]]:
        found: dict[int, list[tuple[str, int]]] = {}
        prefix = F.substring("__key", 1, length)
        for r in rows.groupBy(F.col(label).alias("c"), prefix.alias("p")).count().collect():
            found.setdefault(int(r["c"]), []).append((r["p"], int(r["count"])))
        return {c: sorted(parts) for c, parts in found.items()}

    length = _KEY_PREFIX
    parts = counts(keyed, length)
    plan = split_quotas({c: sum(n for _, n in own) for c, own in parts.items()}, fraction)
    left = {c: q for c, q in plan.quotas.items() if q > 0}
    while left:
        ranges, largest = {}, 0
        for c, rest in left.items():
            for prefix, n in parts[c]:
                if rest <= n:
                    ranges[c], largest = (prefix, rest), max(largest, n)
                    break
                rest -= n
        if largest <= RANKED_ROWS or length >= _KEY_DIGITS:
            return plan, ranges
        length += _KEY_PREFIX
        parts = counts(keyed.where(_in_ranges(label, ranges)), length)
        left = {c: rest for c, (_, rest) in ranges.items()}
    return plan, {}


def _in_ranges(label: str, ranges: dict[int, tuple[str, int]]) -> Column:
    inside = F.lit(False)
    for c, (prefix, _) in ranges.items():
        inside = inside | ((F.col(label) == c) & F.col("__key").startswith(prefix))
    return inside


def stratified_split(
    df: DataFrame,
    id_col: str = "customer_id",
    label: str = LABEL,
    seed: int = SPLIT_SEED,
    fraction: float = HOLDOUT_FRACTION,
) -> tuple[DataFrame, SplitPlan]:
    """Exact seeded stratified split; adds ``split`` ('train' or 'holdout').

    Within each class rows are ordered by the hex MD5 of ``seed:split:id``, then
    by the other columns in table order (NULLs last); the first quota rows are
    the holdout.
    NULL ids come first. The order survives repartitioning and re-execution, unlike
    ``randomSplit``, and the sizes are exact, unlike ``sampleBy``.

    Only the last holdout row of each class is looked up, by ranking the small key
    range that holds it. It comes back as literals, so labelling the population is
    a projection without a shuffle. When copies of that very row fall on both
    sides, they are counted out anew.
    """
    cols = df.columns
    others = [c for c in cols if c not in (id_col, label)]
    keyed = df.withColumn("__key", F.coalesce(seeded_key(id_col, seed, "split"), F.lit("")))
    plan, ranges = _boundary_ranges(keyed, label, fraction)
    quota = F.lit(0)
    for c, (_, rest) in ranges.items():
        quota = F.when(F.col(label) == c, rest).otherwise(quota)
    before = (
        Window.partitionBy(label)
        .orderBy("__key", id_col, *[F.col(c).asc_nulls_last() for c in others])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_rows = (
        keyed.where(_in_ranges(label, ranges))
        .groupBy("__key", *cols)
        .agg(F.count(F.lit(1)).alias("__copies"))
        .withColumn("__left", quota - F.coalesce(F.sum("__copies").over(before), F.lit(0)))
        .where("__left > 0 AND __left <= __copies")
        .collect()
    )

    def place(values: dict[str, Column]) -> Column:
        """Comparable position of a row among those with its key, NULLs last."""
        return F.struct(values[id_col], *[x for c in others for x in (values[c].isNull(), values[c])])

    own = place({c: F.col(c) for c in cols})
    split, recounted = F.lit("train"), []
    for row in last_rows:
        values = {c: F.lit(row[c]).cast(df.schema[c].dataType) for c in cols}
        in_class, key, last = F.col(label) == row[label], F.col("__key"), place(values)
        ahead = (key < row["__key"]) | ((key == row["__key"]) & (own <= last))
        split = F.when(in_class, F.when(ahead, "holdout").otherwise("train")).otherwise(split)
        if row["__left"] < row["__copies"]:
            keyed = keyed.where(~(in_class & (key == row["__key"]) & (own == last)))
            copies = df.sparkSession.range(row["__copies"])
            side = F.when(F.col("id") < row["__left"], "holdout").otherwise("train")
            recounted.append(copies.select(*[v.alias(c) for c, v in values.items()], side.alias("split")))
    out = keyed.select(*cols, split.alias("split"))
    return reduce(DataFrame.unionByName, recounted, out), plan


def class_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Balanced weights: n_train / (2 * rows of the class), one row per label value."""
    per = train.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy())
    return per.select(
        label,
        "n_rows",
        (total.cast("double") / (F.lit(2.0) * F.col("n_rows"))).alias("weight"),
    ).orderBy(label)


@dataclass(frozen=True)
class FitResult:
    model: ScoringModel
    iterations: int
    objective_history: tuple[float, ...]


def fit_logistic(
    train: DataFrame,
    features: tuple[str, ...] = FEATURES,
    groups: tuple[str, ...] = FEATURE_GROUPS,
    label: str = LABEL,
    bounds: dict[str, tuple[float | None, float | None]] | None = None,
    c: float = 1.0,
    max_iter: int = 1000,
    tol: float = 1e-12,
) -> FitResult:
    """Class-balanced, L2-regularised logistic regression on clipped features.

    ``bounds`` (fitted on the same rows if not given) clip the features first;
    they are stored in the returned model so that scoring clips identically.
    """
    if bounds is None:
        bounds = fit_bounds(train, features)
    clipped = winsorize(train.select(*features, label), bounds)
    sizes = {int(r[0]): int(r[1]) for r in clipped.groupBy(label).count().collect()}
    n = sum(sizes.values())
    if n == 0:
        raise ValueError("no training rows")
    weight = {k: n / (2.0 * m) for k, m in sizes.items()}
    total_weight = sum(weight[k] * m for k, m in sizes.items())
    wexpr = None
    for k, w in weight.items():
        cond = F.col(label) == F.lit(k)
        wexpr = F.when(cond, F.lit(w)) if wexpr is None else wexpr.when(cond, F.lit(w))
    data = VectorAssembler(inputCols=list(features), outputCol="__features").transform(
        clipped.withColumn("__weight", wexpr).withColumn("__label", F.col(label).cast("double"))
    )
    lr = LogisticRegression(
        featuresCol="__features",
        labelCol="__label",
        weightCol="__weight",
        regParam=1.0 / (c * total_weight),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    )
    fitted = lr.fit(data)
    model = ScoringModel(
        features=tuple(features),
        groups=tuple(groups),
        coefficients=tuple(float(v) for v in fitted.coefficients.toArray()),
        intercept=float(fitted.intercept),
    ).with_bounds(bounds)
    summary = fitted.summary
    return FitResult(
        model=model,
        iterations=int(summary.totalIterations),
        objective_history=tuple(float(v) for v in summary.objectiveHistory),
    )


def coefficient_ranking(model_table: DataFrame) -> DataFrame:
    """Features by signed coefficient, largest first (ties by name).

    The model table has one row per feature, so ranking it in one partition is
    bounded by the number of features.
    """
    order = Window.orderBy(F.col("coefficient").desc(), F.col("feature").asc())
    return model_table.select(
        "feature",
        "coefficient",
        F.row_number().over(order).cast("int").alias("coefficient_rank"),
    ).orderBy("coefficient_rank")
