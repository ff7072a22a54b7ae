"""Logistic propensity scoring and score attribution as column expressions.

A model is an immutable value (features, groups, coefficients, intercept and
optional clip bounds) that compiles to plain column arithmetic, so scoring
needs neither MLlib nor a Python worker and stays inside whole-stage code
generation. It is row-local, so the same expressions score a stream.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.functions.labels import SHARE_COLUMNS
from tierwise.functions.numeric import nan_to_null, round_half_even

# Model features in coefficient order, and the group each belongs to.
FEATURES = (
    "base_propensity_score",
    "purchased_same_period_1yr_ago",
    "purchased_same_period_2yr_ago",
    "purchased_month_minus_1",
    "purchased_month_minus_2",
    "purchased_month_minus_3",
)
FEATURE_GROUPS = ("base", "seasonal", "seasonal", "momentum", "momentum", "momentum")
GROUP_ORDER = ("base", "seasonal", "momentum")
LABEL = "purchased_in_campaign"
SCORE_DIGITS = 6
SHARE_DIGITS = 1


@dataclass(frozen=True)
class ScoringModel:
    """Coefficients, intercept and optional per-feature clip bounds."""

    features: tuple[str, ...]
    groups: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float
    lower: tuple[float | None, ...] | None = None
    upper: tuple[float | None, ...] | None = None

    def __post_init__(self):
        k = len(self.features)
        if len(self.groups) != k or len(self.coefficients) != k:
            raise ValueError("features, groups and coefficients must have the same length")
        if self.lower is None:
            object.__setattr__(self, "lower", (None,) * k)
        if self.upper is None:
            object.__setattr__(self, "upper", (None,) * k)

    def with_bounds(self, bounds: dict[str, tuple[float | None, float | None]]) -> ScoringModel:
        """Copy with clip bounds; features missing from ``bounds`` are not clipped."""
        lower = tuple(bounds.get(f, (None, None))[0] for f in self.features)
        upper = tuple(bounds.get(f, (None, None))[1] for f in self.features)
        return replace(self, lower=lower, upper=upper)

    def without_bounds(self) -> ScoringModel:
        return replace(self, lower=None, upper=None)

    def with_intercept(self, intercept: float) -> ScoringModel:
        return replace(self, intercept=float(intercept))

    def group_features(self, group: str) -> list[int]:
        return [i for i, g in enumerate(self.groups) if g == group]


# The fixed campaign model: the coefficients the campaign label was planned with.
# Intercept -3.784; base_propensity_score 0.0068 (base);
# purchased_same_period_1yr_ago 1.037 and purchased_same_period_2yr_ago 0.704 (seasonal);
# purchased_month_minus_1 0.821, _2 0.560 and _3 0.463 (momentum).
FIXED_MODEL = ScoringModel(
    features=FEATURES,
    groups=FEATURE_GROUPS,
    coefficients=(0.0068, 1.037, 0.704, 0.821, 0.560, 0.463),
    intercept=-3.784,
)


def clip(value: Column, lower: float | None, upper: float | None) -> Column:
    """Clip to [lower, upper]; NULL stays NULL (``greatest``/``least`` would skip it)."""
    out = value
    if lower is not None and upper is not None:
        out = F.when(value < F.lit(float(lower)), F.lit(float(lower))).when(
            value > F.lit(float(upper)), F.lit(float(upper))
        ).otherwise(value)
    elif lower is not None:
        out = F.when(value < F.lit(float(lower)), F.lit(float(lower))).otherwise(value)
    elif upper is not None:
        out = F.when(value > F.lit(float(upper)), F.lit(float(upper))).otherwise(value)
    return out


def feature_values(model: ScoringModel, clip_features: bool = True) -> list[Column]:
    """The model's features as doubles, NaN as NULL, clipped to the model's bounds."""
    cols = []
    for i, f in enumerate(model.features):
        v = nan_to_null(F.col(f))
        if clip_features:
            v = clip(v, model.lower[i], model.upper[i])
        cols.append(v)
    return cols


def _any_null(values: list[Column]) -> Column:
    cond = None
    for v in values:
        c = v.isNull()
        cond = c if cond is None else cond | c
    return cond


def linear_score(model: ScoringModel, values: list[Column]) -> Column:
    """intercept + sum of coefficient * feature, summed in feature order."""
    total = None
    for b, v in zip(model.coefficients, values):
        term = F.lit(float(b)) * v
        total = term if total is None else total + term
    return total + F.lit(float(model.intercept))


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def group_contributions(model: ScoringModel, values: list[Column]) -> dict[str, Column]:
    """Signed sum of coefficient * feature within each group (intercept excluded)."""
    out = {}
    for g in GROUP_ORDER:
        total = None
        for i in model.group_features(g):
            term = F.lit(float(model.coefficients[i])) * values[i]
            total = term if total is None else total + term
        out[g] = total if total is not None else F.lit(0.0)
    return out


def absolute_total(contributions: dict[str, Column]) -> Column:
    total = None
    for g in GROUP_ORDER:
        a = F.abs(contributions[g])
        total = a if total is None else total + a
    return total


def group_shares(contributions: dict[str, Column], total: Column | None = None) -> dict[str, Column]:
    """Each group's |contribution| * 100 / sum of the absolute values, to 1 dp.

    Shares are rounded separately and need not total 100; all are 0 when the
    total is 0.
    """
    if total is None:
        total = absolute_total(contributions)
    shares = {}
    for g in GROUP_ORDER:
        raw = F.abs(contributions[g]) * F.lit(100.0) / total
        shares[g] = F.when(total == F.lit(0.0), F.lit(0.0)).otherwise(
            round_half_even(raw, SHARE_DIGITS)
        )
    return shares


def score_frame(
    df: DataFrame,
    model: ScoringModel = FIXED_MODEL,
    clip_features: bool = True,
    keep: list[str] | None = None,
) -> DataFrame:
    """Every per-row scoring output, computed in three small projections.

    Columns: ``keep`` (default: all input columns), the model features as
    scored (double, NaN as NULL, clipped to the model's bounds),
    ``linear_score``, ``score_raw``, ``predicted_score`` (6 dp, half to even),
    ``<group>_contribution`` and the three share columns. A row with any NULL
    or NaN feature gets NULL in every output. Each stage references the
    previous stage's columns, so no expression is duplicated into the next
    (which keeps the generated code small and each value computed once).
    """
    keep = list(df.columns) if keep is None else list(keep)
    keep = [k for k in keep if k not in model.features]
    names = [f"__x{i}" for i in range(len(model.features))]
    staged = df.select(
        *[F.col(k) for k in keep],
        *[v.alias(n) for v, n in zip(feature_values(model, clip_features), names)],
    )
    xs = [F.col(n) for n in names]
    staged = staged.select(
        "*",
        _any_null(xs).alias("__missing"),
        linear_score(model, xs).alias("__z"),
        *[c.alias(f"__c_{g}") for g, c in group_contributions(model, xs).items()],
    )
    contributions = {g: F.col(f"__c_{g}") for g in GROUP_ORDER}
    staged = staged.select(
        "*",
        absolute_total(contributions).alias("__total"),
        sigmoid(F.col("__z")).alias("__raw"),
    )
    shares = group_shares(contributions, F.col("__total"))
    missing = F.col("__missing")

    def guard(c: Column) -> Column:
        return F.when(missing, F.lit(None).cast("double")).otherwise(c)

    raw = F.col("__raw")
    return staged.select(
        *[F.col(k) for k in keep],
        *[F.col(n).alias(f) for n, f in zip(names, model.features)],
        guard(F.col("__z")).alias("linear_score"),
        guard(raw).alias("score_raw"),
        guard(round_half_even(raw, SCORE_DIGITS)).alias("predicted_score"),
        *[guard(contributions[g]).alias(f"{g}_contribution") for g in GROUP_ORDER],
        *[guard(shares[g]).alias(SHARE_COLUMNS[g]) for g in GROUP_ORDER],
    )


SHARE_COLS = [SHARE_COLUMNS[g] for g in GROUP_ORDER]


def score_rows(
    df: DataFrame,
    model: ScoringModel = FIXED_MODEL,
    clip_features: bool = True,
    keep: list[str] | None = None,
) -> DataFrame:
    """Per-row probability, rounded score and driver shares (no deciles).

    Columns: ``keep`` (default ``customer_id``), ``predicted_score``, the three
    shares, then the six features as scored (double). Row-local, so it also
    works on a streaming DataFrame.
    """
    keep = ["customer_id"] if keep is None else keep
    scored = score_frame(df, model, clip_features, keep)
    return scored.select(
        *[F.col(k) for k in keep],
        "predicted_score",
        *SHARE_COLS,
        *model.features,
    )
