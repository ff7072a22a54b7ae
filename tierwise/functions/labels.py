"""Business labels: campaign tiers, lift bands and score-driver names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Campaign tiers in business order, with the deciles each one takes:
# decile 1 is Priority, 2-3 High Reach, 4-6 Broad Reach, 7-10 Suppress.
TIER_NAMES = ("Priority", "High Reach", "Broad Reach", "Suppress")
TIER_DECILES = {
    "Priority": (1,),
    "High Reach": (2, 3),
    "Broad Reach": (4, 5, 6),
    "Suppress": (7, 8, 9, 10),
}

# Display names of the three score drivers (feature groups), in tie-break order.
DRIVER_LABELS = {
    "base": "Customer Health Score",
    "seasonal": "Seasonal Return Signal",
    "momentum": "Recent Activity Signal",
}

# Share columns of the scored table, one per feature group.
SHARE_COLUMNS = {
    "base": "base_score_contribution_pct",
    "seasonal": "recent_behavior_contribution_pct",
    "momentum": "momentum_contribution_pct",
}

# Planning baseline conversion rate used by the dashboard-style lift figures.
PLANNING_BASELINE = 0.073
# Lift ratio at or above this is "above"; at or below LIFT_BELOW is "below".
LIFT_ABOVE = 1.05
LIFT_BELOW = 0.95


def campaign_tier(decile: Column | str) -> Column:
    """Map a decile to its tier name; NULL or out-of-range deciles give NULL.

    A lookup in a literal array indexed by the decile, so the decile is
    referenced once however the optimizer inlines it.
    """
    d = F.col(decile) if isinstance(decile, str) else decile
    by_decile = {k: name for name, ks in TIER_DECILES.items() for k in ks}
    names = F.array(*[F.lit(by_decile[k]) for k in range(1, 11)])
    return F.when(d.between(1, 10), F.try_element_at(names, d.cast("int")))


def tier_rank(tier: Column | str) -> Column:
    """Business rank of a tier name (Priority 1 .. Suppress 4), NULL for others."""
    t = F.col(tier) if isinstance(tier, str) else tier
    return F.array_position(F.array(*[F.lit(n) for n in TIER_NAMES]), t).cast("int")


def lift_ratio(rate: Column, baseline: float) -> Column:
    """Rate over a fixed baseline, or 1.0 when the baseline is not positive."""
    if baseline <= 0:
        return F.lit(1.0)
    return rate.cast("double") / F.lit(float(baseline))


def lift_band(ratio: Column) -> Column:
    """'above', 'below' or 'neutral' for a lift ratio (NULL stays NULL)."""
    return (
        F.when(ratio >= F.lit(LIFT_ABOVE), F.lit("above"))
        .when(ratio <= F.lit(LIFT_BELOW), F.lit("below"))
        .when(ratio.isNotNull(), F.lit("neutral"))
    )
