"""Column expressions shared by the operators."""

from tierwise.functions.numeric import (
    nan_to_null,
    round_half_even,
    safe_divide,
)
from tierwise.functions.hashing import seeded_key
from tierwise.functions.labels import (
    DRIVER_LABELS,
    TIER_NAMES,
    campaign_tier,
    lift_band,
    lift_ratio,
    tier_rank,
)

__all__ = [
    "DRIVER_LABELS",
    "TIER_NAMES",
    "campaign_tier",
    "lift_band",
    "lift_ratio",
    "nan_to_null",
    "round_half_even",
    "safe_divide",
    "seeded_key",
    "tier_rank",
]
