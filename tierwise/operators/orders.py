"""Order history: current order state and purchase features.

Order loads arrive more than once: exact re-deliveries, and corrections that
load the same ``order_id`` again later with new amounts. The current state of
an order is its load with the greatest ``loaded_at``. It is picked with a
``max`` over a struct led by ``loaded_at``, a partially aggregated group-by,
so an order (or a customer) with very many loads is reduced map-side instead
of being gathered into one window partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Campaign window of the warehouse extract (inclusive).
CAMPAIGN_START = dt.date(2026, 4, 1)
CAMPAIGN_END = dt.date(2026, 4, 30)


def latest_loads(
    rows: DataFrame, key: str | list[str] = "order_id", order_col: str = "loaded_at"
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``, all columns unchanged.

    Rows equal in (key, order_col) are copies, so any of them may be kept;
    the remaining columns break ties deterministically.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in rows.columns if c not in (*keys, order_col)]
    best = rows.groupBy(*keys).agg(
        F.max(F.struct(F.col(order_col).alias(order_col), *[F.col(c) for c in others])).alias("__r")
    )
    return best.select(
        *[F.col(c) if c in keys else F.col(f"__r.{c}").alias(c) for c in rows.columns]
    )


def _within(date: F.Column, start: dt.date, end: dt.date, months_back: int) -> F.Column:
    lo = F.add_months(F.lit(start), -months_back)
    hi = F.add_months(F.lit(end), -months_back)
    return date.between(lo, hi)


def _month_before(date: F.Column, start: dt.date, k: int) -> F.Column:
    first = F.add_months(F.lit(start), -k)
    last = F.date_sub(F.add_months(F.lit(start), -k + 1), 1)
    return date.between(first, last)


PURCHASE_FLAGS = (
    "purchased_same_period_1yr_ago",
    "purchased_same_period_2yr_ago",
    "purchased_month_minus_1",
    "purchased_month_minus_2",
    "purchased_month_minus_3",
)


def _window_figures(start: dt.date, end: dt.date) -> dict[str, F.Column]:
    """Aggregates over a customer's orders that describe one campaign window."""
    d = F.col("order_date")
    before, inside = d < F.lit(start), d.between(F.lit(start), F.lit(end))
    value = F.col("merchandise_amount") + F.col("shipping_amount")
    periods = [_within(d, start, end, 12), _within(d, start, end, 24)]
    periods += [_month_before(d, start, k) for k in (1, 2, 3)]

    def flag(cond: F.Column) -> F.Column:
        return F.max(F.when(cond, F.lit(1)).otherwise(F.lit(0)))

    return {name: flag(period) for name, period in zip(PURCHASE_FLAGS, periods)} | {
        "total_orders_lifetime": F.count(F.when(before, F.lit(1))),
        "lifetime_value": F.sum(F.when(before, value)),
        "last_before": F.max(F.when(before, d)),
        "purchased_in_campaign": flag(inside),
        "campaign_revenue": F.sum(F.when(inside, value)),
    }


def purchase_features(
    customers: DataFrame,
    orders: DataFrame,
    window_start: dt.date = CAMPAIGN_START,
    window_end: dt.date = CAMPAIGN_END,
    with_revenue: bool = False,
) -> DataFrame:
    """The model's purchase flags, lifetime figures and real campaign label per customer.

    Orders are dated loads, each ``order_id`` once at its latest load. Flags:
    any order in the window one and two years earlier, in each of the three
    months before the window's first day, and in the window itself (the label).
    Lifetime count, value (merchandise plus shipping, orders with a missing
    amount skipped) and days since the last order cover orders before the
    window. Every customer of the master gets a row; customers without orders
    get zeros and NULLs. ``with_revenue`` adds the value of the window's orders.
    """
    dated = latest_loads(orders.where(F.col("order_date").isNotNull()))
    figures = _window_figures(window_start, window_end)
    per_customer = dated.groupBy("enterprise_id").agg(*[c.alias(name) for name, c in figures.items()])
    ids = customers.where(F.col("enterprise_id").isNotNull()).select("enterprise_id").distinct()
    return ids.join(per_customer, "enterprise_id", "left").select(
        "enterprise_id",
        *[F.coalesce(F.col(f), F.lit(0)).cast("int").alias(f) for f in PURCHASE_FLAGS],
        F.coalesce(F.col("total_orders_lifetime"), F.lit(0)).cast("long").alias("total_orders_lifetime"),
        F.col("lifetime_value").cast("decimal(23,2)").alias("lifetime_value"),
        F.datediff(F.lit(window_start), F.col("last_before")).cast("int").alias("days_since_last_order"),
        F.coalesce(F.col("purchased_in_campaign"), F.lit(0)).cast("int").alias("purchased_in_campaign"),
        *([F.col("campaign_revenue").cast("decimal(23,2)")] if with_revenue else []),
    )


def features_of_windows(
    customers: DataFrame, orders: DataFrame, windows: Sequence[tuple[str, dt.date, dt.date]]
) -> DataFrame:
    """Purchase flags, earlier orders and label per campaign and customer who ordered before it.

    ``windows`` holds (campaign_id, first day, last day). The orders are reduced once,
    with the figures of every window side by side, however many campaigns there are.
    """
    per_window = []
    for campaign, start, end in windows:
        figures = _window_figures(start, end)
        kept = [figures[c].alias(c) for c in (*PURCHASE_FLAGS, "total_orders_lifetime", "purchased_in_campaign")]
        per_window.append(F.struct(F.lit(campaign).alias("campaign_id"), *kept))
    dated = latest_loads(orders.where(F.col("order_date").isNotNull()))
    return (
        dated.groupBy("enterprise_id")
        .agg(F.array(*per_window).alias("windows"))
        .join(customers.select("enterprise_id"), "enterprise_id", "left_semi")
        .select("enterprise_id", F.inline("windows"))
        .where("total_orders_lifetime > 0")
    )


def merge_latest(
    current: DataFrame | None,
    batch: DataFrame,
    key: str | list[str] = "order_id",
    order_col: str = "loaded_at",
) -> DataFrame:
    """The target after upserting ``batch``: one row per key, latest load wins.

    Idempotent (applying a batch twice changes nothing), commutative over
    batches (order of arrival does not matter), and an older load arriving
    after a newer one never replaces it.
    """
    rows = batch if current is None else current.unionByName(batch.select(*current.columns))
    return latest_loads(rows, key, order_col)


def on_time(rows: DataFrame, days: int = 30) -> DataFrame:
    """Loads that arrived before the end of ``order_date + days`` (UTC).

    Compared in epoch seconds, so the session time zone cannot shift the
    cut-off.
    """
    cutoff = (F.unix_date(F.col("order_date")) + F.lit(days + 1)).cast("long") * F.lit(86400)
    return rows.where(
        F.col("order_date").isNotNull() & (F.unix_seconds(F.col("loaded_at")) < cutoff)
    )


def daily_orders(latest_on_time: DataFrame) -> DataFrame:
    """Per order date: distinct orders and the value of their latest on-time loads.

    ``latest_on_time`` holds one row per (order_date, order_id). Orders with
    a missing amount add nothing to the value (0.00 when all are skipped).
    """
    value = F.col("merchandise_amount") + F.col("shipping_amount")
    return latest_on_time.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.coalesce(F.sum(value), F.lit(0)).cast("decimal(23,2)").alias("order_value"),
    )
