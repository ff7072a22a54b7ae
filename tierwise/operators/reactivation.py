"""The dormant high-value reactivation audience.

Orders that inflate lifetime value without consumer intent (auto-replenishment
payments, cancellations, subscription SKUs) are excluded, along with internal
and bulk order sources and suppressed customers. The remaining orders are
grouped per (customer, e-mail); established, valuable groups whose last order
falls 13 to 24 months before ``as_of`` qualify. Customers with a qualifying
e-mail on the newest opt-in safelist belong to the e-mail team; the rest are
sampled reproducibly, given their newest contact record, and split into a
test cell and a holdout.

Exclusions are anti joins (``NOT EXISTS`` semantics), so NULL keys on the
excluded side never remove anything.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.functions.hashing import seeded_key
from tierwise.operators.ranking import with_positions

# Internal and bulk order source codes, compared as exact text.
EXCLUDED_SOURCES = (
    "030", "100", "150", "430", "431", "391", "392", "393", "394",
    "348", "198", "008", "014", "058", "060", "074", "596", "600",
)
REPLENISHMENT_PAYMENT = "REP"
CANCEL_ADJUSTMENT = "Cancel"
MIN_ORDERS = 3
MIN_VALUE = 300
DORMANT_FROM_MONTHS = 24
DORMANT_TO_MONTHS = 13
SAMPLE_SIZE = 11211
TEST_SIZE = 10000
SEED = 42

CONTACT_COLUMNS = (
    "enterprise_id",
    "current_client_cust_id",
    "update_date",
    "first_name",
    "last_name",
    "address",
    "address_line_2",
    "city",
    "state_abbrev",
    "zip5",
)


def flagged_orders(payments: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Distinct (order_id, flag): 'replenishment' payments and 'cancelled' adjustments."""
    rep = payments.where(F.col("payment_type") == REPLENISHMENT_PAYMENT).select(
        "order_id", F.lit("replenishment").alias("flag")
    )
    cancelled = adjustments.where(F.col("adjustment_type") == CANCEL_ADJUSTMENT).select(
        F.col("original_order_id").alias("order_id"), F.lit("cancelled").alias("flag")
    )
    return rep.unionByName(cancelled).where(F.col("order_id").isNotNull()).distinct()


def subscription_orders(line_items: DataFrame, skus: DataFrame) -> DataFrame:
    """Distinct orders with a line whose SKU is sold on a subscription plan (exact match)."""
    plan_skus = skus.where(F.col("sku").isNotNull()).select("sku")
    return (
        line_items.where(F.col("sku").isNotNull())
        .join(plan_skus, "sku", "left_semi")
        .select("order_id")
        .where(F.col("order_id").isNotNull())
        .distinct()
    )


def excluded_orders(
    payments: DataFrame, adjustments: DataFrame, line_items: DataFrame, skus: DataFrame
) -> DataFrame:
    """Distinct order ids whose value must not count: flagged or subscription orders."""
    return (
        flagged_orders(payments, adjustments)
        .select("order_id")
        .unionByName(subscription_orders(line_items, skus))
        .distinct()
    )


def consumer_orders(orders: DataFrame, codes: Sequence[str] = EXCLUDED_SOURCES) -> DataFrame:
    """Order rows from consumer channels: a present source that is not an excluded code."""
    return orders.where(F.col("order_source").isNotNull() & ~F.col("order_source").isin(*codes))


def drop_excluded_orders(orders: DataFrame, excluded: DataFrame) -> DataFrame:
    return orders.join(excluded.select("order_id"), "order_id", "left_anti").select(
        *orders.columns
    )


def apply_suppression(rows: DataFrame, suppressed: DataFrame) -> DataFrame:
    """Rows whose customer is not on the do-not-contact list."""
    return rows.join(suppressed.select("enterprise_id"), "enterprise_id", "left_anti").select(
        *rows.columns
    )


def order_groups(
    orders: DataFrame,
    excluded: DataFrame,
    suppressed: DataFrame,
    codes: Sequence[str] = EXCLUDED_SOURCES,
) -> DataFrame:
    """All (customer, e-mail) groups of order rows, with what each exclusion step leaves of them.

    ``n_orders``, ``lifetime_value`` and ``last_order`` cover the kept rows only, those of
    consumer channels that are not excluded; ``suppressed`` marks customers on the
    do-not-contact list. So one pass over the orders serves the audience and its funnel.
    """
    flagged = orders.join(
        excluded.select("order_id").distinct().withColumn("__excluded", F.lit(True)), "order_id", "left"
    )
    consumer = F.col("order_source").isNotNull() & ~F.col("order_source").isin(*codes)
    kept = consumer & F.col("__excluded").isNull()
    groups = flagged.groupBy("enterprise_id", "email_address").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count_if(consumer).alias("consumer_rows"),
        F.count_if(kept).alias("n_orders"),
        F.sum(F.when(kept, F.col("merchandise_amount") + F.col("shipping_amount"))).alias("lifetime_value"),
        F.max(F.when(kept, F.col("order_date"))).alias("last_order"),
    )
    listed = suppressed.select("enterprise_id").distinct().withColumn("suppressed", F.lit(True))
    return groups.join(listed, "enterprise_id", "left").withColumn(
        "suppressed", F.coalesce("suppressed", F.lit(False))
    )


def order_stage_counts(groups: DataFrame) -> DataFrame:
    """Order rows surviving each exclusion step, from ``order_groups``.

    One row: all rows, consumer-channel rows, those not excluded, and those
    whose customer is not suppressed.
    """
    def total(rows):
        return F.coalesce(F.sum(rows), F.lit(0))

    return groups.agg(
        total(F.col("order_rows")).alias("order_rows"),
        total(F.col("consumer_rows")).alias("consumer_rows"),
        total(F.col("n_orders")).alias("kept_rows"),
        total(F.when(~F.col("suppressed"), F.col("n_orders"))).alias("unsuppressed_rows"),
    )


def dormant_condition(
    as_of: dt.date | str,
    min_orders: int = MIN_ORDERS,
    min_value: float = MIN_VALUE,
    from_months: int = DORMANT_FROM_MONTHS,
    to_months: int = DORMANT_TO_MONTHS,
) -> Column:
    """Groups with enough orders and value whose last order falls in the dormancy window."""
    as_of_col = F.lit(as_of).cast("date")
    return (
        (F.col("n_orders") >= min_orders)
        & (F.col("lifetime_value") > F.lit(str(min_value)).cast("decimal(38,2)"))
        & F.col("last_order").between(
            F.add_months(as_of_col, -from_months), F.add_months(as_of_col, -to_months)
        )
    )


def qualified_groups(
    kept_orders: DataFrame,
    as_of: dt.date | str,
    min_orders: int = MIN_ORDERS,
    min_value: float = MIN_VALUE,
    from_months: int = DORMANT_FROM_MONTHS,
    to_months: int = DORMANT_TO_MONTHS,
) -> DataFrame:
    """Qualifying (customer, e-mail) groups with their order count and last order date."""
    value = F.col("merchandise_amount") + F.col("shipping_amount")
    groups = kept_orders.groupBy("enterprise_id", "email_address").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum(value).alias("lifetime_value"),
        F.max("order_date").alias("last_order"),
    )
    return groups.where(dormant_condition(as_of, min_orders, min_value, from_months, to_months))


def dormant_high_value(
    kept_orders: DataFrame,
    as_of: dt.date | str,
    min_orders: int = MIN_ORDERS,
    min_value: float = MIN_VALUE,
    from_months: int = DORMANT_FROM_MONTHS,
    to_months: int = DORMANT_TO_MONTHS,
) -> DataFrame:
    """(enterprise_id, email_address, lifetime_value) groups that qualify.

    Every row counts as an order, repeated loads included; value sums
    merchandise plus shipping over rows where both are present; the last order
    date must lie between ``as_of`` minus ``from_months`` and minus
    ``to_months`` months, both inclusive (month arithmetic clamps to month end).
    """
    return qualified_groups(
        kept_orders, as_of, min_orders, min_value, from_months, to_months
    ).select("enterprise_id", "email_address", "lifetime_value")


def cell_balance(audience: DataFrame, groups: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per audience cell: customers, mean lifetime value and mean days since the last order.

    A customer's value sums its qualifying (customer, e-mail) groups and its
    last order is the latest among them; both cells should look alike.
    """
    per_customer = groups.groupBy("enterprise_id").agg(
        F.sum("lifetime_value").alias("value"), F.max("last_order").alias("last_order")
    )
    days = F.datediff(F.lit(as_of).cast("date"), F.col("last_order"))
    return (
        audience.select("enterprise_id", "segment")
        .join(per_customer, "enterprise_id", "left")
        .groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg(F.col("value").cast("double")).alias("avg_lifetime_value"),
            F.avg(days).alias("avg_days_since_last_order"),
        )
        .orderBy(F.col("segment").desc())
    )


def latest_snapshot(safelist: DataFrame, date_col: str = "file_date") -> DataFrame:
    """Rows of the newest file only.

    The newest date is one scalar; it comes back as a literal, so the filter is
    pushed into the scan (and prunes partitions when the table is partitioned
    by date).
    """
    newest = safelist.agg(F.max(date_col)).first()[0]
    if newest is None:
        return safelist.limit(0)
    return safelist.where(F.col(date_col) == F.lit(newest))


def emailable_customers(qualified: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Distinct customers with a qualifying e-mail on the snapshot, ignoring case, not spaces."""
    q = qualified.where(F.col("email_address").isNotNull()).select(
        "enterprise_id", F.upper("email_address").alias("__email")
    )
    s = snapshot.where(F.col("email_address").isNotNull()).select(
        F.upper("email_address").alias("__email")
    )
    return q.join(s, "__email", "left_semi").select("enterprise_id").distinct()


def non_emailable_customers(qualified: DataFrame, emailable: DataFrame) -> DataFrame:
    return (
        qualified.select("enterprise_id")
        .distinct()
        .join(emailable, "enterprise_id", "left_anti")
    )


def random_sample(
    candidates: DataFrame, n: int = SAMPLE_SIZE, seed: int = SEED, id_col: str = "enterprise_id"
) -> DataFrame:
    """Reproducible uniform sample of at most ``n`` ids, without replacement.

    Ordering by the seeded MD5 key, then the id, and keeping the first ``n`` is
    a top-k (each task keeps its own best ``n``), independent of partitioning.
    """
    key = seeded_key(id_col, seed, "sample")
    return (
        candidates.select(id_col)
        .distinct()
        .orderBy(key, F.col(id_col))
        .limit(n)
    )


def latest_contact(customers: DataFrame) -> DataFrame:
    """The newest master record per customer.

    Greatest ``update_date`` wins, NULL dates lowest; ties go to the smallest
    ``current_client_cust_id``. This is a ``min`` over a struct whose leading
    fields encode that order, so it is a partially aggregated group-by rather
    than a window: a customer with very many versions is reduced map-side.
    """
    key = F.struct(
        F.col("update_date").isNull().alias("k0"),
        (-F.unix_date(F.col("update_date"))).alias("k1"),
        F.col("current_client_cust_id").alias("k2"),
        *[F.col(c).alias(c) for c in CONTACT_COLUMNS if c != "enterprise_id"],
    )
    best = customers.where(F.col("enterprise_id").isNotNull()).groupBy("enterprise_id").agg(
        F.min(key).alias("r")
    )
    return best.select(
        "enterprise_id", *[F.col(f"r.{c}").alias(c) for c in CONTACT_COLUMNS if c != "enterprise_id"]
    )


def sampled_contacts(customers: DataFrame, sample: DataFrame) -> DataFrame:
    """Every master record of the sampled ids (the sample is bounded by its size)."""
    return customers.join(F.broadcast(sample.select("enterprise_id")), "enterprise_id", "left_semi")


def test_holdout_split(
    contacts: DataFrame, test_size: int = TEST_SIZE, seed: int = SEED
) -> DataFrame:
    """Add ``rand_rank`` (1..k in seeded MD5 order) and ``segment`` ('T' up to test_size, else 'H')."""
    keyed = contacts.withColumn("__key", seeded_key("enterprise_id", seed, "assign"))
    ranked = with_positions(
        keyed, [F.col("__key"), F.col("enterprise_id")], "rand_rank"
    ).drop("__key")
    return ranked.withColumn("rand_rank", F.col("rand_rank").cast("int")).withColumn(
        "segment", F.when(F.col("rand_rank") <= test_size, F.lit("T")).otherwise(F.lit("H"))
    )


AUDIENCE_COLUMNS = (
    "enterprise_id",
    "current_client_cust_id",
    "first_name",
    "last_name",
    "address",
    "address_line_2",
    "city",
    "state_abbrev",
    "zip5",
    "rand_rank",
    "segment",
)

EXPORT_COLUMNS = (
    "segment",
    "enterprise_id",
    "current_client_cust_id",
    "first_name",
    "last_name",
    "address",
    "address_line_2",
    "city",
    "state_abbrev",
    "zip5",
)


def test_cell_export(audience: DataFrame) -> DataFrame:
    """Mailing rows of the test cell in random-rank order."""
    return (
        audience.where(F.col("segment") == "T")
        .orderBy("rand_rank")
        .select(*EXPORT_COLUMNS)
    )
