"""The do-not-contact list.

A customer (``enterprise_id``) is suppressed when any of its master records,
old versions included, has an invalid or undeliverable address, when it ever
ordered with a staff e-mail domain, when it lives on a street line shared by
more than three customers, or when any record flags it deceased.

Comparisons follow SQL three-valued logic: a NULL flag or country fails its
test and suppresses nothing by itself. Trimming removes spaces only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Undeliverable state codes: military (AE, AP), territories (AS, VI, PR, GU) and Hawaii.
EXCLUDED_STATES = ("AE", "AP", "AS", "VI", "PR", "GU", "HI")
# Military mail cities.
MILITARY_CITIES = ("APO", "FPO", "DPO")
# Deliverability codes that fail: C and H.
FAILED_DELIVERABILITY = ("C", "H")
# The only deliverable country code.
HOME_COUNTRY = "USA"
# Company sites (fulfilment addresses, not consumers) in this warehouse.
COMPANY_SITES = ("40 FOUNDRY LANE", "7 HARBOR POINT DR")
# Staff e-mail domains in this warehouse.
COMPANY_DOMAINS = ("lanternmercantile.example", "lanternfulfil.example")
# More than this many distinct customers on one street line is a crowded address.
DENSITY_LIMIT = 3

# Approximate counts are exact up to 2 to this power.
SKETCH_BITS = 16

REASONS = ("invalid_address", "internal_employee", "high_density", "deceased")


def _like_literal(text: str) -> str:
    """Escape LIKE wildcards so ``text`` matches literally."""
    return text.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


def _blank(col: str) -> Column:
    """NULL, or '' or '.' after trimming spaces (tabs are not trimmed)."""
    c = F.col(col)
    return c.isNull() | F.trim(c).isin("", ".")


def invalid_address_condition(sites: Sequence[str] = COMPANY_SITES) -> Column:
    """True for a master record that cannot or must not be mailed."""
    cond = (
        (F.col("nixie_flag") == "X")
        | (F.col("mailable_flag") != "Y")
        | F.col("address_deliverability_code").isin(*FAILED_DELIVERABILITY)
        | F.col("state_abbrev").isin(*EXCLUDED_STATES)
        | (F.col("country") != HOME_COUNTRY)
        | F.col("city").isin(*MILITARY_CITIES)
    )
    for site in sites:
        cond = cond | F.col("address").ilike(f"%{_like_literal(site)}%")
    for col in ("first_name", "last_name", "address", "city"):
        cond = cond | _blank(col)
    cond = cond | F.col("state_abbrev").isNull() | F.col("zip5").isNull()
    return F.coalesce(cond, F.lit(False))


def deceased_condition() -> Column:
    return F.coalesce(F.col("deceased_flag") == "Y", F.lit(False))


def staff_email_condition(domains: Sequence[str] = COMPANY_DOMAINS) -> Column:
    """The e-mail contains '@' followed by a company domain, ignoring case."""
    cond = None
    for d in domains:
        c = F.col("email_address").ilike(f"%@{_like_literal(d)}%")
        cond = c if cond is None else cond | c
    return F.coalesce(cond, F.lit(False)) if cond is not None else F.lit(False)


def invalid_addresses(customers: DataFrame, sites: Sequence[str] = COMPANY_SITES) -> DataFrame:
    """Every master record (all versions, repeats kept) failing an address test."""
    return customers.where(invalid_address_condition(sites))


def internal_employees(
    orders: DataFrame, domains: Sequence[str] = COMPANY_DOMAINS
) -> DataFrame:
    """Distinct customers who ever ordered with a staff e-mail domain."""
    return (
        orders.where(staff_email_condition(domains) & F.col("enterprise_id").isNotNull())
        .select("enterprise_id")
        .distinct()
    )


def deceased_customers(customers: DataFrame) -> DataFrame:
    return (
        customers.where(deceased_condition() & F.col("enterprise_id").isNotNull())
        .select("enterprise_id")
        .distinct()
    )


def address_density(customers: DataFrame, limit: int = DENSITY_LIMIT) -> DataFrame:
    """Raw street lines (no trimming or case folding) with more than ``limit`` customers.

    Spark plans ``count(DISTINCT)`` as a shuffle on (address, customer) followed
    by a partially aggregated count per address, so a crowded line with
    millions of customers does not pile into one task.
    """
    return (
        customers.groupBy("address")
        .agg(F.count_distinct("enterprise_id").alias("customer_count"))
        .where(F.col("customer_count") > limit)
    )


def high_density_customers(customers: DataFrame, limit: int = DENSITY_LIMIT) -> DataFrame:
    """Distinct customers with any record on a crowded street line (NULL lines never match).

    Records are reduced to distinct (address, customer) pairs first, so repeated
    versions never reach the join. The crowded lines are counted on the same pairs,
    whose shuffle Spark reuses, and matched with a semi join that adaptive execution
    broadcasts when it is small and splits when one line is hot.
    """
    pairs = (
        customers.where(F.col("address").isNotNull() & F.col("enterprise_id").isNotNull())
        .select("address", "enterprise_id")
        .distinct()
    )
    crowded = pairs.groupBy("address").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > limit)
    return pairs.join(crowded, "address", "left_semi").select("enterprise_id").distinct()


def suppression_list(
    customers: DataFrame,
    orders: DataFrame,
    sites: Sequence[str] = COMPANY_SITES,
    domains: Sequence[str] = COMPANY_DOMAINS,
    limit: int = DENSITY_LIMIT,
) -> DataFrame:
    """Distinct suppressed ``enterprise_id`` values, one column, no reason code.

    The address and deceased tests share one scan of the master.
    """
    by_record = (
        customers.where(
            (invalid_address_condition(sites) | deceased_condition())
            & F.col("enterprise_id").isNotNull()
        )
        .select("enterprise_id")
    )
    return (
        by_record.unionByName(internal_employees(orders, domains))
        .unionByName(high_density_customers(customers, limit))
        .distinct()
    )


def reason_ids(
    customers: DataFrame,
    orders: DataFrame,
    sites: Sequence[str] = COMPANY_SITES,
    domains: Sequence[str] = COMPANY_DOMAINS,
    limit: int = DENSITY_LIMIT,
) -> DataFrame:
    """(reason, enterprise_id) pairs, one per reason a customer is suppressed for."""
    record_reasons = customers.where(F.col("enterprise_id").isNotNull()).select(
        "enterprise_id",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(invalid_address_condition(sites), F.lit("invalid_address")),
                    F.when(deceased_condition(), F.lit("deceased")),
                )
            )
        ).alias("reason"),
    )
    staff = internal_employees(orders, domains).select(
        F.lit("internal_employee").alias("reason"), "enterprise_id"
    )
    dense = high_density_customers(customers, limit).select(
        F.lit("high_density").alias("reason"), "enterprise_id"
    )
    return record_reasons.select("reason", "enterprise_id").unionByName(staff).unionByName(dense)


def suppression_reasons(
    customers: DataFrame,
    orders: DataFrame,
    approximate: bool = False,
    **params,
) -> DataFrame:
    """Distinct customers per reason and in total ('any').

    Exact counts reduce the reasons to one row of flags per customer. With
    ``approximate=True`` ids are folded into theta sketches map-side instead, so no
    id is shuffled: exact up to ``2**SKETCH_BITS`` customers, about 0.4% off beyond.
    """
    pairs = reason_ids(customers, orders, **params)
    everything = (*REASONS, "any")
    if approximate:
        sketches = pairs.rollup("reason").agg(F.theta_sketch_agg("enterprise_id", SKETCH_BITS).alias("sketch"))
        counts = sketches.select(
            F.coalesce("reason", F.lit("any")).alias("reason"),
            F.theta_sketch_estimate("sketch").alias("n_customers"),
        )
    else:
        flags = [F.max((F.col("reason") == r).cast("int")).alias(r) for r in REASONS]
        totals = pairs.groupBy("enterprise_id").agg(*flags, F.lit(1).alias("any")).agg(
            *[F.sum(r).alias(r) for r in everything]
        )
        counts = totals.select(
            F.explode(F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("n_customers")) for r in everything])).alias("c")
        ).select("c.*")
    order = F.array_position(F.array(*[F.lit(r) for r in everything]), F.col("reason"))
    names = customers.sparkSession.createDataFrame([(r,) for r in everything], "reason string")
    return (
        names.join(counts, "reason", "left")
        .select("reason", F.coalesce(F.col("n_customers"), F.lit(0)).cast("long").alias("n_customers"))
        .orderBy(order)
    )
