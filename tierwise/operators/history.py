"""Past campaigns measured against real orders, and figures that plan the next one.

A scoring id (``customer_id``) belongs to the master customer of its newest link.
An order counts once, in the state of its latest load. Campaign windows are
expanded to their days, so orders find their campaigns by an equi-join on the date.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.functions.labels import campaign_tier, tier_rank
from tierwise.functions.numeric import nan_to_null, safe_divide
from tierwise.operators.orders import latest_loads
from tierwise.operators.ranking import with_positions
from tierwise.operators.reactivation import CONTACT_COLUMNS, latest_contact
from tierwise.operators.scoring import LABEL

SEND_VOLUMES = (3000, 5000, 8000)


def current_links(links: DataFrame) -> DataFrame:
    """``customer_id`` and the ``enterprise_id`` it was linked to last."""
    return latest_loads(links, "customer_id", "linked_date").select("customer_id", "enterprise_id")


def orders_in_windows(orders: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Order rows with the ``campaign_id`` of each response window that holds their date."""
    days = campaigns.where("window_start <= window_end").select(
        "campaign_id", F.explode(F.sequence("window_start", "window_end")).alias("order_date")
    )
    return orders.join(days, "order_date")


def delivered_with_response(
    delivered: DataFrame, campaigns: DataFrame, links: DataFrame, orders: DataFrame
) -> DataFrame:
    """Delivered rows that count, with ``bought`` (1 or NULL) and the customer's ``revenue`` in the window.

    Rows without a decile, a known campaign or a linked customer do not count.
    """
    buyers = (
        orders_in_windows(latest_loads(orders), campaigns)
        .groupBy("campaign_id", "enterprise_id")
        .agg(F.lit(1).alias("bought"), F.sum(F.col("merchandise_amount") + F.col("shipping_amount")).alias("revenue"))
    )
    return (
        delivered.where(F.col("model_decile").isNotNull())
        .distinct()
        .join(campaigns.select("campaign_id"), "campaign_id", "left_semi")
        .join(current_links(links), "customer_id")
        .join(buyers, ["campaign_id", "enterprise_id"], "left")
    )


def lift_history(
    delivered: DataFrame, campaigns: DataFrame, links: DataFrame, orders: DataFrame
) -> DataFrame:
    """Conversion and lift per campaign and delivered decile, from orders in the window."""
    rows = delivered_with_response(delivered, campaigns, links, orders)
    per = rows.groupBy("campaign_id", "model_decile").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count("bought").alias("n_converters"),
        F.avg(nan_to_null(F.col("predicted_score"))).alias("avg_predicted_score"),
    )
    campaign = Window.partitionBy("campaign_id")
    converters = F.sum("n_converters").over(campaign)
    return (
        per.withColumn("conversion_rate", safe_divide(F.col("n_converters"), F.col("n_customers")))
        .withColumn("population_rate", safe_divide(converters, F.sum("n_customers").over(campaign)))
        .withColumn("converter_share", safe_divide(F.col("n_converters"), converters))
        .withColumn("lift_vs_baseline", safe_divide(F.col("conversion_rate"), F.col("population_rate")))
        .select(
            "campaign_id", "model_decile", "n_customers", "n_converters", "avg_predicted_score",
            "conversion_rate", "population_rate", "lift_vs_baseline", "converter_share",
        )
        .orderBy("campaign_id", "model_decile")
    )


def reactivation_lift(cells: DataFrame, campaigns: DataFrame, response_orders: DataFrame) -> DataFrame:
    """Response and revenue of each campaign's test cell against its holdout.

    ``response_orders`` has one row per order that may count. Everyone counts in
    the assigned cell, mailed or not. Figures that need an empty cell are NULL.
    """
    value = F.col("merchandise_amount") + F.col("shipping_amount")
    responses = (
        orders_in_windows(response_orders, campaigns)
        .groupBy("campaign_id", "enterprise_id")
        .agg(F.count(F.lit(1)).alias("n_orders"), F.sum(value).alias("revenue"))
    )
    members = (
        cells.where(F.col("segment").isin("T", "H"))
        .select("campaign_id", "enterprise_id", "segment")
        .distinct()
        .join(campaigns.select("campaign_id"), "campaign_id", "left_semi")
        .join(responses, ["campaign_id", "enterprise_id"], "left")
    )
    figures = []
    for cell, segment in (("test", "T"), ("holdout", "H")):
        own = F.col("segment") == segment
        figures += [
            F.count_if(own).alias(f"{cell}_customers"),
            F.count_if(own & F.col("n_orders").isNotNull()).alias(f"{cell}_responders"),
            F.coalesce(F.sum(F.when(own, F.col("revenue"))), F.lit(0)).alias(f"{cell}_revenue"),
        ]
    test, holdout = F.col("test_rate"), F.col("holdout_rate")

    def variance(rate: Column, customers: str) -> Column:
        return safe_divide(rate * (1 - rate), F.col(customers))

    return (
        members.groupBy("campaign_id")
        .agg(*figures)
        .withColumns(
            {
                f"{cell}_rate": safe_divide(F.col(f"{cell}_responders"), F.col(f"{cell}_customers"))
                for cell in ("test", "holdout")
            }
        )
        .select(
            "campaign_id", "test_customers", "holdout_customers", "test_responders",
            "holdout_responders", "test_rate", "holdout_rate",
            (test - holdout).alias("incremental_rate"),
            (1.96 * F.sqrt(variance(test, "test_customers") + variance(holdout, "holdout_customers"))).alias("margin_95"),
            (
                safe_divide(F.col("test_revenue"), F.col("test_customers"))
                - safe_divide(F.col("holdout_revenue"), F.col("holdout_customers"))
            ).alias("incremental_revenue"),
        )
        .orderBy("campaign_id")
    )


def campaign_mailing(
    report: DataFrame,
    links: DataFrame,
    suppressed: DataFrame,
    customers: DataFrame,
    tiers: Sequence[str] = ("Priority", "High Reach"),
) -> DataFrame:
    """One contact record per master customer in the chosen tiers who may be mailed.

    A customer with several scoring ids is listed with its highest score (on a
    tie, the smallest id). Suppression follows scoring, so deciles never shift.
    """
    scored = ["predicted_score", "model_decile", "model_subdecile", "campaign_tier"]
    best = F.min(F.struct((-F.col("predicted_score")).alias("order"), "customer_id", *scored))
    chosen = (
        report.where(F.col("campaign_tier").isin(*tiers))
        .join(current_links(links), "customer_id")
        .groupBy("enterprise_id")
        .agg(best.alias("best"))
        .join(suppressed.select("enterprise_id"), "enterprise_id", "left_anti")
    )
    contact = [c for c in CONTACT_COLUMNS if c not in ("enterprise_id", "update_date")]
    return chosen.join(latest_contact(customers), "enterprise_id").select(
        "enterprise_id", "best.customer_id", *[f"best.{c}" for c in scored], *contact
    )


def send_volume_plan(scored: DataFrame, volumes: Sequence[int] = SEND_VOLUMES) -> DataFrame:
    """Buyers reached per send volume by the best scores and by the most recent buyers.

    ``scored`` has ``customer_id``, ``predicted_score``, ``days_since_last_order``
    and the label. Positions come from a distributed sort, so volumes may be large.
    """
    strategies = {
        "model": F.col("predicted_score").desc_nulls_last(),
        "recency": F.col("days_since_last_order").asc_nulls_last(),
    }
    plans = None
    for strategy, order in strategies.items():
        ranked = with_positions(scored, [order, F.col("customer_id")], "position")
        totals = ranked.agg(
            F.sum(LABEL).alias("all_converters"),
            F.array(
                *[
                    F.struct(
                        F.lit(v).alias("send_volume"),
                        F.count_if(F.col("position") <= v).alias("customers"),
                        F.coalesce(F.sum(F.when(F.col("position") <= v, F.col(LABEL))), F.lit(0)).alias("converters"),
                        F.min(F.when(F.col("position") <= v, F.col("predicted_score"))).alias("score_floor"),
                    )
                    for v in volumes
                ]
            ).alias("plans"),
        )
        plan = totals.select("all_converters", F.explode("plans").alias("p")).select(
            F.lit(strategy).alias("strategy"),
            "p.send_volume",
            "p.customers",
            "p.converters",
            safe_divide(F.col("p.converters"), F.col("p.customers")).alias("conversion_rate"),
            safe_divide(F.col("p.converters"), F.col("all_converters")).alias("converter_share"),
            "p.score_floor",
        )
        plans = plan if plans is None else plans.unionByName(plan)
    return plans


def fit_calibration(outcomes: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Learn the purchase probability of each ``predicted_score`` from observed labels.

    Isotonic regression over the distinct scores, weighted by their rows, so what
    the fit gathers is bounded by the number of 6 dp scores. The returned function
    adds ``calibrated_score``: it interpolates between fitted scores; NULL scores
    stay NULL, and so does everything without outcomes.
    """
    fitted = outcomes.where(F.col("predicted_score").isNotNull()).groupBy("predicted_score").agg(
        F.avg(F.col(LABEL)).alias("rate"), F.count(LABEL).cast("double").alias("rows")
    )
    fitted = fitted.where("rows > 0").persist()
    try:
        if fitted.isEmpty():
            return lambda scored: scored.withColumn("calibrated_score", F.lit(None).cast("double"))
        regression = IsotonicRegression(
            featuresCol="predicted_score", labelCol="rate", weightCol="rows", predictionCol="calibrated_score"
        )
        return regression.fit(fitted).transform
    finally:
        fitted.unpersist()


def calibrate_scores(scored: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``scored`` ids and scores with the probability that observed outcomes give each score."""
    return fit_calibration(outcomes)(scored.select("customer_id", "predicted_score"))


RESULTS = (
    "campaign_id string, campaign_tier string, customers bigint, buyers bigint, predicted_rate double, "
    "actual_rate double, rate_gap double, revenue decimal(23,2)"
)


def campaign_results(
    delivered: DataFrame, campaigns: DataFrame, links: DataFrame, orders: DataFrame
) -> DataFrame:
    """Buyer rate expected beforehand against the actual one, and revenue, per campaign and tier.

    The expectation calibrates a campaign's delivered scores on the campaigns that had
    ended before it began; the first ones have none. A customer's orders count once in
    each tier where it has a row.
    """
    rows = delivered_with_response(delivered, campaigns, links, orders).select(
        "campaign_id",
        campaign_tier("model_decile").alias("campaign_tier"),
        "enterprise_id",
        nan_to_null("predicted_score").alias("predicted_score"),
        F.coalesce("bought", F.lit(0)).alias(LABEL),
        "revenue",
    ).persist()
    try:
        windows = campaigns.distinct().collect()
        expected = None
        for campaign in windows:
            earlier = [c["campaign_id"] for c in windows if c["window_end"] < campaign["window_start"]]
            own = rows.where(F.col("campaign_id") == campaign["campaign_id"])
            if not earlier or own.isEmpty():
                continue
            calibrated = fit_calibration(rows.where(F.col("campaign_id").isin(earlier)))(own)
            rates = calibrated.groupBy("campaign_id", "campaign_tier").agg(F.avg("calibrated_score").alias("predicted_rate"))
            expected = rates if expected is None else expected.unionByName(rates)
        tiers = (
            rows.groupBy("campaign_id", "campaign_tier", "enterprise_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(LABEL).alias("bought"), F.max("revenue").alias("revenue"))
            .groupBy("campaign_id", "campaign_tier")
            .agg(
                F.sum("rows").alias("customers"),
                F.sum("bought").alias("buyers"),
                F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(23,2)").alias("revenue"),
            )
        )
        if expected is None:
            tiers = tiers.withColumn("predicted_rate", F.lit(None).cast("double"))
        else:
            tiers = tiers.join(expected, ["campaign_id", "campaign_tier"], "left")
        actual = safe_divide(F.col("buyers"), F.col("customers"))
        found = tiers.withColumn("actual_rate", actual).withColumn("rate_gap", actual - F.col("predicted_rate"))
        # One row per campaign and tier, taken while the delivered rows are still cached.
        names = [field.split()[0] for field in RESULTS.split(", ")]
        results = found.select(*names).orderBy("campaign_id", tier_rank("campaign_tier")).collect()
    finally:
        rows.unpersist()
    return delivered.sparkSession.createDataFrame(results, RESULTS)


def campaign_forecast(scored: DataFrame, suppressed: DataFrame, revenue_per_buyer: float | None) -> DataFrame:
    """Per tier, the customers not suppressed, their expected buyers and revenue.

    ``scored`` has ``enterprise_id``, ``campaign_tier`` and ``calibrated_score``.
    """
    tiers = (
        scored.where("campaign_tier IS NOT NULL")
        .join(suppressed.select("enterprise_id"), "enterprise_id", "left_anti")
        .groupBy("campaign_tier")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("calibrated_score").alias("expected_buyers"))
    )
    buyers = F.col("expected_buyers")
    # The window spans the few tiers only.
    return tiers.select(
        "campaign_tier",
        "customers",
        "expected_buyers",
        safe_divide(buyers, F.sum(buyers).over(Window.partitionBy())).alias("buyer_share"),
        (buyers * F.lit(revenue_per_buyer).cast("double")).alias("expected_revenue"),
    ).orderBy(tier_rank("campaign_tier"))


def email_send_file(
    programs: DataFrame, orders: DataFrame, snapshot: DataFrame, customers: DataFrame
) -> DataFrame:
    """One e-mail recipient per customer of ``programs`` who has ordered with an opted-in address.

    The address is written as on the customer's last loaded order with such an address.
    Orders are reduced to one row per customer and address first, so that an account
    with very many orders stays spread over its addresses.
    """
    address = F.upper("email_address").alias("address")
    latest = F.max(F.struct("loaded_at", "order_id", "email_address")).alias("latest")
    usable = (
        orders.where("email_address IS NOT NULL")
        .groupBy("enterprise_id", address)
        .agg(latest)
        .join(snapshot.select(address), "address", "left_semi")
        .groupBy("enterprise_id")
        .agg(F.max("latest").alias("latest"))
    )
    names = latest_contact(customers).select("enterprise_id", "first_name", "last_name")
    return (
        programs.join(usable, "enterprise_id")
        .join(names, "enterprise_id", "left")
        .select("enterprise_id", "program", "latest.email_address", "first_name", "last_name")
    )
