"""Customer health: expected revenue from order history, and the 0 to 10 base score made from it.

The preceding period teaches what to expect: customers are described as they were one
horizon earlier, by how recently and how often they had ordered, and the mean revenue
that followed is taken over to customers who look the same today. Bands double in
width, so their number stays below a few hundred for any number of customers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.functions.numeric import safe_divide
from tierwise.operators.evaluation import roc_auc
from tierwise.operators.orders import latest_loads

HORIZON_MONTHS = 13
# Accounts with more orders are shared (guest checkout, bulk buyers), not persons.
SHARED_ACCOUNT_ORDERS = 1000
# A band of both measures counts as much as its recency band once it has this many customers.
BAND_PRIOR = 20
SCORE_DIGITS = 4


def _bands(last: Column, orders: Column, on: Column) -> tuple[Column, Column]:
    """Half-octaves of the days since the last order, and octaves of the number of orders."""
    recency = F.floor(2 * F.log2(F.datediff(on, last) + F.lit(1.0)))
    return recency, F.floor(F.log2(orders.cast("double")))


def expected_revenue(
    customers: DataFrame, orders: DataFrame, as_of: dt.date, months: int = HORIZON_MONTHS
) -> DataFrame:
    """Revenue expected of each customer in the ``months`` from ``as_of``, with the base score.

    One row per customer of the master with an order before ``as_of``; later orders have
    no influence. A shared account is expected to repeat its last period and teaches
    nothing about others. Without any earlier period to learn from, all expect 0.
    The score rises with the expectation: 5 at its mean, 10 as its limit.
    """
    now = F.lit(as_of)
    then = F.add_months(now, -months)
    d = F.col("order_date")
    value = F.col("merchandise_amount") + F.col("shipping_amount")
    before = d < then
    # An order's latest load may carry another date, so loads are reduced before the date test.
    history = (
        latest_loads(orders.where("order_date IS NOT NULL"))
        .where(d < now)
        .groupBy("enterprise_id")
        .agg(
            F.max(d).alias("last"),
            F.count(F.lit(1)).alias("orders"),
            F.max(F.when(before, d)).alias("last_then"),
            F.count_if(before).alias("orders_then"),
            F.coalesce(F.sum(F.when(~before, value)), F.lit(0)).alias("recent"),
        )
        .join(customers.select("enterprise_id"), "enterprise_id", "left_semi")
        .withColumn("shared", F.col("orders") > SHARED_ACCOUNT_ORDERS)
    )
    recency, frequency = _bands(F.col("last_then"), F.col("orders_then"), then)
    per_recency = Window.partitionBy("recency")
    learned = (
        history.where("orders_then > 0 AND NOT shared")
        .groupBy(recency.alias("recency"), frequency.alias("frequency"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("recent").cast("double").alias("revenue"))
        .withColumn("usual", F.sum("revenue").over(per_recency) / F.sum("n").over(per_recency))
    )
    bands = learned.select(
        "recency", "frequency", ((F.col("revenue") + BAND_PRIOR * F.col("usual")) / (F.col("n") + BAND_PRIOR)).alias("mean")
    )
    usual = learned.groupBy("recency").agg(F.first("usual").alias("usual"))
    recency, frequency = _bands(F.col("last"), F.col("orders"), now)
    # Both learned tables have one row per band, so they are small for any number of customers.
    expected = (
        history.withColumns({"recency": recency, "frequency": frequency})
        .join(F.broadcast(bands), ["recency", "frequency"], "left")
        .join(F.broadcast(usual), "recency", "left")
        .withColumn(
            "expected_revenue",
            F.greatest(
                F.lit(0.0),
                F.when(F.col("shared"), F.col("recent").cast("double")).otherwise(
                    F.coalesce("mean", "usual", F.lit(0.0))
                ),
            ),
        )
    )
    total = learned.agg((F.sum("revenue") / F.sum("n")).alias("typical"))
    typical = total.first()["typical"] or 1.0
    revenue = F.col("expected_revenue")
    score = F.round(10 * revenue / (revenue + F.lit(float(typical))), SCORE_DIGITS)
    return expected.select("enterprise_id", "expected_revenue", score.alias("base_propensity_score"))


def expectation_quality(
    expected: DataFrame, orders: DataFrame, as_of: dt.date, months: int = HORIZON_MONTHS
) -> DataFrame | None:
    """How well expectations held: one row, or None while the orders do not cover the period.

    ``revenue_auc`` and ``score_auc`` say how well either column ranks customers who
    ordered again above the others; ``revenue_ratio`` is expected over actual revenue,
    both without the account with the most orders.
    """
    end = F.add_months(F.lit(as_of), months)
    current = latest_loads(orders.where("order_date IS NOT NULL"))
    if not current.agg(F.coalesce(F.max("order_date") >= F.date_sub(end, 1), F.lit(False))).first()[0]:
        return None
    inside = F.col("order_date").between(F.lit(as_of), F.date_sub(end, 1))
    actual = current.groupBy("enterprise_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.max(inside.cast("int")).alias("again"),
        F.sum(F.when(inside, F.col("merchandise_amount") + F.col("shipping_amount"))).alias("revenue"),
    )
    judged = expected.join(actual, "enterprise_id").persist()
    try:
        largest = judged.agg(F.max_by("enterprise_id", F.struct("orders", "enterprise_id"))).first()[0]
        totals = judged.where(F.col("enterprise_id") != F.lit(largest)).agg(
            safe_divide(F.sum("expected_revenue"), F.sum("revenue"))
        )
        aucs = [
            roc_auc(judged, c, "again", probabilities=False).first()["auc"]
            for c in ("expected_revenue", "base_propensity_score")
        ]
        row = (*aucs, totals.first()[0])
    finally:
        judged.unpersist()
    return expected.sparkSession.createDataFrame([row], "revenue_auc double, score_auc double, revenue_ratio double")
