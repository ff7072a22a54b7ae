"""Walk-forward test of the propensity model on past campaigns."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.operators.evaluation import holdout_deciles, roc_auc, top_decile_lift
from tierwise.operators.orders import PURCHASE_FLAGS, features_of_windows
from tierwise.operators.scoring import LABEL, score_frame
from tierwise.operators.training import eligible_rows, fit_logistic

# Past base scores are not kept, so the number of earlier orders takes their place.
PAST_FEATURES = ("total_orders_lifetime", *PURCHASE_FLAGS)
COLUMNS = (
    "campaign_id string, training_rows bigint, customers bigint, converters bigint, "
    "roc_auc double, top_decile_lift double"
)


def backtest(
    customers: DataFrame, orders: DataFrame, windows: Sequence[tuple[str, dt.date, dt.date]]
) -> DataFrame:
    """One row per campaign that others precede: a model of those, judged on this one.

    ``windows`` holds (campaign_id, first day, last day). A campaign precedes another if
    it ended before the other began. Both figures are NULL where the training rows or the
    campaign's own lack buyers or non-buyers.
    """
    spark = customers.sparkSession
    earlier = {c: [other for other, _, end in windows if end < start] for c, start, _ in windows}
    if not any(earlier.values()):
        return spark.createDataFrame([], COLUMNS)
    rows = eligible_rows(features_of_windows(customers, orders, windows), PAST_FEATURES).persist()
    found = []
    try:
        counts = rows.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("buyers")).collect()
        sizes = {r["campaign_id"]: (r["n"], r["buyers"]) for r in counts}
        for campaign, before in earlier.items():
            if not before:
                continue
            own = sizes.get(campaign, (0, 0))
            past = tuple(map(sum, zip(*[sizes.get(c, (0, 0)) for c in before])))
            figures = (None, None)
            if all(0 < buyers < n for n, buyers in (own, past)):
                model = fit_logistic(rows.where(F.col("campaign_id").isin(before)), PAST_FEATURES).model
                tested = score_frame(rows.where(F.col("campaign_id") == campaign), model, keep=[LABEL])
                tested = tested.select(LABEL, F.col("score_raw").alias("score"))
                lift = top_decile_lift(holdout_deciles(tested)).first()["lift_multiplier"]
                figures = (roc_auc(tested).first()["auc"], lift)
            found.append((campaign, past[0], *own, *figures))
    finally:
        rows.unpersist()
    return spark.createDataFrame(found, COLUMNS)
