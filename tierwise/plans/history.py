"""Jobs on past campaigns and for the next one: lift, mailing file, volumes, retraining."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.functions.labels import campaign_tier
from tierwise.functions.numeric import nan_to_null, safe_divide
from tierwise.operators import health, history
from tierwise.operators.backtest import backtest
from tierwise.operators.binning import with_deciles
from tierwise.operators.ingest import split_clean_and_quarantine
from tierwise.operators.orders import latest_loads, purchase_features
from tierwise.operators.reactivation import consumer_orders, drop_excluded_orders, latest_snapshot
from tierwise.operators.scoring import FEATURES, LABEL, ScoringModel, score_frame, score_rows
from tierwise.operators.training import eligible_rows, fit_logistic
from tierwise.plans import audience, scoring
from tierwise.sources.model_table import load_model, save_model
from tierwise.sources.storage import replace_table, work_dir
from tierwise.sources.tables import Warehouse

# The campaign being planned: the model is trained on the last window, applied to this one.
NEXT_START, NEXT_END = dt.date(2026, 8, 1), dt.date(2026, 8, 31)
NEXT_SCORES_TABLE = "next_campaign_scores"
EMAIL_TABLE = "email_send_file"
# The last date whose 13 months ahead have passed, so that expectations can be judged.
HEALTH_AS_OF = dt.date(2025, 7, 1)


def lift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lift of every scored file already delivered, per campaign and decile."""
    wh = Warehouse(spark, data_dir)
    return history.lift_history(wh.delivered_scores, wh.campaigns, wh.customer_links, wh.order_headers)


def reactivation_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test cell against holdout for every past reactivation campaign."""
    wh = Warehouse(spark, data_dir)
    orders = consumer_orders(latest_loads(wh.order_headers))
    orders = drop_excluded_orders(orders, audience.excluded_order_ids(wh))
    return history.reactivation_lift(wh.reactivation_cells, wh.campaigns, orders)


def campaign_mailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mailing file of the top two tiers without anyone on the do-not-contact list."""
    wh = Warehouse(spark, data_dir)
    return history.campaign_mailing(
        scoring.report(spark, data_dir),
        wh.customer_links,
        audience.suppressed_ids(spark, data_dir),
        wh.customer_versions,
    )


def send_volume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers reached per affordable send volume, by the model and by recency."""
    clean, _ = split_clean_and_quarantine(Warehouse(spark, data_dir).customer_features)
    keep = ["customer_id", "days_since_last_order", LABEL]
    return history.send_volume_plan(score_rows(clean, clip_features=False, keep=keep).select(*keep, "predicted_score"))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase probability of every scored row, calibrated against observed outcomes."""
    return history.calibrate_scores(
        scoring.scored_customers(spark, data_dir, subdeciles=False), scoring.join_outcomes(spark, data_dir)
    )


def _scored_base(wh: Warehouse) -> DataFrame:
    """The largest base score among the scoring ids of each master customer."""
    return (
        wh.customer_features.select("customer_id", nan_to_null(F.col(FEATURES[0])).alias(FEATURES[0]))
        .join(history.current_links(wh.customer_links), "customer_id")
        .groupBy("enterprise_id")
        .agg(F.max(FEATURES[0]).alias(FEATURES[0]))
        .where(F.col(FEATURES[0]).isNotNull())
    )


def _score_next_campaign(wh: Warehouse, base: DataFrame, training: DataFrame, path: str) -> tuple[ScoringModel, DataFrame]:
    """The model fitted to ``training``, saved to ``path`` and read back, and its scores for the next window."""
    save_model(wh.spark, fit_logistic(training).model, path)
    model = load_model(wh.spark, path)
    coming = purchase_features(wh.customer_versions, wh.order_headers, NEXT_START, NEXT_END)
    scored = score_frame(coming.join(base, "enterprise_id"), model, keep=["enterprise_id"])
    binned = with_deciles(scored.select("enterprise_id", "predicted_score"), subdecile_col=None)
    return model, binned.withColumn("campaign_tier", campaign_tier("model_decile"))


def next_campaign_scores(
    spark: SparkSession, data_dir: str, model_path: str | None = None, table: str = NEXT_SCORES_TABLE
) -> DataFrame:
    """Retrain on the last campaign's orders and score all customers for the next window.

    The model with its bounds is saved to ``model_path`` and read back for scoring;
    ``table`` is replaced by the new scores. Customers without a base score are left out.
    """
    wh = Warehouse(spark, data_dir)
    base = _scored_base(wh)
    last = purchase_features(wh.customer_versions, wh.order_headers).join(base, "enterprise_id")
    training = eligible_rows(last.select(*FEATURES, LABEL)).persist()
    try:
        _, scored = _score_next_campaign(wh, base, training, model_path or f"{work_dir(spark, 'next_campaign')}/model")
    finally:
        training.unpersist()
    return replace_table(scored, table)


def campaign_forecast(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Customers who may be contacted per tier of the next campaign, with expected buyers and revenue.

    Scores become probabilities by calibration on the last campaign, whose revenue per
    buyer values them. Suppressed customers leave last, so neither tiers nor
    probabilities depend on them.
    """
    wh = Warehouse(spark, data_dir)
    base = _scored_base(wh)
    last = purchase_features(wh.customer_versions, wh.order_headers, with_revenue=True).join(base, "enterprise_id")
    training = eligible_rows(last.select(*FEATURES, LABEL, "campaign_revenue")).persist()
    try:
        path = model_path or f"{work_dir(spark, 'campaign_forecast')}/model"
        model, scored = _score_next_campaign(wh, base, training, path)
        calibrate = history.fit_calibration(score_frame(training, model, keep=[LABEL]))
        per_buyer = training.agg(safe_divide(F.coalesce(F.sum("campaign_revenue"), F.lit(0)), F.sum(LABEL))).first()[0]
    finally:
        training.unpersist()
    return history.campaign_forecast(calibrate(scored), audience.suppressed_ids(spark, data_dir), per_buyer)


def campaign_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected and actual buyer rate, and revenue, per past campaign and tier."""
    wh = Warehouse(spark, data_dir)
    return history.campaign_results(wh.delivered_scores, wh.campaigns, wh.customer_links, wh.order_headers)


def campaign_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a model trained on earlier campaigns only finds the buyers of each later one."""
    wh = Warehouse(spark, data_dir)
    windows = wh.campaigns.where("campaign_type = 'scored'").distinct().orderBy("window_start", "campaign_id").collect()
    windows = [(w["campaign_id"], w["window_start"], w["window_end"]) for w in windows]
    return backtest(wh.customer_versions, wh.order_headers, windows)


def customer_health_score(
    spark: SparkSession, data_dir: str, as_of: dt.date = HEALTH_AS_OF, output_path: str | None = None
) -> DataFrame:
    """Expected revenue and base score of every customer with an order before ``as_of``.

    Once the orders cover the whole period, a report of how well the expectations held
    is written to ``quality`` below ``output_path``, a new folder.
    """
    wh = Warehouse(spark, data_dir)
    scores = health.expected_revenue(wh.customer_versions, wh.order_headers, as_of)
    quality = health.expectation_quality(scores, wh.order_headers, as_of)
    if quality is not None:
        quality.write.parquet(f"{output_path or work_dir(spark, 'customer_health_score')}/quality")
    return scores


def email_send_file(
    spark: SparkSession, data_dir: str, as_of: dt.date = audience.AS_OF, table: str = EMAIL_TABLE
) -> DataFrame:
    """All e-mail recipients of the coming campaign, each once; ``table`` is replaced by them.

    Customers of the scored campaign's mailing come first, then dormant high-value
    customers who opted in.
    """
    wh = Warehouse(spark, data_dir)
    scored = campaign_mailing(spark, data_dir).select("enterprise_id", F.lit("campaign").alias("program"))
    dormant = audience.emailable_customers(spark, data_dir, as_of).select(
        "enterprise_id", F.lit("reactivation").alias("program")
    )
    # The smaller name wins, so a customer of both programs is in the campaign.
    programs = scored.unionByName(dormant).groupBy("enterprise_id").agg(F.min("program").alias("program"))
    snapshot = latest_snapshot(wh.email_safelist)
    return replace_table(
        history.email_send_file(programs, wh.order_headers, snapshot, wh.customer_versions), table
    )
