"""Every job with a plain-SQL statement returns the same rows as DuckDB on the same tables."""

import pytest

from tests.frames import assert_same_rows, duck
from tierwise.plans import (
    audience,
    orders,
    orders_sql,
    reports,
    scoring,
    scoring_sql,
    training,
)
from tierwise.streaming import suppression as stream_suppression

CASES = {
    "campaign_kpis": (reports.campaign_kpis, scoring_sql.CAMPAIGN_KPIS),
    "top_tier_driver": (reports.top_tier_driver, scoring_sql.TOP_TIER_DRIVER),
    "tier_summary": (reports.tier_summary, scoring_sql.TIER_SUMMARY),
    "budget_efficiency": (reports.budget_efficiency, scoring_sql.BUDGET_EFFICIENCY),
    "segment_summary": (reports.segment_summary, scoring_sql.SEGMENT_SUMMARY),
    "lift_table": (reports.lift_table, scoring_sql.LIFT_TABLE),
    "lift_headline": (reports.lift_headline, scoring_sql.LIFT_HEADLINE),
    "decile_conversion": (reports.decile_conversion, scoring_sql.DECILE_CONVERSION),
    "driver_mix": (reports.driver_mix, scoring_sql.DRIVER_MIX),
    "lift_band": (reports.lift_band, scoring_sql.LIFT_BAND),
    "dominant_driver_filter": (reports.dominant_driver_filter, scoring_sql.DOMINANT_DRIVER_FILTER),
    "segment_filter": (reports.segment_filter, scoring_sql.SEGMENT_FILTER),
    "tier_order": (reports.tier_order, scoring_sql.TIER_ORDER),
    "decile_profile": (scoring.decile_profile, scoring_sql.DECILE_PROFILE),
    "score_customers": (scoring.score_customers, scoring_sql.SCORE_CUSTOMERS),
    "campaign_report": (scoring.campaign_report, scoring_sql.CAMPAIGN_REPORT),
    "score_deciles": (scoring.score_deciles, scoring_sql.SCORE_DECILES),
    "score_subdeciles": (scoring.score_subdeciles, scoring_sql.SCORE_SUBDECILES),
    "score_attribution": (scoring.score_attribution, scoring_sql.SCORE_ATTRIBUTION),
    "predict_score": (scoring.predict_score, scoring_sql.PREDICT_SCORE),
    "predict_class": (scoring.predict_class, scoring_sql.PREDICT_CLASS),
    "campaign_tier": (scoring.campaign_tier, scoring_sql.CAMPAIGN_TIER),
    "winsor_bounds": (scoring.winsor_bounds, scoring_sql.WINSOR_BOUNDS),
    "winsorize": (scoring.winsorize, scoring_sql.WINSORIZE),
    "feature_profile": (scoring.feature_profile, scoring_sql.FEATURE_PROFILE),
    "scored_export": (scoring.scored_export, scoring_sql.SCORED_EXPORT),
    "csv_sink": (scoring.csv_sink, scoring_sql.SCORED_EXPORT),
    "ranked_customers": (scoring.ranked_customers, scoring_sql.RANKED_CUSTOMERS),
    "top_customers": (scoring.top_customers, scoring_sql.TOP_CUSTOMERS),
    "join_outcomes": (scoring.join_outcomes, scoring_sql.JOIN_OUTCOMES),
    "attach_outcomes": (scoring.attach_outcomes, scoring_sql.ATTACH_OUTCOMES),
    "validate_campaign": (scoring.validate_campaign, scoring_sql.VALIDATE_CAMPAIGN),
    "coefficient_ranking": (scoring.coefficient_ranking, scoring_sql.COEFFICIENT_RANKING),
    "stratified_split": (training.stratified_split, scoring_sql.STRATIFIED_SPLIT),
    "class_balance": (training.class_balance, scoring_sql.CLASS_BALANCE),
    "class_weights": (training.class_weights, scoring_sql.CLASS_WEIGHTS),
    "top_decile_lift": (training.top_decile_lift, scoring_sql.TOP_DECILE_LIFT),
    "holdout_decile_table": (training.holdout_decile_table, scoring_sql.HOLDOUT_DECILE_TABLE),
    "roc_auc": (training.roc_auc, scoring_sql.ROC_AUC),
    "classification_report": (training.classification_report, scoring_sql.CLASSIFICATION_REPORT),
    "subdecile_profile": (scoring.subdecile_profile, scoring_sql.SUBDECILE_PROFILE),
    "quarantine_report": (orders.quarantine_report, orders_sql.QUARANTINE_REPORT),
    "purchase_features": (orders.purchase_features, orders_sql.PURCHASE_FEATURES),
}

FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)
