"""Every job by name, for the command-line runner and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tierwise.plans import audience, history, orders, reports, scoring, training
from tierwise.streaming import orders as stream_orders
from tierwise.streaming import responses as stream_responses
from tierwise.streaming import scoring as stream_scoring
from tierwise.streaming import suppression as stream_suppression

# A job takes the session and a data folder (or a delivered file), then options of its own.
Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    # scoring and exports
    "score_customers": scoring.score_customers,
    "campaign_report": scoring.campaign_report,
    "score_deciles": scoring.score_deciles,
    "score_subdeciles": scoring.score_subdeciles,
    "approx_score_deciles": scoring.approx_score_deciles,
    "subdecile_profile": scoring.subdecile_profile,
    "decile_profile": scoring.decile_profile,
    "winsor_bounds": scoring.winsor_bounds,
    "approx_winsor_bounds": scoring.approx_winsor_bounds,
    "winsorize": scoring.winsorize,
    "predict_score": scoring.predict_score,
    "predict_class": scoring.predict_class,
    "score_attribution": scoring.score_attribution,
    "campaign_tier": scoring.campaign_tier,
    "ranked_customers": scoring.ranked_customers,
    "top_customers": scoring.top_customers,
    "scored_export": scoring.scored_export,
    "csv_sink": scoring.csv_sink,
    "model_roundtrip": scoring.model_roundtrip,
    "coefficient_ranking": scoring.coefficient_ranking,
    "feature_profile": scoring.feature_profile,
    "join_outcomes": scoring.join_outcomes,
    "attach_outcomes": scoring.attach_outcomes,
    "validate_campaign": scoring.validate_campaign,
    # delivered files and saved models
    "score_saved_model": scoring.score_saved_model,
    "validate_scored_file": scoring.validate_scored_file,
    "train_on_file": training.train_on_file,
    # dashboard figures
    "lift_table": reports.lift_table,
    "lift_headline": reports.lift_headline,
    "decile_conversion": reports.decile_conversion,
    "lift_band": reports.lift_band,
    "tier_summary": reports.tier_summary,
    "driver_mix": reports.driver_mix,
    "tier_order": reports.tier_order,
    "campaign_kpis": reports.campaign_kpis,
    "top_tier_driver": reports.top_tier_driver,
    "budget_efficiency": reports.budget_efficiency,
    "dominant_driver_filter": reports.dominant_driver_filter,
    "segment_filter": reports.segment_filter,
    "segment_summary": reports.segment_summary,
    # training and holdout evaluation
    "train_model": training.train_model,
    "trained_lift_table": training.trained_lift_table,
    "stratified_split": training.stratified_split,
    "class_balance": training.class_balance,
    "class_weights": training.class_weights,
    "fit_logistic": training.fit_logistic,
    "top_decile_lift": training.top_decile_lift,
    "holdout_decile_table": training.holdout_decile_table,
    "roc_auc": training.roc_auc,
    "classification_report": training.classification_report,
    # audiences
    "table_scan": audience.table_scan,
    "suppression_list": audience.suppression_list,
    "suppression_reasons": audience.suppression_reasons,
    "approx_suppression_reasons": audience.approx_suppression_reasons,
    "invalid_addresses": audience.invalid_addresses,
    "internal_employees": audience.internal_employees,
    "deceased_customers": audience.deceased_customers,
    "address_density": audience.address_density,
    "high_density_customers": audience.high_density_customers,
    "flagged_orders": audience.flagged_orders,
    "subscription_orders": audience.subscription_orders,
    "excluded_orders": audience.excluded_orders,
    "consumer_orders": audience.consumer_orders,
    "drop_excluded_orders": audience.drop_excluded_orders,
    "apply_suppression": audience.apply_suppression,
    "latest_snapshot": audience.latest_snapshot,
    "latest_contact": audience.latest_contact,
    "dormant_high_value": audience.dormant_high_value,
    "emailable_customers": audience.emailable_customers,
    "non_emailable_customers": audience.non_emailable_customers,
    "random_sample": audience.random_sample,
    "sampled_contacts": audience.sampled_contacts,
    "test_holdout_split": audience.test_holdout_split,
    "reactivation_audience": audience.reactivation_audience,
    "test_cell_export": audience.test_cell_export,
    "reactivation_funnel": audience.reactivation_funnel,
    "reactivation_cell_balance": audience.reactivation_cell_balance,
    # past campaigns and the next one
    "lift_history": history.lift_history,
    "reactivation_lift": history.reactivation_lift,
    "campaign_mailing": history.campaign_mailing,
    "send_volume_plan": history.send_volume_plan,
    "calibrate_scores": history.calibrate_scores,
    "next_campaign_scores": history.next_campaign_scores,
    "campaign_forecast": history.campaign_forecast,
    "campaign_results": history.campaign_results,
    "campaign_backtest": history.campaign_backtest,
    "customer_health_score": history.customer_health_score,
    "email_send_file": history.email_send_file,
    # order history and ingest
    "purchase_features": orders.purchase_features,
    "merge_order_headers": orders.merge_order_headers,
    "ingest_customer_features": orders.ingest_customer_features,
    "quarantine_report": orders.quarantine_report,
    # streaming
    "streaming_order_ingest": stream_orders.streaming_order_ingest,
    "streaming_daily_orders": stream_orders.streaming_daily_orders,
    "streaming_feature_scoring": stream_scoring.streaming_feature_scoring,
    "streaming_suppression_list": stream_suppression.streaming_suppression_list,
    "streaming_campaign_response": stream_responses.streaming_campaign_response,
}
