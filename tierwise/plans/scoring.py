"""Scoring jobs: score, bin, explain, cap and export the customer feature file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.functions.labels import campaign_tier as tier_of
from tierwise.operators import campaign
from tierwise.operators.binning import with_approx_deciles, with_deciles
from tierwise.operators.capping import (
    approx_bounds,
    bounds_frame,
    fit_bounds,
    winsorize as clip_to_bounds,
)
from tierwise.operators.profiling import describe
from tierwise.operators.scoring import (
    FEATURES,
    FIXED_MODEL,
    ScoringModel,
    score_frame,
    score_rows,
)
from tierwise.operators.training import coefficient_ranking as rank_terms
from tierwise.sources.files import read_csv_export, read_csv_with_rejects, read_parquet_folder, write_csv, write_csv_export
from tierwise.sources.model_table import load_model, save_model
from tierwise.sources.storage import replace_table, table_for, work_dir
from tierwise.sources.tables import Warehouse, read_feature_file

# Intercept used for class predictions: a class-balanced fit raises it from the
# planning model's -3.784.
BALANCED_INTERCEPT = -2.0


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).customer_features


def scored_customers(spark: SparkSession, data_dir: str, subdeciles: bool = True) -> DataFrame:
    """The fixed model's scores, deciles, sub-deciles and shares (no write)."""
    return campaign.score_customers(_features(spark, data_dir), subdeciles=subdeciles)


def report(spark: SparkSession, data_dir: str, subdeciles: bool = True) -> DataFrame:
    """The scored campaign table with tiers and labels (no write)."""
    return campaign.campaign_report(_features(spark, data_dir), subdeciles=subdeciles)


def score_customers(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Score every customer and write the scored table, replacing earlier output.

    Also writes the per-decile summary beside it (``<output>/decile_profile``).
    Returns the scored table read back from ``<output>/scored``.
    """
    out = output_path or work_dir(spark, "scored_customers")
    scored = scored_customers(spark, data_dir)
    scored.write.mode("overwrite").parquet(f"{out}/scored")
    written = read_parquet_folder(spark, f"{out}/scored")
    campaign.decile_profile(written).write.mode("overwrite").parquet(f"{out}/decile_profile")
    return written


def score_saved_model(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    output_path: str,
    file_format: str = "parquet",
    table: str | None = None,
) -> DataFrame:
    """Score a delivered feature file (Parquet or CSV) with a saved model and its clip bounds.

    The scored rows replace those of an earlier run in ``table`` (by default one per
    output path), whose files lie below ``output_path``; readers of the table see the
    old or the new rows, never a mix. Files of earlier runs stay, so read the table.
    """
    table = table or table_for("saved_model_scores", output_path)
    model = load_model(spark, model_path)
    features = read_feature_file(spark, features_path, ["customer_id", *model.features], file_format)
    return replace_table(campaign.score_customers(features, model, clip_features=True), table, output_path)


def campaign_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return report(spark, data_dir)


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact value-based deciles of the rounded scores."""
    scored = score_rows(_features(spark, data_dir), FIXED_MODEL, clip_features=False)
    return with_deciles(scored, subdecile_col=None).select(
        "customer_id", "predicted_score", "model_decile"
    )


def score_subdeciles(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_customers(spark, data_dir).select(
        "customer_id", "predicted_score", "model_decile", "model_subdecile"
    )


def approx_score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deciles from approximate edges: one aggregate pass, for very large populations."""
    scored = score_rows(_features(spark, data_dir), FIXED_MODEL, clip_features=False)
    return with_approx_deciles(scored).select("customer_id", "predicted_score", "model_decile")


def decile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign.decile_profile(scored_customers(spark, data_dir, subdeciles=False))


def winsor_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 2nd and 98th percentile caps of the six model features."""
    bounds = fit_bounds(_features(spark, data_dir), FEATURES)
    return bounds_frame(spark, bounds)


def approx_winsor_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_bounds(_features(spark, data_dir), FEATURES)


def winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature row with the six model features clipped to their caps."""
    features = _features(spark, data_dir)
    bounds = fit_bounds(features, FEATURES)
    return clip_to_bounds(features.select("customer_id", *FEATURES), bounds)


def predict_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear score, probability and 6 dp score on features clipped to their caps."""
    features = _features(spark, data_dir)
    model = FIXED_MODEL.with_bounds(fit_bounds(features, FEATURES))
    scored = score_frame(features, model, clip_features=True, keep=["customer_id"])
    return scored.select("customer_id", "linear_score", "score_raw", "predicted_score")


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer (1) when the balanced model's linear score is above zero."""
    model = FIXED_MODEL.with_intercept(BALANCED_INTERCEPT)
    scored = score_frame(
        _features(spark, data_dir), model, clip_features=False, keep=["customer_id"]
    )
    z = F.col("linear_score")
    return scored.select(
        "customer_id",
        "linear_score",
        F.when(z.isNull(), F.lit(None).cast("int"))
        .otherwise((z > 0).cast("int"))
        .alias("predicted_class"),
    )


def score_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed contribution and percentage share of each feature group."""
    scored = score_frame(
        _features(spark, data_dir), FIXED_MODEL, clip_features=False, keep=["customer_id"]
    )
    return scored.select(
        "customer_id",
        "base_contribution",
        "seasonal_contribution",
        "momentum_contribution",
        *campaign.SHARE_COLS,
    )


def campaign_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_customers(spark, data_dir, subdeciles=False).select(
        "customer_id", "model_decile", tier_of("model_decile").alias("campaign_tier")
    )


def ranked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign.ranked_customers(scored_customers(spark, data_dir, subdeciles=False))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign.top_customers(report(spark, data_dir), 100)


def scored_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign.scored_export(report(spark, data_dir))


def csv_sink(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the scored export as headed CSV (display labels) and return it as read back."""
    out = output_path or f"{work_dir(spark, 'scored_export')}/csv"
    export = campaign.scored_export(report(spark, data_dir))
    labels = [label for _, _, label in campaign.EXPORT_COLUMNS]
    write_csv_export(export, out, labels)
    return read_csv_export(spark, out, export.schema)


def model_roundtrip(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Save the fixed model with partial clip bounds as a table, then load it back.

    Bounds come from the whole feature file for the first two features; the
    other four carry NULL bounds, meaning no clipping.
    """
    features = _features(spark, data_dir)
    bounded = ("base_propensity_score", "purchased_same_period_1yr_ago")
    bounds = fit_bounds(features, bounded)
    model = FIXED_MODEL.with_bounds(bounds)
    path = output_path or f"{work_dir(spark, 'model')}/model"
    save_model(spark, model, path)
    return read_parquet_folder(spark, path).orderBy("position")


def coefficient_ranking(
    spark: SparkSession, data_dir: str, model: ScoringModel | None = None
) -> DataFrame:
    """Features by signed coefficient, largest first, from the saved model table."""
    path = f"{work_dir(spark, 'model')}/model"
    save_model(spark, model or FIXED_MODEL, path)
    return rank_terms(read_parquet_folder(spark, path))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, standard deviation, min, quartiles and max of every numeric column."""
    features = _features(spark, data_dir)
    numeric = [c for c in features.columns if c != "customer_id"]
    return describe(features, numeric)


def join_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return campaign.join_outcomes(
        scored_customers(spark, data_dir, subdeciles=False), wh.campaign_outcomes
    )


def attach_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return campaign.attach_outcomes(
        scored_customers(spark, data_dir, subdeciles=False), wh.campaign_outcomes
    )


def validate_campaign(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Post-campaign validation: per-decile conversion and lift against observed outcomes.

    Writes the lift table, its decile-1 headline and a formatted copy for
    people (headed CSV with percentages and multipliers) under
    ``output_path``, and returns the lift table as written.
    """
    out = output_path or work_dir(spark, "validate_campaign")
    wh = Warehouse(spark, data_dir)
    scored = scored_customers(spark, data_dir, subdeciles=False)
    table = campaign.validate_campaign(scored, wh.campaign_outcomes)
    table.coalesce(1).write.mode("overwrite").parquet(f"{out}/lift_table")
    written = read_parquet_folder(spark, f"{out}/lift_table").orderBy("model_decile")
    campaign.lift_headline(written).write.mode("overwrite").parquet(f"{out}/headline")
    write_csv(campaign.formatted_lift_table(written).coalesce(1), f"{out}/lift_table_csv")
    return written


def validate_scored_file(
    spark: SparkSession, scores_path: str, outcomes_path: str, output_path: str | None = None
) -> DataFrame:
    """Conversion and lift per decile of a delivered scored file against an outcome file, both CSV.

    Deciles are those of the file. Malformed lines count nowhere; they are written with
    a reason below ``output_path`` (``quarantine``, by file), beside the lift table and
    decile 1's headline figures. That folder must be new.
    """
    out = output_path or work_dir(spark, "validate_scored_file")
    score_columns = {"customer_id": "string", "predicted_score": "double", "model_decile": "int"}
    scores, bad_scores = read_csv_with_rejects(spark, scores_path, score_columns)
    outcomes, bad_outcomes = read_csv_with_rejects(spark, outcomes_path, {"customer_id": "string", campaign.LABEL: "int"})
    bad_scores.write.parquet(f"{out}/quarantine/file=scores")
    bad_outcomes.write.parquet(f"{out}/quarantine/file=outcomes")
    campaign.validate_campaign(scores, outcomes).coalesce(1).write.parquet(f"{out}/lift_table")
    written = read_parquet_folder(spark, f"{out}/lift_table").orderBy("model_decile")
    campaign.lift_headline(written).write.parquet(f"{out}/headline")
    return written


def subdecile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign.subdecile_profile(scored_customers(spark, data_dir))
