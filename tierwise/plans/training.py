"""Training and holdout-evaluation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwise.functions.numeric import safe_divide
from tierwise.operators import evaluation
from tierwise.operators.capping import fit_bounds
from tierwise.operators.scoring import (
    FEATURES,
    FIXED_MODEL,
    LABEL,
    ScoringModel,
    score_frame,
)
from tierwise.operators.training import (
    class_weights as weights_of,
    coefficient_ranking,
    eligible_rows,
    fit_logistic as fit,
    stratified_split as split_rows,
)
from tierwise.sources.files import read_parquet_folder
from tierwise.operators.campaign import lift_by_decile, score_customers
from tierwise.sources.model_table import load_model, model_frame, save_model
from tierwise.sources.storage import work_dir
from tierwise.sources.tables import Warehouse, read_feature_file

# Intercept of the class-balanced planning model used for class predictions.
BALANCED_INTERCEPT = -2.0


def split_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible feature rows with their 'train' / 'holdout' assignment."""
    features = Warehouse(spark, data_dir).customer_features
    rows, _ = split_rows(eligible_rows(features))
    return rows


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_frame(spark, data_dir).select("customer_id", LABEL, "split")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, converters and rate: all rows, and the training and holdout splits."""
    features = Warehouse(spark, data_dir).customer_features
    everything = features.select(F.lit("all").alias("split"), F.col(LABEL))
    parts = everything.unionByName(split_frame(spark, data_dir).select("split", LABEL))
    per = parts.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col(LABEL).cast("long")).alias("converters"),
    )
    order = F.array_position(F.array(*[F.lit(s) for s in ("all", "train", "holdout")]), F.col("split"))
    names = spark.createDataFrame(
        [("all",), ("train",), ("holdout",)], T.StructType([T.StructField("split", T.StringType())])
    )
    return (
        names.join(per, "split", "left")
        .select(
            "split",
            F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.col("converters"), F.lit(0)).cast("long").alias("converters"),
            safe_divide(F.col("converters"), F.col("rows")).alias("conversion_rate"),
        )
        .orderBy(order)
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    train = split_frame(spark, data_dir).where(F.col("split") == "train")
    return weights_of(train)


def _train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_frame(spark, data_dir).where(F.col("split") == "train")


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted terms (intercept first, then features in model order)."""
    train = _train_rows(spark, data_dir).persist()
    try:
        result = fit(train)
    finally:
        train.unpersist()
    rows = [("intercept", result.model.intercept)] + list(
        zip(result.model.features, result.model.coefficients)
    )
    return spark.createDataFrame(
        rows,
        T.StructType(
            [
                T.StructField("term", T.StringType(), False),
                T.StructField("coefficient", T.DoubleType(), False),
            ]
        ),
    )


def _holdout_scores(
    spark: SparkSession, data_dir: str, model: ScoringModel = FIXED_MODEL, clip: bool = False
) -> DataFrame:
    holdout = split_frame(spark, data_dir).where(F.col("split") == "holdout")
    return _scores(holdout, model, clip)


def _scores(rows: DataFrame, model: ScoringModel, clip: bool) -> DataFrame:
    scored = score_frame(rows, model, clip_features=clip, keep=["customer_id", LABEL])
    return scored.select(
        "customer_id", LABEL, F.col("score_raw").alias("score"), F.col("linear_score").alias("z")
    )


def top_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    binned = evaluation.holdout_deciles(_holdout_scores(spark, data_dir))
    return evaluation.top_decile_lift(binned)


def holdout_decile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    binned = evaluation.holdout_deciles(_holdout_scores(spark, data_dir))
    return evaluation.holdout_decile_table(binned)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_auc(_holdout_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    model = FIXED_MODEL.with_intercept(BALANCED_INTERCEPT)
    scored = _holdout_scores(spark, data_dir, model)
    rows = scored.withColumn("predicted_class", (F.col("z") > 0).cast("int"))
    return evaluation.classification_report(rows)


def train_model(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Fit the class-balanced model, evaluate it on the holdout, save the model table.

    Rows with a NULL or NaN feature or label are rejected. The holdout report
    (top-decile lift, decile table, AUC, classification report) and the
    coefficient ranking are written beside the model table under
    ``output_path``; the model table is returned as read back.
    """
    return _train(Warehouse(spark, data_dir).customer_features, output_path or work_dir(spark, "train_model"))


def train_on_file(
    spark: SparkSession, features_path: str, output_path: str | None = None, file_format: str = "csv"
) -> DataFrame:
    """``train_model`` on a delivered feature file, headed CSV or Parquet, that holds the label."""
    features = read_feature_file(spark, features_path, ["customer_id", *FEATURES, LABEL], file_format)
    return _train(features, output_path or work_dir(spark, "train_on_file"))


def _train(features: DataFrame, out: str) -> DataFrame:
    spark = features.sparkSession
    rows, _ = split_rows(eligible_rows(features))
    rows = rows.persist()
    try:
        train = rows.where(F.col("split") == "train")
        bounds = fit_bounds(train, FEATURES)
        result = fit(train, bounds=bounds)
        model = result.model
        holdout = rows.where(F.col("split") == "holdout")
        scored = _scores(holdout, model, clip=True).persist()
        binned = evaluation.holdout_deciles(scored)
        report = {
            "top_decile_lift": evaluation.top_decile_lift(binned),
            "holdout_decile_table": evaluation.holdout_decile_table(binned),
            "roc_auc": evaluation.roc_auc(scored),
            "classification_report": evaluation.classification_report(
                scored.withColumn("predicted_class", (F.col("z") > 0).cast("int"))
            ),
            "coefficient_ranking": coefficient_ranking(model_frame(spark, model)),
        }
        for name, frame in report.items():
            frame.coalesce(1).write.mode("overwrite").parquet(f"{out}/report/{name}")
        scored.unpersist()
    finally:
        rows.unpersist()
    save_model(spark, model, f"{out}/model")
    return read_parquet_folder(spark, f"{out}/model").orderBy("position")


def trained_lift_table(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Train, save and reload the model, then score every customer with it.

    Returns the in-sample lift table (per decile: customers, converters, mean
    score, rate and lift against the measured rate) of the trained model's
    scores, with features clipped to the bounds stored in the model table,
    for comparison with the fixed planning model's lift table.
    """
    out = output_path or work_dir(spark, "trained_model")
    train_model(spark, data_dir, out)
    model = load_model(spark, f"{out}/model")
    features = Warehouse(spark, data_dir).customer_features
    scored = score_customers(features, model, clip_features=True, carry=[LABEL])
    return lift_by_decile(scored)
