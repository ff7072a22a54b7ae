"""The model as a table: one row per feature, readable by any engine.

Columns: position (1-based feature order), feature, feature_group, coefficient,
lower and upper clip bounds (NULL means no clipping) and intercept (the same
on every row). Parquet keeps the doubles bit for bit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tierwise.operators.scoring import ScoringModel

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType(), False),
        T.StructField("feature", T.StringType(), False),
        T.StructField("feature_group", T.StringType(), False),
        T.StructField("coefficient", T.DoubleType(), False),
        T.StructField("lower", T.DoubleType(), True),
        T.StructField("upper", T.DoubleType(), True),
        T.StructField("intercept", T.DoubleType(), False),
    ]
)


def model_frame(spark: SparkSession, model: ScoringModel) -> DataFrame:
    rows = [
        (
            i + 1,
            f,
            model.groups[i],
            float(model.coefficients[i]),
            None if model.lower[i] is None else float(model.lower[i]),
            None if model.upper[i] is None else float(model.upper[i]),
            float(model.intercept),
        )
        for i, f in enumerate(model.features)
    ]
    return spark.createDataFrame(rows, MODEL_SCHEMA)


def save_model(spark: SparkSession, model: ScoringModel, path: str) -> None:
    """Write the model table to ``path``, replacing an earlier model there."""
    model_frame(spark, model).coalesce(1).write.mode("overwrite").parquet(path)


def model_from_rows(rows) -> ScoringModel:
    rows = sorted(rows, key=lambda r: r["position"])
    if not rows:
        raise ValueError("the model table is empty")
    return ScoringModel(
        features=tuple(r["feature"] for r in rows),
        groups=tuple(r["feature_group"] for r in rows),
        coefficients=tuple(float(r["coefficient"]) for r in rows),
        intercept=float(rows[0]["intercept"]),
        lower=tuple(r["lower"] for r in rows),
        upper=tuple(r["upper"] for r in rows),
    )


def load_model(spark: SparkSession, path: str) -> ScoringModel:
    """Read a model table back; bounds are optional (NULL means no clipping)."""
    return model_from_rows(spark.read.schema(MODEL_SCHEMA).parquet(path).collect())
