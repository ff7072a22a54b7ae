"""Streaming feature scoring: probability and driver shares per arriving row.

Scoring is row-local, so the stream is a plain projection written to a Parquet
sink; the file sink and the checkpoint together give exactly-once output.
Deciles need the whole population and are not produced here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tierwise.operators.scoring import FIXED_MODEL, SHARE_COLS, ScoringModel, score_rows
from tierwise.sources.storage import stream_dir
from tierwise.sources.streams import read_table_stream


def start_feature_scoring(
    spark: SparkSession,
    data_dir: str,
    output_path: str,
    checkpoint: str,
    model: ScoringModel = FIXED_MODEL,
    clip_features: bool = False,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    stream = read_table_stream(spark, data_dir, "customer_features", max_files_per_trigger)
    scored = score_rows(stream, model, clip_features, keep=["customer_id"]).select(
        "customer_id", "predicted_score", *SHARE_COLS
    )
    writer = (
        scored.writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval
    )
    return writer.start()


def streaming_feature_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all rows that have arrived since the last run; return the scores of every run."""
    base = stream_dir(spark, "streamed_scores", data_dir)
    start_feature_scoring(spark, data_dir, f"{base}/scored", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/scored")
