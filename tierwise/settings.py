"""Spark settings the jobs are designed for.

The jobs leave partition counts, join strategies and skew handling to
adaptive query execution. These are the settings worth fixing on a cluster;
apply them with ``apply(builder)`` or pass them to ``spark-submit --conf``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_SETTINGS = {
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed join
    # partitions (one customer may hold a large share of orders), and switch
    # joins to broadcast when a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Start with enough shuffle partitions for the largest stage; adaptive
    # execution merges them when the data is smaller.
    "spark.sql.shuffle.partitions": "4000",
    # Scan splits of this size keep tasks a few seconds long on Parquet.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Timestamps are compared in UTC (order load times, lateness limits).
    "spark.sql.session.timeZone": "UTC",
    # Checkpoint files of finished jobs are removed when no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def apply(builder: SparkSession.Builder, checkpoint_dir: str | None = None) -> SparkSession.Builder:
    """Add the recommended settings (and a shared checkpoint folder) to a builder."""
    for key, value in CLUSTER_SETTINGS.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder
