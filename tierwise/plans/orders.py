"""Order-history jobs: purchase features, the current-orders table, feature ingest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.operators.ingest import split_clean_and_quarantine
from tierwise.operators.orders import (
    CAMPAIGN_END,
    CAMPAIGN_START,
    latest_loads,
    merge_latest,
    purchase_features as derive_features,
)
from tierwise.sources.storage import (
    bucketed_table,
    fresh_table,
    publish_buckets,
    table_for,
    work_dir,
)
from tierwise.sources.tables import CUSTOMER_FEATURES, ORDER_HEADERS, Warehouse

CURRENT_ORDERS_TABLE = "current_orders"
ORDER_KEY = "order_id"
LOAD_TIME = "loaded_at"


def purchase_features(
    spark: SparkSession,
    data_dir: str,
    window_start: dt.date = CAMPAIGN_START,
    window_end: dt.date = CAMPAIGN_END,
) -> DataFrame:
    """Purchase flags, lifetime figures and the real label for every master customer."""
    wh = Warehouse(spark, data_dir)
    return derive_features(wh.customer_versions, wh.order_headers, window_start, window_end)


ORDER_BUCKETS = 16


def upsert_orders(
    batch: DataFrame, table: str = CURRENT_ORDERS_TABLE, buckets: int = ORDER_BUCKETS
) -> DataFrame:
    """Merge a batch of order loads into ``table`` (one row per order, latest load).

    Orders are spread over hash partitions of ``order_id``; a new table gets
    ``buckets`` of them, an existing one keeps its number. Only
    the partitions the batch touches are read (partition pruning), merged and
    written as a new version, and each is switched to its new version in one
    catalog update. Re-applying a batch after a stop changes nothing, since
    the merge is idempotent, and an older load never replaces a newer one.
    """
    spark = batch.sparkSession
    buckets = bucketed_table(spark, table, batch.schema, buckets)
    bucket = F.pmod(F.xxhash64(F.col(ORDER_KEY)), F.lit(buckets)).cast("int")
    keyed = latest_loads(batch, ORDER_KEY, LOAD_TIME).withColumn("bucket", bucket).persist()
    try:
        touched = [int(r[0]) for r in keyed.select("bucket").distinct().collect()]
        if touched:
            current = spark.table(table).where(F.col("bucket").isin(*touched))
            merged = merge_latest(current, keyed.select(*current.columns), ORDER_KEY, LOAD_TIME)
            publish_buckets(merged, table, touched)
    finally:
        keyed.unpersist()
    return current_orders(spark, table)


def current_orders(spark: SparkSession, table: str = CURRENT_ORDERS_TABLE) -> DataFrame:
    """The current-orders table without its partition column."""
    return fresh_table(spark, table).drop("bucket")


def merge_order_headers(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Merge every order load into the current-orders table of the folder (or into ``table``)."""
    loads = Warehouse(spark, data_dir).order_headers
    return upsert_orders(loads, table or table_for(CURRENT_ORDERS_TABLE, data_dir))


def _feature_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feature file; raises when a declared column is missing, which would read as NULL."""
    path = f"{data_dir}/customer_features.parquet"
    missing = set(CUSTOMER_FEATURES.names) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(sorted(missing))}")
    return spark.read.schema(CUSTOMER_FEATURES).parquet(path)


def ingest_customer_features(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Validate the feature extract, quarantine bad and conflicting rows, write the clean table.

    Reads with the declared schema (a type change fails the scan), writes
    ``<output>/clean`` and ``<output>/quarantine`` (with a reason column), and
    returns the clean table as written.
    """
    out = output_path or work_dir(spark, "customer_features")
    raw = _feature_file(spark, data_dir)
    clean, quarantine = split_clean_and_quarantine(raw)
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    return spark.read.schema(CUSTOMER_FEATURES).parquet(f"{out}/clean")


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows per outcome of ingest: 'clean' customers, 'invalid' and 'conflicting' rows."""
    raw = _feature_file(spark, data_dir)
    clean, quarantine = split_clean_and_quarantine(raw)
    counts = quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")).unionByName(
        clean.agg(F.lit("clean").alias("reason"), F.count(F.lit(1)).alias("rows"))
    )
    names = spark.createDataFrame([("clean",), ("invalid",), ("conflicting",)], "reason string")
    order = F.array_position(F.array(F.lit("clean"), F.lit("invalid"), F.lit("conflicting")), F.col("reason"))
    return (
        names.join(counts, "reason", "left")
        .select("reason", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))
        .orderBy(order)
    )
