"""Streaming order jobs: the current-orders upsert and the daily order totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierwise.operators.orders import daily_orders, latest_loads, on_time
from tierwise.plans.orders import ORDER_BUCKETS, current_orders, upsert_orders
from tierwise.sources.storage import bucketed_table, progress_dir, stream_dir, table_for
from tierwise.sources.streams import read_table_stream
from tierwise.sources.tables import ORDER_HEADERS

STREAM_ORDERS_TABLE = "current_orders_stream"
LATENESS_DAYS = 30


def _start(stream: DataFrame, apply, checkpoint: str, available_now: bool, interval: str):
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def start_order_ingest(
    spark: SparkSession,
    data_dir: str,
    checkpoint: str,
    table: str = STREAM_ORDERS_TABLE,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Upsert every micro-batch of order loads into ``table`` (latest load per order).

    Progress lives in ``checkpoint``. A batch that is re-run after a stop is
    merged again with no effect, since the merge is idempotent.
    """
    stream = read_table_stream(spark, data_dir, "order_headers", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_orders(batch, table)

    return _start(stream, apply, checkpoint, available_now, interval)


def streaming_order_ingest(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Run the upsert stream over all that has arrived since the last run, and return the table."""
    table = table or table_for(STREAM_ORDERS_TABLE, data_dir)
    bucketed_table(spark, table, ORDER_HEADERS, ORDER_BUCKETS)
    checkpoint = f"{progress_dir(spark, table)}/checkpoint"
    start_order_ingest(spark, data_dir, checkpoint, table).awaitTermination()
    return current_orders(spark, table)


def start_daily_orders(
    spark: SparkSession,
    data_dir: str,
    checkpoint: str,
    log_path: str,
    lateness_days: int = LATENESS_DAYS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append every on-time order load to a Parquet log partitioned by order month.

    A load counts only when it arrives before the end of its order date plus
    ``lateness_days`` (UTC); later loads are dropped, which closes each day for
    good. The test is per row, so it does not depend on arrival order (an
    event-time watermark would also drop on-time loads that arrive after much
    newer ones). The stream is stateless and the file sink with its
    checkpoint is exactly-once, so a micro-batch costs only its own rows.
    Rows are grouped by month before writing, so each micro-batch adds about
    one file per month it touches rather than one per task and day.
    """
    stream = on_time(
        read_table_stream(spark, data_dir, "order_headers", max_files_per_trigger), lateness_days
    ).withColumn("order_month", F.trunc(F.col("order_date"), "month"))
    writer = (
        stream.repartition("order_month")
        .writeStream.format("parquet")
        .option("path", log_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("order_month")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval
    )
    return writer.start()


def daily_totals(spark: SparkSession, log_path: str) -> DataFrame:
    """Daily orders and value from the on-time load log.

    Each (order_date, order_id) counts once at its latest on-time load; a
    filter on ``order_month`` prunes the log's month partitions.
    """
    # With a declared schema, a log without any on-time load reads as empty.
    log = spark.read.schema(ORDER_HEADERS).parquet(log_path)
    return daily_orders(latest_loads(log, ["order_date", "order_id"]))


def streaming_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the on-time loads that have arrived since the last run, then total each day over all runs."""
    base = stream_dir(spark, "on_time_orders", data_dir)
    start_daily_orders(spark, data_dir, f"{base}/checkpoint", f"{base}/on_time_loads").awaitTermination()
    return daily_totals(spark, f"{base}/on_time_loads")
