"""Current-order merges, daily totals and purchase features."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.frames import assert_same_rows, duck, rows_of_spark
from tierwise.operators.orders import daily_orders, latest_loads, merge_latest, on_time
from tierwise.plans import orders as order_jobs
from tierwise.plans import orders_sql
from tierwise.plans.orders import current_orders, upsert_orders
from tierwise.sources.tables import ORDER_HEADERS, read_table
from tierwise.streaming import orders as stream_orders

def test_merge_matches_latest_load(spark, data_root):
    data_dir = f"{data_root}/odd"
    assert_same_rows(order_jobs.merge_order_headers(spark, data_dir), duck(data_dir), orders_sql.CURRENT_ORDERS)


def test_merge_ignores_batching_order_and_replays(spark, data_root):
    loads = read_table(spark, f"{data_root}/sf0.001", "order_headers")
    first = loads.where(F.col("loaded_at") < F.lit("2023-01-01").cast("timestamp"))
    second = loads.where(F.col("loaded_at") >= F.lit("2023-01-01").cast("timestamp"))
    one_go = rows_of_spark(latest_loads(loads))
    forward = merge_latest(merge_latest(None, first), second)
    backward = merge_latest(merge_latest(None, second), first)
    replayed = merge_latest(forward, second)
    assert rows_of_spark(forward) == one_go
    assert rows_of_spark(backward) == one_go
    assert rows_of_spark(replayed) == one_go


def test_upsert_table_is_idempotent(spark, data_root):
    loads = read_table(spark, f"{data_root}/sf0.001", "order_headers")
    table = "orders_upsert_case"
    first = loads.where(F.col("loaded_at") < F.lit("2023-01-01").cast("timestamp"))
    upsert_orders(first, table)
    upsert_orders(loads, table)
    twice = upsert_orders(loads, table)
    assert rows_of_spark(twice) == rows_of_spark(latest_loads(loads))
    late = loads.where(F.col("loaded_at") < F.lit("2022-01-01").cast("timestamp"))
    assert rows_of_spark(upsert_orders(late, table)) == rows_of_spark(latest_loads(loads))


def test_purchase_features_match_sql(spark, data_root):
    data_dir = f"{data_root}/odd"
    assert_same_rows(order_jobs.purchase_features(spark, data_dir), duck(data_dir), orders_sql.PURCHASE_FEATURES)


def test_daily_orders_match_sql(spark, data_root):
    data_dir = f"{data_root}/odd"
    assert_same_rows(
        stream_orders.streaming_daily_orders(spark, data_dir), duck(data_dir), orders_sql.DAILY_ORDERS
    )
    batch = daily_orders(latest_loads(on_time(read_table(spark, data_dir, "order_headers")),
                                      ["order_date", "order_id"]))
    assert_same_rows(batch, duck(data_dir), orders_sql.DAILY_ORDERS)


def test_on_time_cut_off_is_exclusive(spark):
    rows = [
        (1, 1, None, "001", dt.date(2026, 1, 1), None, None, dt.datetime(2026, 1, 31, 23, 59, 59)),
        (2, 1, None, "001", dt.date(2026, 1, 1), None, None, dt.datetime(2026, 2, 1, 0, 0, 0)),
        (3, 1, None, "001", None, None, None, dt.datetime(2026, 1, 2)),
    ]
    df = spark.createDataFrame(rows, ORDER_HEADERS)
    assert [r["order_id"] for r in on_time(df).collect()] == [1]


def test_stream_restart_gives_the_same_table(spark, data_root, scratch_dir):
    # Split the order table into several files, stream one file per batch,
    # stop after the first batch, then restart from the checkpoint.
    src = f"{scratch_dir}/src"
    loads = read_table(spark, f"{data_root}/sf0.001", "order_headers")
    loads.repartition(4).write.parquet(f"{src}/order_headers.parquet")
    checkpoint = f"{scratch_dir}/checkpoint"
    table = "orders_stream_case"
    first = stream_orders.start_order_ingest(
        spark, src, checkpoint, table, max_files_per_trigger=1, available_now=False, interval="1 day"
    )
    while first.lastProgress is None:
        first.awaitTermination(timeout=0.5)
    first.stop()
    stream_orders.start_order_ingest(spark, src, checkpoint, table, max_files_per_trigger=1).awaitTermination()
    assert rows_of_spark(current_orders(spark, table)) == rows_of_spark(latest_loads(loads))
    assert os.path.isdir(checkpoint)


def test_ingest_keeps_one_clean_row_per_customer(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/odd"
    clean = order_jobs.ingest_customer_features(spark, data_dir, scratch_dir)
    assert_same_rows(clean, duck(data_dir), orders_sql.CLEAN_CUSTOMER_FEATURES)
    raw = read_table(spark, data_dir, "customer_features").count()
    quarantined = spark.read.parquet(f"{scratch_dir}/quarantine").count()
    distinct_valid_copies = raw - quarantined
    assert clean.count() <= distinct_valid_copies


def test_streamed_scores_match_sql(spark, data_root):
    from tierwise.streaming.scoring import streaming_feature_scoring

    data_dir = f"{data_root}/odd"
    assert_same_rows(streaming_feature_scoring(spark, data_dir), duck(data_dir), orders_sql.STREAMED_SCORES)


def test_daily_stream_restart_gives_the_same_totals(spark, data_root, scratch_dir):
    src = f"{scratch_dir}/src"
    loads = read_table(spark, f"{data_root}/odd", "order_headers")
    loads.repartition(3).write.parquet(f"{src}/order_headers.parquet")
    checkpoint, log = f"{scratch_dir}/checkpoint", f"{scratch_dir}/log"
    first = stream_orders.start_daily_orders(
        spark, src, checkpoint, log, max_files_per_trigger=1, available_now=False, interval="1 day"
    )
    while first.lastProgress is None:
        first.awaitTermination(timeout=0.5)
    first.stop()
    stream_orders.start_daily_orders(spark, src, checkpoint, log, max_files_per_trigger=1).awaitTermination()
    want = daily_orders(latest_loads(on_time(loads), ["order_date", "order_id"]))
    assert rows_of_spark(stream_orders.daily_totals(spark, log)) == rows_of_spark(want)
