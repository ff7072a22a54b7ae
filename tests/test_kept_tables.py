"""Tables that are kept between runs: nothing is lost, doubled or read with old settings."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.frames import rows_of_spark
from tierwise.operators.campaign import DRIVER_LABELS, GROUP_ORDER, campaign_kpis, top_tier_driver
from tierwise.operators.orders import latest_loads
from tierwise.plans import orders
from tierwise.sources.storage import replace_table
from tierwise.sources.tables import ORDER_HEADERS, read_table
from tierwise.streaming import orders as stream_orders
from tierwise.streaming import scoring as stream_scoring
from tierwise.streaming import suppression


def test_orders_keep_their_number_of_buckets(spark, data_root):
    loads = read_table(spark, f"{data_root}/sf0.001", "order_headers")
    orders.upsert_orders(loads, "orders_bucket_case", buckets=8)
    again = orders.upsert_orders(loads, "orders_bucket_case", buckets=3)
    assert rows_of_spark(again) == rows_of_spark(latest_loads(loads))


def test_second_runs_resume_and_keep_listed_customers(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    first = rows_of_spark(suppression.streaming_suppression_list(spark, data_dir, "list_case"))
    spark.createDataFrame([(-5,)], "enterprise_id bigint").write.insertInto("list_case")
    second = rows_of_spark(suppression.streaming_suppression_list(spark, data_dir, "list_case"))
    assert sorted(map(str, second)) == sorted([*map(str, first), str((-5,))])
    ingested = rows_of_spark(stream_orders.streaming_order_ingest(spark, data_dir))
    assert rows_of_spark(stream_orders.streaming_order_ingest(spark, data_dir)) == ingested


def test_later_runs_read_only_new_files(spark, data_root, scratch_dir):
    streams = {"order_headers": stream_orders.streaming_daily_orders, "customer_features": stream_scoring.streaming_feature_scoring}
    for name, run in streams.items():
        rows = read_table(spark, f"{data_root}/sf0.001", name)
        target, early = f"{scratch_dir}/{name}.parquet", F.pmod(F.xxhash64(rows.columns[0]), F.lit(2)) == 0
        rows.where(early).coalesce(1).write.parquet(target)
        first = run(spark, scratch_dir).count()
        assert run(spark, scratch_dir).count() == first
        # Without the files that were read before, only a run that resumes still has their rows.
        rows.where(~early).coalesce(1).write.mode("overwrite").parquet(target)
        found = rows_of_spark(run(spark, scratch_dir))
        rows.write.parquet(f"{scratch_dir}/whole/{name}.parquet")
        assert found == rows_of_spark(run(spark, f"{scratch_dir}/whole"))


def test_replaced_table_shows_new_columns(spark):
    replace_table(spark.createDataFrame([(1,)], "a int"), "columns_case")
    found = replace_table(spark.createDataFrame([("x", 2)], "b string, c int"), "columns_case")
    assert found.columns == ["b", "c"] and [tuple(r) for r in found.collect()] == [("x", 2)]


def test_missing_feature_column_is_an_error(spark, data_root, scratch_dir):
    raw = read_table(spark, f"{data_root}/sf0.001", "customer_features")
    raw.withColumnRenamed("lifetime_value", "value").write.parquet(f"{scratch_dir}/customer_features.parquet")
    with pytest.raises(ValueError, match="lifetime_value"):
        orders.ingest_customer_features(spark, scratch_dir)


def test_stream_without_on_time_loads_has_no_days(spark, scratch_dir):
    late = [(1, 1, None, "001", dt.date(2024, 1, 1), None, None, dt.datetime(2025, 1, 1))]
    spark.createDataFrame(late, ORDER_HEADERS).write.parquet(f"{scratch_dir}/order_headers.parquet")
    assert stream_orders.streaming_daily_orders(spark, scratch_dir).count() == 0


def test_headline_cards_without_scores_and_with_ties(spark):
    none = spark.createDataFrame([(None, None), (None, None)], "model_decile int, predicted_score double")
    assert campaign_kpis(none).first()["score_lift"] == 0.0
    shares = [(1, 10.1, 30.3, 0.0), (1, 20.2, 20.2, 0.0), (1, 30.3, 10.1, 0.0)]
    names = "base_score_contribution_pct double, recent_behavior_contribution_pct double, momentum_contribution_pct double"
    tied = top_tier_driver(spark.createDataFrame(shares, f"model_decile int, {names}")).first()
    assert tied["driver_name"] == DRIVER_LABELS[GROUP_ORDER[0]]
