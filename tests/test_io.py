"""Sources and sinks: CSV round trips, the model table and table replacement."""

import math

import pytest

from tests.frames import rows_of_spark
from tierwise.operators.scoring import FIXED_MODEL, score_rows
from tierwise.sources.files import read_csv, write_csv
from tierwise.sources.model_table import load_model, model_frame, save_model
from tierwise.sources.storage import replace_table
from tierwise.sources.tables import CUSTOMER_FEATURES, read_table


def test_feature_csv_round_trip_keeps_odd_values(spark, scratch_dir):
    # Made-up rows for the test: NULLs, NaN, an empty and a padded id, leading zeros.
    rows = [
        ("007", 1.5, 0, 1, 0, 0, 1, 0, 0, 3, 10.25, 5, 1),
        ("", float("nan"), None, 0, 0, 0, 0, 0, 0, 0, 0.0, None, 0),
        (" padded ", None, 1, None, 1, 1, 0, 1, 1, 12, 99.99, 700, 0),
        ('quote"d,comma', 10.0, 1, 1, 1, 1, 1, 1, 1, 1, 1e-9, 0, 1),
    ]
    df = spark.createDataFrame(rows, CUSTOMER_FEATURES)
    path = f"{scratch_dir}/features_csv"
    write_csv(df, path)
    back = read_csv(spark, path, CUSTOMER_FEATURES)
    assert rows_of_spark(back) == rows_of_spark(df)
    write_csv(df.limit(1), path)
    assert read_csv(spark, path, CUSTOMER_FEATURES).count() == 1


def test_whole_feature_table_round_trips(spark, data_root, scratch_dir):
    df = read_table(spark, f"{data_root}/odd", "customer_features")
    path = f"{scratch_dir}/odd_csv"
    write_csv(df, path)
    assert rows_of_spark(read_csv(spark, path, CUSTOMER_FEATURES)) == rows_of_spark(df)


def test_model_table_round_trip_is_bit_exact(spark, scratch_dir):
    model = FIXED_MODEL.with_bounds({"base_propensity_score": (0.1 + 0.2, 9.87654321),
                                     "purchased_same_period_1yr_ago": (0.0, 1.0)})
    path = f"{scratch_dir}/model"
    save_model(spark, model, path)
    loaded = load_model(spark, path)
    assert loaded == model
    assert loaded.lower[2] is None and loaded.upper[5] is None
    assert model_frame(spark, loaded).collect() == model_frame(spark, model).collect()


def test_loaded_model_scores_identically(spark, data_root, scratch_dir):
    model = FIXED_MODEL.with_bounds({"base_propensity_score": (0.5, 8.0)})
    path = f"{scratch_dir}/model2"
    save_model(spark, model, path)
    df = read_table(spark, f"{data_root}/sf0.001", "customer_features")
    a = rows_of_spark(score_rows(df, model, True))
    b = rows_of_spark(score_rows(df, load_model(spark, path), True))
    assert a == b


def test_replace_table_never_appends_and_survives_a_failed_write(spark):
    first = spark.createDataFrame([(1,), (2,)], "enterprise_id bigint")
    replace_table(first, "replace_case")
    replace_table(first, "replace_case")
    assert sorted(r[0] for r in spark.table("replace_case").collect()) == [1, 2]
    failing = spark.range(3).selectExpr("CAST(raise_error('stop') AS BIGINT) AS enterprise_id")
    with pytest.raises(Exception):
        replace_table(failing, "replace_case")
    spark.catalog.refreshTable("replace_case")
    assert sorted(r[0] for r in spark.table("replace_case").collect()) == [1, 2]
    replace_table(spark.createDataFrame([(3,)], "enterprise_id bigint"), "replace_case")
    assert [r[0] for r in spark.table("replace_case").collect()] == [3]


def test_nan_survives_csv(spark, scratch_dir):
    df = spark.createDataFrame([(1, float("nan")), (2, None), (3, 2.5)], "k int, x double")
    path = f"{scratch_dir}/nan_csv"
    write_csv(df, path)
    back = [r[1] for r in read_csv(spark, path, df.schema).collect()]
    assert sum(1 for v in back if v is not None and math.isnan(v)) == 1
    assert back.count(None) == 1 and 2.5 in back
