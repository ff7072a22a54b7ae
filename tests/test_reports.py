"""Report figures on small hand-built campaign tables."""

import pytest

from tierwise.operators import campaign

REPORT = (
    "customer_id string, predicted_score double, model_decile int, model_subdecile string, "
    "base_score_contribution_pct double, recent_behavior_contribution_pct double, "
    "momentum_contribution_pct double, campaign_tier string, purchased_in_campaign int"
)


def _report(spark, rows):
    return spark.createDataFrame(rows, REPORT)


ROWS = [
    ("a", 0.9, 1, "1_1", 50.0, 50.0, 0.0, "Priority", 1),
    ("b", 0.8, 1, "1_2", 20.0, 30.0, 50.0, "Priority", 0),
    ("c", 0.5, 2, "2_1", 10.0, 80.0, 10.0, "High Reach", None),
    ("d", 0.4, 5, "5_1", 60.0, 20.0, 20.0, "Broad Reach", 0),
    ("e", 0.1, 9, "9_1", 30.0, 30.0, 40.0, "Suppress", 0),
    ("f", None, None, None, None, None, None, None, 1),
]


def test_driver_filter_keeps_ties(spark):
    df = _report(spark, ROWS)
    base = {r[0] for r in campaign.dominant_driver_filter(df, "base").collect()}
    seasonal = {r[0] for r in campaign.dominant_driver_filter(df, "seasonal").collect()}
    assert "a" in base and "a" in seasonal
    assert "f" not in base


def test_top_tier_driver_prefers_base_on_ties(spark):
    rows = [("a", 0.9, 1, "1_1", 40.0, 40.0, 20.0, "Priority", 1)]
    got = campaign.top_tier_driver(_report(spark, rows)).first()
    assert got["driver_name"] == "Customer Health Score"
    assert got["driver_value"] == pytest.approx(40.0)
    empty = campaign.top_tier_driver(_report(spark, ROWS[2:])).first()
    assert empty["driver_name"] is None and empty["driver_value"] is None


def test_tier_summary_counts_missing_labels_as_customers(spark):
    got = {r["campaign_tier"]: r for r in campaign.tier_summary(_report(spark, ROWS)).collect()}
    assert list(got) == ["Priority", "High Reach", "Broad Reach", "Suppress"]
    high = got["High Reach"]
    assert high["customers"] == 1 and high["converters"] == 0 and high["conversion_rate"] is None
    assert got["Priority"]["lift_band"] == "above"
    assert got["Suppress"]["lift_band"] == "below"


def test_driver_mix_always_lists_four_tiers(spark):
    got = campaign.driver_mix(_report(spark, ROWS[:2])).collect()
    assert [r["campaign_tier"] for r in got] == ["Priority", "High Reach", "Broad Reach", "Suppress"]
    assert got[1]["base_score_contribution_pct"] is None


def test_kpis_and_headline_without_a_top_decile(spark):
    df = _report(spark, ROWS[2:])
    kpis = campaign.campaign_kpis(df).first()
    assert kpis["customers_scored"] == 4 and kpis["priority_customers"] == 0
    assert kpis["score_lift"] is None
    head = campaign.lift_headline(campaign.lift_by_decile(df)).first()
    assert head["decile_1_converter_share"] is None and head["decile_1_lift"] is None
    assert head["population_rate"] is not None


def test_budget_capture_below_one_hundred_for_narrow_tiers(spark):
    df = _report(spark, ROWS)
    wide = campaign.budget_efficiency(df).first()
    assert wide["buyer_capture_pct"] == pytest.approx(100.0)
    narrow = campaign.budget_efficiency(df, tiers=("Priority",), quantile=0.4).first()
    assert 0 < narrow["buyer_capture_pct"] < 100
    assert narrow["suppress_count"] == 1


def test_send_list_keeps_deciles_from_before_the_drop(spark):
    df = _report(spark, ROWS)
    suppressed = spark.createDataFrame([("a",), ("zz",)], "customer_id string")
    got = campaign.send_list(df, suppressed).collect()
    assert {r["customer_id"] for r in got} == {"b", "c"}
    assert {r["model_decile"] for r in got} == {1, 2}


def test_segment_filter_defaults_and_order(spark):
    got = campaign.segment_filter(_report(spark, ROWS)).collect()
    assert [r["customer_id"] for r in got] == ["a", "b", "c"]
    everyone = campaign.segment_filter(_report(spark, ROWS), tiers=()).collect()
    assert len(everyone) == 5


def test_driver_mix_by_decile_and_formats(spark):
    df = _report(spark, ROWS)
    by_decile = campaign.driver_mix(df, by="decile").collect()
    assert [r["model_decile"] for r in by_decile] == [1, 2, 5, 9]
    assert by_decile[0]["base_score_contribution_pct"] == pytest.approx(35.0)
    text = campaign.formatted_lift_table(campaign.lift_by_decile(df)).collect()
    first = text[0]
    assert first["conversion_rate"] == "50.0%"
    assert first["lift_vs_baseline"].endswith("x")
