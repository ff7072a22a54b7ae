"""Plan checks: no Python in the hot path, pruned scans, pushed filters, bounded windows."""

import re

import pytest

from tierwise.plans import audience, reports, scoring, training

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = {
    "score_customers": scoring.scored_customers,
    "campaign_report": scoring.report,
    "tier_summary": reports.tier_summary,
    "segment_filter": reports.segment_filter,
    "ranked_customers": scoring.ranked_customers,
    "predict_score": scoring.predict_score,
    "suppression_list": audience.suppressed_ids,
    "dormant_high_value": audience.dormant_high_value,
    "reactivation_audience": lambda s, d: audience.AudienceBuild(s, d).audience,
    "stratified_split": training.stratified_split,
    "roc_auc": training.roc_auc,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_evaluation(spark, data_root, name):
    plan = _plan(JOBS[name](spark, f"{data_root}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)


def test_row_level_plans_have_no_global_window(spark, data_root):
    # Deciles come back as literals, so scoring rows needs no window at all.
    plan = _plan(scoring.scored_customers(spark, f"{data_root}/sf0.001"))
    assert "Window" not in plan
    assert "Exchange" not in plan


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(audience.internal_employees(spark, f"{data_root}/sf0.001"))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<enterprise_id:bigint,email_address:string>"]


def test_newest_snapshot_filter_reaches_the_scan(spark, data_root):
    plan = _plan(audience.latest_snapshot(spark, f"{data_root}/sf0.001"))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(file_date", plan)


def test_latest_record_is_an_aggregate_not_a_window(spark, data_root):
    plan = _plan(audience.latest_contact(spark, f"{data_root}/sf0.001"))
    assert "Window" not in plan
    assert "HashAggregate" in plan or "ObjectHashAggregate" in plan or "SortAggregate" in plan
