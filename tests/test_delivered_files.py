"""Delivered CSV files with malformed lines. Lines and ids are made up for the tests."""

import pytest

from tierwise.plans.scoring import validate_scored_file
from tierwise.sources.files import read_csv_with_rejects

SCORES = """customer_id,predicted_score,model_decile
a,0.9,1
b,0.8,1
c
d,0.1,n/a
e,0.2,2,9
f,,2
g,high,low
h,0.3,2
i,0.5,
"""
OUTCOMES = "purchased_in_campaign,note,customer_id\n1,x,a\n0,,b\n1,,c\n1,,d\nyes,,h\n0,,f\n1,,i\n"


def write(folder, name, text):
    with open(f"{folder}/{name}.csv", "w", encoding="utf-8") as file:
        file.write(text)
    return f"{folder}/{name}.csv"


def test_malformed_lines_are_set_aside_with_a_reason(spark, scratch_dir):
    kinds = {"customer_id": "string", "predicted_score": "double", "model_decile": "int"}
    rows, rejects = read_csv_with_rejects(spark, write(scratch_dir, "scores", SCORES), kinds)
    assert [tuple(r) for r in rows.collect()] == [("a", 0.9, 1), ("b", 0.8, 1), ("f", None, 2), ("h", 0.3, 2), ("i", 0.5, None)]
    assert {r["line"]: r["reason"] for r in rejects.collect()} == {
        "c": "wrong number of fields",
        "d,0.1,n/a": "model_decile is no int",
        "e,0.2,2,9": "wrong number of fields",
        "g,high,low": "predicted_score is no double, model_decile is no int",
    }
    assert rows.select("customer_id").count() == rows.count() == 5


def test_figures_count_good_lines_only(spark, scratch_dir):
    scores, outcomes = write(scratch_dir, "scores", SCORES), write(scratch_dir, "outcomes", OUTCOMES)
    found = validate_scored_file(spark, scores, outcomes, f"{scratch_dir}/out").collect()
    assert [tuple(r) for r in found] == [(1, 2, 1, pytest.approx(0.85), 0.5, 1.5, pytest.approx(1 / 3)), (2, 1, 0, None, 0.0, 0.0, pytest.approx(1 / 3))]
    bad = spark.read.parquet(f"{scratch_dir}/out/quarantine").groupBy("file").count().collect()
    assert dict(bad) == {"scores": 4, "outcomes": 1}
    assert spark.read.parquet(f"{scratch_dir}/out/headline").first()["decile_1_lift"] == pytest.approx(1.5)


def test_a_missing_column_is_an_error(spark, scratch_dir):
    with pytest.raises(ValueError, match="model_decile"):
        validate_scored_file(spark, write(scratch_dir, "scores", "customer_id,predicted_score\na,0.1\n"), "unused")
