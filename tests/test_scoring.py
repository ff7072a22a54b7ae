"""Scoring, attribution, rounding and capping on hand-sized rows."""

import math

import pytest
from pyspark.sql import functions as F

from tierwise.functions.numeric import round_half_even
from tierwise.operators.capping import fit_bounds, winsorize
from tierwise.operators.scoring import FEATURES, FIXED_MODEL, score_frame

COLS = ", ".join(
    ["customer_id string", "base_propensity_score double"]
    + [f"{f} int" for f in FEATURES[1:]]
)


def _score(spark, rows):
    df = spark.createDataFrame(rows, COLS)
    out = score_frame(df, FIXED_MODEL, clip_features=False, keep=["customer_id"])
    return {r["customer_id"]: r for r in out.collect()}


def test_attribution_cases(spark):
    got = _score(
        spark,
        [
            ("a", 5.0, 1, 0, 1, 0, 0),
            ("zero", 0.0, 0, 0, 0, 0, 0),
            ("all", 10.0, 1, 1, 1, 1, 1),
        ],
    )
    a = got["a"]
    assert a["predicted_score"] == 0.131017
    assert (a["base_score_contribution_pct"], a["recent_behavior_contribution_pct"],
            a["momentum_contribution_pct"]) == (1.8, 54.8, 43.4)
    z = got["zero"]
    assert z["predicted_score"] == 0.022226
    assert (z["base_score_contribution_pct"], z["recent_behavior_contribution_pct"],
            z["momentum_contribution_pct"]) == (0.0, 0.0, 0.0)
    full = got["all"]
    assert full["predicted_score"] == 0.467297
    shares = (full["base_score_contribution_pct"], full["recent_behavior_contribution_pct"],
              full["momentum_contribution_pct"])
    assert shares == (1.9, 47.7, 50.5)
    assert round(sum(shares), 1) == 100.1


def test_missing_feature_nulls_every_output(spark):
    got = _score(spark, [("nan", float("nan"), 1, 0, 0, 0, 0), ("null", 1.0, None, 0, 0, 0, 0)])
    for r in got.values():
        for c in ("linear_score", "score_raw", "predicted_score", "base_contribution",
                  "base_score_contribution_pct", "momentum_contribution_pct"):
            assert r[c] is None


def test_repeated_ids_stay_separate_rows(spark):
    df = spark.createDataFrame([("x", 1.0, 0, 0, 0, 0, 0), ("x", 2.0, 0, 0, 0, 0, 0)], COLS)
    assert score_frame(df, FIXED_MODEL, False, ["customer_id"]).count() == 2


@pytest.mark.parametrize(
    "value, digits, want",
    [(1.015, 2, 1.01), (0.575, 2, 0.57), (0.545, 2, 0.55), (0.125, 2, 0.12)],
)
def test_round_half_even_matches_binary_rounding(spark, value, digits, want):
    got = spark.range(1).select(round_half_even(F.lit(value), digits)).first()[0]
    assert got == want


def test_percentile_caps_and_clipping(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 101)] + [(None,), (float("nan"),)], "x double")
    bounds = fit_bounds(df, ["x"])
    assert bounds["x"][0] == pytest.approx(2.98)
    assert bounds["x"][1] == pytest.approx(98.02)
    clipped = winsorize(df, bounds)
    values = [r["x"] for r in clipped.collect()]
    assert values.count(None) == 2
    present = [v for v in values if v is not None]
    assert min(present) == pytest.approx(2.98) and max(present) == pytest.approx(98.02)
    again = winsorize(clipped, bounds)
    assert sorted(v for v in (r["x"] for r in again.collect()) if v is not None) == sorted(present)


def test_rare_flag_is_capped_to_zero(spark):
    df = spark.createDataFrame([(0,)] * 99 + [(1,)], "flag int")
    assert fit_bounds(df, ["flag"])["flag"] == (0.0, 0.0)
    two = spark.createDataFrame([(0,)] * 98 + [(1,)] * 2, "flag int")
    lo, hi = fit_bounds(two, ["flag"])["flag"]
    assert lo == 0.0 and math.isclose(hi, 0.02)


def test_empty_column_has_null_bounds(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert fit_bounds(df, ["x"])["x"] == (None, None)
