"""Training: exact split sizes, balanced weights, the regularised fit and AUC."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierwise.operators.evaluation import roc_auc
from tierwise.operators.training import (
    class_weights,
    fit_logistic,
    split_quotas,
    stratified_split,
)
from tierwise.operators.scoring import FEATURES

COLS = ", ".join(
    ["customer_id string", "base_propensity_score double"]
    + [f"{f} int" for f in FEATURES[1:]]
    + ["purchased_in_campaign int"]
)


def _synthetic_rows(n=600, seed=7):
    rng = np.random.default_rng(seed)
    base = np.round(rng.gamma(2.0, 1.8, n).clip(0, 10), 4)
    flags = [(rng.random(n) < p).astype(int) for p in (0.3, 0.2, 0.15, 0.1, 0.05)]
    z = -2.5 + 0.1 * base + 1.0 * flags[0] + 0.7 * flags[1] + 0.8 * flags[2]
    y = (rng.random(n) < 1 / (1 + np.exp(-z))).astype(int)
    return [
        (f"c{i:04d}", float(base[i]), *[int(f[i]) for f in flags], int(y[i]))
        for i in range(n)
    ]


def _newton(x, y, w, c=1.0, iters=100):
    """Minimise c * sum(w * logloss) + 0.5 * |beta|^2 (intercept unpenalised)."""
    n, k = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    theta = np.zeros(k + 1)
    pen = np.ones(k + 1)
    pen[-1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xa @ theta))
        grad = c * xa.T @ (w * (p - y)) + pen * theta
        hess = c * (xa * (w * p * (1 - p))[:, None]).T @ xa + np.diag(pen)
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return theta[:-1], theta[-1]


def test_quotas_follow_largest_remainder():
    plan = split_quotas({0: 93, 1: 8})
    assert plan.n_holdout == 21
    assert plan.quotas == {0: 19, 1: 2}
    tie = split_quotas({0: 3, 1: 3})
    assert tie.quotas == {0: 1, 1: 1} or sum(tie.quotas.values()) == 2
    assert sum(split_quotas({0: 1, 1: 1}).quotas.values()) == 1
    assert split_quotas({0: 1, 1: 1}).quotas == {0: 1, 1: 0}


def test_split_has_exact_sizes_and_is_reproducible(spark):
    rows = _synthetic_rows()
    # Repeated rows and a repeated id with a different score.
    rows += [rows[0], rows[0], (rows[1][0], 9.5, *rows[1][2:])]
    df = spark.createDataFrame(rows, COLS)
    out, plan = stratified_split(df)
    counts = {
        (r[0], r[1]): r[2]
        for r in out.groupBy("purchased_in_campaign", "split").count().collect()
    }
    for label, quota in plan.quotas.items():
        assert counts.get((label, "holdout"), 0) == quota
    assert out.count() == len(rows)
    again, _ = stratified_split(df.repartition(5))
    key = ["customer_id", "base_propensity_score", "split"]
    assert sorted(out.select(*key).collect()) == sorted(again.select(*key).collect())


@pytest.mark.parametrize("ranked_rows", [1_000_000, 2])
def test_split_follows_the_order_of_keys_and_columns(spark, monkeypatch, ranked_rows):
    from hashlib import md5

    from tierwise.operators import training

    # With a limit of two rows the key ranges are cut down to the last digit.
    monkeypatch.setattr(training, "RANKED_ROWS", ranked_rows)
    schema = "customer_id string, x double, purchased_in_campaign int"
    many = [(f"c{i}", float(i), i % 2) for i in range(40)]
    for rows in ([("a", 1.0, 0)] * 9 + [("a", None, 0), ("a", 0.5, 0)], many + many[:7] * 3, []):
        out, plan = stratified_split(spark.createDataFrame(rows, schema))
        order = sorted(rows, key=lambda r: (md5(f"42:split:{r[0]}".encode()).hexdigest(), r[1] is None, r[1] or 0))
        expected = []
        for label, quota in plan.quotas.items():
            own = [r for r in order if r[2] == label]
            expected += [(*r, "holdout" if i < quota else "train") for i, r in enumerate(own)]
        assert sorted(map(str, map(tuple, out.collect()))) == sorted(map(str, expected))


def test_class_weights_sum_to_training_size(spark):
    df = spark.createDataFrame(_synthetic_rows(), COLS)
    w = class_weights(df).collect()
    assert sum(r["n_rows"] * r["weight"] for r in w) == pytest.approx(df.count())


def test_fit_matches_newton_solution(spark):
    rows = _synthetic_rows()
    df = spark.createDataFrame(rows, COLS).withColumns({f: F.col(f).cast("double") for f in FEATURES})
    result = fit_logistic(df)
    x = np.array([r[1:7] for r in rows], dtype=float)
    y = np.array([r[7] for r in rows], dtype=float)
    lo = np.percentile(x, 2, axis=0)
    hi = np.percentile(x, 98, axis=0)
    xc = np.clip(x, lo, hi)
    n1 = y.sum()
    n0 = len(y) - n1
    w = np.where(y == 1, len(y) / (2 * n1), len(y) / (2 * n0))
    beta, b0 = _newton(xc, y, w)
    got = np.array(result.model.coefficients)
    assert np.allclose(got, beta, rtol=1e-3, atol=1e-4)
    assert result.model.intercept == pytest.approx(b0, rel=1e-3, abs=1e-4)
    assert result.model.lower == tuple(lo) and result.model.upper == tuple(hi)


def test_auc_counts_ties_half(spark):
    rows = [(0.9, 1), (0.8, 0), (0.8, 1), (0.5, 0), (0.5, 0), (0.1, 1), (None, 1)]
    df = spark.createDataFrame(rows, "score double, purchased_in_campaign int")
    got = roc_auc(df).first()
    pos = [s for s, y in rows if y == 1 and s is not None]
    neg = [s for s, y in rows if y == 0 and s is not None]
    pairs = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    assert (got["n_pos"], got["n_neg"]) == (3, 3)
    assert got["auc"] == pytest.approx(pairs / (len(pos) * len(neg)))
    one_class = spark.createDataFrame([(0.2, 1)], "score double, purchased_in_campaign int")
    assert roc_auc(one_class).first()["auc"] is None


def test_trained_model_meets_quality_and_scores_consistently(spark, data_root, scratch_dir):
    from tierwise.plans import training as jobs
    from tierwise.sources.model_table import load_model

    data_dir = f"{data_root}/sf0.1"
    lift = jobs.trained_lift_table(spark, data_dir, scratch_dir)
    auc = spark.read.parquet(f"{scratch_dir}/report/roc_auc").first()["auc"]
    assert auc >= 0.60
    model = load_model(spark, f"{scratch_dir}/model")
    assert model.features == FEATURES and all(v is not None for v in model.lower)
    rows = lift.collect()
    assert 1 <= len(rows) <= 10
    assert sum(r["n_customers"] for r in rows) <= spark.read.parquet(
        f"{data_dir}/customer_features.parquet"
    ).count()
    ranking = spark.read.parquet(f"{scratch_dir}/report/coefficient_ranking").collect()
    coefs = [r["coefficient"] for r in sorted(ranking, key=lambda r: r["coefficient_rank"])]
    assert coefs == sorted(coefs, reverse=True)
