"""Exact value-based deciles and sub-deciles: hand-sized cases and properties."""

import math

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tierwise.operators.binning import with_approx_deciles, with_deciles


def _deciles(spark, scores, partitions=3):
    rows = [(i, None if s is None else float(s)) for i, s in enumerate(scores)]
    df = spark.createDataFrame(rows, "id int, score double").repartition(partitions)
    out = with_deciles(df, "score", "decile", "sub", rounded_probability=False)
    got = {r["id"]: (r["decile"], r["sub"]) for r in out.collect()}
    return [got[i] for i in range(len(scores))]


def brute_decile(scores, x):
    """11 - max(1, ceil(10 r / (n - 1))) with r scores strictly below x."""
    vals = [s for s in scores if s is not None]
    n = len(vals)
    if x is None:
        return None
    if n == 1:
        return 10
    r = sum(1 for v in vals if v < x)
    return 11 - max(1, math.ceil(10 * r / (n - 1)))


def test_scores_one_to_thirteen(spark):
    got = [d for d, _ in _deciles(spark, range(1, 14))]
    assert got == [10, 10, 9, 8, 7, 6, 6, 5, 4, 3, 2, 1, 1]


def test_ties_share_a_decile(spark):
    scores = list(range(1, 19)) + [18, 20]
    got = dict(zip(range(len(scores)), [d for d, _ in _deciles(spark, scores)]))
    assert got[17] == got[18] == 2
    assert got[19] == 1
    assert [i for i, d in got.items() if d == 1] == [19]


def test_three_scores(spark):
    assert [d for d, _ in _deciles(spark, [1, 2, 3])] == [10, 6, 1]


def test_heavy_ties_leave_deciles_empty(spark):
    scores = [1] * 5 + list(range(2, 17))
    got = [d for d, _ in _deciles(spark, scores)]
    assert got[:5] == [10] * 5
    assert 9 not in got


def test_strict_mode_rejects_repeated_edges(spark):
    df = spark.createDataFrame([(float(s),) for s in [1] * 5 + list(range(2, 17))], "score double")
    with pytest.raises(ValueError):
        with_deciles(df, "score", "decile", None, strict=True, rounded_probability=False)


def test_single_row_and_nulls(spark):
    assert _deciles(spark, [None, 0.5, None]) == [(None, None), (10, "10_1"), (None, None)]
    assert _deciles(spark, [None, None]) == [(None, None), (None, None)]


def test_subdeciles_merge_duplicate_edges():
    # One decile holding six 1s then 2..7: suffixes 6 (six times), 5, 4, 3, 2, 1, 1.
    from tierwise.operators.binning import SubdecileEdges

    s = [1, 1, 1, 1, 1, 1, 2, 3, 4, 5, 6, 7]
    m = len(s)
    tens = []
    for k in range(11):
        j, f = divmod((m - 1) * k, 10)
        lo, hi = s[j], s[min(j + 1, m - 1)]
        tens.append(10 * lo + f * (hi - lo))
    interior = sorted(set(tens))[1:-1]
    edges = SubdecileEdges({1: tuple(interior)})
    suffix = [1 + sum(1 for e in edges.interior[1] if e >= 10 * x) for x in s]
    assert suffix == [6, 6, 6, 6, 6, 6, 5, 4, 3, 2, 1, 1]


def test_subdecile_labels_on_probabilities(spark):
    # 0.000001 .. 0.000012 at 6 dp: one decile of twelve constant scores is all d_1.
    same = [0.25] * 12
    assert {s for _, s in _deciles(spark, same)} == {"10_1"}
    # Deciles under ten rows are all d_1.
    few = [i / 1000 for i in range(1, 10)]
    assert all(s == f"{d}_1" for d, s in _deciles(spark, few))


def _pandas_subdeciles(scores):
    """Sub-deciles the way an array library bins each decile (distinct edges)."""
    out = {}
    ser = pd.Series(scores)
    decs = [brute_decile(scores, x) for x in scores]
    for d in range(1, 11):
        idx = [i for i, v in enumerate(decs) if v == d]
        if not idx:
            continue
        if len(idx) < 10:
            for i in idx:
                out[i] = f"{d}_1"
            continue
        sub = ser.iloc[idx]
        m = len(sub)
        srt = sorted(int(round(v * 1e6)) for v in sub)
        tens = []
        for k in range(11):
            j, f = divmod((m - 1) * k, 10)
            tens.append(10 * srt[j] + f * (srt[min(j + 1, m - 1)] - srt[j]))
        interior = sorted(set(tens))[1:-1]
        for i in idx:
            u = int(round(scores[i] * 1e6)) * 10
            out[i] = f"{d}_{1 + sum(1 for e in interior if e >= u)}"
    return [out.get(i) for i in range(len(scores))]


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.one_of(st.none(), st.integers(0, 60).map(lambda k: round(0.01 + k / 997, 6))),
        min_size=1,
        max_size=80,
    )
)
def test_deciles_match_brute_force(spark, scores):
    got = _deciles(spark, scores, partitions=4)
    assert [d for d, _ in got] == [brute_decile(scores, x) for x in scores]
    present = [s if s is not None else None for s in scores]
    want_sub = _pandas_subdeciles([s for s in present if s is not None])
    got_sub = [sub for (d, sub), s in zip(got, present) if s is not None]
    assert got_sub == want_sub


def test_partitioning_does_not_change_bins(spark):
    scores = [round((i * 7919 % 1000) / 1000, 6) for i in range(500)]
    assert _deciles(spark, scores, 1) == _deciles(spark, scores, 7)


def test_probability_grid_matches_generic_buckets(spark):
    scores = [round((i * 7919 % 100003) / 100003, 6) for i in range(3000)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(scores)], "id int, score double")
    a = with_deciles(df, "score", "d", "s", rounded_probability=True).orderBy("id").collect()
    b = with_deciles(df, "score", "d", "s", rounded_probability=False).orderBy("id").collect()
    assert a == b


def test_approx_deciles_stay_within_one(spark):
    scores = [round((i * 7919 % 100003) / 100003, 6) for i in range(5000)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(scores)], "id int, score double")
    exact = {r["id"]: r["d"] for r in with_deciles(df, "score", "d", None).collect()}
    approx = with_approx_deciles(df, "score", "d").collect()
    assert all(abs(r["d"] - exact[r["id"]]) <= 1 for r in approx)
    ties = df.withColumn("d", F.lit(1))
    assert ties.count() == 5000


def test_oversized_buckets_are_cut_again(spark):
    from tierwise.operators.ranking import ranked_values

    values = [float((i * 7919) % 10007) for i in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    ranked = ranked_values(df, ["x"], buckets=4)
    try:
        srt = sorted(values)
        ranks = [0, 1, 4999, 5000, 12345, 19999]
        got = ranked.values_at({"x": ranks})
        coarse = ranked.rows_at({"x": ranks}, max_bucket_values=50, fanout=4)
        assert [got[("x", r)] for r in ranks] == [srt[r] for r in ranks]
        assert [coarse[("x", r)]["value"] for r in ranks] == [srt[r] for r in ranks]
    finally:
        ranked.unpersist()


def test_approx_jobs_stay_within_their_rank_tolerance(spark, data_root):
    import numpy as np

    from tierwise.plans import scoring

    data_dir = f"{data_root}/sf0.01"
    exact = {(r[0], r[1]): r[2] for r in scoring.score_deciles(spark, data_dir).collect()}
    approx = scoring.approx_score_deciles(spark, data_dir).collect()
    scores = sorted(s for (_, s) in exact if s is not None)
    n = len(scores)
    for cid, score, dec in approx:
        want = exact[(cid, score)]
        if want is None:
            assert dec is None
            continue
        assert abs(dec - want) <= 1
        if dec != want:
            # Only scores near an exact edge may move.
            near = [scores[((n - 1) * k) // 10] for k in range(1, 10)]
            gap = min(abs(np.searchsorted(scores, score) - np.searchsorted(scores, e)) for e in near)
            assert gap <= 0.001 * n + 1
    features = spark.read.parquet(f"{data_dir}/customer_features.parquet").toPandas()
    for row in scoring.approx_winsor_bounds(spark, data_dir).collect():
        values = np.sort(features[row["feature"]].astype(float).dropna().to_numpy())
        m = len(values)
        for bound, p in ((row["lower"], 0.02), (row["upper"], 0.98)):
            lo = np.searchsorted(values, bound, side="left")
            hi = np.searchsorted(values, bound, side="right") - 1
            target = p * (m - 1)
            assert lo - (0.001 * m + 1) <= target <= hi + (0.001 * m + 1)
        assert row["is_binary"] == (row["lower"] == 0.0 and row["upper"] == 1.0)
