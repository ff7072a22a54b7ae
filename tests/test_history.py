"""Past-campaign figures, mailing file, volumes and calibration on hand-built rows."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from tierwise.operators import history
from tierwise.operators.scoring import FEATURE_GROUPS, FEATURES, ScoringModel
from tierwise.plans import history as jobs
from tierwise.plans.scoring import score_saved_model
from tierwise.sources.files import write_csv
from tierwise.sources.model_table import save_model
from tierwise.sources.tables import (
    CAMPAIGNS,
    CUSTOMER_LINKS,
    DELIVERED_SCORES,
    ORDER_HEADERS,
    REACTIVATION_CELLS,
    read_table,
)

DAY = dt.date


def _campaigns(spark):
    rows = [("A", "scored", DAY(2025, 3, 1), DAY(2025, 3, 31)), ("B", "scored", DAY(2025, 3, 31), DAY(2025, 4, 5))]
    return spark.createDataFrame(rows, CAMPAIGNS)


def _orders(spark, rows):
    """Rows of (order, customer, date, merchandise, load day)."""
    full = [
        (o, c, None, "001", d, None if m is None else Decimal(m), Decimal(1), dt.datetime(2025, 5, load))
        for o, c, d, m, load in rows
    ]
    return spark.createDataFrame(full, ORDER_HEADERS)


def test_lift_counts_the_latest_load_and_link(spark):
    links = [("x", 1, DAY(2024, 1, 1)), ("x", 2, DAY(2025, 1, 1)), ("y", 3, DAY(2024, 1, 1)), ("z", 3, DAY(2024, 1, 1))]
    delivered = [("A", c, s, d, DAY(2025, 2, 1)) for c, s, d in [("x", 0.5, 1), ("x", 0.5, 1), ("y", 0.2, 2), ("z", None, 2), ("w", 0.9, 1)]]
    delivered += [("B", "y", 0.4, 1, DAY(2025, 2, 1)), ("B", "x", 0.4, None, DAY(2025, 2, 1)), ("C", "x", 0.4, 1, DAY(2025, 2, 1))]
    # Order 10 moved out of both windows by its second load; order 11 is on the last day of A.
    orders = [(10, 3, DAY(2025, 3, 2), 5, 1), (10, 3, DAY(2025, 6, 2), 5, 2), (11, 2, DAY(2025, 3, 31), 5, 1)]
    got = history.lift_history(
        spark.createDataFrame(delivered, DELIVERED_SCORES), _campaigns(spark),
        spark.createDataFrame(links, CUSTOMER_LINKS), _orders(spark, orders),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("A", 1, 1, 1, 0.5, 1.0, pytest.approx(1 / 3), pytest.approx(3.0), 1.0),
        ("A", 2, 2, 0, 0.2, 0.0, pytest.approx(1 / 3), 0.0, 0.0),
        ("B", 1, 1, 0, 0.4, 0.0, 0.0, None, None),
    ]


def test_test_cell_against_holdout(spark):
    cells = [("A", 1, "T", None), ("A", 1, "T", None), ("A", 2, "T", DAY(2025, 3, 1)), ("A", 3, "H", None), ("A", 4, "X", None), ("B", 1, "T", None)]
    orders = [(1, 1, DAY(2025, 3, 1), 9, 1), (2, 1, DAY(2025, 3, 5), None, 1), (3, 3, DAY(2025, 4, 30), 9, 1)]
    a, b = history.reactivation_lift(
        spark.createDataFrame(cells, REACTIVATION_CELLS), _campaigns(spark), _orders(spark, orders)
    ).collect()
    assert tuple(a) == ("A", 2, 1, 1, 0, 0.5, 0.0, 0.5, pytest.approx(1.96 * 0.125**0.5), 5.0)
    assert tuple(b) == ("B", 1, 0, 0, 0, 0.0, None, None, None, None)


def test_volume_plan_takes_the_first_customers_of_each_list(spark):
    rows = [("a", 0.9, None, 1), ("b", 0.5, 3, 0), ("c", 0.5, 1, 1), ("d", 0.1, 2, 0)]
    schema = "customer_id string, predicted_score double, days_since_last_order int, purchased_in_campaign int"
    got = {tuple(r)[:2]: tuple(r)[2:] for r in history.send_volume_plan(spark.createDataFrame(rows, schema), (2, 9)).collect()}
    assert got == {
        ("model", 2): (2, 1, 0.5, 0.5, 0.5), ("model", 9): (4, 2, 0.5, 1.0, 0.1),
        ("recency", 2): (2, 1, 0.5, 0.5, 0.1), ("recency", 9): (4, 2, 0.5, 1.0, 0.1),
    }
    empty = history.send_volume_plan(spark.createDataFrame([], schema), (2,)).collect()
    assert [tuple(r)[2:] for r in empty] == [(0, 0, None, None, None)] * 2


def test_calibration_is_the_isotonic_fit(spark):
    rng = np.random.default_rng(3)
    scores = np.round(rng.random(300), 2)
    labels = (rng.random(300) < scores).astype(int)
    known = spark.createDataFrame(list(zip(scores.tolist(), labels.tolist())), "predicted_score double, purchased_in_campaign int")
    asked = [("n", None), ("low", -1.0), *((str(i), float(s)) for i, s in enumerate(scores))]
    asked = spark.createDataFrame(asked, "customer_id string, predicted_score double")
    got = {r[0]: r[2] for r in history.calibrate_scores(asked, known).collect()}
    values = np.unique(scores)
    sums = np.array([[labels[scores == v].sum(), (scores == v).sum()] for v in values], float)
    # Least squares under the order: the largest over starts of the smallest mean over ends.
    def mean(i, j):
        return sums[i : j + 1, 0].sum() / sums[i : j + 1, 1].sum()
    best = {v: max(min(mean(i, j) for j in range(k, len(values))) for i in range(k + 1)) for k, v in enumerate(values)}
    assert got["n"] is None and got["low"] == pytest.approx(best[values[0]])
    assert [got[str(i)] for i in range(300)] == pytest.approx([best[s] for s in scores])
    assert {r[2] for r in history.calibrate_scores(asked, known.limit(0)).collect()} == {None}


def test_mailing_lists_each_customer_once_and_nobody_suppressed(spark, data_root):
    from tierwise.plans import audience

    data_dir = f"{data_root}/odd"
    mailing = jobs.campaign_mailing(spark, data_dir).cache()
    assert mailing.count() == mailing.select("enterprise_id").distinct().count() > 0
    assert mailing.join(audience.suppressed_ids(spark, data_dir), "enterprise_id", "left_semi").isEmpty()
    assert {r[0] for r in mailing.select("campaign_tier").distinct().collect()} <= {"Priority", "High Reach"}


def test_saved_model_scores_csv_and_parquet_alike(spark, data_root, scratch_dir):
    features = read_table(spark, f"{data_root}/odd", "customer_features")
    model = ScoringModel(FEATURES[::-1], FEATURE_GROUPS[::-1], (-0.3, 0.4, 0.7, 0.6, 0.9, 0.05), -0.9)
    save_model(spark, model.with_bounds({FEATURES[0]: (0.5, 8.0)}), f"{scratch_dir}/model")
    write_csv(features.select(*features.columns[::-1]), f"{scratch_dir}/csv")
    features.write.parquet(f"{scratch_dir}/parquet")
    results = []
    for kind in ("csv", "parquet"):
        scored = score_saved_model(spark, f"{scratch_dir}/{kind}", f"{scratch_dir}/model", f"{scratch_dir}/out", kind)
        results.append(sorted(map(str, scored.collect())))
    assert results[0] == results[1] and len(results[0]) == features.count()
    low, high = scored.selectExpr("min(base_propensity_score)", "max(base_propensity_score)").first()
    assert 0.5 <= low <= high <= 8.0
    features.drop(FEATURES[1]).write.parquet(f"{scratch_dir}/short")
    with pytest.raises(ValueError, match=FEATURES[1]):
        score_saved_model(spark, f"{scratch_dir}/short", f"{scratch_dir}/model", f"{scratch_dir}/out")
