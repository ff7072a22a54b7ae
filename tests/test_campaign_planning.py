"""Forecast, results, walk-forward test, health score, e-mail file and live responses."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tests.frames import rows_of_spark
from tierwise.operators import health, history
from tierwise.operators.backtest import backtest
from tierwise.sources.tables import (
    CAMPAIGNS,
    CUSTOMER_LINKS,
    CUSTOMER_VERSIONS,
    DELIVERED_SCORES,
    EMAIL_SAFELIST,
    ORDER_HEADERS,
    REACTIVATION_CELLS,
    read_table,
)
from tierwise.streaming.responses import streaming_campaign_response

DAY = dt.date


def _orders(spark, rows):
    """Rows of (order, customer, date, merchandise, load day) and optionally an e-mail address."""
    full = [
        (o, c, email[0] if email else None, "001", d, None if m is None else Decimal(m), Decimal(1), dt.datetime(2026, 7, load))
        for o, c, d, m, load, *email in rows
    ]
    return spark.createDataFrame(full, ORDER_HEADERS)


def _master(spark, rows):
    """Master records from (record id, customer, update date, first name)."""
    known = ["current_client_cust_id", "enterprise_id", "update_date", "first_name"]
    return spark.createDataFrame(
        [tuple(dict(zip(known, r)).get(f) for f in CUSTOMER_VERSIONS.fieldNames()) for r in rows], CUSTOMER_VERSIONS
    )


def test_results_expect_what_earlier_campaigns_showed(spark):
    campaigns = [("A", "scored", DAY(2025, 3, 1), DAY(2025, 3, 31)), ("B", "scored", DAY(2025, 4, 1), DAY(2025, 4, 30)), ("C", "scored", DAY(2025, 3, 31), DAY(2025, 4, 2))]
    sent = [("A", "a", 0.2, 2), ("A", "b", 0.4, 1), ("A", "c", 0.4, 1), ("B", "a", 0.3, 1), ("B", "b", float("nan"), 1), ("B", "c", 0.9, 10), ("C", "a", 0.5, 1)]
    # Scoring ids b and c belong to one customer, whose revenue counts once per tier.
    orders = [(1, 2, DAY(2025, 3, 5), 9, 1), (2, 2, DAY(2025, 4, 9), 4, 1), (3, 2, DAY(2025, 4, 9), None, 1)]
    got = history.campaign_results(
        spark.createDataFrame([(*r, DAY(2025, 1, 1)) for r in sent], DELIVERED_SCORES),
        spark.createDataFrame(campaigns, CAMPAIGNS),
        spark.createDataFrame([(c, n, DAY(2024, 1, 1)) for c, n in [("a", 1), ("b", 2), ("c", 2)]], CUSTOMER_LINKS),
        _orders(spark, orders),
    )
    assert [tuple(r) for r in got.collect()] == [
        ("A", "Priority", 2, 2, None, 1.0, None, Decimal("10.00")),
        ("A", "High Reach", 1, 0, None, 0.0, None, Decimal("0.00")),
        ("B", "Priority", 2, 1, pytest.approx(0.5), 0.5, pytest.approx(0.0), Decimal("5.00")),
        ("B", "Suppress", 1, 1, 1.0, 1.0, 0.0, Decimal("5.00")),
        ("C", "Priority", 1, 0, None, 0.0, None, Decimal("0.00")),
    ]


def test_forecast_leaves_suppressed_customers_out_last(spark):
    scored = [(1, "Priority", 0.5), (2, "Priority", 0.25), (3, "Suppress", 0.25), (4, "High Reach", 0.9)]
    scored = spark.createDataFrame(scored, "enterprise_id long, campaign_tier string, calibrated_score double")
    suppressed = spark.createDataFrame([(4,)], "enterprise_id long")
    got = history.campaign_forecast(scored, suppressed, 40.0).collect()
    assert [tuple(r) for r in got] == [("Priority", 2, 0.75, 0.75, 30.0), ("Suppress", 1, 0.25, 0.25, 10.0)]
    assert {r["expected_revenue"] for r in history.campaign_forecast(scored, suppressed, None).collect()} == {None}


def _plain_features(orders, master, start, end):
    """A campaign's rows by testing every order of every customer."""
    start, end = pd.Timestamp(start), pd.Timestamp(end)
    back = lambda day, months: day - pd.DateOffset(months=months)
    periods = [(back(start, m), back(end, m)) for m in (12, 24)]
    periods += [(back(start, k), back(start, k - 1) - pd.Timedelta(days=1)) for k in (1, 2, 3)] + [(start, end)]
    rows = []
    for customer, dates in orders.groupby("enterprise_id")["order_date"]:
        earlier = int((dates < start).sum())
        if customer in master and earlier:
            rows.append([earlier, *(int(dates.between(*p).any()) for p in periods)])
    return np.array(rows, float)


def test_backtest_equals_newton_fit_on_plain_features(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    headers, versions = (read_table(spark, data_dir, t) for t in ("order_headers", "customer_versions"))
    windows = [("first", DAY(2025, 4, 10), DAY(2025, 5, 11)), ("second", DAY(2025, 11, 15), DAY(2025, 12, 24)), ("during", DAY(2025, 5, 1), DAY(2025, 6, 1))]
    got = {r["campaign_id"]: r for r in backtest(versions, headers, windows).collect()}
    assert set(got) == {"second"}
    orders = headers.toPandas().dropna(subset=["order_date"]).sort_values("loaded_at").drop_duplicates("order_id", keep="last")
    orders["order_date"] = pd.to_datetime(orders["order_date"])
    master = {r[0] for r in versions.select("enterprise_id").collect()}
    rows = {name: _plain_features(orders, master, start, end) for name, start, end in windows}
    train, tested = np.vstack([rows["first"], rows["during"]]), rows["second"]
    low, high = np.quantile(train[:, :-1], [0.02, 0.98], axis=0)
    design = lambda x: np.column_stack([np.clip(x[:, :-1], low, high), np.ones(len(x))])
    x, y = design(train), train[:, -1]
    weight = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    ridge, beta = np.diag([1.0] * (x.shape[1] - 1) + [0.0]), np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge
        beta -= np.linalg.pinv(hessian) @ (x.T @ (weight * (p - y)) + ridge @ beta)
    scores, bought = design(tested) @ beta, tested[:, -1] == 1
    pairs = np.round(scores[bought][:, None] - scores[~bought][None, :], 9)
    found = got["second"]
    assert tuple(found)[1:4] == (len(train), len(tested), bought.sum())
    assert found["roc_auc"] == pytest.approx(((pairs > 0) + 0.5 * (pairs == 0)).mean(), rel=0.02)
    assert found["top_decile_lift"] > 1


def test_backtest_without_buyers_or_earlier_campaigns(spark):
    orders = _orders(spark, [(1, 1, DAY(2024, 1, 1), 5, 1)])
    master = _master(spark, [("r", 1)])
    windows = [("a", DAY(2025, 1, 1), DAY(2025, 1, 9)), ("b", DAY(2025, 2, 1), DAY(2025, 2, 9))]
    assert [tuple(r) for r in backtest(master, orders, windows).collect()] == [("b", 1, 1, 0, None, None)]
    assert backtest(master, orders, windows[:1]).isEmpty() and backtest(master, orders, []).isEmpty()


def test_health_score_ranks_returning_customers(spark, data_root):
    headers, versions = (read_table(spark, f"{data_root}/sf0.1", t) for t in ("order_headers", "customer_versions"))
    as_of = DAY(2025, 7, 1)
    scores = health.expected_revenue(versions, headers, as_of).cache()
    quality = health.expectation_quality(scores, headers, as_of).first()
    assert quality["revenue_auc"] > 0.85 and quality["score_auc"] > 0.85 and 0.7 < quality["revenue_ratio"] < 1.3
    assert scores.where("base_propensity_score NOT BETWEEN 0 AND 10 OR expected_revenue < 0").isEmpty()
    assert health.expectation_quality(scores, headers, DAY(2025, 8, 1)) is None


def test_later_orders_do_not_touch_the_health_score(spark):
    early = [(o, o % 7, DAY(2023, 1, 1) + dt.timedelta(days=40 * (o % 19)), 5 + o % 3, 1) for o in range(60)]
    late = [(100 + o, o % 9, DAY(2025, 7, 1), 500, 1) for o in range(30)]
    master = _master(spark, [(str(c), c) for c in range(6)])
    known = rows_of_spark(health.expected_revenue(master, _orders(spark, early), DAY(2025, 7, 1)))
    assert {r[0] for r in known} == set(range(6))
    assert rows_of_spark(health.expected_revenue(master, _orders(spark, early + late), DAY(2025, 7, 1))) == known
    new = health.expected_revenue(master, _orders(spark, [(1, 1, DAY(2025, 6, 1), 5, 1)]), DAY(2025, 7, 1))
    assert rows_of_spark(new) == [(1, 0.0, 0.0)]


def test_email_goes_to_the_latest_usable_address(spark):
    orders = [
        (1, 1, DAY(2025, 1, 1), 5, 1, "Ann@x.example"), (2, 1, DAY(2025, 1, 1), 5, 2, "ann@X.example"),
        (3, 1, DAY(2025, 1, 1), 5, 3, "other@x.example"), (4, 2, DAY(2025, 1, 1), 5, 1, "bob@x.example "),
        (5, 3, DAY(2025, 1, 1), 5, 1, None), (6, 4, DAY(2025, 1, 1), 5, 1, "dee@x.example"),
    ]
    programs = spark.createDataFrame([(1, "campaign"), (2, "campaign"), (3, "campaign"), (4, "reactivation")], "enterprise_id long, program string")
    listed = [("ANN@X.EXAMPLE", DAY(2026, 7, 1)), ("BOB@X.EXAMPLE", DAY(2026, 7, 1)), ("DEE@X.EXAMPLE", DAY(2026, 7, 1)), (None, DAY(2026, 7, 1))]
    master = _master(spark, [("r1", 1, DAY(2024, 1, 1), "Anne"), ("r2", 1, DAY(2025, 1, 1), "Ann")])
    got = history.email_send_file(programs, _orders(spark, orders), spark.createDataFrame(listed, EMAIL_SAFELIST), master)
    assert rows_of_spark(got) == [(1, "campaign", "ann@X.example", "Ann", None), (4, "reactivation", "dee@x.example", None, None)]


def test_live_responses_move_to_the_earliest_day(spark, scratch_dir):
    start, end = DAY(2026, 3, 1), DAY(2026, 3, 31)
    spark.createDataFrame([("A", "reactivation", start, end)], CAMPAIGNS).write.parquet(f"{scratch_dir}/campaigns.parquet")
    cells = [("A", 1, "T", None), ("A", 1, "T", None), ("A", 2, "T", None), ("A", 3, "H", None)]
    spark.createDataFrame(cells, REACTIVATION_CELLS).write.parquet(f"{scratch_dir}/reactivation_cells.parquet")
    arriving = [
        [(1, 1, DAY(2026, 3, 9), 5, 1), (1, 1, DAY(2026, 3, 9), 5, 1), (2, 3, end, 5, 1), (3, 2, DAY(2026, 4, 1), 5, 1), (4, 9, start, 5, 1)],
        [(5, 1, start, 5, 2), (6, 2, DAY(2026, 3, 9), 5, 2), (2, 3, end, 5, 1)],
        [(7, 1, DAY(2026, 3, 20), 5, 3)],
    ]
    results = []
    for orders in arriving:
        _orders(spark, orders).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/order_headers.parquet")
        results.append(rows_of_spark(streaming_campaign_response(spark, scratch_dir)))
    assert results[0] == [("A", "H", end, 1, 1), ("A", "T", DAY(2026, 3, 9), 2, 1)]
    assert results[1] == results[2] == [("A", "H", end, 1, 1), ("A", "T", start, 2, 1), ("A", "T", DAY(2026, 3, 9), 2, 1)]
