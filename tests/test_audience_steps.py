"""Each step of the audience build on a few hand-built rows with their expected result."""

import datetime as dt
import hashlib

import pytest

from tests.test_audience_cases import _ids, _master
from tierwise.operators import reactivation as rx
from tierwise.operators import suppression as sx
from tierwise.plans import audience
from tierwise.sources.tables import ORDER_HEADERS

DAY = dt.date(2026, 7, 1)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def exclusions(spark):
    payments = spark.createDataFrame(
        [(1, 10, "REP"), (2, 10, "REP"), (3, 11, "rep"), (4, 12, "CC"), (5, None, "REP"), (6, 13, None)],
        "payment_id long, order_id long, payment_type string",
    )
    adjustments = spark.createDataFrame(
        [(1, 10, "Cancel"), (2, 14, "Cancel"), (3, 15, "CANCEL"), (4, 16, "Cancel "), (5, None, "Cancel"), (6, 17, "Return")],
        "adjustment_id long, original_order_id long, adjustment_type string",
    )
    lines = spark.createDataFrame(
        [(20, "SK-1"), (20, "SK-2"), (21, "SK-9"), (22, "sk-1"), (23, None), (14, "SK-2")], "order_id long, sku string"
    )
    skus = spark.createDataFrame([("SK-1", "a"), ("SK-1", "b"), ("SK-2", "a"), (None, "c")], "sku string, plan_name string")
    return payments, adjustments, lines, skus


def test_flagged_orders(exclusions):
    found = rx.flagged_orders(exclusions[0], exclusions[1])
    assert rows(found) == [(10, "cancelled"), (10, "replenishment"), (14, "cancelled")]


def test_subscription_orders(exclusions):
    assert rows(rx.subscription_orders(exclusions[2], exclusions[3])) == [(14,), (20,)]


def test_excluded_orders_are_dropped_with_all_their_rows(spark, exclusions):
    excluded = rx.excluded_orders(*exclusions)
    assert rows(excluded) == [(10,), (14,), (20,)]
    orders = spark.createDataFrame([(1, 10), (2, 11), (2, 11), (3, 20), (4, None)], "enterprise_id long, order_id long")
    kept = rx.drop_excluded_orders(orders, excluded)
    assert kept.columns == orders.columns
    assert sorted(r["enterprise_id"] for r in kept.collect()) == [2, 2, 4]


def test_street_lines_with_too_many_customers(spark):
    lines = {"9 ELM": [1, 2, 3, 4, 4], "8 OAK": [5, 6, 7, 7], "9 elm": [8], None: [9, 10, 11, 12]}
    df = _master(spark, [dict(enterprise_id=i, address=a) for a, ids in lines.items() for i in ids])
    assert rows(sx.address_density(df.where("address IS NOT NULL"))) == [("9 ELM", 4)]


def test_deceased_on_any_record(spark):
    flags = [(1, "N"), (1, "Y"), (2, "N"), (3, None), (None, "Y"), (4, "Y"), (4, "Y")]
    assert _ids(sx.deceased_customers(_master(spark, [dict(enterprise_id=i, deceased_flag=f) for i, f in flags]))) == [1, 4]


def test_newest_safelist_and_who_is_on_it(spark):
    june = dt.date(2026, 6, 1)
    listed = [("A@X.COM", DAY), ("b@x.com", june), ("C@X.COM ", DAY), (None, DAY), ("A@X.COM", DAY)]
    snapshot = rx.latest_snapshot(spark.createDataFrame(listed, "email_address string, file_date date"))
    assert sorted(str(r["email_address"]) for r in snapshot.collect()) == ["A@X.COM", "A@X.COM", "C@X.COM ", "None"]
    qualified = spark.createDataFrame(
        [(1, "a@x.com"), (1, "other@x.com"), (2, "b@x.com"), (3, "c@x.com"), (4, None)], "enterprise_id long, email_address string"
    )
    emailable = rx.emailable_customers(qualified, snapshot)
    assert rows(emailable) == [(1,)]
    assert rows(rx.non_emailable_customers(qualified, emailable)) == [(2,), (3,), (4,)]
    assert rx.latest_snapshot(spark.createDataFrame([], "email_address string, file_date date")).count() == 0


def test_sample_takes_the_smallest_keys_once(spark):
    ids = spark.createDataFrame([(i % 40,) for i in range(100)], "enterprise_id long")
    taken = rows(rx.random_sample(ids, n=7, seed=3))
    by_key = sorted(range(40), key=lambda i: (hashlib.md5(f"3:sample:{i}".encode()).hexdigest(), i))
    assert taken == sorted((i,) for i in by_key[:7])
    assert len(rows(rx.random_sample(ids, n=99))) == 40


def test_all_records_of_sampled_customers(spark):
    customers = _master(spark, [dict(enterprise_id=i, current_client_cust_id=c) for i, c in [(1, "a"), (1, "b"), (2, "c"), (None, "d")]])
    sample = spark.createDataFrame([(1,), (3,)], "enterprise_id long")
    assert sorted(r["current_client_cust_id"] for r in rx.sampled_contacts(customers, sample).collect()) == ["a", "b"]


def test_mailing_file_holds_the_test_cell_in_order(spark):
    fields = ", ".join(f"{c} {'int' if c == 'rand_rank' else 'string'}" for c in rx.AUDIENCE_COLUMNS)
    people = [tuple({"rand_rank": rank, "segment": cell}.get(c, f"{c}{rank}") for c in rx.AUDIENCE_COLUMNS) for rank, cell in [(3, "T"), (1, "T"), (2, "H")]]
    found = rx.test_cell_export(spark.createDataFrame(people, fields)).collect()
    assert [r["enterprise_id"] for r in found] == ["enterprise_id1", "enterprise_id3"]
    assert list(found[0].asDict()) == list(rx.EXPORT_COLUMNS)


def test_cells_are_compared_by_customer(spark):
    cells = spark.createDataFrame([(1, "T"), (2, "T"), (3, "H")], "enterprise_id long, segment string")
    groups = spark.createDataFrame(
        [(1, "a", 100.0, DAY), (1, "b", 50.0, dt.date(2026, 7, 11)), (2, "c", 50.0, DAY), (9, "d", 7.0, DAY)],
        "enterprise_id long, email_address string, lifetime_value double, last_order date",
    )
    assert [tuple(r) for r in rx.cell_balance(cells, groups, "2026-07-21").collect()] == [("T", 2, 100.0, 15.0), ("H", 1, None, None)]


def test_order_rows_that_survive_each_stage(spark):
    sources = [(1, 1, "web"), (2, 1, None), (3, 2, rx.EXCLUDED_SOURCES[0]), (4, 2, "web"), (5, 3, "web"), (5, 3, "web")]
    full = [tuple({"order_id": o, "enterprise_id": c, "order_source": s}.get(f.name) for f in ORDER_HEADERS.fields) for o, c, s in sources]
    orders = spark.createDataFrame(full, ORDER_HEADERS)
    excluded = spark.createDataFrame([(4,), (99,)], "order_id long")
    suppressed = spark.createDataFrame([(3,), (3,)], "enterprise_id long")
    assert tuple(rx.order_stage_counts(rx.order_groups(orders, excluded, suppressed)).first()) == (6, 4, 3, 1)


def test_customer_master_is_read_unchanged(spark, data_root):
    data_dir = f"{data_root}/odd"
    stored = spark.read.parquet(f"{data_dir}/customer_versions.parquet")
    found = audience.table_scan(spark, data_dir)
    assert found.dtypes == stored.dtypes and found.exceptAll(stored).count() == stored.exceptAll(found).count() == 0
