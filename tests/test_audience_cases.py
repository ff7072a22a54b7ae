"""Suppression and reactivation rules on hand-built master and order rows."""

import datetime as dt

from tierwise.operators import reactivation as rx
from tierwise.operators import suppression as sx
from tierwise.sources.tables import CUSTOMER_VERSIONS, ORDER_HEADERS

GOOD = dict(
    current_client_cust_id="C1", update_date=dt.date(2024, 1, 1), first_name="Ann",
    last_name="Lee", address="1 MAIN ST", address_line_2=None, city="TOWN", state_abbrev="NC",
    zip5="02134", country="USA", nixie_flag=None, mailable_flag="Y",
    address_deliverability_code="A", deceased_flag="N",
)


def _master(spark, records):
    cols = [f.name for f in CUSTOMER_VERSIONS.fields]
    rows = [tuple({**GOOD, **r}.get(c) for c in cols) for r in records]
    return spark.createDataFrame(rows, CUSTOMER_VERSIONS)


def _ids(df):
    return sorted(r["enterprise_id"] for r in df.collect())


def test_null_flags_do_not_suppress(spark):
    df = _master(spark, [dict(enterprise_id=1, country=None, mailable_flag=None)])
    assert _ids(sx.invalid_addresses(df)) == []


def test_dirty_values_suppress(spark):
    df = _master(
        spark,
        [
            dict(enterprise_id=1, country="usa"),
            dict(enterprise_id=2, mailable_flag="y"),
            dict(enterprise_id=3, first_name=" . "),
            dict(enterprise_id=4, first_name="\t"),
            dict(enterprise_id=5, address="40 foundry lane dock 3"),
            dict(enterprise_id=6, city="APO"),
            dict(enterprise_id=7, zip5=None),
            dict(enterprise_id=8, state_abbrev="hi"),
        ],
    )
    # A tab-only name is not blank (only spaces are trimmed); 'hi' is not 'HI'.
    assert _ids(sx.invalid_addresses(df)) == [1, 2, 3, 5, 6, 7]


def test_density_counts_raw_lines(spark):
    four = [dict(enterprise_id=i, address="9 ELM", city=f"C{i}") for i in range(1, 5)]
    three = [dict(enterprise_id=i, address="8 OAK") for i in range(11, 14)]
    variant = [dict(enterprise_id=20, address="9 elm")]
    df = _master(spark, four + three + variant)
    assert _ids(sx.high_density_customers(df)) == [1, 2, 3, 4]


def test_reasons_count_each_customer_once(spark):
    df = _master(
        spark,
        [dict(enterprise_id=i, address="9 ELM") for i in range(1, 5)]
        + [dict(enterprise_id=1, deceased_flag="Y"), dict(enterprise_id=1, deceased_flag="Y", country="CAN")]
        + [dict(enterprise_id=9, nixie_flag="X", address="1 OAK"), dict(enterprise_id=8, address="2 OAK")],
    )
    staff = _orders(spark, [dict(order_id=1, enterprise_id=7, email_address="A@LanternFulfil.example")])
    expected = [("invalid_address", 2), ("internal_employee", 1), ("high_density", 4), ("deceased", 1), ("any", 6)]
    for approximate in (False, True):
        found = sx.suppression_reasons(df, staff, approximate).collect()
        assert [tuple(r) for r in found] == expected
    nobody = sx.suppression_reasons(df.limit(0), staff.limit(0)).collect()
    assert [r["n_customers"] for r in nobody] == [0] * 5


def _orders(spark, rows):
    base = dict(email_address="a@x.example", order_source="001",
                merchandise_amount=None, shipping_amount=None,
                loaded_at=dt.datetime(2025, 1, 1))
    cols = [f.name for f in ORDER_HEADERS.fields]
    from decimal import Decimal

    out = []
    for r in rows:
        merged = {**base, **r}
        for k in ("merchandise_amount", "shipping_amount"):
            if merged[k] is not None:
                merged[k] = Decimal(str(merged[k]))
        out.append(tuple(merged.get(c) for c in cols))
    return spark.createDataFrame(out, ORDER_HEADERS)


def test_value_threshold_is_strict(spark):
    day = dt.date(2024, 12, 1)
    # Customer 1 totals 300.00 (out), customer 2 totals 300.01 (in).
    amounts = [(1, 100, 0), (1, 100, 0), (1, 98.33, 1.67), (2, 100, 0), (2, 100, 0), (2, 98.34, 1.67)]
    rows = [
        dict(order_id=i, enterprise_id=c, order_date=day, merchandise_amount=m, shipping_amount=s)
        for i, (c, m, s) in enumerate(amounts)
    ]
    assert _ids(rx.dormant_high_value(_orders(spark, rows), dt.date(2026, 8, 1))) == [2]


def test_missing_amount_still_counts_as_an_order(spark):
    day = dt.date(2024, 12, 1)
    rows = [dict(order_id=1, enterprise_id=1, order_date=day, merchandise_amount=400, shipping_amount=0),
            dict(order_id=2, enterprise_id=1, order_date=day, merchandise_amount=None, shipping_amount=5),
            dict(order_id=3, enterprise_id=1, order_date=day, merchandise_amount=1, shipping_amount=None)]
    got = rx.dormant_high_value(_orders(spark, rows), dt.date(2026, 8, 1)).collect()
    assert [(r["enterprise_id"], float(r["lifetime_value"])) for r in got] == [(1, 400.0)]


def test_dormancy_window_bounds(spark):
    as_of = dt.date(2026, 8, 1)
    rows = []
    for cust, last in [(1, dt.date(2024, 8, 1)), (2, dt.date(2025, 7, 1)), (3, dt.date(2025, 7, 2))]:
        for k in range(3):
            rows.append(dict(order_id=cust * 10 + k, enterprise_id=cust, order_date=last,
                             merchandise_amount=200, shipping_amount=0))
    assert _ids(rx.dormant_high_value(_orders(spark, rows), as_of)) == [1, 2]


def test_two_emails_are_not_pooled(spark):
    rows = [dict(order_id=k, enterprise_id=1, email_address=f"e{k % 2}@x.example",
                 order_date=dt.date(2025, 1, 1), merchandise_amount=500, shipping_amount=0)
            for k in range(4)]
    assert _ids(rx.dormant_high_value(_orders(spark, rows), dt.date(2026, 8, 1))) == []


def test_null_source_is_dropped_and_empty_kept(spark):
    rows = [dict(order_id=1, enterprise_id=1, order_source=None, order_date=dt.date(2025, 1, 1)),
            dict(order_id=2, enterprise_id=1, order_source="", order_date=dt.date(2025, 1, 1)),
            dict(order_id=3, enterprise_id=1, order_source="030", order_date=dt.date(2025, 1, 1)),
            dict(order_id=4, enterprise_id=1, order_source="30", order_date=dt.date(2025, 1, 1))]
    got = sorted(r["order_id"] for r in rx.consumer_orders(_orders(spark, rows)).collect())
    assert got == [2, 4]


def test_latest_contact_prefers_dated_records(spark):
    df = _master(spark, [dict(enterprise_id=1, current_client_cust_id="A", update_date=None),
                         dict(enterprise_id=1, current_client_cust_id="B", update_date=dt.date(2020, 1, 1)),
                         dict(enterprise_id=2, current_client_cust_id="D", update_date=dt.date(2021, 1, 1)),
                         dict(enterprise_id=2, current_client_cust_id="C", update_date=dt.date(2021, 1, 1))])
    got = {r["enterprise_id"]: r["current_client_cust_id"] for r in rx.latest_contact(df).collect()}
    assert got == {1: "B", 2: "C"}


def test_small_audience_is_all_test_cell(spark):
    df = _master(spark, [dict(enterprise_id=i) for i in range(1, 6)])
    split = rx.test_holdout_split(rx.latest_contact(df), test_size=10)
    rows = split.collect()
    assert {r["segment"] for r in rows} == {"T"}
    assert sorted(r["rand_rank"] for r in rows) == [1, 2, 3, 4, 5]
    cut = rx.test_holdout_split(rx.latest_contact(df), test_size=2).collect()
    assert sorted(r["segment"] for r in cut) == ["H", "H", "H", "T", "T"]


def test_audience_never_contains_suppressed(spark, data_root):
    from pyspark.sql import functions as F

    from tierwise.plans import audience

    data_dir = f"{data_root}/sf0.01"
    build = audience.AudienceBuild(spark, data_dir, sample_size=50, test_size=40)
    aud = build.audience
    assert aud.join(build.suppressed, "enterprise_id", "left_semi").count() == 0
    assert aud.where(F.col("segment") == "H").count() == max(0, aud.count() - 40)


def test_approximate_reason_counts_within_two_percent(spark, data_root):
    from tierwise.plans import audience

    for folder in ("sf0.01", "sf0.1", "odd"):
        data_dir = f"{data_root}/{folder}"
        exact = {r[0]: r[1] for r in audience.suppression_reasons(spark, data_dir).collect()}
        approx = {r[0]: r[1] for r in audience.approx_suppression_reasons(spark, data_dir).collect()}
        assert set(exact) == set(approx)
        for reason, n in exact.items():
            if n >= 1000:
                assert abs(approx[reason] - n) <= 0.02 * n
            else:
                assert approx[reason] == n


def test_suppression_stream_restart_gives_the_list(spark, data_root, scratch_dir):
    from tests.frames import rows_of_spark
    from tierwise.plans import audience
    from tierwise.sources.storage import replace_table
    from tierwise.sources.tables import read_table
    from tierwise.streaming import suppression as stream

    data_dir = f"{data_root}/odd"
    src = f"{scratch_dir}/src"
    for name in ("customer_versions", "order_headers"):
        read_table(spark, data_dir, name).repartition(3).write.parquet(f"{src}/{name}.parquet")
    table = "suppression_stream_case"
    replace_table(spark.createDataFrame([], "enterprise_id bigint"), table)
    args = (spark, src, f"{scratch_dir}/checkpoint", table)
    first = stream.start_suppression_stream(
        *args, max_files_per_trigger=1, available_now=False, interval="1 day"
    )
    while first.lastProgress is None:
        first.awaitTermination(timeout=0.5)
    first.stop()
    spark.catalog.refreshTable(table)
    partial = spark.table(table).count()
    stream.start_suppression_stream(*args, max_files_per_trigger=1).awaitTermination()
    spark.catalog.refreshTable(table)
    final = spark.table(table)
    assert partial <= final.count()
    assert rows_of_spark(final) == rows_of_spark(audience.suppressed_ids(spark, data_dir))


def test_state_of_a_street_line_is_bounded():
    import pandas as pd

    from tierwise.streaming.suppression import crowded_lines

    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    state, passed = State(), []
    for ids in ([1, 1], [2, 1], [3], [3, 4], [5], [1, 6, 6]):
        rows = pd.DataFrame({"enterprise_id": ids})
        passed.append([i for found in crowded_lines(3)(("1 MAIN ST",), iter([rows]), state) for i in found["enterprise_id"]])
        assert len(state.get[0]) <= 3
    assert passed == [[], [], [], [1, 2, 3, 4], [5], [1, 6]]
