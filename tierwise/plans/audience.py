"""Audience jobs: the do-not-contact list and the reactivation audience.

``suppression_list`` materialises table ``dm_suppression``; the reactivation
job reads that table, builds the audience, materialises ``vip_reactivation``
and writes the test-cell mailing file. Both tables are replaced atomically
(a new version folder, then one catalog switch), so a rerun never appends.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.operators import reactivation as rx
from tierwise.operators import suppression as sx
from tierwise.sources.files import write_csv
from tierwise.sources.storage import checkpoint_root, replace_table, work_dir
from tierwise.sources.tables import Warehouse

# Date of the warehouse extract: dormancy windows count back from it.
AS_OF = dt.date(2026, 8, 1)
SUPPRESSION_TABLE = "dm_suppression"
AUDIENCE_TABLE = "vip_reactivation"


# ---------------------------------------------------------------- suppression


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer master as stored, read with its declared column types."""
    return Warehouse(spark, data_dir).customer_versions


def invalid_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return sx.invalid_addresses(Warehouse(spark, data_dir).customer_versions)


def internal_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return sx.internal_employees(Warehouse(spark, data_dir).order_headers)


def deceased_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sx.deceased_customers(Warehouse(spark, data_dir).customer_versions)


def address_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return sx.address_density(Warehouse(spark, data_dir).customer_versions)


def high_density_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sx.high_density_customers(Warehouse(spark, data_dir).customer_versions)


def suppressed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The do-not-contact list as a lazy DataFrame (not materialised)."""
    wh = Warehouse(spark, data_dir)
    return sx.suppression_list(wh.customer_versions, wh.order_headers)


def suppression_list(
    spark: SparkSession, data_dir: str, table: str = SUPPRESSION_TABLE
) -> DataFrame:
    """Build the do-not-contact list and store it as ``table``, replacing old contents."""
    return replace_table(suppressed_ids(spark, data_dir), table)


def replace_table_twice(
    spark: SparkSession, data_dir: str, table: str = SUPPRESSION_TABLE
) -> DataFrame:
    """Materialise the list twice in a row; the table holds one copy of each row."""
    suppression_list(spark, data_dir, table)
    return suppression_list(spark, data_dir, table)


def suppression_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return sx.suppression_reasons(wh.customer_versions, wh.order_headers)


def approx_suppression_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return sx.suppression_reasons(wh.customer_versions, wh.order_headers, approximate=True)


# ---------------------------------------------------------------- order exclusions


def flagged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return rx.flagged_orders(wh.order_payments, wh.order_adjustments)


def subscription_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return rx.subscription_orders(wh.order_line_items, wh.subscription_skus)


def excluded_order_ids(wh: Warehouse) -> DataFrame:
    return rx.excluded_orders(
        wh.order_payments, wh.order_adjustments, wh.order_line_items, wh.subscription_skus
    )


def excluded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return excluded_order_ids(Warehouse(spark, data_dir))


def consumer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return rx.consumer_orders(Warehouse(spark, data_dir).order_headers)


def drop_excluded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return rx.drop_excluded_orders(wh.order_headers, excluded_order_ids(wh))


def apply_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return rx.apply_suppression(wh.order_headers, suppressed_ids(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return rx.latest_snapshot(Warehouse(spark, data_dir).email_safelist)


def latest_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    return rx.latest_contact(Warehouse(spark, data_dir).customer_versions)


# ---------------------------------------------------------------- the audience


class AudienceBuild:
    """The stages of the reactivation audience over one warehouse.

    ``suppressed`` defaults to the lazily computed list; the full job passes
    the materialised ``dm_suppression`` table instead. With ``count_stages`` the
    groups of all order rows are kept, so that the rows each exclusion step
    leaves can be counted without reading the orders again.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        as_of: dt.date = AS_OF,
        sample_size: int = rx.SAMPLE_SIZE,
        test_size: int = rx.TEST_SIZE,
        seed: int = rx.SEED,
        suppressed: DataFrame | None = None,
        count_stages: bool = False,
    ):
        self.wh = Warehouse(spark, data_dir)
        self.as_of = as_of
        self.sample_size = sample_size
        self.test_size = test_size
        self.seed = seed
        self.count_stages = count_stages
        self._suppressed = suppressed
        self._cache: dict[str, DataFrame] = {}

    def _memo(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def suppressed(self) -> DataFrame:
        if self._suppressed is None:
            self._suppressed = sx.suppression_list(
                self.wh.customer_versions, self.wh.order_headers
            )
        return self._suppressed

    @property
    def consumer_rows(self) -> DataFrame:
        return rx.consumer_orders(self.wh.order_headers)

    @property
    def kept_rows(self) -> DataFrame:
        return rx.drop_excluded_orders(self.consumer_rows, excluded_order_ids(self.wh))

    @property
    def unsuppressed_rows(self) -> DataFrame:
        return rx.apply_suppression(self.kept_rows, self.suppressed)

    @property
    def order_groups(self) -> DataFrame:
        """Groups of all order rows with what each exclusion leaves of them, checkpointed once."""
        checkpoint_root(self.wh.spark)
        return self._memo(
            "order_groups",
            lambda: rx.order_groups(
                self.wh.order_headers, excluded_order_ids(self.wh), self.suppressed
            ).checkpoint(eager=True),
        )

    @property
    def groups(self) -> DataFrame:
        """Qualifying (customer, e-mail) groups, checkpointed once.

        Every later stage (emailable, candidates, sample, contacts, cells)
        reads this small result instead of re-running the order pipeline, and
        the checkpoint cuts that long lineage.
        """
        checkpoint_root(self.wh.spark)
        return self._memo("groups", lambda: self._qualified_groups().checkpoint(eager=True))

    def _qualified_groups(self) -> DataFrame:
        if self.count_stages:
            return self.order_groups.where(~F.col("suppressed") & rx.dormant_condition(self.as_of))
        # Suppression is per customer, so it can follow the aggregation, on few rows.
        return rx.apply_suppression(rx.qualified_groups(self.kept_rows, self.as_of), self.suppressed)

    @property
    def qualified(self) -> DataFrame:
        return self.groups.select("enterprise_id", "email_address", "lifetime_value")

    @property
    def emailable(self) -> DataFrame:
        return self._memo(
            "emailable",
            lambda: rx.emailable_customers(
                self.qualified, rx.latest_snapshot(self.wh.email_safelist)
            ),
        )

    @property
    def non_emailable(self) -> DataFrame:
        return rx.non_emailable_customers(self.qualified, self.emailable)

    @property
    def sample(self) -> DataFrame:
        return rx.random_sample(self.non_emailable, self.sample_size, self.seed)

    @property
    def sampled_records(self) -> DataFrame:
        return rx.sampled_contacts(self.wh.customer_versions, self.sample)

    @property
    def contacts(self) -> DataFrame:
        return rx.latest_contact(self.sampled_records)

    @property
    def audience(self) -> DataFrame:
        return self._memo(
            "audience",
            lambda: rx.test_holdout_split(self.contacts, self.test_size, self.seed).select(
                *rx.AUDIENCE_COLUMNS
            ),
        )


def dormant_high_value(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return AudienceBuild(spark, data_dir, as_of).qualified


def emailable_customers(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return AudienceBuild(spark, data_dir, as_of).emailable


def non_emailable_customers(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return AudienceBuild(spark, data_dir, as_of).non_emailable


def random_sample(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return AudienceBuild(spark, data_dir, as_of).sample


def sampled_contacts(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return AudienceBuild(spark, data_dir, as_of).sampled_records


def test_holdout_split(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return AudienceBuild(spark, data_dir, as_of).audience.select("enterprise_id", "rand_rank", "segment")


def reactivation_audience(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = AS_OF,
    export_path: str | None = None,
) -> DataFrame:
    """The full job: suppression table, audience table, and the test-cell mailing file.

    Builds ``dm_suppression``, reads it back as the exclusion list, replaces
    ``vip_reactivation`` with the audience, and writes the test cell as headed
    CSV to ``export_path``. Returns the audience table.
    """
    suppressed = suppression_list(spark, data_dir)
    build = AudienceBuild(spark, data_dir, as_of=as_of, suppressed=suppressed)
    audience = replace_table(build.audience, AUDIENCE_TABLE)
    out = export_path or f"{work_dir(spark, 'test_cell')}/csv"
    write_csv(rx.test_cell_export(audience).coalesce(1), out)
    return audience


def test_cell_export(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return rx.test_cell_export(AudienceBuild(spark, data_dir, as_of).audience)


def reactivation_funnel(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """How many rows, customers and contacts survive each stage of the audience build."""
    b = AudienceBuild(spark, data_dir, as_of, count_stages=True)
    audience = b.audience
    orders = rx.order_stage_counts(b.order_groups)
    order_stages = ["order_rows", "consumer_rows", "kept_rows", "unsuppressed_rows"]
    counts = orders.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).alias("stage_order"),
                        F.lit(name).alias("stage"),
                        F.col(name).cast("long").alias("n"),
                    )
                    for i, name in enumerate(order_stages)
                ]
            )
        ).alias("s")
    ).select("s.*")
    stages = [
        ("qualified_pairs", b.qualified),
        ("qualified_customers", b.qualified.select("enterprise_id").distinct()),
        ("emailable", b.emailable),
        ("non_emailable", b.non_emailable),
        ("test_cell", audience.where(F.col("segment") == "T")),
        ("holdout_cell", audience.where(F.col("segment") == "H")),
    ]
    for i, (name, frame) in enumerate(stages, start=len(order_stages) + 1):
        row = frame.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(i).alias("stage_order"), F.lit(name).alias("stage"), F.col("n").cast("long")
        )
        counts = counts.unionByName(row)
    return counts.orderBy("stage_order")


def reactivation_cell_balance(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Test cell against holdout: size, mean lifetime value, mean days since the last order."""
    build = AudienceBuild(spark, data_dir, as_of)
    return rx.cell_balance(build.audience, build.groups, build.as_of)
