"""Declared schemas of the warehouse tables and readers that enforce them.

Every reader passes the declared ``StructType`` to Spark instead of trusting the
file footer or inferring types, so a producer that changes a type fails loudly
at the scan. Column pruning and filter pushdown still reach the Parquet reader.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tierwise.sources.files import read_csv

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_DATE = T.DateType()
_TS = T.TimestampType()
_MONEY = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMER_VERSIONS = _schema(
    ("enterprise_id", _L),
    ("current_client_cust_id", _S),
    ("update_date", _DATE),
    ("first_name", _S),
    ("last_name", _S),
    ("address", _S),
    ("address_line_2", _S),
    ("city", _S),
    ("state_abbrev", _S),
    ("zip5", _S),
    ("country", _S),
    ("nixie_flag", _S),
    ("mailable_flag", _S),
    ("address_deliverability_code", _S),
    ("deceased_flag", _S),
)

ORDER_HEADERS = _schema(
    ("order_id", _L),
    ("enterprise_id", _L),
    ("email_address", _S),
    ("order_source", _S),
    ("order_date", _DATE),
    ("merchandise_amount", _MONEY),
    ("shipping_amount", _MONEY),
    ("loaded_at", _TS),
)

ORDER_PAYMENTS = _schema(
    ("payment_id", _L),
    ("order_id", _L),
    ("payment_type", _S),
    ("amount", _MONEY),
)

ORDER_ADJUSTMENTS = _schema(
    ("adjustment_id", _L),
    ("original_order_id", _L),
    ("adjustment_type", _S),
    ("adjustment_date", _DATE),
)

ORDER_LINE_ITEMS = _schema(
    ("order_id", _L),
    ("line_number", _I),
    ("sku", _S),
    ("quantity", _I),
    ("unit_price", _MONEY),
)

SUBSCRIPTION_SKUS = _schema(
    ("sku", _S),
    ("plan_name", _S),
    ("added_date", _DATE),
)

EMAIL_SAFELIST = _schema(
    ("email_address", _S),
    ("file_date", _DATE),
)

CUSTOMER_FEATURES = _schema(
    ("customer_id", _S),
    ("base_propensity_score", _D),
    ("purchased_same_period_1yr_ago", _I),
    ("purchased_same_period_2yr_ago", _I),
    ("purchased_month_minus_1", _I),
    ("purchased_month_minus_2", _I),
    ("purchased_month_minus_3", _I),
    ("birthday_occasion_flag", _I),
    ("anniversary_occasion_flag", _I),
    ("total_orders_lifetime", _L),
    ("lifetime_value", _D),
    ("days_since_last_order", _I),
    ("purchased_in_campaign", _I),
)

CAMPAIGN_OUTCOMES = _schema(
    ("customer_id", _S),
    ("purchased_in_campaign", _I),
    ("recorded_date", _DATE),
)

CUSTOMER_LINKS = _schema(
    ("customer_id", _S),
    ("enterprise_id", _L),
    ("linked_date", _DATE),
)

CAMPAIGNS = _schema(
    ("campaign_id", _S),
    ("campaign_type", _S),
    ("window_start", _DATE),
    ("window_end", _DATE),
)

DELIVERED_SCORES = _schema(
    ("campaign_id", _S),
    ("customer_id", _S),
    ("predicted_score", _D),
    ("model_decile", _I),
    ("delivered_date", _DATE),
)

REACTIVATION_CELLS = _schema(
    ("campaign_id", _S),
    ("enterprise_id", _L),
    ("segment", _S),
    ("mailed_date", _DATE),
)

SCHEMAS: dict[str, T.StructType] = {
    "customer_versions": CUSTOMER_VERSIONS,
    "order_headers": ORDER_HEADERS,
    "order_payments": ORDER_PAYMENTS,
    "order_adjustments": ORDER_ADJUSTMENTS,
    "order_line_items": ORDER_LINE_ITEMS,
    "subscription_skus": SUBSCRIPTION_SKUS,
    "email_safelist": EMAIL_SAFELIST,
    "customer_features": CUSTOMER_FEATURES,
    "campaign_outcomes": CAMPAIGN_OUTCOMES,
    "customer_links": CUSTOMER_LINKS,
    "campaigns": CAMPAIGNS,
    "delivered_scores": DELIVERED_SCORES,
    "reactivation_cells": REACTIVATION_CELLS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under a data folder (one Parquet file or folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a warehouse table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_feature_file(
    spark: SparkSession, path: str, required: Sequence[str], file_format: str = "parquet"
) -> DataFrame:
    """A delivered feature file, ``parquet`` or headed ``csv``, with its declared types.

    CSV columns are found by their header, in any order; columns without a declared
    type are text. Raises when a required column is missing.
    """
    if file_format not in ("parquet", "csv"):
        raise ValueError(f"unknown file format {file_format}")
    if file_format == "parquet":
        found = spark.read.parquet(path)
    else:
        declared = {f.name: f for f in CUSTOMER_FEATURES.fields}
        names = spark.read.option("header", "true").csv(path).columns
        schema = T.StructType([declared.get(n, T.StructField(n, _S)) for n in names])
        found = read_csv(spark, path, schema)
    missing = sorted(set(required) - set(found.columns))
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return found


class Warehouse:
    """The tables of one data folder, read lazily with their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def customer_versions(self) -> DataFrame:
        return self.table("customer_versions")

    @property
    def order_headers(self) -> DataFrame:
        return self.table("order_headers")

    @property
    def order_payments(self) -> DataFrame:
        return self.table("order_payments")

    @property
    def order_adjustments(self) -> DataFrame:
        return self.table("order_adjustments")

    @property
    def order_line_items(self) -> DataFrame:
        return self.table("order_line_items")

    @property
    def subscription_skus(self) -> DataFrame:
        return self.table("subscription_skus")

    @property
    def email_safelist(self) -> DataFrame:
        return self.table("email_safelist")

    @property
    def customer_features(self) -> DataFrame:
        return self.table("customer_features")

    @property
    def campaign_outcomes(self) -> DataFrame:
        return self.table("campaign_outcomes")

    @property
    def customer_links(self) -> DataFrame:
        return self.table("customer_links")

    @property
    def campaigns(self) -> DataFrame:
        return self.table("campaigns")

    @property
    def delivered_scores(self) -> DataFrame:
        return self.table("delivered_scores")

    @property
    def reactivation_cells(self) -> DataFrame:
        return self.table("reactivation_cells")
