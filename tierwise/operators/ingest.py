"""Validation and de-duplication of the raw customer feature extract.

A row is valid when its id is present and not blank (spaces trimmed), the six
model features and the label are present and not NaN, the base score lies in
[0, 10], and the five purchase flags and the label are 0 or 1. Exact repeats
of a valid row count once. A customer with two or more distinct valid rows is
conflicting: all of its rows go to quarantine. Every input row ends either in
the clean table (as one copy) or in quarantine, never both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.functions.numeric import nan_to_null
from tierwise.operators.scoring import FEATURES, LABEL

FLAGS = FEATURES[1:] + (LABEL,)


def valid_condition(id_col: str = "customer_id") -> Column:
    cond = F.col(id_col).isNotNull() & (F.trim(F.col(id_col)) != "")
    for c in (*FEATURES, LABEL):
        cond = cond & nan_to_null(F.col(c)).isNotNull()
    base = F.col(FEATURES[0])
    cond = cond & (base >= 0) & (base <= 10)
    for c in FLAGS:
        cond = cond & F.col(c).isin(0, 1)
    return F.coalesce(cond, F.lit(False))


def split_clean_and_quarantine(
    features: DataFrame, id_col: str = "customer_id"
) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with a ``reason`` column).

    Clean: one row per customer with exactly one distinct valid row. Quarantine:
    every invalid row (reason 'invalid') and every row of a customer with
    conflicting valid rows (reason 'conflicting'), repeats kept.
    """
    cols = features.columns
    marked = features.withColumn("__valid", valid_condition(id_col))
    valid = marked.where("__valid").drop("__valid")
    distinct_valid = valid.distinct()
    per_id = distinct_valid.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("__versions"),
        F.max(F.struct(*[F.col(c) for c in cols if c != id_col])).alias("__row"),
    )
    clean = per_id.where(F.col("__versions") == 1).select(
        *[F.col(id_col) if c == id_col else F.col(f"__row.{c}").alias(c) for c in cols]
    )
    conflicting = per_id.where(F.col("__versions") > 1).select(id_col)
    invalid_rows = marked.where(~F.col("__valid")).drop("__valid").withColumn(
        "reason", F.lit("invalid")
    )
    conflict_rows = valid.join(conflicting, id_col, "left_semi").withColumn(
        "reason", F.lit("conflicting")
    )
    return clean, invalid_rows.unionByName(conflict_rows)
