"""Streaming do-not-contact list: suppress customers as records and orders arrive.

Records failing an address test or flagged deceased, and orders with a staff e-mail,
suppress their customer directly. For crowded street lines the stream keeps a small
state per line: the customers seen there, at most as many as a line may have, or a mark
that it is crowded. The first customer too many suppresses all of them, and everyone
who comes later is suppressed on arrival. So a micro-batch costs what its own rows and
lines cost, however long the stream has run.

The list only grows. A customer's id passes once, which the stream's state remembers.
A batch that is repeated after a stop adds only ids that are not on the list yet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tierwise.operators.suppression import (
    COMPANY_DOMAINS,
    COMPANY_SITES,
    DENSITY_LIMIT,
    deceased_condition,
    invalid_address_condition,
    staff_email_condition,
)
from tierwise.sources.storage import append_table, fresh_table, progress_dir, replace_table, table_for
from tierwise.sources.streams import read_table_stream

STREAM_TABLE = "dm_suppression"


def crowded_lines(limit: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """State function of a street line: passes on the customers of lines with more than ``limit``.

    The state is the line's customers, or none and a mark once it is crowded.
    """

    def update(line: tuple, arriving: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known, crowded = state.get if state.exists else ([], False)
        for rows in arriving:
            ids = set(rows["enterprise_id"].tolist())
            if not crowded:
                ids |= set(known)
                crowded = len(ids) > limit
                known = [] if crowded else sorted(ids)
            if crowded:
                yield pd.DataFrame({"enterprise_id": sorted(ids)})
        state.update((known, crowded))

    return update


def _suppressed(
    spark: SparkSession,
    data_dir: str,
    sites: Sequence[str],
    domains: Sequence[str],
    limit: int,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of suppressed ids, each once."""
    records = read_table_stream(spark, data_dir, "customer_versions", max_files_per_trigger)
    orders = read_table_stream(spark, data_dir, "order_headers", max_files_per_trigger)
    crowded = (
        records.where("address IS NOT NULL AND enterprise_id IS NOT NULL")
        .select("address", "enterprise_id")
        .groupBy("address")
        .applyInPandasWithState(
            crowded_lines(limit),
            "enterprise_id long",
            "customers array<long>, crowded boolean",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    direct = records.where(invalid_address_condition(sites) | deceased_condition()).select("enterprise_id")
    staff = orders.where(staff_email_condition(domains)).select("enterprise_id")
    found = crowded.unionByName(direct).unionByName(staff)
    return found.where(F.col("enterprise_id").isNotNull()).dropDuplicates(["enterprise_id"])


def start_suppression_stream(
    spark: SparkSession,
    data_dir: str,
    checkpoint: str,
    table: str = STREAM_TABLE,
    sites: Sequence[str] = COMPANY_SITES,
    domains: Sequence[str] = COMPANY_DOMAINS,
    limit: int = DENSITY_LIMIT,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append newly suppressed ids to ``table`` as records and orders arrive."""
    added = []

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Only the first batch of a run can repeat one that was added before a stop.
        if not added:
            batch = batch.join(batch.sparkSession.table(table).select("enterprise_id"), "enterprise_id", "left_anti")
        append_table(batch, table)
        added.append(batch_id)

    writer = (
        _suppressed(spark, data_dir, sites, domains, limit, max_files_per_trigger)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval
    )
    return writer.start()


def streaming_suppression_list(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Add the customers that all new records and orders suppress, and return the list.

    A list that exists is only added to. Without ``table``, each source folder has its own.
    """
    table = table or table_for(STREAM_TABLE, data_dir)
    if not spark.catalog.tableExists(table):
        replace_table(spark.createDataFrame([], "enterprise_id bigint"), table)
    base = progress_dir(spark, table)
    start_suppression_stream(spark, data_dir, f"{base}/line-states", table).awaitTermination()
    return fresh_table(spark, table)
