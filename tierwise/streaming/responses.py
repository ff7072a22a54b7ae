"""Live responses to reactivation campaigns: new responders per day in the test cell and the holdout.

The stream's state holds one date per member who has responded. An order that makes a
member respond, or moves the response to an earlier day, passes on the change of the
daily counts; all other orders pass on nothing. The result table has a row per campaign,
cell and day, so keeping it current costs the same however many orders there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tierwise.operators.reactivation import consumer_orders
from tierwise.sources.storage import fresh_table, progress_dir, replace_table, table_for
from tierwise.sources.streams import read_table_stream
from tierwise.sources.tables import Warehouse

RESPONSE_TABLE = "campaign_response"
KEYS = ["campaign_id", "segment", "response_date"]
RESULT = "campaign_id string, segment string, response_date date, cell_customers bigint, new_responders bigint"


def response_changes() -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """State function of a member, whose state is its earliest response day (days since 1970).

    It yields +1 for the day the member now counts on and -1 for the one it counted on
    before. Being made here, it travels to the tasks whole, without this module.
    """

    def update(member: tuple, arriving: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = [state.get[0]] if state.exists else []
        first = min([int(rows["day"].min()) for rows in arriving] + known)
        if [first] != known:
            state.update((first,))
            days = [first, *known]
            yield pd.DataFrame({"campaign_id": member[0], "segment": member[1], "day": days, "change": [1, -1][: len(days)]})

    return update


def cell_members(wh: Warehouse) -> DataFrame:
    """Members of each campaign's cells with its response window; everyone counts as assigned."""
    cells = wh.reactivation_cells.where(F.col("segment").isin("T", "H"))
    cells = cells.select("campaign_id", "segment", "enterprise_id").distinct()
    return cells.join(wh.campaigns.select("campaign_id", "window_start", "window_end").distinct(), "campaign_id")


def start_response_stream(
    spark: SparkSession,
    data_dir: str,
    checkpoint: str,
    table: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep ``table`` current as orders arrive.

    Each row of the table names the last batch in it, so a batch repeated after a stop
    is not counted twice.
    """
    members = cell_members(Warehouse(spark, data_dir))
    sizes = members.groupBy("campaign_id", "segment").agg(F.count(F.lit(1)).alias("cell_customers"))
    orders = consumer_orders(read_table_stream(spark, data_dir, "order_headers", max_files_per_trigger))
    changes = (
        orders.select("enterprise_id", "order_date")
        .join(members, "enterprise_id")
        .where("order_date BETWEEN window_start AND window_end")
        .select("campaign_id", "segment", "enterprise_id", F.unix_date("order_date").alias("day"))
        .groupBy("campaign_id", "segment", "enterprise_id")
        .applyInPandasWithState(
            response_changes(),
            "campaign_id string, segment string, day int, change long",
            "first_day int",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        current = fresh_table(batch.sparkSession, table)
        last = current.agg(F.max("last_batch")).first()[0]
        if last is not None and last >= batch_id:
            return
        new = batch.select("campaign_id", "segment", F.date_from_unix_date("day").alias("response_date"), F.col("change").alias("new_responders"))
        merged = (
            current.select(*KEYS, "new_responders")
            .unionByName(new)
            .groupBy(*KEYS)
            .agg(F.sum("new_responders").alias("new_responders"))
            .where("new_responders > 0")
            .join(sizes, ["campaign_id", "segment"])
        )
        counts = merged.select(*KEYS, "cell_customers", "new_responders", F.lit(batch_id).cast("long").alias("last_batch"))
        replace_table(counts.coalesce(1), table)

    writer = changes.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def streaming_campaign_response(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Count the responses in all orders that have arrived since the last run; return the table."""
    table = table or table_for(RESPONSE_TABLE, data_dir)
    if not spark.catalog.tableExists(table):
        replace_table(spark.createDataFrame([], f"{RESULT}, last_batch bigint"), table)
    checkpoint = f"{progress_dir(spark, table)}/checkpoint"
    start_response_stream(spark, data_dir, checkpoint, table).awaitTermination()
    return fresh_table(spark, table).drop("last_batch")
