"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.llm.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node within reach) of every node in ``links``.

    ``links`` has two columns of node ids. In each round a node takes the smallest
    label among its neighbours, then the label of that label, so paths shorten by
    more than half. Rounds end when no label changes.
    """
    a, b = links.columns
    both = links.select(F.col(a).alias("node"), F.col(b).alias("other"))
    both = both.unionByName(both.select(F.col("other").alias("node"), F.col("node").alias("other")))
    both = materialize(both.distinct(), "links")
    labels = both.groupBy("node").agg(F.least("node", F.min("other")).alias("component"))
    labels = materialize(labels, "components")
    while True:
        near = both.join(labels.withColumnRenamed("node", "other"), "other")
        near = near.groupBy("node").agg(F.min("component").alias("near"))
        stepped = labels.join(near, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("step")
        )
        onward = labels.select(F.col("node").alias("step"), F.col("component").alias("onward"))
        labels = materialize(
            stepped.join(onward, "step").select("node", "before", F.least("step", "onward").alias("component")),
            "components",
        )
        changed = labels.where("before <> component").limit(1).count()
        labels = labels.select("node", "component")
        if not changed:
            return labels
