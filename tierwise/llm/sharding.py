"""Deal documents to shards of limited size by extendible hashing, in DataFrame functions only.

A shard is a prefix of hash bits. A bucket over the limit is split on one more
bit, others stay as they are, so shards have different depths. The directory has
an entry for every prefix of one depth and points to the shard it belongs to.
Sizes are summed by prefix before they are shuffled to their buckets, and only
buckets that are too large at the directory's depth go into a deeper one.

The first 32 bits depend on ``doc_id`` and text, so reruns agree. Further bits
tell repeated rows apart. A document over the limit is a shard of its own.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.llm.storage import materialize

MAX_SHARD_BYTES = 64 << 20
KEY_BITS = 63
_ENTRIES_PER_SHARD_BITS = 3
_DEEPER = 8


def _prefix(depth: int) -> Column:
    return F.shiftrightunsigned("key", KEY_BITS - depth)


def _split(rows: DataFrame, above: int, depth: int, max_bytes: int) -> DataFrame:
    """Buckets of all prefixes over ``above`` and up to ``depth`` bits whose parent is too large."""
    entries = rows.groupBy(_prefix(depth).alias("entry")).agg(F.sum("n_bytes").alias("n_bytes"))
    buckets = (
        entries.withColumn("depth", F.explode(F.sequence(F.lit(above), F.lit(depth))))
        .groupBy("depth", F.expr(f"shiftright(entry, {depth} - depth)").alias("prefix"))
        .agg(F.sum("n_bytes").alias("shard_bytes"))
    )
    parent = F.sum("shard_bytes").over(Window.partitionBy("depth", F.shiftright("prefix", 1)))
    return buckets.withColumn("parent", parent).where((F.col("depth") == 0) | (F.col("parent") > max_bytes)).drop("parent")


def assign_shards(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``shard`` (its bits), and ``shard_bytes`` of every document."""
    content = F.shiftleft(F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 32), 31)
    row = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 33)
    rows = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), content.bitwiseOR(row).alias("key")
    )
    rows = materialize(rows, "shard-keys")
    alone = rows.where(F.col("n_bytes") > max_bytes).select(
        "doc_id", "n_bytes", F.lpad(F.bin("key"), KEY_BITS, "0").alias("shard"), F.col("n_bytes").alias("shard_bytes")
    )
    placed = [alone]
    left = rows.where(F.col("n_bytes") <= max_bytes)
    total = left.agg(F.sum("n_bytes")).first()[0] or 0
    above, depth = 0, min(KEY_BITS, ceil(log2(max(1, total / max_bytes))) + _ENTRIES_PER_SHARD_BITS)
    while True:
        buckets = materialize(_split(left, above, depth, max_bytes), "shard-buckets")
        fits = (F.col("shard_bytes") <= max_bytes) | (F.col("depth") == KEY_BITS)
        first = F.expr(f"shiftleft(prefix, {depth} - depth)")
        last = F.expr(f"shiftleft(prefix + 1, {depth} - depth) - 1")
        bits = F.when(F.col("depth") == 0, "").otherwise(F.expr("lpad(bin(prefix), depth, '0')"))
        directory = buckets.where(fits).select(F.explode(F.sequence(first, last)).alias("entry"), bits.alias("shard"), "shard_bytes")
        entry = left.withColumn("entry", _prefix(depth))
        placed.append(entry.join(directory, "entry").select("doc_id", "n_bytes", "shard", "shard_bytes"))
        too_large = buckets.where(~fits & (F.col("depth") == depth)).select(F.col("prefix").alias("entry"))
        if not too_large.limit(1).count():
            return reduce(DataFrame.unionByName, placed)
        left = materialize(entry.join(too_large, "entry", "left_semi").drop("entry"), "shard-keys")
        above, depth = depth + 1, min(KEY_BITS, depth + _DEEPER)
