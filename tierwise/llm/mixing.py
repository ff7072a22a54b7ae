"""Mix sources to target weights by cutting a random order at each source's budget.

A document's size is its number of words. Every document gets a random key from
a hash, documents are sorted by it within their source, and sizes are summed up
to the point where the source's budget is spent. Sums are taken within ranges of
keys and added up over the ranges, so a source may hold any share of all rows.
What comes out per source is small: how many times all of it is taken, and the
last key of the final, partial pass.

NULL is a source of its own. Documents without words have size 0 and add nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.llm.storage import materialize
from tierwise.operators.ranking import with_positions

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
# Documents whose running sum one task takes.
RANGE_ROWS = 100_000
MAX_SENT_SOURCES = 500_000
DRAW_SEED = 42


def size_of(text: Column) -> Column:
    """Number of words of a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def random_key() -> Column:
    """A key in random order that depends on the document alone, so reruns agree."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id", F.coalesce("text", F.lit(""))), 1)


def common_level(sources: DataFrame) -> float:
    """Words per unit of weight at which all words are spent, from size, weight and limit per source.

    Starts from an equal share and raises it by what the sources at their limit leave
    over, until no further source reaches its limit. Each step is one sum over the
    sources, and few steps are needed.
    """
    level = 0.0
    while True:
        full = F.col("limit") < F.col("weight") * level
        left, weight = sources.agg(
            F.sum("source_size") - F.coalesce(F.sum(F.when(full, F.col("limit"))), F.lit(0)),
            F.sum(F.when(~full, F.col("weight"))),
        ).first()
        if not weight or left / weight <= level:
            return level
        level = left / weight


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words of each source, from ``source`` and ``source_size``.

    Sources in order of their name (by code point, NULL last) weigh ``weights`` in
    turn and share the size of all sources. No target exceeds ``max_repeats``
    times its source; what is over goes to the others by weight. So a target is the
    lesser of that limit and weight x level, with one level for all sources.
    """
    numbered = with_positions(sizes, [F.col("source").isNull(), F.col("source")], "place")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    sources = materialize(
        numbered.withColumns({"weight": weight, "limit": F.col("source_size") * max_repeats}), "mix-sources"
    )
    target = F.least(F.col("weight") * F.lit(common_level(sources)), F.col("limit").cast("double"))
    return sources.select("source", "source_size", target.alias("target"))


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source: size, target, full passes over it, and where a partial pass ends.

    The partial pass takes all keys below ``last_key`` and ``last_share`` of the documents
    with that key. ``last_key`` is -1 where full passes alone meet the target.
    """
    keyed = docs.select("source", random_key().alias("key"), size_of(F.col("text")).alias("size"))
    ranges = max(1, -(-docs.count() // RANGE_ROWS))
    part = F.floor(F.col("key") / F.lit(2.0**63) * ranges)
    keyed = materialize(keyed.withColumn("part", part), "mix-keys")
    parts = keyed.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    sizes = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    planned = targets(sizes, weights, max_repeats).withColumn(
        "passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    )
    planned = planned.withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("offset", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
    # Only the range in which a source's budget runs out needs sorting.
    cut = (
        offsets.alias("o")
        .join(planned.alias("p"), F.expr("o.source <=> p.source"))
        .where("rest > 0 AND rest >= offset AND rest < offset + part_size")
        .select(F.col("o.source").alias("cut_source"), F.col("o.part").alias("cut_part"), "offset", "rest")
    )
    # Documents equal in id and text share a key and a size; as many of them are taken as
    # come closest to the target.
    equal = (
        keyed.join(F.broadcast(cut), F.expr("source <=> cut_source AND part = cut_part"))
        .groupBy("source", "part", "key", "offset", "rest")
        .agg(F.max("size").alias("size"), F.count(F.lit(1)).alias("copies"))
    )
    earlier_keys = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("offset") + F.coalesce(F.sum(F.col("size") * F.col("copies")).over(earlier_keys), F.lit(0))
    fitting = F.when(F.col("size") > 0, F.floor((F.col("rest") - before) / F.col("size") + 0.5)).when(
        before <= F.col("rest"), F.col("copies")
    ).otherwise(0)
    last = (
        equal.withColumn("taken", F.least(fitting, "copies"))
        .groupBy("source")
        .agg(
            F.max(F.when(F.col("taken") > 0, F.struct("key", (F.col("taken") / F.col("copies")).alias("share")))).alias("last"),
            F.min("key").alias("first_key"),
        )
        .select(
            F.col("source").alias("last_source"),
            F.coalesce("last.key", F.col("first_key") - 1).alias("key"),
            F.coalesce("last.share", F.lit(1.0)).alias("share"),
        )
    )
    return planned.join(last, F.expr("source <=> last_source"), "left").select(
        "source",
        "source_size",
        "target",
        F.col("passes").cast("int"),
        F.coalesce("key", F.lit(-1)).alias("last_key"),
        F.coalesce("share", F.lit(1.0)).alias("last_share"),
    )


def mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` with a struct ``mix``: size, source_size, target, and times (how often it is taken).

    The plan has a row per source. It is sent to every task unless there are over
    ``MAX_SENT_SOURCES`` of them; then documents are shuffled to their source, and
    Spark splits the partitions of large sources.

    Which of the documents equal in id and text are taken once more, where only a part
    of them fits, is drawn with a fixed seed: their number is met up to chance.
    """
    plan = materialize(plan, "mix-plan")
    plan = plan.select(
        F.col("source").alias("mix_source"), F.struct("source_size", "target", "passes", "last_key", "last_share").alias("mix")
    )
    if plan.count() <= MAX_SENT_SOURCES:
        plan = F.broadcast(plan)
    more = (random_key() < F.col("mix.last_key")) | (
        (random_key() == F.col("mix.last_key")) & (F.rand(DRAW_SEED) < F.col("mix.last_share"))
    )
    times = F.col("mix.passes") + more.cast("int")
    found = docs.drop("mix").join(plan, docs["source"].eqNullSafe(plan["mix_source"])).drop("mix_source")
    return found.withColumn(
        "mix",
        F.struct(size_of(F.col("text")).alias("size"), "mix.source_size", "mix.target", times.alias("times")),
    )
