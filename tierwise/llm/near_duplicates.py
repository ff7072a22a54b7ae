"""Near-duplicate documents from bottom-k MinHash sketches and exact Jaccard checks.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of at least ``min_percent``; a group is what links connect.

1. One hash function orders all shingles. A set's sketch is its smallest hashes.
   Equal sets are one class from here on, whatever the number of copies.
2. Inverted lists hold the classes of each retained hash. A class joins the lists
   of its smallest shared hashes only: similar sets agree on nearly all of them.
3. Within a list, the sketch of the union of two sets estimates their similarity.
   Pairs that may be similar enough are checked on their full sets.
4. Hashes in over ``LONG_LIST`` classes come from passages or from large groups of
   near copies. They count only for classes that consist mostly of such hashes.
   Their lists are cut into blocks, every two blocks are compared on full sets in
   one task, and only links that connect something new come out.

The chance to miss a pair at the limit is below 1 in 10,000. Comparing the blocks
of one list takes time with the square of its length, but neither memory nor
output does.

Texts are lower-cased (A-Z). One with fewer words than a shingle is a single
shingle. Texts without words, and NULL, link with nothing. Rows with the same
``doc_id`` are judged by their own text; NULL ids are never linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwise.llm.components import connected_components
from tierwise.llm.storage import materialize
from tierwise.llm.words import WORD_BREAKS, byte_codes, span_hashes, text_blocks, window_hashes, word_spans

SHINGLE_WORDS = 5
MIN_PERCENT = 80
SKETCH = 64
# Hashes of a sketch that can open a list, and lists that a class joins.
POSTED, LISTS, LONG_LISTS = 32, 12, 8
LONG_LIST = 100
BLOCK = 1000
# Ids that are sent to every task; with more, texts are shuffled to them.
MAX_SENT_IDS = 2_000_000


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    codes = byte_codes(WORD_BREAKS, fold_case=True)
    for _, data, offsets in text_blocks(column):
        starts, _, word_at = word_spans(data, offsets)
        words = span_hashes(data, starts, len(data), codes)
        for i in range(len(offsets) - 1):
            yield np.unique(window_hashes(words[word_at[i] : word_at[i + 1]], size))


def sketch_documents(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a digest of the whole set, and its smallest hashes."""

    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            lengths, digests, smallest = [], [], []
            for shingles in shingle_sets(column, size):
                lengths.append(len(shingles))
                digests.append(blake2b(shingles.tobytes(), digest_size=16).digest())
                # A copy, or the whole set would stay in memory.
                smallest.append(shingles[:SKETCH].view(np.int64).copy())
            offsets = np.cumsum([0, *map(len, smallest)])
            hashes = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(smallest)))
            yield pa.StructArray.from_arrays(
                [pa.array(lengths, pa.int64()), pa.array(digests, pa.binary()), hashes], ["n_shingles", "set", "sketch"]
            )

    found = F.arrow_udf(sketch, "n_shingles long, set binary, sketch array<long>")
    return docs.select("doc_id", found("text").alias("s")).select("doc_id", "s.*")


def likely_pairs(lists: pa.Array, min_percent: int) -> pa.Array:
    """Pairs of classes in each list whose similarity, by their union's sketch, may suffice."""
    pairs = []
    for members in lists:
        ids = members.values.field("node").to_numpy()
        sizes = members.values.field("n_shingles").to_numpy()
        sketches = [s.values.to_numpy().view(np.uint64) for s in members.values.field("sketch")]
        values, where = np.unique(np.concatenate(sketches), return_inverse=True)
        holds = np.zeros((len(ids), len(values)), dtype=np.float32)
        holds[np.repeat(np.arange(len(ids)), list(map(len, sketches))), where] = 1
        common = holds @ holds.T
        # A sketch says nothing about hashes over its largest, unless it is the whole set.
        ends = np.array([len(values) if n <= SKETCH else np.searchsorted(values, s[-1]) + 1 for n, s in zip(sizes, sketches)])
        up_to = np.append(np.zeros((len(ids), 1)), holds.cumsum(axis=1), axis=1)
        known = up_to[:, ends]  # hashes of the row's set up to the column's end
        union = np.minimum(known, known.diagonal()[:, None]) + np.minimum(known.T, known.diagonal()) - common
        whole = (sizes <= SKETCH)[:, None] & (sizes <= SKETCH)
        slack = np.where(whole, 1e-6, 4 * np.sqrt(0.16 / union))
        likely = common / union >= min_percent / 100 - slack
        likely &= 100 * np.minimum.outer(sizes, sizes) >= min_percent * np.maximum.outer(sizes, sizes)
        a, b = np.nonzero(np.triu(likely, 1))
        pairs.append([{"a": min(x, y), "b": max(x, y)} for x, y in zip(ids[a].tolist(), ids[b].tolist()) if x != y])
    return pa.array(pairs, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))


def spanning_links(ids: np.ndarray, sets: list[np.ndarray], min_percent: int) -> list[tuple[int, int]]:
    """Links among sets by exact similarity, without those that connect nothing new."""
    sizes = np.array([len(s) for s in sets])
    values, where, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[where] > 1
    place = (np.cumsum(counts > 1) - 1)[where[shared]]
    owner = owner[shared]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, 2048):
        low, high = np.searchsorted(place, [start, start + 2048])
        holds = np.zeros((len(sets), 2048), dtype=np.float32)
        holds[owner[low:high], place[low:high] - start] = 1
        common += holds @ holds.T
    linked = 100 * common >= min_percent * (np.add.outer(sizes, sizes) - common)
    links, open_ = [], np.ones(len(sets), dtype=bool)
    for first in range(len(sets)):
        reached = [first] if open_[first] else []
        open_[first] = False
        while reached:
            at = reached.pop()
            for other in np.flatnonzero(linked[at] & open_).tolist():
                open_[other] = False
                reached.append(other)
                links.append((int(ids[at]), int(ids[other])))
    return links


def _texts_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and ``text`` of the documents named in ``nodes``."""
    nodes = materialize(nodes.select("node").distinct(), "checked-ids")
    if nodes.count() <= MAX_SENT_IDS:
        nodes = F.broadcast(nodes)
    return docs.select(F.col("doc_id").alias("node"), "text").join(nodes, "node")


def find_links(docs: DataFrame, classes: DataFrame, size: int, min_percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar classes."""
    hashes = classes.select("node", F.explode(F.slice("sketch", 1, POSTED)).alias("hash"), "n_shingles")
    holders = hashes.groupBy("hash").agg(F.count("*").alias("holders")).where("holders > 1")
    long = F.col("holders") > LONG_LIST
    by_hash = Window.partitionBy("node", "long").orderBy("hash")
    share = F.count(F.when(F.col("long"), 1)).over(Window.partitionBy("node")) / F.least("n_shingles", F.lit(POSTED))
    posted = (
        hashes.join(holders, "hash")
        .withColumn("long", long)
        .withColumns({"place": F.row_number().over(by_hash), "share": share})
        .where(F.when(F.col("long"), (F.col("place") <= LONG_LISTS) & (F.col("share") > 0.5)).otherwise(F.col("place") <= LISTS))
    )
    posted = materialize(posted.select("node", "hash", "holders", "long"), "postings")

    member = F.struct("node", "n_shingles", "sketch")
    lists = posted.where("NOT long").join(classes, "node").groupBy("hash").agg(F.collect_list(member).alias("members"))
    likely = F.arrow_udf(lambda m: likely_pairs(m, min_percent), "array<struct<a: long, b: long>>")
    pairs = lists.where(F.size("members") > 1).select(F.explode(likely("members")).alias("p")).select("p.*").distinct()
    pairs = materialize(pairs, "likely-pairs")

    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(shingle_sets(left, size), shingle_sets(right, size)):
            common = len(np.intersect1d(a, b, assume_unique=True))
            found.append(100 * common >= min_percent * (len(a) + len(b) - common))
        return pa.array(found, pa.bool_())

    texts = _texts_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("node")))
    texts = materialize(texts, "checked-texts")
    checked = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    links = checked.where(F.arrow_udf(similar, "boolean")("text_a", "text_b")).select("a", "b")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        sets = list(shingle_sets(pa.array(block["text"], pa.string()), size))
        return pd.DataFrame(spanning_links(block["node"].to_numpy(), sets, min_percent), columns=["a", "b"])

    blocks = F.ceil(F.col("holders") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    others = F.explode(F.sequence(F.lit(0), blocks - 1))
    dealt = posted.where("long").select("node", "hash", own.alias("own"), others.alias("other"))
    dealt = dealt.join(_texts_of(docs, dealt), "node").select(
        "hash", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "text"
    )
    return links.unionByName(dealt.groupBy("hash", "low", "high").applyInPandas(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    ``component_id`` is the smallest ``doc_id`` of the group; that document is kept.
    """
    sketched = materialize(sketch_documents(docs, shingle_words), "sketches")
    classes = sketched.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set")
    classes = classes.agg(F.min("doc_id").alias("node"), F.min_by("n_shingles", "doc_id").alias("n_shingles"), F.first("sketch").alias("sketch"))
    classes = materialize(classes, "classes")
    groups = connected_components(find_links(docs, classes, shingle_words, min_percent))
    named = classes.select("set", "node").join(groups, "node", "left")
    named = named.select("set", F.coalesce("component", "node").alias("component_id"))
    found = sketched.select("doc_id", "n_shingles", "set").join(named, "set", "left")
    # Sets of texts without words have no class, nor have ids that are NULL.
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )
