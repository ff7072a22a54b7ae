"""Find lines that many documents share, and mark them in per-document bitmaps.

Each distinct line of a document becomes a row of its hash, the document and the
line's positions. Rows are range-partitioned by hash and document and sorted, so
the documents of a line stream past one after the other, and a line that every
document holds spreads over many tasks. A task knows the counts of all lines but
its first and last, which may continue next door; their counts are added up in a
table of at most two rows per task. Text is never shuffled: the result is one
compressed bitmap of kept lines per document.

Rows equal in ``doc_id`` and text are one document. NULL and empty texts have one
empty line. Lines are compared after stripping white space and lower-casing A-Z;
lines without any other character are always kept.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.llm.storage import materialize

WHITE_SPACE = " \t\n\v\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_DOCUMENTS = 10


def line_hashes(text: Column) -> Column:
    """Hash of the key of every line; NULL for lines without a key."""
    lines = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), "\n", -1)
    return F.transform(lines, lambda line: _key_hash(F.btrim(line, F.lit(WHITE_SPACE))))


def _key_hash(key: Column) -> Column:
    return F.when(key != "", F.xxhash64(key))


def _with_identity(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text_hash", F.xxhash64(F.coalesce("text", F.lit(""))))


def shared_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Every occurrence of a line that at least ``min_documents`` documents hold.

    Columns: ``line`` (hash of its key), ``doc_id``, ``text_hash``, ``position`` (from 0).
    """
    lines = _with_identity(docs.select("doc_id", "text")).select(
        F.posexplode(line_hashes(F.col("text"))).alias("position", "line"), "doc_id", "text_hash"
    )
    # Written first: range partitioning reads its input twice.
    lines = materialize(lines.where("line IS NOT NULL").select("line", "doc_id", "text_hash", "position"), "lines")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = ["line", "doc_id", "text_hash"]
    ordered = lines.repartitionByRange(tasks, *key).sortWithinPartitions(*key, "position")
    schema = "line long, doc_id long, text_hash long, position int, documents long"
    found = materialize(ordered.mapInArrow(lambda b: _stream_lines(b, min_documents), schema), "shared-lines")
    # The first and last line of each task: rows without a position hold their counts.
    counts = found.where("position IS NULL").groupBy("line").agg(F.sum("documents").alias("total"))
    at_edges = found.where("position IS NOT NULL AND documents < 0").join(
        counts.where(F.col("total") >= min_documents).select("line"), "line", "left_semi"
    )
    return found.where("position IS NOT NULL AND documents >= 0").unionByName(at_edges).drop("documents")


def _stream_lines(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Pass on the rows of lines with at least ``least`` documents, from rows in order.

    ``documents`` is 0 in these rows. Rows of a first or last line with fewer
    documents have -1 there, and one more row without a position has its count.
    """
    line, is_first, documents, held, before = None, True, 0, [], None

    def marked(rows: pa.RecordBatch, mark: int) -> pa.RecordBatch:
        return rows.append_column("documents", pa.array(np.full(len(rows), mark)))

    def edge_rows() -> Iterator[pa.RecordBatch]:
        yield from (marked(rows, -1) for rows in held)
        count = {"line": [line], "doc_id": [None], "text_hash": [None], "position": [None], "documents": [documents]}
        yield pa.RecordBatch.from_pydict(count, schema)

    for batch in batches:
        if not len(batch):
            continue
        schema = batch.schema.append(pa.field("documents", pa.int64()))
        keys = np.stack([batch.column(i).fill_null(0).to_numpy(zero_copy_only=False) for i in range(3)])
        new_line, new_document = np.ones((2, len(batch)), dtype=bool)
        new_line[1:] = keys[0, 1:] != keys[0, :-1]
        new_document[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
        new_document[0] = before is None or (keys[:, 0] != before).any()
        before = keys[:, -1]
        starts = np.flatnonzero(new_line)
        counts = np.add.reduceat(new_document.astype(np.int64), starts)
        ends = np.append(starts[1:], len(batch))
        # Lines inside the batch are complete; the first and last may go on in others.
        inside = np.repeat(counts >= least, ends - starts)
        inside[: ends[0]] = inside[starts[-1] :] = False
        yield marked(batch.filter(pa.array(inside)), 0)
        for i in sorted({0, len(starts) - 1}):
            if line != keys[0, starts[i]]:
                if line is not None:
                    if is_first:
                        yield from edge_rows()
                    is_first = False
                line, documents, held = keys[0, starts[i]], 0, []
            documents += int(counts[i])
            held.append(batch.slice(starts[i], ends[i] - starts[i]))
            if documents >= least:
                yield from (marked(rows, 0) for rows in held)
                held = []
    if line is not None:
        yield from edge_rows()


def keep_bitmaps(shared: DataFrame) -> DataFrame:
    """One row per document that loses lines: ``doc_id``, ``text_hash``, ``n_dropped``, ``keep``.

    ``keep`` is a zlib-compressed bitmap, most significant bit first: 1 keeps the
    line. It ends with the last dropped line; all lines after it are kept.
    """

    def pack(dropped: pa.Array) -> pa.Array:
        bitmaps = []
        for positions in dropped:
            positions = positions.values.to_numpy()
            bits = np.ones(positions.max() + 1, dtype=np.uint8)
            bits[positions] = 0
            bitmaps.append(zlib.compress(np.packbits(np.append(bits, np.ones(-len(bits) % 8, np.uint8)))))
        return pa.array(bitmaps, pa.binary())

    # Repeated rows of one document name a position more than once.
    dropped = shared.groupBy("doc_id", "text_hash").agg(F.collect_set("position").alias("dropped"))
    keep = F.arrow_udf(pack, "binary")("dropped")
    return dropped.select("doc_id", "text_hash", F.size("dropped").cast("long").alias("n_dropped"), keep.alias("keep"))


def drop_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with only the kept lines in ``text``, joined by line feeds, and ``n_dropped``."""

    def kept(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        out = texts.to_pylist()
        for i, bitmap in enumerate(bitmaps.to_pylist()):
            if bitmap is not None:
                bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8)).tolist()
                lines = out[i].split("\n")
                out[i] = "\n".join([x for x, bit in zip(lines, bits) if bit] + lines[len(bits) :])
        return pa.array(out, pa.string())

    b = bitmaps.select(F.col("doc_id").alias("b_id"), F.col("text_hash").alias("b_hash"), "n_dropped", "keep")
    docs = _with_identity(docs.drop("n_dropped", "keep"))
    joined = docs.join(b, docs["doc_id"].eqNullSafe(b["b_id"]) & (docs["text_hash"] == b["b_hash"]), "left")
    kept_text = F.arrow_udf(kept, "string")("text", "keep")
    return joined.withColumns({"text": kept_text, "n_dropped": F.coalesce("n_dropped", F.lit(0))}).drop(
        "b_id", "b_hash", "keep", "text_hash"
    )
