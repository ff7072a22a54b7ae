"""How filters of a corpus interact: what each removes, in every order they can run in.

The texts are read once. A transducer, a table of actions per state (in or out of a
word) and byte, finds words, capitals, code points and symbols of UTF-8 text. Each
word's span goes into a hash table, where its bytes are compared with the word that
holds the slot, so distinct words are exact whatever their hashes.

After that only the set of filters that a document fails matters. Documents are
counted per part and such set; all orders of the filters are played through on these
counts, so their cost does not depend on the number of documents.

NULL texts are empty. A copy of a text fails the filter for copies unless it has the
smallest ``doc_id``; rows with the same smallest id all pass, as do rows without an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.llm.words import WORD_BREAKS, mix, text_blocks

SYMBOLS = b"#$%&*|"
# A letter per filter, and when a document fails it; ``COPY`` fails copies of a text.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "n_symbols > 0",
}
COPY = "E"
MEASURES = ("n_words", "n_distinct", "n_capitals", "n_chars", "n_symbols")

_BEGIN, _END, _CAPITAL, _CHAR, _SYMBOL = (1 << i for i in range(5))
_LONG_WORD = 256


def _action_table() -> np.ndarray:
    """Actions of the transducer by state (0 between words, 1 in a word) and byte."""
    actions = np.zeros((2, 256), dtype=np.uint8)
    for byte in range(256):
        own = _CAPITAL * (65 <= byte <= 90) | _CHAR * (byte & 0xC0 != 0x80) | _SYMBOL * (byte in SYMBOLS)
        actions[0, byte] = own | _BEGIN * (byte not in WORD_BREAKS)
        actions[1, byte] = own | _END * (byte in WORD_BREAKS)
    return actions.ravel()


_ACTIONS = _action_table()
_NEXT_STATE = np.array([b not in WORD_BREAKS for b in range(256)])


def measure(text: Column) -> Column:
    """Struct of the measures of each whole text."""
    return F.arrow_udf(_measure_batches, ", ".join(f"{m} long" for m in MEASURES))(text)


def _measure_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in batches:
        out = np.zeros((len(MEASURES), len(column)), dtype=np.int64)
        for first, data, offsets in text_blocks(column):
            out[:, first : first + len(offsets) - 1] = _measure_block(data, offsets)
        yield pa.StructArray.from_arrays([pa.array(m) for m in out], list(MEASURES))


def _measure_block(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    out = np.zeros((len(MEASURES), len(offsets) - 1), dtype=np.int64)
    filled = np.flatnonzero(np.diff(offsets))
    if not len(filled):
        return out
    begins, ends = offsets[filled], offsets[filled + 1]
    state = _NEXT_STATE[data]
    before = np.append(False, state[:-1])
    before[begins] = False
    actions = _ACTIONS[before * np.int16(256) + data]
    starts = np.flatnonzero(actions & _BEGIN)
    stops = np.append(actions & _END, 0)
    stops[ends[state[ends - 1]]] = 1  # the end of a text ends its last word
    owner = np.searchsorted(offsets, starts, side="right") - 1
    out[0] = np.bincount(owner, minlength=out.shape[1])
    out[1] = distinct_words(data, starts, np.flatnonzero(stops), owner, out.shape[1])
    for row, flag in ((2, _CAPITAL), (3, _CHAR), (4, _SYMBOL)):
        out[row, filled] = np.add.reduceat(actions & flag != 0, begins, dtype=np.int64)
    return out


def distinct_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray, n_texts: int) -> np.ndarray:
    """Distinct words per text, from a hash table of word spans with linear probing.

    All words take a step at once: each looks at its slot, takes it when it is free,
    stops when the slot's word is the same, and goes on to the next slot otherwise.
    """
    lengths = ends - starts
    eights = np.ndarray(len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,))

    def chunk(words: np.ndarray, at: int) -> np.ndarray:
        """Eight bytes of each word from ``at`` on, with zeros after its end."""
        spare = np.maximum(at + 8 - lengths[words], 0).astype(np.uint64) * np.uint64(8)
        return eights[starts[words] + at] << spare >> spare

    words = np.arange(len(starts))
    head = chunk(words, 0)
    hashes = mix(head + mix(owner.astype(np.uint64) << np.uint64(32) | lengths.astype(np.uint64)))
    for at in range(8, _LONG_WORD, 8):
        longer = words[(lengths > at) & (lengths <= _LONG_WORD)]
        if not len(longer):
            break
        hashes[longer] = mix(hashes[longer] ^ chunk(longer, at))

    def text_of(word: int) -> bytes:
        return data[starts[word] : ends[word]].tobytes()

    for word in np.flatnonzero(lengths > _LONG_WORD):
        hashes[word] = np.uint64(hash((int(owner[word]), text_of(word))) & (2**64 - 1))

    def same(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        equal = (hashes[a] == hashes[b]) & (owner[a] == owner[b]) & (lengths[a] == lengths[b]) & (head[a] == head[b])
        rest = np.flatnonzero(equal & (a != b) & (lengths[a] > 8))
        for at in range(8, _LONG_WORD, 8):
            rest = rest[(lengths[a[rest]] > at)]
            if not len(rest):
                return equal
            short = rest[lengths[a[rest]] <= _LONG_WORD]
            equal[short] &= chunk(a[short], at) == chunk(b[short], at)
        for i in rest[lengths[a[rest]] > _LONG_WORD]:
            equal[i] = text_of(a[i]) == text_of(b[i])
        return equal

    size = 1 << max(4, int(2 * len(starts)).bit_length())
    table = np.full(size, -1)
    slots = (hashes & np.uint64(size - 1)).astype(np.int64)
    distinct = np.zeros(n_texts, dtype=np.int64)
    while len(words):
        free = table[slots] < 0
        table[slots[free]] = words[free]
        holders = table[slots]
        distinct += np.bincount(owner[words[holders == words]], minlength=n_texts)
        moved = ~same(words, holders)
        words, slots = words[moved], (slots[moved] + 1) & (size - 1)
    return distinct


def judge(docs: DataFrame, part: str = "lang", filters: dict[str, str] = FILTERS) -> DataFrame:
    """``docs`` without its text, with ``part`` (NULL as ``''``), ``fails`` and the text's ``digest``.

    ``fails`` holds the letters of the failed filters in order, but for ``COPY``.
    Other columns stay, unless their name is one of these or a measure's.
    """
    made = {"part", "fails", "digest", "text", "measured", *MEASURES}
    judged = docs.select(
        *[c for c in docs.columns if c not in made],
        F.coalesce(F.col(part), F.lit("")).alias("part"),
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("digest"),
        measure(F.col("text")).alias("measured"),
    )
    failed = F.concat(*[F.when(F.expr(test), letter).otherwise("") for letter, test in filters.items()])
    return judged.select("*", "measured.*").withColumn("fails", failed).drop("measured", *MEASURES)


def failures(judged: DataFrame) -> DataFrame:
    """Documents per ``part``, all failed filters, ``good`` and ``toxic`` (both 0 or 1)."""
    keys = ["digest", "part", "fails", "good", "toxic"]
    rows = judged.groupBy("doc_id", *keys).agg(F.count("*").alias("n"))
    cells = rows.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.min("doc_id").alias("first_id"),
        F.min_by("n", "doc_id").alias("n_first"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("n_without_id"),
    )
    # Copies are counted by now: a text has few cells, however many documents hold it.
    is_first = F.col("first_id") == F.min("first_id").over(Window.partitionBy("digest"))
    passed = F.col("n_without_id") + F.when(is_first, F.col("n_first")).otherwise(0)
    split = F.explode(
        F.array(
            F.struct(F.col("fails").alias("fails"), F.col("passed").alias("n")),
            F.struct(F.concat("fails", F.lit(COPY)).alias("fails"), (F.col("n") - F.col("passed")).alias("n")),
        )
    )
    split_cells = cells.withColumn("passed", passed).select("part", "good", "toxic", split.alias("s"))
    return split_cells.groupBy("part", "s.fails", "good", "toxic").agg(F.sum("s.n").alias("n"))


def play_orders(counts: DataFrame, letters: str = "".join(FILTERS) + COPY) -> DataFrame:
    """Per part, order of the filters and step: what the step's filter removes and keeps.

    ``counts`` is the result of ``failures``. Every part gets all orders and steps.
    """
    orders = F.explode(F.lit(["".join(order) for order in permutations(letters)]))
    steps = F.explode(F.sequence(F.lit(1), F.lit(len(letters))))
    played = counts.withColumn("filter_order", orders).withColumn("step", steps).withColumns(
        {
            "failing": F.expr("instr(fails, substring(filter_order, step, 1)) > 0"),
            "gone": F.expr("translate(left(filter_order, step - 1), fails, '') <> left(filter_order, step - 1)"),
        }
    )
    removed = F.col("failing") & ~F.col("gone")

    def total(which: Column, value: Column = F.col("n")) -> Column:
        return F.sum(F.when(which, value).otherwise(0)).cast("long")

    # Of all orders, each failed filter comes first among k failed ones in one of k.
    share = F.col("n") * F.expr(f"{factorial(len(letters))} div greatest(length(fails), 1)")
    return played.groupBy("part", "filter_order", "step").agg(
        total(~F.col("failing") & ~F.col("gone")).alias("kept"),
        total(removed).alias("removed"),
        total(F.col("failing") & F.col("gone")).alias("redundant"),
        total(F.col("failing") & (F.length("fails") == 1)).alias("unique_fails"),
        total(removed & (F.col("good") == 1)).alias("good_lost"),
        total(removed & (F.col("toxic") == 1)).alias("toxic_lost"),
        total(F.col("failing"), share).alias("shapley"),
    )
