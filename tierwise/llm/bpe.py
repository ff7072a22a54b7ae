"""Byte-level BPE encoding and decoding of whole text columns.

The vocabulary is a byte-level BPE file of the ``tokenizers`` library. A text is
split into words by the GPT-2 pattern; the distinct pieces of a few million bytes of
text are merged once, and nothing is kept from one run of texts to the next. A short
word keeps its parts and the ranks of adjacent parts in two contiguous arrays: the
smallest rank is found by a scan, one boundary is deleted and the two neighbouring
ranks are refreshed. numpy does each such step for all new words of one length at
once. Words over ``LONG_WORD`` bytes use a heap of ranks instead, so no word costs
quadratic time.

NULL and empty texts have no tokens. Special tokens that occur in a text are
encoded as themselves, as the library does by default.
"""

from __future__ import annotations

import heapq
import json
import re
import struct
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_WORD = 200
# Bytes of text encoded at a time: more find more equal pieces, and take more memory.
BYTES_AT_ONCE = 2_000_000
# Token ids decoded at a time.
IDS_AT_ONCE = 1_000_000
_NO_MERGE = 1 << 60


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _joined(parts: list[bytes], which: np.ndarray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The chosen parts one after the other, and where each of them ends."""
    pool = np.frombuffer(b"".join(parts), dtype=kind)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // pool.itemsize
    starts = np.cumsum(sizes) - sizes
    lengths = sizes[which]
    ends = np.cumsum(lengths)
    at = np.repeat(starts[which] - ends + lengths, lengths)
    at += np.arange(len(at))
    return pool[at], ends


class Codec:
    """One vocabulary; token ids are little-endian int32 bytes.

    Where no white space follows a space or a line feed, a text is cut before its spaces
    and line feeds, which no word of the pattern crosses. Other texts are cut by the
    pattern. A piece's key is the piece without its space; the first piece of a text,
    and any other without a space, has a tab or its line feed in front.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        symbols = _byte_symbols()
        token_bytes = {i: bytes(symbols[c] for c in t) for t, i in ids.items() if set(t) <= symbols.keys()}
        self.byte_ids = np.array([ids[c] for c, _ in sorted(symbols.items(), key=lambda item: item[1])])
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.ranks = {ids[a] << 32 | ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = np.array([ids[a + b] for a, b in pairs])
        self.pairs = np.array(sorted(self.ranks))
        self.pair_ranks = np.array([self.ranks[p] for p in self.pairs.tolist()])
        self.byte_ranks = self.rank(self.byte_ids[:, None], self.byte_ids)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        token_bytes |= {i: t.encode() for t, i in self.special.items()}
        self.tokens = [token_bytes.get(i, b"") for i in range(max(token_bytes) + 2)]  # the last is no token
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if self.special else None
        self.split_words = regex.compile(WORD_PATTERN).findall
        self.wide_space = re.compile(r"[ \n]\s| \Z").search
        self.mark_ids = {c: struct.pack("<i", self.byte_ids[ord(c)]) for c in ".,;:!?"}
        self.line_feed = struct.pack("<i", self.byte_ids[10])

    def is_plain(self, text: str) -> bool:
        """Whether a text can be cut at its spaces and line feeds."""
        return not self.wide_space(text) and not (self.special_pattern and self.special_pattern.search(text))

    def keys_of(self, text: str) -> list[str]:
        """Keys of the words of a text that is not plain."""
        if self.special_pattern and self.special_pattern.search(text):
            parts = self.special_pattern.split(text)
            return [k for i, p in enumerate(parts) for k in (["\t" + p] if i % 2 else self.keys_of(p))]
        return [w[1:] if w[0] == " " and w[1:] and not w[1].isspace() else "\t" + w for w in self.split_words(text)]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text."""
        plain = pa.array([self.is_plain(t) for t in texts.to_pylist()], pa.bool_())
        cut = pc.replace_substring(texts.filter(plain), "\n", " \n")
        cut = pc.split_pattern(pc.binary_join_element_wise("\t", cut, ""), " ")
        others = [self.keys_of(t) for t in texts.filter(pc.invert(plain)).to_pylist()]
        pieces = pa.concat_arrays([cut.flatten(), pa.array([k for own in others for k in own], pa.string())])
        pieces = pieces.dictionary_encode()
        ids, ends = _joined(self.ids_of(pieces.dictionary.to_pylist()), pieces.indices.to_numpy(), "<i4")
        counts = np.append(pc.list_value_length(cut).to_numpy(zero_copy_only=False), [len(own) for own in others])
        bounds = np.append(0, ends)[np.append(0, np.cumsum(counts)).astype(np.int64)]
        found = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
        # Plain texts came first; put all back into their order.
        is_plain = plain.to_numpy(zero_copy_only=False)
        return found.take(pa.array(np.argsort(np.argsort(~is_plain, kind="stable"))))

    def ids_of(self, keys: list[str]) -> list[bytes]:
        """Token ids of distinct keys."""
        starts, words, ends = [], [], []
        for key in keys:
            start = end = b""
            if key[:1] == "\n":
                start, word = self.line_feed, key[1:]
            else:
                word = key[1:] if key[:1] == "\t" else " " + key
            if word[-1:] in self.mark_ids and word[:-1].strip(" ").isalpha():
                word, end = word[:-1], self.mark_ids[word[-1]]
            starts.append(start)
            words.append(word)
            ends.append(end)
        # What is no single word of letters is split by the pattern first.
        split = {w: self.split_words(w) for w in set(words) if not w.strip(" ").isalpha() and w not in self.special}
        distinct = list(set(words).difference(split, self.special).union(*split.values()))
        ids = dict(zip(distinct, self.merge_words(distinct)))
        ids |= {w: b"".join([ids[part] for part in parts]) for w, parts in split.items()}
        ids |= {t: struct.pack("<i", i) for t, i in self.special.items()}
        return [start + ids[word] + end for start, word, end in zip(starts, words, ends)]

    def merge_words(self, words: list[str]) -> list[bytes]:
        """Token ids of words, the short ones of each length side by side."""
        raw = [w.encode() for w in words]
        by_length = defaultdict(list)
        for i, w in enumerate(raw):
            by_length[len(w)].append(i)
        ids = [b""] * len(raw)
        for length, places in by_length.items():
            group = [raw[i] for i in places]
            if length > LONG_WORD:
                merged = [self.merge_long(self.byte_ids[list(w)].tolist()) for w in group]
            else:
                merged = self.merge_short(np.frombuffer(b"".join(group), np.uint8).reshape(-1, length))
            for i, found in zip(places, merged):
                ids[i] = found
        return ids

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], _NO_MERGE)

    def merge_short(self, words: np.ndarray) -> list[bytes]:
        """Merge words of one length, one per row of bytes."""
        out = [b""] * len(words)

        def put(rows: np.ndarray, parts: np.ndarray) -> None:
            ids, size = parts.astype("<i4").tobytes(), 4 * parts.shape[1]
            for i, start in zip(rows.tolist(), range(0, len(ids), size)):
                out[i] = ids[start : start + size]

        row = np.arange(len(words))
        ranks = self.byte_ranks[words[:, :-1], words[:, 1:]]
        parts = self.byte_ids[words]
        while parts.shape[1] > 1:
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(at)), at]
            done = lowest == _NO_MERGE
            if done.any():
                put(row[done], parts[done])
                row, parts, ranks, at, lowest = (x[~done] for x in (row, parts, ranks, at, lowest))
            each = np.arange(len(row))
            kept = np.arange(parts.shape[1] - 1)
            parts[each, at] = self.merged[lowest]
            parts = np.take_along_axis(parts, kept + (kept > at[:, None]), axis=1)
            ranks = np.take_along_axis(ranks, kept[:-1] + (kept[:-1] >= at[:, None]), axis=1)
            for side in (at - 1, at):
                has = each[(side >= 0) & (side < ranks.shape[1])]
                ranks[has, side[has]] = self.rank(parts[has, side[has]], parts[has, side[has] + 1])
        put(row, parts)
        return out

    def merge_long(self, parts: list[int]) -> bytes:
        """Merge one long word through a heap of ranks and links between its parts."""
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        rank_of = self.ranks.get
        pairs = [a << 32 | b for a, b in zip(parts, parts[1:])]
        heap = [(self.ranks[p], i, p) for i, p in enumerate(pairs) if p in self.ranks]
        heapq.heapify(heap)
        while heap:
            rank, i, pair = heapq.heappop(heap)
            j = after[i]
            if j < 0 or parts[i] << 32 | parts[j] != pair:
                continue
            parts[i], parts[j] = int(self.merged[rank]), -1
            after[i], after[j] = after[j], -1
            if after[i] >= 0:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0:
                    new = parts[left] << 32 | parts[right]
                    if (found := rank_of(new)) is not None:
                        heapq.heappush(heap, (found, left, new))
        return np.array([p for p in parts if p >= 0], dtype="<i4").tobytes()

    def decode(self, ids: pa.Array) -> pa.Array:
        """Text of each list of token ids; ids outside the vocabulary add nothing."""
        tokens, offsets = ids.values, ids.offsets.to_numpy()
        which = pc.fill_null(tokens, -1).to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]]
        which = np.where((which < 0) | (which >= len(self.tokens)), len(self.tokens) - 1, which)
        data, ends = _joined(self.tokens, which, "u1")
        bounds = np.append(0, ends)[offsets - offsets[0]].tolist()
        data = data.tobytes()
        return pa.array([data[a:b].decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:])], pa.string())


@lru_cache(maxsize=2)
def _codec(vocabulary: str) -> Codec:
    """The codec of a vocabulary, built once per Python worker."""
    return Codec(vocabulary)


def read_vocabulary(path: str) -> str:
    """Contents of a vocabulary file, for ``encode`` and ``decode`` (about 1.5 MB)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _slices(column: pa.Array, sizes: np.ndarray, most: int) -> Iterator[pa.Array]:
    """Runs of rows with at most ``most`` units each, or a single larger row."""
    total, first = np.append(0, np.cumsum(sizes)), 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(total, total[first] + most, side="right")) - 1)
        yield column.slice(first, last - first)
        first = last


def encode_batches(batches: Iterator[pa.Array], vocabulary: str) -> Iterator[pa.Array]:
    """Token ids of texts in order. They are passed on a slice at a time, so no whole batch of them is held."""
    codec = _codec(vocabulary)
    for texts in batches:
        texts = texts.fill_null("")
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
        for part in _slices(texts, sizes, BYTES_AT_ONCE):
            yield codec.encode(part)


def encode(text: Column, vocabulary: str) -> Column:
    """Token ids of a text column as ``array<int>``."""

    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encode_batches(batches, vocabulary)

    return F.arrow_udf(token_ids, T.ArrayType(T.IntegerType()))(text)


def decode(ids: Column, vocabulary: str) -> Column:
    """Text of an ``array<int>`` column of token ids; NULL ids give an empty text."""

    @F.arrow_udf(T.StringType())
    def texts(arrays: pa.Array) -> pa.Array:
        codec = _codec(vocabulary)
        sizes = pc.list_value_length(arrays).to_numpy(zero_copy_only=False)
        found = [codec.decode(part) for part in _slices(arrays, sizes, IDS_AT_ONCE)]
        return pa.concat_arrays(found) if found else pa.array([], pa.string())

    # Without a function between them, Spark would encode again to decode what ``encode`` gives.
    return texts(F.coalesce(ids, F.array().cast("array<int>")))
