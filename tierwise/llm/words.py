"""Words and hashes of whole Arrow text columns, computed with numpy.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return, so it never cuts a UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD_BREAKS = b" \t\n\v\f\r"
# Bytes hashed at a time, and text bytes split at a time (one text may be longer).
_HASH_BYTES = 1 << 20
_BLOCK_BYTES = 2 << 20

_IS_BREAK = np.zeros(256, dtype=bool)
_IS_BREAK[list(WORD_BREAKS)] = True
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def byte_codes(ignored: bytes, fold_case: bool = False) -> np.ndarray:
    """A 64-bit code per byte value; ignored bytes add nothing, A-Z count as a-z on request."""
    codes = _BYTE_CODES.copy()
    if fold_case:
        codes[65:91] = codes[97:123]
    codes[list(ignored)] = 0
    return codes


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks of whole texts: first row, bytes, text offsets.

    NULL counts as an empty text. Blocks hold about 2 MB, or one longer text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + _BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word of a block, and per text the index of its first word.

    The last array has one more entry than there are texts: the number of words.
    """
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~_IS_BREAK[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[offsets[:-1]] = inside[offsets[:-1]]
    ends = inside[:-1] & ~inside[1:]
    lasts = offsets[1:][np.diff(offsets) > 0] - 1
    ends[lasts] = inside[lasts]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, end: int, codes: np.ndarray) -> np.ndarray:
    """64-bit hash of each span from one start to the next (the last up to ``end``).

    Bytes whose code is 0 do not count, so separators after a word are harmless.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    bounds = np.append(starts, end)
    first = 0
    while first < len(starts):
        last = int(np.searchsorted(bounds, bounds[first] + _HASH_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(starts))
        low, high = bounds[first], bounds[last]
        lengths = np.diff(bounds[first : last + 1])
        place = np.arange(high - low) - np.repeat(bounds[first:last] - low, lengths)
        powers = _powers(int(lengths.max()))
        out[first:last] = np.add.reduceat(codes[data[low:high]] * powers[place], bounds[first:last] - low)
        first = last
    return mix(out)


_power_table = np.ones(1, dtype=np.uint64)


def _powers(count: int) -> np.ndarray:
    global _power_table
    if len(_power_table) < count:
        factors = np.full(max(count, 4096), _BASE, dtype=np.uint64)
        factors[0] = 1
        _power_table = np.cumprod(factors, dtype=np.uint64)
    return _power_table


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes; of the whole when there are fewer."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        out = out * _BASE + words[i : len(words) - size + 1 + i]
    return mix(out + np.uint64(size))
