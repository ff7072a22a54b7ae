"""Order MinHash fingerprints of documents, in DataFrame functions only.

A fingerprint has ``POSITIONS`` entries. Every run of ``SHINGLE_WORDS`` words is
numbered among its equals in the text, and hashed with that number. The range of
hashes is cut into as many equal parts as there are entries; from the start of
each part on, the two smallest hashes are taken (going on into the next parts
when this one has too few). Put in the order in which they stand in the text and
hashed together they give the entry. So an entry stays the same only if both runs
of words do, and their order, which follows edit distance where plain MinHash
sees a reordered text as equal.

Texts without words, and NULL, have a fingerprint of zeros.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5
POSITIONS = 64
# The low bits of a packed hash hold a place in the text; later places share the last.
_PLACE_BITS = 24
_LAST_PLACE = (1 << _PLACE_BITS) - 1
_PART_BITS = 63 - (POSITIONS.bit_length() - 1)


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _packed(number: Column, place: Column) -> Column:
    high = F.shiftleft(F.shiftrightunsigned(number, _PLACE_BITS + 1), _PLACE_BITS)
    return high.bitwiseOR(F.least(place, F.lit(_LAST_PLACE)).cast("long"))


def _hash_part(packed: Column) -> Column:
    return F.shiftright(packed, _PLACE_BITS)


def _numbered(runs: Column) -> Column:
    """Hashes of the runs with their number among equals, from the sorted packed hashes."""

    def group(starts: Column, start: Column, i: Column) -> Column:
        end = F.coalesce(F.get(starts, i + 1), F.size(runs))
        return F.transform(
            F.slice(runs, start + 1, end - start),
            lambda run, n: _packed(F.xxhash64(_hash_part(run), n), run.bitwiseAND(F.lit(_LAST_PLACE))),
        )

    def is_start(i: Column) -> Column:
        return (i == 0) | (_hash_part(F.get(runs, i)) != _hash_part(F.get(runs, i - 1)))

    starts = F.filter(F.sequence(F.lit(0), F.size(runs) - 1), is_start)
    return F.flatten(_bind(starts, lambda s: F.transform(s, lambda start, i: group(s, start, i))))


def _entries(hashes: Column) -> Column:
    """Fingerprint entries from the sorted, numbered hashes."""

    def part(i: Column) -> Column:
        return F.shiftright(F.get(hashes, i), _PART_BITS).cast("int")

    def parts_begun(i: Column) -> Column:
        return part(i) - F.when(i == 0, -1).otherwise(part(i - 1))

    count = F.size(hashes)
    begin = F.filter(F.sequence(F.lit(0), count - 1), lambda i: parts_begun(i) > 0)
    firsts = F.flatten(F.transform(begin, lambda i: F.array_repeat(i, parts_begun(i))))
    # Parts after the last hash start again from the first.
    firsts = F.concat(firsts, F.array_repeat(F.lit(0), POSITIONS - 1 - part(count - 1)))

    def entry(a: Column, b: Column) -> Column:
        in_order = a.bitwiseAND(F.lit(_LAST_PLACE)) <= b.bitwiseAND(F.lit(_LAST_PLACE))
        both = F.when(in_order, F.xxhash64(_hash_part(a), _hash_part(b))).otherwise(F.xxhash64(_hash_part(b), _hash_part(a)))
        return F.shiftrightunsigned(both, 48).cast("int")

    return F.transform(firsts, lambda i: entry(F.get(hashes, i), F.get(hashes, (i + 1) % count)))


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text as an array of ``POSITIONS`` integers of 16 bits."""

    def of_words(words: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.size(words) - shingle_words + 1, F.lit(1)))
        runs = F.transform(places, lambda i: _packed(F.xxhash64(F.slice(words, i, shingle_words)), i))
        entries = _bind(
            F.sort_array(runs), lambda r: _bind(F.sort_array(_numbered(r)), _entries)
        )
        return F.when(F.size(words) > 0, entries).otherwise(F.array_repeat(F.lit(0), POSITIONS))

    return _bind(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0), of_words)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal entries of two fingerprints."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(float(POSITIONS))


def as_text(entries: Column) -> Column:
    """A fingerprint as hexadecimal digits, four per entry."""
    return F.array_join(F.transform(entries, lambda x: F.lpad(F.lower(F.hex(x)), 4, "0")), "")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with a struct ``next`` of some columns of the next document.

    Documents follow each other by descending ``doc_id`` (equal ids by a hash of
    their text, NULL last); the first comes after the last. Rows are dealt to
    ranges of ids whose upper ends are ids of the table. The document at such an
    end also goes to the range above it, where it follows the lowest one.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit(i / ranges) for i in range(1, ranges + 1)])
    found = docs.agg(F.percentile_approx("doc_id", shares, 20 * ranges).alias("ends"), F.max("doc_id").alias("last")).first()
    ends = sorted({*(found["ends"] or []), *([] if found["last"] is None else [found["last"]])}) or [0]

    def halve(at: Column, step: Column) -> Column:
        below = F.get(F.lit(ends), at + step - 1) < F.col("doc_id")
        return F.when(below, at + step).otherwise(at)

    steps = [1 << i for i in reversed(range(len(ends).bit_length()))]
    own = F.aggregate(F.lit(steps), F.lit(0), halve)
    is_end = F.coalesce(F.get(F.lit(ends), own) == F.col("doc_id"), F.lit(False))
    places = F.when(
        is_end, F.array(F.struct(own.alias("range"), F.lit(False).alias("extra")), F.struct(((own + 1) % len(ends)).alias("range"), F.lit(True).alias("extra")))
    ).otherwise(F.array(F.struct(own.alias("range"), F.lit(False).alias("extra"))))
    order = Window.partitionBy("at.range").orderBy("at.extra", F.desc_nulls_last("doc_id"), F.xxhash64("text"))
    dealt = docs.withColumn("at", F.explode(places)).withColumn("next", F.lead(F.struct(*columns)).over(order))
    return dealt.where("NOT at.extra").drop("at")
