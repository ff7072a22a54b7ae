"""Quality rules whose cutoffs limit the false rejection of good documents.

Each rule rejects documents whose measure lies over a cutoff. Cutoffs are chosen
per stratum (by default the language) from labelled documents, in two steps:

1. The bad documents and a third of the good ones give each rule the cutoff that
   separates them best. From the most lenient candidates, all rules approach these
   cutoffs together, in ``STEPS`` steps.
2. The other good documents test the steps in this order. A step is admissible while
   an exact binomial test shows that all its cutoffs together reject at most
   ``false_rejection`` of good documents.

The error rate of the tests is divided by the number of strata, so all cutoffs hold
with probability ``1 - error``. A stratum with too few labels gets no cutoff and
keeps everything.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import exp, lgamma, log, log1p

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.llm.storage import materialize
from tierwise.llm.words import WORD_BREAKS, byte_codes, span_hashes, text_blocks, window_hashes, word_spans

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# What each rule limits, and its candidate cutoffs from the most lenient down.
RULES = {
    "symbols_per_word": ("n_symbols / n_words", np.geomspace(2, 0.02, 25)),
    "chars_per_word": ("word_chars / n_words", np.linspace(12, 5.6, 33)),
    "repeated_line_share": ("n_dup_lines / n_lines", np.linspace(0.9, 0.1, 33)),
    "repeated_word_share": ("n_repeat_words / n_words", np.linspace(0.9, 0.1, 33)),
}
# One good document rejected in error counts as much as so many bad ones kept.
FALSE_REJECTION_WEIGHT = 5
STEPS = 33


def measure(text: Column) -> Column:
    """Struct of the measures of each whole text; NULL counts as an empty text.

    ``n_repeat_words`` counts words in three-word windows that the text holds more
    than once, ``n_dup_lines`` lines with a word that equal an earlier line.
    """
    return F.arrow_udf(_measure_batches, ", ".join(f"{m} long" for m in MEASURES))(text)


def _measure_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    is_word_char = np.array([b not in WORD_BREAKS and b & 0xC0 != 0x80 for b in range(256)])
    word_codes, line_codes = byte_codes(WORD_BREAKS), byte_codes(b"\n")
    for column in batches:
        out = np.zeros((len(MEASURES), len(column)), dtype=np.int64)
        for first, data, offsets in text_blocks(column):
            starts, _, word_at = word_spans(data, offsets)
            words = span_hashes(data, starts, len(data), word_codes)
            for i in range(len(offsets) - 1):
                text = data[offsets[i] : offsets[i + 1]]
                own, begins = words[word_at[i] : word_at[i + 1]], starts[word_at[i] : word_at[i + 1]] - offsets[i]
                line_starts = np.append(0, np.flatnonzero(text == 10) + 1)
                # Lines with a word: those in which some word begins.
                used = np.unique(np.searchsorted(line_starts, begins, side="right") - 1)
                repeated_lines = 0
                if len(used) > 1:
                    inner = line_starts[line_starts < len(text)]
                    lines = span_hashes(text, inner, len(text), line_codes)[used]
                    repeated_lines = len(lines) - len(np.unique(lines))
                out[:, first + i] = (
                    len(own),
                    np.count_nonzero(is_word_char[text]),
                    np.count_nonzero(is_symbol[text]),
                    repeated_lines,
                    _repeated_words(own),
                    len(line_starts),
                )
        yield pa.StructArray.from_arrays([pa.array(m) for m in out], list(MEASURES))


def _repeated_words(words: np.ndarray) -> int:
    if len(words) < 4:
        return 0
    windows = window_hashes(words, 3)
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), dtype=bool)
    repeated = counts[which] > 1
    for shift in range(3):
        covered[shift : shift + len(windows)] |= repeated
    return int(covered.sum())


def measure_documents(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``doc_id``, the stratum (NULL as ``''``), every measure and ``base_failed``."""
    found = docs.select("doc_id", F.coalesce(F.col(stratum), F.lit("")).alias("stratum"), measure(F.col("text")).alias("m"))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return found.select("doc_id", "stratum", "m.*").withColumn("base_failed", base_failed)


def calibrate(
    measured: DataFrame, labels: DataFrame, false_rejection: float = 0.01, error: float = 0.05
) -> DataFrame:
    """One row per stratum with a cutoff (or NULL) for every rule.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; other rows do not
    count). A document labelled both ways counts as good. Documents that fail
    the base limits are left out, since no rule decides them.
    """
    judged = _judged(measured, labels)
    steps = materialize(_steps(judged), "quality-steps")
    strata = max(1, steps.count())

    # Steps only get stricter, so those that keep a document come first.
    kept_by = F.size(F.filter("steps", lambda cutoffs: ~_exceeds(cutoffs))).alias("first")
    tested = judged.where("good = 0 OR NOT choosing").join(F.broadcast(steps), "stratum")
    cells = tested.groupBy("stratum", kept_by).agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad"))

    def choose(cells_of_stratum: pd.DataFrame) -> pd.DataFrame:
        good, bad = _counts(cells_of_stratum, STEPS)
        step = admissible_cutoff(np.arange(STEPS), good, bad, false_rejection, error / strata)
        return pd.DataFrame({"stratum": cells_of_stratum["stratum"].iloc[:1], "step": pd.array([step], "Int64")})

    chosen = cells.groupBy("stratum").applyInPandas(choose, "stratum string, step int")
    cutoffs = F.get("steps", F.col("step"))
    return steps.join(chosen, "stratum", "left").select("stratum", *[cutoffs[rule].alias(rule) for rule in RULES])


def _counts(cells: pd.DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Good and bad documents by the first of n cutoffs that they exceed."""
    good, bad = (np.bincount(cells["first"], cells[k], n + 1).astype(int) for k in ("good", "bad"))
    return good, bad


def _judged(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents with ``good`` and whether they are among those that choose the steps."""
    marks = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("good"))
    choosing = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    return measured.where(~F.col("base_failed")).join(marks, "doc_id").withColumn("choosing", choosing)


def _exceeds(cutoffs: Column) -> Column:
    """Whether a measured document exceeds any of a struct of cutoffs; NULL cutoffs do not count."""
    over = [F.coalesce(F.expr(value) > cutoffs[rule], F.lit(False)) for rule, (value, _) in RULES.items()]
    return reduce(lambda a, b: a | b, over)


def _steps(judged: DataFrame) -> DataFrame:
    """``steps`` of every stratum: structs of cutoffs, from the most lenient to the best of each rule."""
    # The first candidate that a document exceeds; it then exceeds all later ones.
    firsts = [
        F.struct(
            F.lit(rule).alias("rule"),
            reduce(lambda n, c: n + (F.expr(value) <= float(c)).cast("int"), cutoffs, F.lit(0)).alias("first"),
        )
        for rule, (value, cutoffs) in RULES.items()
    ]
    cells = (
        judged.where("good = 0 OR choosing")
        .select("stratum", "good", F.explode(F.array(*firsts)).alias("x"))
        .groupBy("stratum", "x.rule", "x.first")
        .agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad"))
    )

    def approach(cells_of_stratum: pd.DataFrame) -> pd.DataFrame:
        steps = [{} for _ in range(STEPS)]
        for rule, (_, cutoffs) in RULES.items():
            good, bad = _counts(cells_of_stratum[cells_of_stratum["rule"] == rule], len(cutoffs))
            gains = np.cumsum(bad - FALSE_REJECTION_WEIGHT * good)[: len(cutoffs)]
            best = int(gains.argmax())
            for i, step in enumerate(steps):
                step[rule] = float(cutoffs[best * i // (STEPS - 1)]) if gains[best] > 0 else None
        return pd.DataFrame({"stratum": cells_of_stratum["stratum"].iloc[:1], "steps": [steps]})

    fields = ", ".join(f"{rule}: double" for rule in RULES)
    return cells.groupBy("stratum").applyInPandas(approach, f"stratum string, steps array<struct<{fields}>>")


def admissible_cutoff(
    cutoffs: np.ndarray, good: np.ndarray, bad: np.ndarray, false_rejection: float, error: float
) -> float | None:
    """The admissible cutoff that separates best, or None.

    ``good[i]`` and ``bad[i]`` count documents whose first exceeded cutoff is i.
    """
    n, best, chosen = int(good.sum()), 0, None
    wrong, right = np.cumsum(good), np.cumsum(bad)
    for i, cutoff in enumerate(cutoffs):
        if n == 0 or binomial_at_most(int(wrong[i]), n, false_rejection) > error:
            break
        gain = right[i] - FALSE_REJECTION_WEIGHT * wrong[i]
        if gain > best:
            best, chosen = gain, float(cutoff)
    return chosen


def binomial_at_most(k: int, n: int, p: float) -> float:
    """Chance of at most k successes in n trials of chance p."""
    if k >= n:
        return 1.0
    if k > n * p:  # above the mean no test at these levels can pass
        return 1.0
    term = exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * log(p) + (n - k) * log1p(-p))
    total = 0.0
    while k >= 0 and term > total * 1e-16:  # terms fall from k down to 0
        total += term
        term *= k * (1 - p) / ((n - k + 1) * p)
        k -= 1
    return total


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` with ``kept``: it meets the base limits and every cutoff of its stratum."""
    rejected = F.col("base_failed") | _exceeds(F.col("cutoffs"))
    limits = cutoffs.select("stratum", F.struct(*RULES).alias("cutoffs"))
    return measured.join(F.broadcast(limits), "stratum", "left").withColumn("kept", ~rejected).drop("cutoffs")
