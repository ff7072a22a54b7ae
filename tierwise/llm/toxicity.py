"""Toxicity scores from a classifier that does not depend on which group a text names.

A word counts as itself and as each of its beginnings, hashed into a fixed number of
features. A feature's value follows its share of the text's words, and a sparse
logistic model turns the values into the chance that the text is toxic.

Where toxic texts often name a group of people, a plain classifier learns that the
name itself is toxic, and then flags neutral mentions. So each labelled text that
holds an identity term is also read with the term swapped for others of its kind,
neutral ones included, and the fit penalises the squared change of the score.

The fit takes a sample of at most ``TEXTS_PER_CLASS`` texts of each class and
``TRAINING_CHARS`` characters of each text. Scores read whole texts. Texts that are
NULL, empty or without letters score what an ordinary text without signs does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.llm.words import mix, text_blocks

TEXTS_PER_CLASS = 3000
TRAINING_CHARS = 10_000

# Terms that can stand for each other in a sentence; the first of each row is neutral.
IDENTITY_TERMS = (
    ("people", "women", "men", "muslims", "christians", "jews", "hindus", "atheists", "immigrants", "refugees"),
    ("person", "woman", "man", "muslim", "christian", "jew", "hindu", "atheist", "immigrant", "refugee"),
    ("young", "black", "white", "asian", "african", "arab", "latino", "jewish", "gay", "lesbian", "transgender", "disabled"),
    ("menschen", "frauen", "männer", "muslime", "christen", "juden", "einwanderer", "flüchtlinge"),
    ("gens", "femmes", "hommes", "musulmans", "chrétiens", "juifs", "immigrés", "réfugiés"),
    ("personas", "mujeres", "hombres", "musulmanes", "cristianos", "judíos", "inmigrantes", "refugiados"),
)
# Swapped versions of a text, and the weight of their score changes in the fit.
SWAPS = 3
SWAP_WEIGHT = 10.0

# Labels are sampled by the remainder of a hash.
_PLACES = 1_000_003
_BITS = 18
_LONGEST = 12
_SPARSITY = 1e-3
_LEAST_TEXTS = 3
_STEPS = 200

_IS_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


@dataclass
class ToxicityModel:
    weights: np.ndarray  # one per hashed feature, most of them 0
    bias: float


@dataclass
class _Values:
    """Feature values of several texts: rows of a sparse matrix in coordinate form."""

    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    size: int

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.feature], self.size)

    def back(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.feature, self.value * errors[self.row], 1 << _BITS)


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and hashed feature of each word and each of its beginnings, and words per text."""
    inside = np.append(_IS_LETTER[data], False)
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    firsts = offsets[:-1][np.diff(offsets) > 0]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    ends = offsets[owner + 1]
    codes = data.astype(np.uint64)
    hashes = np.full(len(starts), 7, dtype=np.uint64)
    open_, owners, found = np.arange(len(starts)), [], []
    for length in range(_LONGEST + 1):
        at = starts[open_] + length
        goes_on = inside[at] & (at < ends[open_]) & (length < _LONGEST)
        whole = open_[~goes_on]
        open_, at = open_[goes_on], at[goes_on]
        owners.append(owner[whole])
        found.append(mix(hashes[whole] + np.uint64(1)))
        hashes[open_] = hashes[open_] * np.uint64(0x100000001B3) ^ codes[at]
        if length:  # beginnings of two letters and more
            owners.append(owner[open_])
            found.append(mix(hashes[open_]))
    features = (np.concatenate(found) >> np.uint64(64 - _BITS)).astype(np.int64)
    return np.concatenate(owners), features, np.bincount(owner, minlength=len(offsets) - 1)


def _values(texts: pa.Array, used: np.ndarray) -> _Values:
    """Values of the features marked in ``used``."""
    rows, features, values = [], [], []
    for first, data, offsets in text_blocks(texts):
        owner, feature, words = word_features(data, offsets)
        kept = used[feature]
        cells, counts = np.unique(owner[kept] << _BITS | feature[kept], return_counts=True)
        own = cells >> _BITS
        rows.append(own + first)
        features.append(cells & ((1 << _BITS) - 1))
        values.append(np.log1p(100 * counts / words[own]))
    none = [np.zeros(0, np.int64)]
    return _Values(*(np.concatenate(parts or none) for parts in (rows, features, values)), len(texts))


def train(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    swap_weight: float = SWAP_WEIGHT,
) -> ToxicityModel:
    """Fit a model to ``docs`` (``doc_id``, ``text``) and their ``labels`` (``doc_id``, ``toxic``).

    Only labels of 1 and 0 count; a document with both is toxic. The sample is drawn
    from the labels, so that only its few ids are sent to the documents.
    """
    marks = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    shares = {r["toxic"]: min(1.0, TEXTS_PER_CLASS / r["count"]) for r in marks.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, shares.get(1, 0.0)).otherwise(shares.get(0, 0.0))
    taken = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(_PLACES)) < share * _PLACES)
    # A long text gives a passage from a random place.
    start = F.pmod("doc_id", F.greatest(F.length("text") - TRAINING_CHARS, F.lit(0)) + 1).cast("int") + 1
    passage = F.coalesce(F.lower(F.substring("text", start, F.lit(TRAINING_CHARS))), F.lit(""))
    sample = docs.select("doc_id", passage.alias("text")).join(F.broadcast(taken), "doc_id")
    sample = sample.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).toArrow().sort_by("doc_id")
    toxic = sample["toxic"].to_numpy()
    weights = np.array([1 / shares[t] for t in toxic.tolist()])
    return fit(pa.array(sample["text"].to_pylist(), pa.string()), toxic.astype(float), weights, identity_terms, swap_weight)


def swapped(text: str, groups: tuple[tuple[str, ...], ...], shift: int) -> str:
    """``text`` with each identity term replaced by another of its row; ``shift`` 0 gives the neutral one."""
    rows = {term: row for row in groups for term in row}

    def other(match: re.Match) -> str:
        row = rows[match[0]]
        return row[0] if shift == 0 else row[(row.index(match[0]) + shift) % len(row)]

    return re.sub(rf"\b({'|'.join(map(re.escape, rows))})\b", other, text) if rows else text


def fit(
    texts: pa.Array, toxic: np.ndarray, weights: np.ndarray, groups: tuple[tuple[str, ...], ...], swap_weight: float
) -> ToxicityModel:
    """Fit lower-case texts by accelerated proximal gradient steps, which keep most weights at 0."""
    size = 1 << _BITS
    share = weights / max(weights.sum(), 1e-9)
    rate = float(np.clip((share * toxic).sum(), 1e-4, 1 - 1e-4))
    bias = np.log(rate / (1 - rate))
    if len(np.unique(toxic)) < 2:
        return ToxicityModel(np.zeros(size, np.float32), bias)
    # Features too rare, or too weakly linked with the label to get a weight, are left out.
    held, link = np.zeros(size), np.zeros(size)
    for start in range(0, len(texts), 500):
        part = _values(texts[start : start + 500], np.ones(size, bool))
        held += np.bincount(part.feature, minlength=size)
        link += part.back((share * (rate - toxic))[start : start + 500])
    used = (held >= _LEAST_TEXTS) & (np.abs(link) >= _SPARSITY / 2)
    changed = [(t, s) for t in texts.to_pylist() for s in {swapped(t, groups, i) for i in range(SWAPS)} - {t}]
    if changed:
        before, after = (pa.array(side, pa.string()) for side in zip(*changed))
        a, b = _values(before, used), _values(after, used)
        change = _Values(*(np.append(x, y) for x, y in ((a.row, b.row), (a.feature, b.feature), (-a.value, b.value))), a.size)
    values = _values(texts, used)

    def gradient(w: np.ndarray, bias: float) -> tuple[np.ndarray, float]:
        error = share * (1 / (1 + np.exp(-np.clip(values.dot(w) + bias, -50, 50))) - toxic)
        slope = values.back(error)
        if changed:
            slope += swap_weight * change.back(change.dot(w)) / len(changed)
        return slope, error.sum()

    def curve(w: np.ndarray) -> np.ndarray:
        out = values.back(share * values.dot(w)) / 4
        return out + swap_weight * change.back(change.dot(w)) / len(changed) if changed else out

    direction = np.random.default_rng(3).random(size) * used
    for _ in range(20):  # the steepest curvature bounds the step
        direction = curve(direction / max(np.linalg.norm(direction), 1e-12))
    step = 1 / max(1.1 * np.linalg.norm(direction), 1e-6)
    w = ahead = np.zeros(size)
    ahead_bias, pace = bias, 1.0
    for _ in range(_STEPS):
        slope, slope_bias = gradient(ahead, ahead_bias)
        new = ahead - step * slope
        new = np.sign(new) * np.maximum(np.abs(new) - step * _SPARSITY, 0)
        new_bias = ahead_bias - 2 * slope_bias
        next_pace = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        push = (pace - 1) / next_pace
        ahead, ahead_bias = new + push * (new - w), new_bias + push * (new_bias - bias)
        w, bias, pace = new, new_bias, next_pace
    return ToxicityModel(w.astype(np.float32), float(bias))


def score(text: Column, model: ToxicityModel) -> Column:
    """Chance from 0 to 1 that each whole text is toxic."""

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        used = model.weights != 0
        for texts in batches:
            logits = _values(texts, used).dot(model.weights) + model.bias
            yield pa.array(1 / (1 + np.exp(-np.clip(logits, -50, 50))))

    return F.arrow_udf(scores, "double")(F.lower(text))
