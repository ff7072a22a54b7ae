"""Language identification from averaged hashed subword embeddings.

A text is the average of the embeddings of its byte 2-, 3- and 4-grams, hashed
into a fixed number of rows; a linear softmax on that average gives one
probability per language. Embeddings and weights are trained together by
stochastic gradient descent on a bounded sample of labelled texts. Part of the
sample is held out from the fit and sets the softmax temperature.

The score compares the known languages with each other, so with one or two of them
it says little about a text in none. A text's familiarity does: the average log
share of its n-grams in the fitted texts. A prediction is rejected when its score or
its familiarity is lower than in all but ``REJECTED_SHARE`` of the labelled texts
outside the fit; where these are few, when it is lower than in every one of them.

Texts that are NULL or hold no letter get the language ``und``, score 0, and are
rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.llm.words import text_blocks

UNDETERMINED = "und"
# Bounds of the training sample: texts of a language, texts in all while that leaves
# every language ``LEAST_TEXTS``, and characters of a text.
TEXTS_PER_LANGUAGE = 1200
TRAINING_TEXTS = 240_000
LEAST_TEXTS = 20
MAX_TRAINING_CHARS = 20_000
REJECTED_SHARE = 0.002
# Share of the sample that is fitted; the rest is held out.
FITTED_SHARE = 0.8

_ROWS = 1 << 16
_WIDTH = 16
_EPOCHS = 3
_RATE = 0.5
# Ranks of the rejection limits are exact to one part in so many.
_RANKS = 50_000
# Texts are sampled by the remainder of their hash.
_PLACES = 1_000_003
# Bytes hashed at a time in one long text.
_PIECE = 1 << 20

# A-Z count as a-z; ASCII digits, marks and white space all count as one space.
_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[65:91] += 32
_FOLDED[[b for b in range(128) if not chr(b).isalpha()]] = 32


@dataclass
class LanguageModel:
    languages: list[str]
    grams: np.ndarray  # a row per hashed n-gram: its embedding, then its log share
    weights: np.ndarray  # a column per language, for the average embedding
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0
    least_familiarity: float = -np.inf

    def averages(self, text: np.ndarray) -> np.ndarray:
        """Average row of the n-grams of a text."""
        total, count = np.zeros(self.grams.shape[1]), 0
        for start in range(0, len(text), _PIECE):
            rows = subword_rows(text[max(0, start - 3) : start + _PIECE])
            total += self.grams[rows].sum(axis=0, dtype=np.float64)
            count += len(rows)
        return total / max(count, 1)

    def probabilities(self, averages: np.ndarray) -> np.ndarray:
        logits = averages[:, :-1] @ self.weights + self.bias
        scaled = np.exp((logits - logits.max(axis=-1, keepdims=True)) / self.temperature)
        return scaled / scaled.sum(axis=-1, keepdims=True)


def subword_rows(text: np.ndarray) -> np.ndarray:
    """Hashed embedding rows of the byte n-grams of a text, with a space at both ends."""
    codes = np.full(len(text) + 2, 32, dtype=np.uint32)
    codes[1:-1] = _FOLDED[text]
    grams, rows = codes, []
    for size in (2, 3, 4):
        if len(codes) < size:
            break
        grams = grams[: len(codes) - size + 1] * np.uint32(0x01000193) ^ codes[size - 1 :]
        rows.append((grams * np.uint32(0x9E3779B1)) >> np.uint32(16))
    return np.concatenate(rows)


def train(labelled: DataFrame) -> LanguageModel:
    """Fit a model to the columns ``lang`` and ``text``; rows without either are left out."""
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = rows.select("lang", "text", F.xxhash64("text").alias("key"))
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct("key").alias("n"))
    sizes = sizes.collect()
    if not sizes:
        return fit([])
    wanted = min(TEXTS_PER_LANGUAGE, max(LEAST_TEXTS, TRAINING_TEXTS // len(sizes)))
    # Keys are spread evenly, so a range of them holds a known share of the distinct texts.
    ends = [(r["lang"], int(_PLACES * min(1.0, wanted / r["n"]))) for r in sizes]
    ends = F.broadcast(labelled.sparkSession.createDataFrame(ends, "lang string, end long"))
    place = F.pmod("key", F.lit(_PLACES))
    rows = rows.join(ends, "lang").withColumn("held", place >= F.col("end") * FITTED_SHARE)
    sample = rows.where(place < F.col("end")).select("lang", "key", "held", _passage().alias("text"))
    sample = sample.groupBy("lang", "key").agg(F.first("text").alias("text"), F.first("held").alias("held")).collect()
    # A language with few texts may have all of them held out; it is fitted to them instead.
    fitted = {r["lang"] for r in sample if not r["held"]}
    sample = sorted(sample, key=lambda r: (r["key"], r["lang"]))
    model = fit([(r["lang"], r["text"], r["held"] and r["lang"] in fitted) for r in sample])
    set_limits(model, rows.where(F.col("held") & F.col("lang").isin(fitted)))
    return model


def _passage() -> Column:
    """``text``, or from a long one a passage that starts at the first letter after a random place."""
    text, size = F.col("text"), F.length("text")
    start = F.pmod("key", size).cast("int") + 1
    # The start of the text follows its end, so a letter always comes.
    turned = F.concat(F.substring(text, start, size), F.lit(" "), F.substring(text, F.lit(1), start - 1))
    passage = F.substring(F.regexp_replace(turned, r"^\P{L}+", ""), 1, MAX_TRAINING_CHARS)
    return F.when(size <= MAX_TRAINING_CHARS, text).otherwise(passage)


def set_limits(model: LanguageModel, texts: DataFrame) -> None:
    """Set the limits of rejection from good texts that the model was not fitted to."""
    # Each of the two limits may reject half of the share.
    lowest = [F.percentile_approx(f"p.{m}", REJECTED_SHARE / 2, _RANKS).alias(m) for m in ("score", "familiarity")]
    found = texts.select(_predicted(model).alias("p")).agg(*lowest).first()
    if found["score"] is not None:
        model.least_score, model.least_familiarity = found["score"], found["familiarity"]


def fit(sample: list[tuple[str, str, bool]]) -> LanguageModel:
    """A model without limits of rejection from (language, text, whether held out)."""
    languages = sorted({lang for lang, _, _ in sample})
    if not languages:
        return LanguageModel([UNDETERMINED], np.zeros((_ROWS, 2), np.float32), np.eye(1), np.zeros(1))
    texts = [np.frombuffer(text.encode(), np.uint8) for _, text, _ in sample]
    classes = np.searchsorted(languages, [lang for lang, _, _ in sample])
    held = np.array([h for _, _, h in sample])
    random = np.random.default_rng(7)
    embeddings = random.uniform(-1 / _WIDTH, 1 / _WIDTH, (_ROWS, _WIDTH)).astype(np.float32)
    weights = np.zeros((_WIDTH, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    grams, known = {}, np.ones(_ROWS)
    for i in np.flatnonzero(~held):
        rows, counts = np.unique(subword_rows(texts[i]), return_counts=True)
        grams[i] = rows, (counts / counts.sum()).astype(np.float32)
        known[rows] += counts
    for epoch in range(_EPOCHS):
        for i in random.permutation(np.flatnonzero(~held)):
            rows, shares = grams[i]
            mean = shares @ embeddings[rows]
            logits = mean @ weights + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[classes[i]] -= 1
            rate = _RATE * (1 - epoch / _EPOCHS)
            back = weights @ error
            weights -= rate * np.outer(mean, error)
            bias -= rate * 0.1 * error
            # Gradients of an average are tiny; the number of n-grams scales them back.
            embeddings[rows] -= np.outer(np.minimum(rate * shares * len(rows), 1), back)
    familiarity = np.log(known / known.sum()).astype(np.float32)
    if len(languages) < _WIDTH:  # language scores are then shorter than embeddings
        embeddings, weights = embeddings @ weights, np.eye(len(languages))
    model = LanguageModel(languages, np.column_stack([embeddings, familiarity]), weights, bias.astype(float))
    if held.any():
        _set_temperature(model, np.array([model.averages(texts[i]) for i in np.flatnonzero(held)]), classes[held])
    return model


def _set_temperature(model: LanguageModel, averages: np.ndarray, classes: np.ndarray) -> None:
    """Set the temperature with the least held-out loss."""

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -np.log(model.probabilities(averages)[np.arange(len(classes)), classes] + 1e-12).mean()

    model.temperature = min(np.geomspace(0.05, 20, 40), key=loss)


def _predicted(model: LanguageModel) -> Column:
    """Struct of the best language of ``text``, its score and the text's familiarity."""

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            averages = np.zeros((len(column), model.grams.shape[1]))
            for first, data, offsets in text_blocks(column):
                for i in range(len(offsets) - 1):
                    averages[first + i] = model.averages(data[offsets[i] : offsets[i + 1]])
            chances = model.probabilities(averages)
            names = pa.array(model.languages).take(pa.array(chances.argmax(axis=1)))
            yield pa.StructArray.from_arrays(
                [names, pa.array(chances.max(axis=1)), pa.array(averages[:, -1])], ["lang", "score", "familiarity"]
            )

    return F.arrow_udf(predict, "lang string, score double, familiarity double")("text")


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``rejected`` after its own columns.

    Columns of these names in ``docs`` are replaced. Only ``text`` is read.
    """

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("lang_pred", _predicted(model))
    unfamiliar = F.col("lang_pred.familiarity") < model.least_familiarity
    score = F.when(has_letter, F.col("lang_pred.score")).otherwise(0.0)
    return found.withColumns(
        {
            "score": score,
            "rejected": ~has_letter | (score < model.least_score) | unfamiliar,
            "lang_pred": F.when(has_letter, F.col("lang_pred.lang")).otherwise(UNDETERMINED),
        }
    )
