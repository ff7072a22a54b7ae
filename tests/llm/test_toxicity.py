"""Toxicity scores. Insults and sentences about groups are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tierwise.llm import jobs, toxicity

GROUPS = (("people", "women", "muslims", "refugees"),)
CALM = "the garden was full of light and we walked home along the river in the evening with bread and tea".split()


def sentences():
    """Insults name a group three times out of four; calm texts hardly ever do."""
    pick, texts, toxic = random.Random(4), [], []
    for n in range(600):
        said = pick.choices(CALM, k=12)
        if n % 4 == 0:
            said[2] = pick.choice(["vermin", "scum"])
            if n % 16:
                said[5] = pick.choice(["women", "muslims"])
        elif n % 40 == 1:
            said[5] = "people"
        texts.append(" ".join(said))
        toxic.append(float(n % 4 == 0))
    return pa.array(texts), np.array(toxic)


def scores(spark, model, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return [r["s"] for r in rows.select("i", toxicity.score(F.col("text"), model).alias("s")).orderBy("i").collect()]


def test_neutral_mentions_of_a_group_are_not_toxic(spark):
    texts, toxic = sentences()
    plain = toxicity.fit(texts, toxic, np.ones(600), GROUPS, 0.0)
    fair = toxicity.fit(texts, toxic, np.ones(600), GROUPS, toxicity.SWAP_WEIGHT)
    mention, insult, calm = "we walked home with women along the river", "the scum walked home along the river", "we walked home along the river"
    before, after = scores(spark, plain, [mention, insult, calm]), scores(spark, fair, [mention, insult, calm])
    assert after[0] - after[2] < 0.3 * (before[0] - before[2])
    assert after[1] > 0.5 > after[0]


def test_swaps_exchange_whole_words_of_a_group():
    assert toxicity.swapped("women and womenfolk", GROUPS, 0) == "people and womenfolk"
    assert toxicity.swapped("refugees, people", GROUPS, 1) == "people, women"
    assert toxicity.swapped("none here", GROUPS, 2) == "none here"
    assert toxicity.swapped("women", (), 0) == "women"


def test_odd_texts_and_missing_labels(spark):
    odd = [None, "", "...", "x" * 50_000, "é " * 30_000, "Scum scum"]
    texts = [*odd, "no label", "odd label", "two labels"]
    docs = spark.createDataFrame([*enumerate(texts), (0, None), (None, "no id")], "doc_id long, text string")
    marks = [(n, n % 2) for n in range(len(odd))] + [(6, None), (7, 7), (8, 0), (8, 1), (None, 1), (99, 0)]
    labels = spark.createDataFrame(marks, "doc_id long, toxic int")
    for given in (labels, labels.where("toxic = 1"), labels.where("toxic = 7")):
        found = scores(spark, toxicity.train(docs, given), odd)
        assert all(0 <= s <= 1 for s in found) and found[0] == found[1] == found[2]


def test_features_do_not_depend_on_neighbouring_texts():
    texts = pa.array(["one two", "", "two", None, "one"])
    used = np.ones(1 << 18, bool)
    together = toxicity._values(texts, used)
    for i in range(len(texts)):
        alone = toxicity._values(texts.slice(i, 1), used)
        own = together.row == i
        assert together.feature[own].tolist() == alone.feature.tolist()
        assert together.value[own].tolist() == alone.value.tolist()


def test_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    rows = jobs.score_toxicity(spark, data_dir).where("held_out").join(labels, "doc_id").collect()
    caught = sum(r["predicted"] for r in rows if r["toxic"])
    flagged = sum(r["predicted"] for r in rows)
    assert caught >= 0.9 * sum(r["toxic"] for r in rows) and caught >= 0.95 * flagged
