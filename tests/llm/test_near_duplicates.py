"""Near-duplicate groups against a comparison of all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tierwise.llm import jobs, near_duplicates
from tierwise.llm.components import connected_components


def test_groups_match_all_pairs(spark, tables):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    expected = plain.components(docs, 4, 80)
    found = jobs.find_near_duplicates(spark, tables).collect()
    assert len(found) == len(docs)
    for r in found:
        assert r["component_id"] == expected[r["doc_id"]], r
        assert r["n_shingles"] == len(plain.shingles(docs[r["doc_id"]], 4))
        assert r["kept"] == (r["doc_id"] == r["component_id"])


@pytest.mark.parametrize("long_list, block", [(100, 1000), (5, 20)])
def test_large_groups_of_near_copies_and_a_shared_passage(make_docs, monkeypatch, long_list, block):
    monkeypatch.setattr(near_duplicates, "LONG_LIST", long_list)
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    passage = " ".join(f"p{i}" for i in range(55))
    rows = []
    for i in range(120):  # near copies around the limit
        words = list(base)
        for _ in range(rng.randrange(9)):
            words[rng.randrange(150)] = f"x{rng.randrange(10**6)}"
        rows.append((1000 - i, " ".join(words)))
    rows += [(2000 + i, " ".join(f"u{i}_{k}" for k in range(20 + i)) + " " + passage) for i in range(60)]
    rows += [(5000 + i, "Exact COPY of a short text") for i in range(80)] + [(1, None), (2, "\n "), (3, "one"), (4, "ONE")]
    found = near_duplicates.near_duplicates(make_docs(rows).withColumn("set", F.lit(0))).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == plain.components(dict(rows), 5, 80)


def test_repeated_null_and_missing_rows(make_docs):
    docs = make_docs([(7, "a b c d e f"), (7, "a b c d e f"), (None, "a b c d e f"), (8, "a b c d e f"), (9, "")])
    found = sorted((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(docs).collect())
    assert found == [(0, None, True), (7, 7, True), (7, 7, True), (8, 7, False), (9, 9, True)]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(10, 60)]
    links = spark.createDataFrame(chain + [(5, i) for i in range(100, 140)] + [(7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 10 for i in range(10, 61)} | {i: 5 for i in [5, *range(100, 140)]} | {7: 7}


def test_spanning_links_connect_without_repeating():
    sets = [np.arange(100, dtype=np.uint64) + np.uint64(i) for i in range(30)]
    links = near_duplicates.spanning_links(np.arange(30), sets, 80)
    assert len(links) == 29
