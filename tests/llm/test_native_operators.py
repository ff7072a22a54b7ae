"""Fingerprints, sharding, secrets and URL rules against plain versions."""

import re

import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tierwise.llm import jobs, order_minhash, secrets, sharding, url_filter


def test_edited_texts_and_next_documents(spark, tables):
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    found = {r["doc_id"]: r for r in jobs.fingerprint_documents(spark, tables).collect()}
    order = sorted(docs, reverse=True)
    assert sorted(found) == sorted(docs)
    prints = {}
    for i, doc_id in enumerate(order):
        text, after, row = docs[doc_id], docs[order[(i + 1) % len(order)]], found[doc_id]
        half = len(text) // 2
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == plain.sha(text[: len(text) - half] + after[:half])
        assert prints.setdefault(text, row["fingerprint"]) == row["fingerprint"]
        following = found[order[(i + 1) % len(order)]]["fingerprint"]
        pairs = [row["fingerprint"][k : k + 4] == following[k : k + 4] for k in range(0, 256, 4)]
        assert row["near_next"] == sum(pairs) / 64


def test_likeness_falls_with_edits_and_with_order(make_docs):
    words = [f"w{i}" for i in range(400)]
    edited = words[:200] + ["new"] + words[201:]
    swapped = words[200:] + words[:200]
    texts = [" ".join(words), " ".join(edited), " ".join(swapped), " ".join(f"v{i}" for i in range(400))]
    repeats = ["la la la la la la la la", "la la la la la la", "x", "x ", "", None]
    docs = make_docs(list(enumerate(texts + repeats))).withColumn("f", order_minhash.fingerprint(F.col("text")))
    prints = [r["f"] for r in docs.orderBy("doc_id").collect()]
    assert all(len(f) == 64 for f in prints)

    def near(a, b):
        return sum(x == y for x, y in zip(prints[a], prints[b])) / 64

    assert near(0, 1) > 0.85 and 0.3 < near(0, 2) < 0.8 and near(0, 3) < 0.05
    assert near(4, 5) < 1 and near(6, 7) == 1 and near(8, 9) == 1 and near(0, 8) == 0


def test_next_document_with_ties_nulls_and_one_row(make_docs):
    docs = make_docs([(5, "b"), (5, "a"), (9, "z"), (None, "n"), (1, "y")])
    found = order_minhash.with_next(docs, ["text"]).select("doc_id", "text", "next.text").collect()
    follows = {r[1]: r[2] for r in found}
    assert len(found) == 5 and follows["y"] == "n" and follows["n"] == "z" and follows["z"] in "ab"
    assert {follows["a"], follows["b"]} in ({"b", "y"}, {"a", "y"})
    assert order_minhash.with_next(docs.where("doc_id = 9"), ["text"]).first()["next"]["text"] == "z"
    assert order_minhash.with_next(docs.limit(0), ["text"]).count() == 0


@pytest.mark.parametrize("limit", [1, 50, 200, 1000, 10**6])
def test_shards_keep_their_limit(make_docs, limit):
    rows = [(i, "é" * (i % 40)) for i in range(500)] + [(7, "same row")] * 100 + [(900, "x" * 300), (None, None)]
    found = sharding.assign_shards(make_docs(rows).withColumn("key", F.lit("k")), limit).collect()
    assert sorted((r["doc_id"] or -1, r["n_bytes"]) for r in found) == sorted((i or -1, len((t or "").encode())) for i, t in rows)
    sizes = {}
    for r in found:
        sizes.setdefault(r["shard"], []).append(r)
    for shard, own in sizes.items():
        total = sum(r["n_bytes"] for r in own)
        assert {r["shard_bytes"] for r in own} == {total}
        assert total <= limit or len(own) == 1
        assert len(shard) == 63 or not any(s != shard and s.startswith(shard) and len(s) < 63 for s in sizes)
    assert sharding.assign_shards(make_docs(rows).limit(0), limit).count() == 0


def plain_spans(text, rule, order):
    found = re.finditer(rule.pattern, text, re.IGNORECASE | re.ASCII if rule.ignore_case else re.ASCII)
    return [(m.start(), order, m.end(), rule.kind) for m in found if len(m.group(rule.group)) >= rule.least]


def expected_spans(text, rules):
    return sorted(s for i, rule in enumerate(rules) for s in plain_spans(text or "", rule, i))


# All credentials below are made up for these tests.
SECRET_TEXTS = [
    None, "", "é😀 password = 'abcdefgh12' TOKEN:short token:long-enough api_key=\"ABCDEFGH\"",
    "password=token: abcdefghij secret==12345678 APIKEY: zzzzzzzz passwd=",
    "AKIA" + "A1" * 8 + " AKIAB " + "0a" * 16 + "g" + "f" * 31, "AKIAAKIA" + "Z" * 9,
    "-----BEGIN RSA PRIVATE KEY----- ghp_" + "a1" * 20 + " xoxb-1234567890-ab",
    "eyJhbGciOi1.eyJzdWIiOi1.c2lnbmF0dXJl AIza" + "B" * 35, "secret: " + "q" * 20000, "no secret here",
]


def test_secret_spans_match_plain_search(make_docs, spark, tables):
    docs = make_docs(list(enumerate(SECRET_TEXTS + SECRET_TEXTS[2:3])))
    docs = docs.unionByName(spark.read.parquet(f"{tables}/documents.parquet")).withColumn("kinds", F.lit(1))
    rows = secrets.find_secrets(docs).select("text", "secrets").collect()
    assert len(rows) == docs.count() and sum(bool(r["secrets"]) for r in rows) > 5
    for r in rows:
        assert [tuple(s) for s in r["secrets"]] == expected_spans(r["text"], secrets.RULES)
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_secret_digests(spark, tables):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    for r in jobs.scan_secrets(spark, tables).collect():
        spans = expected_spans(docs[r["doc_id"]], secrets.BASE_RULES)
        assert r["base_sha256"] == plain.sha(",".join(f"{s[3]}:{s[0]}:{s[2]}" for s in spans))
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(s[1] == i for s in spans) for i in range(3)]


def test_strings_that_expressions_require():
    assert secrets.required_strings(r"api_?key") == [{"apikey", "api_key"}]
    assert secrets.required_strings(r"(abc|DEF)x+[0-9]*tail") == [{"abc", "def"}, {"tail"}]
    assert secrets.required_strings(r"[0-9a-f]+") == [] and secrets.required_strings(r"(abc)?x") == []
    assert secrets.required_strings(r"(abc|d+)xy") == []


URLS = [
    None, "", "no scheme", "http://Sub.Example.ORG/es/1?x=/y", "https://example.org/en/12", "https://a.org", "https://a.org?x/",
    "http://notcom/fr/", "http://x.com/fr/a#b", "http://x.com/de/", "x://y://z/q", "http://xexample.org/es/", "http://org/a", "HTTP://É.com/fr/",
]


def test_url_rules(spark, make_docs):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, rule string")
    model = url_filter.train(spark.createDataFrame([], "url string, blocked int"))
    for r in url_filter.filter_urls(pages, jobs.URL_RULES, model).collect():
        url = r["url"] or ""
        rest = url.split("://", 1)[1] if "://" in url else ""
        host = re.split(r"[/?#]", rest)[0]
        path = re.split(r"[?#]", rest[len(host) :])[0]
        host = host.translate(plain.FOLD)
        fits = [x for x in jobs.URL_RULES if f".{host}".endswith(f".{x.host}") and path.startswith(x.path)]
        rule = max(fits, key=lambda x: len(x.text), default=None)
        assert (r["host"], r["path"]) == (host, path)
        assert r["rule"] == (rule.text if rule else None) and r["verdict"] == (rule.verdict if rule else "allow")


def test_url_trees_on_held_out_urls(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.1/pages.parquet").select("page_id", "url")
    labelled = url_filter.label_by_terms(pages, jobs.UNWANTED_HOST_WORDS)
    held = F.pmod(F.xxhash64("url"), F.lit(4)) == 0
    model = url_filter.train(labelled.where(~held))
    found = url_filter.filter_urls(pages.where(held), (), model).join(labelled.distinct(), "url")
    right = found.where((F.col("verdict") == "block").cast("int") == F.col("blocked"))
    assert right.count() / found.count() > 0.9
    assert right.where("blocked = 1").count() / found.where("blocked = 1").count() > 0.7
