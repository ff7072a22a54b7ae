"""Filter audit against plain counts over documents. Texts are made up for the tests."""

from collections import Counter
from itertools import permutations

import pytest

from tests.llm.plain import words
from tierwise.llm import filter_audit, jobs

TEXTS = [None, "", " ", "one two", "one  one\tONE\n", "é😀 ß é", "AB " * 300, "x" * 700 + " " + "x" * 700 + " " + "x" * 699 + "y",
         " ".join(f"w{i}" for i in range(250)), " ".join(f"word{i}abc" for i in range(90)) + " $", "abcdefgh abcdefghi abcdefgh abcdefghj",
         "a" * 300 + " " + "a" * 300, "a|b", "\x00 \x00\x00 \x00"]


def measures(text):
    text, found = text or "", words(text)
    return len(found), len(set(found)), sum("A" <= c <= "Z" for c in text), len(text), sum(c in "#$%&*|" for c in text)


def fails_of(docs):
    """{row: letters of failed filters} of (doc_id, text) rows."""
    least, out = {}, []
    for doc_id, text in docs:
        if doc_id is not None:
            least[text or ""] = min(least.get(text or "", doc_id), doc_id)
    for doc_id, text in docs:
        n, distinct, capitals, chars, symbols = measures(text)
        failed = [n < 200, 100 * distinct < 50 * n, 100 * capitals > 3 * chars, symbols > 0]
        failed.append(doc_id is not None and doc_id > least[text or ""])
        out.append("".join(letter for letter, fail in zip("ABCDE", failed) if fail))
    return out


def expected(docs, parts, marks):
    """Rows of the audit as {(part, order, step): counts}, document by document."""
    fails, out = fails_of(docs), {}
    for part in set(parts):
        own = [(f, *m) for f, p, m in zip(fails, parts, marks) if p == part]
        shapley = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[0]]
                left = [d for d in left if letter not in d[0]]
                failing = sum(letter in d[0] for d in own)
                shapley[letter] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), failing - len(gone), sum(d[0] == letter for d in own),
                    sum(d[1] for d in gone), sum(d[2] for d in gone),
                ]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return out


def counted(found):
    return {(r[0], r[1], r[2]): list(r[3:]) for r in found.collect()}


def test_measures_are_exact(make_docs):
    docs = make_docs(list(enumerate(TEXTS)))
    found = docs.select("doc_id", filter_audit.measure(docs["text"]).alias("m")).collect()
    assert {r["doc_id"]: tuple(r["m"]) for r in found} == {i: measures(t) for i, t in enumerate(TEXTS)}


def test_words_are_told_apart_when_all_hashes_are_equal(make_docs, monkeypatch):
    monkeypatch.setattr(filter_audit, "mix", lambda values: values * 0)
    import pyarrow as pa

    (found,) = filter_audit._measure_batches([pa.array(TEXTS)])
    assert found.field("n_distinct").to_pylist() == [measures(t)[1] for t in TEXTS]


def test_audit_of_odd_rows(spark):
    docs = [*enumerate(TEXTS), (3, "one two"), (20, "one two"), (21, "one two"), (None, "one two"), (22, ""), (22, "")]
    parts = ["en" if n % 3 else "" for n in range(len(docs))]
    marks = [(n % 2, int(n % 5 == 0)) for n in range(len(docs))]
    rows = [(*d, p or None, *m) for d, p, m in zip(docs, parts, marks)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, good int, toxic int")
    assert counted(filter_audit.play_orders(filter_audit.failures(filter_audit.judge(table)))) == expected(docs, parts, marks)


def test_audit_of_a_corpus(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang").collect()
    labels = {r["doc_id"]: (int(r["quality"] == 1), int(r["toxic"] == 1)) for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    plain = expected([(r[0], r[1]) for r in docs], [r[2] or "" for r in docs], [labels.get(r[0], (0, 0)) for r in docs])
    assert counted(jobs.audit_filters(spark, tables)) == plain


def test_no_documents(spark):
    table = spark.createDataFrame([], "doc_id long, text string, lang string, good int, toxic int")
    assert filter_audit.play_orders(filter_audit.failures(filter_audit.judge(table))).count() == 0


@pytest.mark.parametrize("size", [1, 7, 8, 9, 255, 256, 257, 600])
def test_long_words_that_differ_at_their_end(size):
    import pyarrow as pa

    stem = "q" * (size - 1)
    (found,) = filter_audit._measure_batches([pa.array([f"{stem}a {stem}b {stem}a", f"{stem}a"])])
    assert found.field("n_distinct").to_pylist() == [2, 1]
