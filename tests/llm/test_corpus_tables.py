"""Line dedup and source mixing against plain versions."""

import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tierwise.llm import jobs, lines, mixing


def test_shared_lines_match_the_plain_version(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    expected = plain.without_shared_lines({r["doc_id"]: r["text"] for r in docs.collect()}, 10)
    found = jobs.drop_shared_lines(spark, tables).collect()
    assert len(found) == docs.count()
    for r in found:
        assert (r["n_lines"], r["n_dropped"], r["kept_sha256"]) == (*expected[r["doc_id"]][:2], plain.sha(expected[r["doc_id"]][2]))


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_a_line_of_every_document_spans_tasks_and_batches(spark, make_docs, batch_rows):
    rows = [(i, f" HOT line\nown {i}\n\nhot LINE\t\npair {i // 2}\nlast") for i in range(60)]
    rows += [(100, None), (101, ""), (102, "hot line"), (103, "q\nq\nq\nq")]
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        docs = make_docs(rows).withColumn("keep", F.lit(1))
        for least in (2, 3, 61, 62):
            found = lines.drop_lines(docs, lines.keep_bitmaps(lines.shared_lines(docs, least))).collect()
            expected = plain.without_shared_lines(dict(rows), least)
            assert {r["doc_id"]: (r["n_dropped"], r["text"] or "") for r in found} == {k: v[1:] for k, v in expected.items()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)


def test_lines_of_repeated_rows_and_empty_tables(make_docs):
    docs = make_docs([(1, "a\nb"), (1, "a\nb"), (None, "a\nc"), (None, None)])
    found = lines.drop_lines(docs, lines.keep_bitmaps(lines.shared_lines(docs, 2))).collect()
    assert sorted((r["text"] or "") for r in found) == ["", "b", "b", "c"]
    empty = docs.limit(0)
    assert lines.drop_lines(empty, lines.keep_bitmaps(lines.shared_lines(empty, 2))).count() == 0


def water_level(sizes, weights, repeats):
    """Targets by filling all sources by weight and handing on what is over, until none is."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, free = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-6 and free:
        total = sum(weight[s] for s in free)
        for s in list(free):
            target[s] += left * weight[s] / total
        left = 0.0
        for s in list(free):
            if target[s] >= repeats * sizes[s]:
                left += target[s] - repeats * sizes[s]
                target[s] = float(repeats * sizes[s])
                free.discard(s)
    return target


def test_mix_meets_its_targets(spark, tables):
    found = jobs.mix_sources(spark, tables).join(
        spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "source", "text"), "doc_id"
    ).collect()
    sizes, taken, largest = {}, {}, {}
    for r in found:
        s = r["source"]
        assert r["size"] == len(plain.words(r["text"])) and 0 <= r["taken"] <= 3 * r["size"]
        sizes[s] = sizes.get(s, 0) + r["size"]
        taken[s] = taken.get(s, 0) + r["taken"]
        largest[s] = max(largest.get(s, 0), r["size"])
    expected = water_level(sizes, (1, 2, 3), 3)
    for r in found:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(expected[r["source"]])
    for s in sizes:
        assert abs(taken[s] - expected[s]) <= largest[s] / 2 + 1
    assert sorted(map(str, jobs.mix_sources(spark, tables).collect())) == sorted(
        map(str, jobs.mix_sources(spark, tables).collect())
    )


def test_mix_of_odd_sources(make_docs):
    rows = [(i, "a b c", None, "big") for i in range(90)] + [(100, "a b", None, None), (101, None, None, "none"), (102, "x", None, "é")]
    docs = make_docs(rows).withColumn("mix", F.lit(0))
    found = mixing.mix(docs, mixing.plan_mix(docs))
    rows_out = found.select("source", "mix.*").collect()
    assert len(rows_out) == 93
    expected = water_level({"big": 270, None: 2, "none": 0, "é": 1}, (1, 2, 3), 3)
    for r in rows_out:
        assert r["target"] == pytest.approx(expected[r["source"]])
    assert mixing.mix(docs.limit(0), mixing.plan_mix(docs.limit(0))).count() == 0


def test_mix_takes_a_part_of_equal_rows(make_docs):
    """A source of equal rows without ids meets its target; texts without words never exceed the limit."""
    rows = [(None, "a b c d e", None, "equal")] * 3000 + [(i, "x y", None, "other") for i in range(2500)]
    rows += [(9000 + i, "", None, "small") for i in range(50)] + [(9999, "z", None, "small")]
    docs = make_docs(rows)
    found = mixing.mix(docs, mixing.plan_mix(docs)).groupBy("source").agg(
        F.max("mix.target").alias("target"),
        F.sum(F.expr("mix.size * mix.times")).alias("taken"),
        F.max("mix.times").alias("times"),
    )
    rows_out = {r["source"]: r for r in found.collect()}
    expected = water_level({"equal": 15000, "other": 5000, "small": 1}, (1, 2, 3), 3)
    for source, r in rows_out.items():
        assert r["target"] == pytest.approx(expected[source]) and r["times"] <= 3
        assert r["taken"] == pytest.approx(r["target"], rel=0.05)
