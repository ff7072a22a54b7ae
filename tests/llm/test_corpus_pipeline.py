"""Stages from raw documents to a training mix."""

import corpus_pipeline


def test_near_duplicates_among_repeated_and_missing_ids(spark, make_docs):
    # Made-up texts; a near copy differs from its original in the last word.
    a, b, c, d = (" ".join(f"{name}{k}" for k in range(60)) for name in "abcd")
    docs = make_docs([(1, a), (2, f"{b} end"), (2, c), (2, c), (3, b), (1, f"{b} last"), (None, d), (None, d), (None, f"{c} end"), (4, None)])
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    found = sorted(((r["doc_id"] or 0, r["text"] or "") for r in kept))
    assert found == [(0, d), (1, a), (1, f"{b} last"), (2, c), (4, "")]
