"""Word hashing, BPE, language and quality measures against plain versions."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tierwise.llm import bpe, jobs, language, quality
from tierwise.llm.words import WORD_BREAKS, byte_codes, span_hashes, text_blocks, word_spans

ODD_TEXTS = [None, "", " ", "\n\n", "one", "a  b\t\tc \n d", "é😀 ß x　y", "x" * 5000, "ab " * 3000,
             " lead", "trail ", "I'll don't they've 1234 ½ ٣", "<|endoftext|>", "a<|endoftext|> b <|endoftext|>", "a\r\n\r\nb"]


def test_words_and_hashes_of_blocks():
    column = pa.array([*ODD_TEXTS, "one  two one"]).slice(1)
    for first, data, offsets in text_blocks(column):
        starts, ends, word_at = word_spans(data, offsets)
        hashes = span_hashes(data, starts, len(data), byte_codes(WORD_BREAKS))
        found = [bytes(data[a:b]).decode() for a, b in zip(starts, ends)]
        assert found == [w for t in column.to_pylist() for w in plain.words(t)]
        assert len(set(zip(found, hashes.tolist()))) == len(set(found)) == len(set(hashes.tolist()))
        assert word_at.tolist() == np.cumsum([0, *(len(plain.words(t)) for t in column.to_pylist())]).tolist()


def test_encoding_holds_the_ids_of_one_slice_at_a_time(vocabulary_path, monkeypatch):
    monkeypatch.setattr(bpe, "BYTES_AT_ONCE", 100_000)
    # Made-up texts of 50,000 bytes and as many ids; two of them fill a slice.
    texts = pa.array(["1 " * 24_999 + "1!"] * 40)
    before, held, rows, size = pa.total_allocated_bytes(), 0, 0, 0
    for ids in bpe.encode_batches(iter([texts]), bpe.read_vocabulary(vocabulary_path)):
        rows, size = rows + len(ids), size + ids.nbytes
        held = max(held, pa.total_allocated_bytes() - before)
    assert rows == len(texts)
    assert held < size / 2


def test_encoding_equals_the_tokenizers_library(make_docs, spark, tables, vocabulary_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary_path)
    vocabulary = bpe.read_vocabulary(vocabulary_path)
    docs = make_docs(list(enumerate(ODD_TEXTS))).unionByName(spark.read.parquet(f"{tables}/documents.parquet"))
    ids = bpe.encode(F.col("text"), vocabulary)
    rows = docs.select("text", ids.alias("ids")).withColumn("back", bpe.decode(F.col("ids"), vocabulary)).collect()
    for row in rows:
        assert row["ids"] == library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["back"] == (row["text"] or "")


def test_long_words_merge_like_short_ones(vocabulary_path):
    codec = bpe.Codec(bpe.read_vocabulary(vocabulary_path))
    for word in ("information" * 15, "a" * 150, "the" * 60):
        raw = np.frombuffer(word.encode(), np.uint8)
        assert codec.merge_long(codec.byte_ids[raw].tolist()) == codec.merge_short(raw[None])[0]


def test_texts_encode_alike_together_and_alone(vocabulary_path):
    codec = bpe.Codec(bpe.read_vocabulary(vocabulary_path))
    texts = pa.array(["one two, three.", "", "two  three, four", "one, two! five?\nsix", "three. two,"])
    alone = [codec.encode(texts.slice(i, 1)).to_pylist()[0] for i in range(len(texts))]
    assert alone == codec.encode(texts).to_pylist() == [i for part in bpe._slices(texts, np.full(5, 3), 7) for i in codec.encode(part).to_pylist()]


def test_white_space_before_and_after_words(vocabulary_path):
    from itertools import product

    from tokenizers import Tokenizer

    texts = ["".join(t) for n in range(1, 6) for t in product([" ", "\n", "\t", "a", "I'm."], repeat=n)]
    library = [e.ids for e in Tokenizer.from_file(vocabulary_path).encode_batch(texts, add_special_tokens=False)]
    codec = bpe.Codec(bpe.read_vocabulary(vocabulary_path))
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == library
    assert codec.decode(ids).to_pylist() == texts


def test_decoding_null_unknown_and_broken_ids(spark, vocabulary_path):
    rows = spark.createDataFrame([(None,), ([],), ([72, 9_999_999],), ([128],)], "ids array<int>")
    found = rows.select(bpe.decode(F.col("ids"), bpe.read_vocabulary(vocabulary_path)).alias("t")).collect()
    assert [r["t"] for r in found[:2]] == ["", ""]
    assert len(found[2]["t"]) == 1 and found[3]["t"] == "�"


def test_language_accuracy_on_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    found = jobs.identify_languages(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang"), "doc_id"
    )
    rows = found.where("held_out AND lang IS NOT NULL").collect()
    assert len(rows) > 100
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.95
    assert np.mean([r["rejected"] for r in rows]) < 0.03
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_language_of_texts_without_letters(make_docs):
    train = make_docs([(i, f"the cat {i} sat on the mat", "en") for i in range(20)]
                      + [(i, f"le chat {i} est sur la table", "fr") for i in range(20, 40)] + [(40, None, "en"), (41, "x", None)])
    model = language.train(train)
    docs = make_docs([(1, None), (2, "12 %"), (3, "the mat"), (3, "the mat"), (4, "la table")]).withColumn("score", F.lit("x"))
    found = language.identify(docs, model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["und", "und", "en", "en", "fr"]
    assert [r["rejected"] for r in found[:2]] == [True, True] and found[0]["score"] == 0.0
    assert language.identify(docs.limit(0), model).count() == 0
    assert language.identify(docs, language.train(train.limit(0))).count() == 5


WORDS = {
    "en": "the house and water from people with morning small garden they were walking through never again between",
    "de": "der Garten und das Wasser von Leuten mit kleinen Morgen sie gingen durch niemals wieder zwischen Haus",
    "fi": "talo ja vesi ihmiset kanssa aamulla pieni puutarha he olivat kävelemässä läpi koskaan uudelleen välissä",
}


def made_up_texts(lang, first, count, n_words=40):
    """Texts of random words of a language, made up for the tests."""
    random, words = np.random.default_rng(first), WORDS[lang].split()
    return [(first + i, " ".join(random.choice(words, n_words)), lang) for i in range(count)]


@pytest.mark.parametrize("known", [["en"], ["en", "de"]])
def test_texts_in_no_known_language_are_rejected(make_docs, known):
    model = language.train(make_docs([r for i, lang in enumerate(known) for r in made_up_texts(lang, 1000 * i, 300)]))
    gibberish = [(9000 + i, f"xq{i}zv kkpw jjqx vvzt " * 10, None) for i in range(20)]
    docs = make_docs([*made_up_texts("fi", 5000, 50), *gibberish, *made_up_texts("en", 7000, 200)])
    rejected = {r["doc_id"]: r["rejected"] for r in language.identify(docs, model).collect()}
    assert all(rejected[i] for i in rejected if i < 7000 or i >= 9000)
    assert sum(rejected[i] for i in range(7000, 7200)) <= 10


def test_languages_of_long_texts_only_are_learned(make_docs):
    model = language.train(make_docs([*made_up_texts("en", 0, 100), *made_up_texts("fi", 5000, 40, n_words=4000)]))
    assert model.languages == ["en", "fi"]
    found = language.identify(make_docs(made_up_texts("fi", 8000, 50)), model).collect()
    assert {r["lang_pred"] for r in found} == {"fi"}


def test_every_one_of_many_languages_is_learned(make_docs):
    # Made-up languages: each has letters of its own.
    letters = [chr(0x4E00 + 20 * i) for i in range(250)]
    docs = make_docs([(12 * i + k, f"{c * 3} {c * (k + 1)}", f"l{i:03}") for i, c in enumerate(letters) for k in range(12)])
    model = language.train(docs)
    assert len(model.languages) == 250


def test_quality_measures(make_docs, spark, tables):
    texts = [*ODD_TEXTS, "a b c a b c\na b c a b c\n\n\n \nq", "a a a a a", "# $$ x|y\nx\nx\n x"]
    docs = make_docs(list(enumerate(texts))).unionByName(spark.read.parquet(f"{tables}/documents.parquet"))
    for row in docs.select("text", quality.measure(F.col("text")).alias("m")).collect():
        expected = plain.measures(row["text"])
        assert {k: row["m"][k] for k in expected} == expected


def test_binomial_bound():
    # P(X <= 1) with 10 trials of chance 0.5 is 11/1024.
    assert quality.binomial_at_most(1, 10, 0.5) == pytest.approx(11 / 1024)
    assert quality.binomial_at_most(0, 299, 0.01) == pytest.approx(0.99**299)
    assert quality.binomial_at_most(10, 10, 0.5) == 1.0


def test_cutoff_needs_evidence_and_limits_false_rejection():
    cutoffs = np.array([3.0, 2.0, 1.0])
    few = quality.admissible_cutoff(cutoffs, np.array([0, 0, 0, 50]), np.array([9, 9, 9, 0]), 0.01, 0.001)
    assert few is None
    good = np.array([0, 0, 400, 9600])
    assert quality.admissible_cutoff(cutoffs, good, np.array([9, 9, 5000, 0]), 0.01, 0.001) == 2.0


def test_fitted_cutoffs_reject_junk_and_keep_good_documents(spark, make_docs):
    good = [(i, " ".join(f"word{(i * 7 + k) % 97}" for k in range(60)), "en") for i in range(1500)]
    junk = [(5000 + i, " ".join(f"w#$%|{(i + k) % 61}" for k in range(60)), "en") for i in range(300)]
    docs = make_docs([*good, *junk, (9000, None, None), (9001, "short", "en"), (9001, "short", "en")])
    labels = spark.createDataFrame(
        [(r[0], int(r[0] < 5000), 0) for r in good + junk] + [(None, 1, 0), (9000, None, None), (1, 1, 0)],
        "doc_id long, quality int, toxic int",
    )
    measured = quality.measure_documents(docs)
    kept = {r["doc_id"]: r["kept"] for r in quality.judge(measured, quality.calibrate(measured, labels)).collect()}
    assert sum(kept[r[0]] for r in good) >= 0.99 * len(good)
    assert not any(kept[r[0]] for r in junk) and not kept[9000] and not kept[9001]
    nothing = quality.calibrate(measured, labels.limit(0))
    assert quality.judge(measured, nothing).where("kept").count() == 1800


def test_all_rules_together_keep_to_the_limit_of_false_rejection(spark):
    # Made-up measures: every rule alone would reject 0.7 % of the good documents, each time others.
    usual = {"n_words": 1000, "word_chars": 5000, "n_symbols": 0, "n_dup_lines": 0, "n_repeat_words": 0, "n_lines": 1000}
    odd = [{"n_symbols": 1500}, {"word_chars": 11000}, {"n_dup_lines": 800}, {"n_repeat_words": 450}]
    rows = [usual | (odd[i % 4] if i < 1120 else {}) | {"doc_id": i, "good": 1} for i in range(40_000)]
    rows += [usual | odd[i % 4] | {"doc_id": 50_000 + i, "good": 0} for i in range(20_000)]
    docs = spark.createDataFrame(pd.DataFrame(rows)).withColumns({"stratum": F.lit("en"), "base_failed": F.lit(False)})
    cutoffs = quality.calibrate(docs.drop("good"), docs.select("doc_id", F.col("good").alias("quality")))
    good = quality.judge(docs, cutoffs).where("good = 1")
    assert good.where("NOT kept").count() <= 0.01 * 40_000
