"""Jobs that apply the corpus operators to the tables of a data folder.

Each takes ``(spark, data_dir)`` and returns a DataFrame; ``data_dir`` holds
``documents``, ``pages`` and ``labels`` as ``<name>.parquet``. Texts are returned
as digests, so that results stay small.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm import (
    bpe,
    conversations,
    filter_audit,
    language,
    lines,
    mixing,
    near_duplicates,
    order_minhash,
    quality,
    secrets,
    sharding,
    toxicity,
    url_filter,
)
from tierwise.llm.storage import materialize

URL_RULES = (
    url_filter.HostRule("org", "/", url_filter.ALLOW),
    url_filter.HostRule("example.org", "/es/", url_filter.BLOCK),
    url_filter.HostRule("example.org", "/en/1", url_filter.BLOCK),
    url_filter.HostRule("com", "/fr/", url_filter.ALLOW),
    url_filter.HostRule("com", "/de/", url_filter.BLOCK),
)
# Score from which a document counts as toxic.
TOXIC_FROM = 0.3
# Words of a host that mark a URL as unwanted for the first training labels.
UNWANTED_HOST_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def default_vocabulary() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of their decoded text."""
    vocabulary = default_vocabulary()
    encoded = _documents(spark, data_dir).select("doc_id", bpe.encode(F.col("text"), vocabulary).alias("ids"))
    decoded = encoded.withColumn("decoded", bpe.decode(F.col("ids"), vocabulary))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, from a model fitted to three quarters of them.

    A quarter, chosen by a checksum of ``doc_id``, is held out to measure accuracy.
    """
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    docs = _documents(spark, data_dir).select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language.train(docs.where(~F.col("held_out") & F.col("doc_id").isNotNull()))
    return language.identify(docs, model).select("doc_id", "held_out", "lang_pred", "score", "rejected")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether the base limits and fitted cutoffs keep it."""
    measured = quality.measure_documents(_documents(spark, data_dir))
    measured = materialize(measured, "quality-measures")
    cutoffs = quality.calibrate(measured, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality.judge(measured, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources at their target weights takes of every document."""
    docs = _documents(spark, data_dir).select("doc_id", "text", "source")
    mixed = mixing.mix(docs, mixing.plan_mix(docs))
    return mixed.select(
        "doc_id",
        "mix.size",
        "mix.source_size",
        "mix.target",
        (F.col("mix.size") * F.col("mix.times")).alias("taken"),
    )


def drop_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, how many are dropped as common to many, and a digest of the rest."""
    docs = _documents(spark, data_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    bitmaps = lines.keep_bitmaps(lines.shared_lines(docs))
    count = F.size(F.split("text", "\n", -1)).cast("long")
    kept = lines.drop_lines(docs.withColumn("n_lines", count), bitmaps)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, on shingles of four words, and whether it is the one kept."""
    return near_duplicates.near_duplicates(_documents(spark, data_dir), shingle_words=4)


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path and verdict of every page's URL.

    The rules of ``URL_RULES`` come first. Trees judge the rest; their labels are
    derived from the pages' own URLs by ``UNWANTED_HOST_WORDS``.
    """
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    model = url_filter.train(url_filter.label_by_terms(pages, UNWANTED_HOST_WORDS))
    return url_filter.filter_urls(pages, URL_RULES, model).drop("url")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited text and with the next document.

    The edit puts the start of the next document (by descending id) in place of the
    second half, which shows how the likeness falls with edit distance.
    """
    docs = _documents(spark, data_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("entries", order_minhash.fingerprint(F.col("text")))
    half = F.floor(F.length("text") / 2).cast("int")
    start = F.substring(F.col("text"), F.lit(1), F.length("text") - half)
    edited = F.concat(start, F.coalesce(F.substring(F.col("next.text"), F.lit(1), half), F.lit("")))
    found = order_minhash.with_next(docs, ["text", "entries"]).withColumn("edited", edited)
    found = found.withColumn("edited_entries", order_minhash.fingerprint(F.col("edited")))
    return found.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        order_minhash.as_text(F.col("entries")).alias("fingerprint"),
        order_minhash.as_text(F.col("edited_entries")).alias("edited_fingerprint"),
        order_minhash.likeness(F.col("entries"), F.col("edited_entries")).alias("near_edited"),
        F.coalesce(order_minhash.likeness(F.col("entries"), F.col("next.entries")), F.lit(0.0)).alias("near_next"),
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document, with shards of at most 64 MB of text."""
    return sharding.assign_shards(_documents(spark, data_dir))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document as spans, with counts and a digest of the three base kinds."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    found = secrets.find_secrets(docs)
    base = F.filter("secrets", lambda s: s["order"] < len(secrets.BASE_RULES))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(rule.kind) for rule in secrets.BASE_RULES],
        F.sha2(secrets.as_text(base).cast("binary"), 256).alias("base_sha256"),
        secrets.as_text(F.col("secrets")).alias("spans"),
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.
    """
    reports, repaired = conversations.repair(conversations.in_order(turns))
    digests = conversations.transcript_digests(repaired).withColumnRenamed("conv_id", "id")
    found = reports.join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left")
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return found.withColumn("repaired_sha256", F.coalesce("sha256", nothing)).drop("id", "sha256")


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each language, for every order they can run in."""
    marks = spark.read.parquet(f"{data_dir}/labels.parquet").groupBy("doc_id")
    marks = marks.agg(F.max("quality").alias("good"), F.max("toxic").alias("toxic"))
    judged = filter_audit.judge(_documents(spark, data_dir).select("doc_id", "text", "lang"))
    judged = judged.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    return filter_audit.play_orders(filter_audit.failures(judged))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from a model fitted to three quarters of the labelled ones.

    A quarter, chosen by a checksum of ``doc_id``, is held out to measure accuracy.
    """
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    docs = _documents(spark, data_dir).select("doc_id", "text", held_out.alias("held_out"))
    model = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    scored = docs.select("doc_id", "held_out", toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
