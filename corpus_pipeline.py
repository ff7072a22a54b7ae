"""From raw documents to a tokenised training mix, one stage after another.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm import bpe, jobs, language, lines, mixing, near_duplicates
from tierwise.llm.storage import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language the model, trained on the labelled ones, rejects."""
    return language.identify(docs.select(COLUMNS), language.train(docs)).where("NOT rejected").select(COLUMNS)


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that many documents share; ``n_chars`` is counted again."""
    docs = docs.select(COLUMNS)
    kept = lines.drop_lines(docs, lines.keep_bitmaps(lines.shared_lines(docs)))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows are told apart by id and text: rows that share an id, or have none, are
    judged by their own texts. Those without an id stay only where no other does.
    """
    docs = docs.select(COLUMNS).withColumn("row", F.xxhash64("doc_id", "text"))
    found = near_duplicates.near_duplicates(docs.select(F.col("row").alias("doc_id"), "text"))
    groups = found.select(F.col("doc_id").alias("row"), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    first = docs.select("row", "doc_id").join(groups, "row").groupBy("component_id").agg(F.min(order).alias("first"))
    return docs.join(first.select("first.row"), "row", "left_semi").dropDuplicates(["row"]).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take every document as often as its source's target asks for: not at all, or up to three times."""
    docs = docs.select(COLUMNS)
    mixed = mixing.mix(docs, mixing.plan_mix(docs)).where("mix.times > 0")
    return mixed.withColumn("time", F.explode(F.sequence(F.lit(1), "mix.times"))).select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    ids = bpe.encode(F.col("text"), jobs.default_vocabulary())
    return docs.select("doc_id", "source", ids.alias("ids")).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("keep known languages", keep_known_languages),
    ("drop common lines", drop_common_lines),
    ("keep one of near duplicates", keep_one_of_near_duplicates),
    ("mix sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
