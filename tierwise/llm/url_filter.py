"""Allow or block URLs by host rules, and by gradient-boosted trees where no rule fits.

The trees see only the form of a URL: lengths, path depth, digits, hyphens,
entropy, parameters, and how often URLs with the same host suffix are blocked
among labelled ones. They are trained on a bounded sample of labelled URLs; one
part of it gives the suffix shares, the other the trees, so that no URL explains
its own label.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
MAX_LABELLED = 20_000
TREES, TREE_DEPTH = 10, 4
# Labelled URLs with which the suffix share of a rare suffix is mixed with the overall share.
_PRIOR = 20


@dataclass(frozen=True)
class HostRule:
    """Judges a host with all its subdomains, for paths that begin with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


@dataclass
class UrlModel:
    """Trees and suffix shares; without trees, all labelled URLs had the same ``only`` label."""

    suffixes: DataFrame | None
    overall: float
    trees: PipelineModel | None
    only: str = ALLOW


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: tuple[HostRule, ...]) -> Column:
    """Struct ``rule`` and ``verdict`` of the longest rule that fits, else NULL."""
    longest_first = sorted(rules, key=lambda r: (-len(r.text), r.text))
    fits = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in longest_first
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, verdict: string>"))


def _suffix(host: Column) -> Column:
    """The last two labels of a host."""
    return F.substring_index(host, ".", -2)


def lexical_features(url: Column) -> dict[str, Column]:
    url = F.coalesce(url, F.lit(""))
    host, path = host_of(url), path_of(url)

    def share(of: Column, pattern: str) -> Column:
        return F.regexp_count(of, F.lit(pattern)) / F.greatest(F.length(of), F.lit(1))

    def add_entropy(total: Column, char: Column) -> Column:
        p = (F.length(host) - F.length(F.replace(host, char, F.lit("")))) / F.length(host)
        return total - F.when(p > 0, p * F.log2(p)).otherwise(0.0)

    return {
        "url_length": F.length(url).cast("double"),
        "host_length": F.length(host).cast("double"),
        "host_labels": F.size(F.split(host, r"\.")).cast("double"),
        "host_hyphens": F.regexp_count(host, F.lit("-")).cast("double"),
        "host_entropy": F.aggregate(F.array_distinct(F.split(host, "")), F.lit(0.0), add_entropy),
        "depth": F.regexp_count(path, F.lit("/[^/]")).cast("double"),
        "digit_share": share(url, r"\d"),
        "parameters": F.regexp_count(url, F.lit(r"[?&][^=&#]+=")).cast("double"),
    }


def label_by_terms(urls: DataFrame, terms: tuple[str, ...]) -> DataFrame:
    """First labels for ``url``: ``blocked`` is 1 where a word of the host is one of ``terms``."""
    words = F.split(host_of(F.col("url")), r"[^a-z0-9]+")
    return urls.where("url IS NOT NULL").select(
        "url", F.arrays_overlap(words, F.array(*map(F.lit, terms))).cast("int").alias("blocked")
    )


def train(labelled: DataFrame) -> UrlModel:
    """Fit trees to ``url`` and ``blocked`` (1 or 0; other rows do not count)."""
    rows = labelled.where(F.col("url").isNotNull() & F.col("blocked").isin(0, 1))
    rows = rows.select("url", F.col("blocked").cast("double"), F.xxhash64("url").alias("key"))
    distinct = rows.agg(F.approx_count_distinct("key")).first()[0]
    kept = F.pmod("key", F.lit(1_000_003)) < min(1.0, MAX_LABELLED / max(distinct, 1)) * 1_000_003
    # Equal URLs count once, as blocked if any of them is.
    sample = rows.where(kept).groupBy("url", "key").agg(F.max("blocked").alias("blocked")).limit(2 * MAX_LABELLED)
    sample = sample.withColumn("suffix", _suffix(host_of(F.col("url")))).persist()
    try:
        counts = {r["blocked"]: r["count"] for r in sample.groupBy("blocked").count().collect()}
        if len(counts) < 2:
            return UrlModel(None, 0.0, None, BLOCK if 1.0 in counts else ALLOW)
        overall = counts[1.0] / sum(counts.values())
        for_shares = F.pmod(F.xxhash64("key"), F.lit(3)) == 0
        share = (F.sum("blocked") + _PRIOR * overall) / (F.count("*") + _PRIOR)
        found = sample.where(for_shares).groupBy("suffix").agg(share.alias("suffix_share")).collect()
        suffixes = sample.sparkSession.createDataFrame(
            [tuple(r) for r in found] or [("", overall)], "suffix string, suffix_share double"
        )
        model = UrlModel(suffixes, overall, None)
        examples = _with_features(sample.where(~for_shares), model)
        inputs = VectorAssembler(inputCols=[*lexical_features(F.lit("")), "suffix_share"], outputCol="url_features")
        trees = GBTClassifier(
            featuresCol="url_features", labelCol="blocked", predictionCol="url_class",
            maxIter=TREES, maxDepth=TREE_DEPTH, stepSize=0.3, seed=11,
        )
        model.trees = Pipeline(stages=[inputs, trees]).fit(examples)
        return model
    finally:
        sample.unpersist()


def _with_features(urls: DataFrame, model: UrlModel) -> DataFrame:
    # The suffixes come from the bounded sample, so the table can be sent to every task.
    suffixes = F.broadcast(model.suffixes.withColumnRenamed("suffix", "known_suffix"))
    joined = urls.join(suffixes, _suffix(host_of(F.col("url"))) == F.col("known_suffix"), "left")
    return joined.withColumns(lexical_features(F.col("url"))).fillna(model.overall, ["suffix_share"])


def filter_urls(urls: DataFrame, rules: tuple[HostRule, ...], model: UrlModel) -> DataFrame:
    """``page_id``, ``url``, ``host``, ``path``, ``rule`` (or NULL) and ``verdict`` of every row.

    NULL urls and those without ``://`` have an empty host and path; the model judges them.
    """
    urls = urls.select("page_id", "url")
    if model.trees is None:
        judged = urls.withColumn("url_class", F.lit(float(model.only == BLOCK)))
    else:
        judged = model.trees.transform(_with_features(urls, model))
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    by_model = F.when(F.col("url_class") == 1.0, BLOCK).otherwise(ALLOW)
    return judged.select(
        "page_id", "url", host.alias("host"), path.alias("path"), rule_for(host, path, rules).alias("r"), by_model.alias("by_model")
    ).select("page_id", "url", "host", "path", "r.rule", F.coalesce("r.verdict", "by_model").alias("verdict"))
