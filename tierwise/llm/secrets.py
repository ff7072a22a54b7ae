"""Find secrets with a trigram index over the documents, in DataFrame functions only.

For each rule, the strings that any match must hold are derived from its regular
expression, and from them a Boolean query: a document needs all trigrams of one
of the strings, for every such set of strings. The inverted index has a row for
each trigram of these queries and each distinct text that holds it. Intersecting
the rows gives the candidates, on which alone the expression is run. Rules
without a string of three characters run on every text.

NULL counts as an empty text. Spans are in code points, their end exclusive.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches count whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    ignore_case: bool = False

    @property
    def expression(self) -> str:
        return f"(?i){self.pattern}" if self.ignore_case else self.pattern


BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
        ignore_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]+", least=32),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + MORE_RULES
# More alternatives than these are not worth their trigrams.
_MAX_STRINGS = 24


def required_strings(pattern: str) -> list[set[str]]:
    """Sets of lower-case strings; a match of ``pattern`` holds one string of every set."""
    whole, sets = _strings_of(re._parser.parse(pattern))
    return [s for s in [*sets, whole or {""}] if min(map(len, s)) >= 3]


def _strings_of(sequence) -> tuple[set[str] | None, list[set[str]]]:
    """All strings a part can match (None if too many), and sets required inside it."""
    current, sets, is_whole = {""}, [], True
    for kind, value in sequence:
        exact, inner = _strings_of_item(str(kind), value)
        sets += inner
        if exact is not None and len(current) * len(exact) <= _MAX_STRINGS:
            current = {a + b for a, b in product(current, exact)}
        else:
            sets.append(current)
            current, is_whole = exact or {""}, False
    return (current, sets) if is_whole else (None, [*sets, current])


def _strings_of_item(kind: str, value) -> tuple[set[str] | None, list[set[str]]]:
    if kind == "LITERAL":
        return {chr(value).lower()}, []
    if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
        return {chr(c).lower() for _, c in value}, []
    if kind == "SUBPATTERN":
        return _strings_of(value[-1])
    if kind == "BRANCH":
        branches = [_strings_of(b)[0] for b in value[1]]
        return (None if None in branches else set().union(*branches)), []
    if kind == "MAX_REPEAT":
        least, most, part = value
        exact, inner = _strings_of(part)
        if (least, most) == (0, 1) and exact is not None:
            return exact | {""}, []
        return None, inner if least else []
    return None, []


def trigrams(text: str) -> set[str]:
    return {text[i : i + 3] for i in range(len(text) - 2)}


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``text_hash`` and ``kinds`` of texts that hold the trigrams of a rule.

    Rules without trigrams are not in ``kinds``. ``docs`` has ``text`` and ``text_hash``.
    """
    # Per string: the rule, which of its sets it is from, its trigrams.
    strings = [
        (rule.kind, n, s) for rule in rules for n, found in enumerate(required_strings(rule.pattern)) for s in sorted(found)
    ]
    grams = sorted(set().union(*(trigrams(s) for _, _, s in strings)))
    lowered = F.lower("text")
    held = F.filter(F.lit(grams), lambda gram: F.contains(F.col("lowered"), gram))
    index = (
        docs.select("text_hash", lowered.alias("lowered"))
        .select("text_hash", F.explode(held).alias("gram"))
        .distinct()
    )
    spark = docs.sparkSession
    wanted = spark.createDataFrame(
        [(g, kind, n, s, len(trigrams(s))) for kind, n, s in strings for g in trigrams(s)],
        "gram string, kind string, part int, string string, grams int",
    )
    sets = spark.createDataFrame(
        sorted({(kind, 1 + max(n for k, n, _ in strings if k == kind)) for kind, _, _ in strings}), "kind string, parts int"
    )
    # One row per trigram and per rule: both tables are bounded by the rules.
    whole = index.join(F.broadcast(wanted), "gram").groupBy("text_hash", "kind", "part", "string", "grams").count()
    parts = whole.where("count = grams").groupBy("text_hash", "kind").agg(F.count_distinct("part").alias("parts"))
    return parts.join(F.broadcast(sets), ["kind", "parts"]).groupBy("text_hash").agg(F.collect_set("kind").alias("kinds"))


def _no_spans() -> Column:
    return F.array().cast("array<struct<start: int, order: int, end: int, kind: string>>")


def spans(text: Column, rule: Rule, order: int) -> Column:
    """Matches of a rule, leftmost first without overlap, as (start, order, end, kind)."""
    pattern = F.lit(rule.expression)
    lengths = F.transform(F.split(text, rule.expression, -1), F.length)
    matches = F.arrays_zip(
        lengths.alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, 0), F.length).alias("all"),
        F.transform(F.regexp_extract_all(text, pattern, rule.group), F.length).alias("part"),
    )
    start = F.struct(F.lit(0).alias("at"), _no_spans().alias("found"))

    def step(state: Column, match: Column) -> Column:
        begin = state["at"] + match["gap"]
        end = begin + F.coalesce(match["all"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        counts = F.coalesce(match["part"] >= rule.least, F.lit(False))
        found = F.when(counts, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    return F.aggregate(matches, start, step, lambda state: state["found"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: the spans of all rules by start, then by the order of the rules.

    Columns ``text_hash``, ``candidate_hash`` and ``kinds`` of ``docs`` are left out.
    """
    docs = docs.drop("candidate_hash", "kinds").withColumn("text_hash", F.xxhash64(F.coalesce("text", F.lit(""))))
    indexed = {rule.kind for rule in rules if required_strings(rule.pattern)}
    found = candidates(docs, rules).withColumnRenamed("text_hash", "candidate_hash")
    joined = docs.join(found, docs["text_hash"] == found["candidate_hash"], "left")
    text = F.coalesce("text", F.lit(""))
    by_rule = []
    for order, rule in enumerate(rules):
        if rule.kind in indexed:
            possible = F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False))
        else:
            possible = F.lit(True)
        by_rule.append(F.when(possible, spans(text, rule, order)).otherwise(_no_spans()))
    return joined.withColumn("secrets", F.array_sort(F.concat(*by_rule))).drop("text_hash", "candidate_hash", "kinds")


def as_text(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
