"""Value-based score deciles and sub-deciles.

Deciles cut on score values, not row counts, so tied scores always share a
decile and deciles can be uneven or empty. With n non-NULL scores sorted
ascending as s[0..n-1], a score takes decile

    10 - #{k in 1..9 : score > s[floor((n - 1) * k / 10)]}

which equals ``11 - max(1, ceil(10 * r / (n - 1)))`` for r scores strictly below
it (n > 1); a single score gets decile 10. ``ntile`` splits ties and
``QuantileDiscretizer`` is approximate, so neither is used.

Each decile with m >= 10 scores is cut again at its 11 interpolated edges
e_k = s[j] + f * (s[j+1] - s[j]) / 10 with (m - 1) * k = 10 * j + f, computed
exactly in millionths. A score's sub-decile suffix is one plus the number of
distinct interior edges at or above it, so 1 is the top bin and empty bins
leave gaps. Smaller deciles are all ``d_1``.

Only nine decile edges and at most ninety sub-decile edges reach the driver;
they come back into the plan as literals, so labelling a row is a projection
inside whole-stage code generation with no join.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.operators.ranking import DEFAULT_BUCKETS, SCORE_GRID, ranked_values

_KEY = "score"


@dataclass(frozen=True)
class DecileEdges:
    """Exact decile cut points of a score population."""

    n: int
    edges: tuple[float, ...]
    sizes: dict[int, int] = field(default_factory=dict)
    starts: dict[int, int] = field(default_factory=dict)

    def decile(self, score: Column) -> Column:
        """10 minus the number of edges below the score; NULL for a NULL score.

        The score is referenced once (inside ``aggregate``), so the expression
        stays small even when the optimizer inlines it into later filters.
        """
        if self.n == 0:
            return F.lit(None).cast("int")
        edges = F.array(*[F.lit(float(e)) for e in self.edges])
        below = F.aggregate(edges, F.lit(0), lambda acc, e: acc + (e < score).cast("int"))
        return (F.lit(10) - below).cast("int")


@dataclass(frozen=True)
class SubdecileEdges:
    """Interior sub-decile edges per decile, in tenths of a millionth."""

    interior: dict[int, tuple[int, ...]]

    def label(self, tenths: Column, decile: Column) -> Column:
        """'d_s' from the score in tenths of a millionth (see ``score_tenths``).

        The decile picks its interior edges from a literal array of arrays; the
        suffix is one plus the number of them at or above the score.
        """
        per_decile = F.array(
            *[
                F.array(*[F.lit(int(e)) for e in self.interior.get(d, ())]).cast("array<bigint>")
                for d in range(1, 11)
            ]
        )
        edges = F.try_element_at(per_decile, decile)
        above = F.aggregate(edges, F.lit(0), lambda acc, e: acc + (e >= tenths).cast("int"))
        return F.concat(decile.cast("string"), F.lit("_"), (above + F.lit(1)).cast("string"))


def score_tenths(score: Column) -> Column:
    """A 6 dp score as an exact integer number of tenths of a millionth."""
    return F.round(score * F.lit(1_000_000.0)).cast("long") * F.lit(10)


def _millionths(v: float) -> int:
    return int(round(v * 1_000_000))


def fit_score_bins(
    df: DataFrame,
    score_col: str,
    with_subdeciles: bool = True,
    buckets: int = DEFAULT_BUCKETS,
    on_grid: bool = False,
) -> tuple[DecileEdges, SubdecileEdges | None]:
    """Compute exact decile (and optionally sub-decile) edges of ``score_col``.

    ``on_grid`` says the scores are probabilities rounded to 6 dp, which lets
    the ranking use fixed buckets instead of an approximate cut-point pass.
    """
    ranked = ranked_values(
        df.select(F.col(score_col).alias(_KEY)),
        [_KEY],
        buckets=buckets,
        grid={_KEY: SCORE_GRID} if on_grid else None,
    )
    n = ranked.counts[_KEY]
    try:
        if n == 0:
            return DecileEdges(0, ()), SubdecileEdges({})
        idx = {k: ((n - 1) * k) // 10 for k in range(1, 10)}
        rows = ranked.rows_at({_KEY: idx.values()})
        edges = tuple(rows[(_KEY, idx[k])]["value"] for k in range(1, 10))
        at_or_below = [
            rows[(_KEY, idx[k])]["n_below"] + rows[(_KEY, idx[k])]["n"] for k in range(1, 10)
        ]
        sizes: dict[int, int] = {}
        starts: dict[int, int] = {}
        bounds = [0, *at_or_below, n]
        for j in range(10):
            d = 10 - j
            starts[d] = bounds[j]
            sizes[d] = bounds[j + 1] - bounds[j]
        deciles = DecileEdges(n, edges, sizes, starts)
        if not with_subdeciles:
            return deciles, None

        plan: dict[int, list[tuple[int, int, int]]] = {}
        wanted: set[int] = set()
        for d in range(1, 11):
            m = sizes[d]
            if m < 10:
                continue
            steps = []
            for k in range(11):
                j, f = divmod((m - 1) * k, 10)
                a = starts[d] + j
                b = starts[d] + min(j + 1, m - 1)
                steps.append((a, b, f))
                wanted.update({a, b})
            plan[d] = steps
        values = ranked.values_at({_KEY: wanted})
        interior: dict[int, tuple[int, ...]] = {}
        for d, steps in plan.items():
            tens = []
            for a, b, f in steps:
                lo = _millionths(values[(_KEY, a)])
                hi = _millionths(values[(_KEY, b)])
                tens.append(10 * lo + f * (hi - lo))
            distinct = sorted(set(tens))
            interior[d] = tuple(distinct[1:-1])
        return deciles, SubdecileEdges(interior)
    finally:
        ranked.unpersist()


def with_deciles(
    df: DataFrame,
    score_col: str = "predicted_score",
    decile_col: str = "model_decile",
    subdecile_col: str | None = "model_subdecile",
    strict: bool = False,
    buckets: int = DEFAULT_BUCKETS,
    rounded_probability: bool = True,
) -> DataFrame:
    """Add exact value-based deciles (and sub-deciles) of ``score_col``.

    NULL scores get NULL labels and do not count. With ``strict=True`` repeated
    decile edges (heavy ties) raise ``ValueError`` instead of leaving deciles empty.
    ``rounded_probability`` declares scores in [0, 1] at 6 dp (the scorer's
    output); pass False for other scores.
    """
    deciles, subs = fit_score_bins(
        df,
        score_col,
        with_subdeciles=subdecile_col is not None,
        buckets=buckets,
        on_grid=rounded_probability,
    )
    if strict and len(set(deciles.edges)) < len(deciles.edges):
        raise ValueError("decile edges are not unique: too many tied scores")
    score = F.col(score_col)
    out = df.withColumn(decile_col, deciles.decile(score))
    if subdecile_col is not None:
        if subs is None or deciles.n == 0:
            out = out.withColumn(subdecile_col, F.lit(None).cast("string"))
        else:
            # The integer score gets its own column so the label's comparisons
            # reference it instead of repeating the conversion.
            out = (
                out.withColumn("__tenths", score_tenths(score))
                .withColumn(subdecile_col, subs.label(F.col("__tenths"), F.col(decile_col)))
                .drop("__tenths")
            )
    return out


def approx_decile_edges(df: DataFrame, score_col: str, accuracy: int = 10_000) -> DecileEdges:
    """Decile edges from one ``percentile_approx`` pass (rank error about n / accuracy)."""
    row = df.agg(
        F.count(score_col).alias("n"),
        F.percentile_approx(score_col, [k / 10 for k in range(1, 10)], accuracy).alias("q"),
    ).first()
    n = int(row["n"])
    if n == 0:
        return DecileEdges(0, ())
    return DecileEdges(n, tuple(float(v) for v in row["q"]))


def with_approx_deciles(
    df: DataFrame,
    score_col: str = "predicted_score",
    decile_col: str = "model_decile",
    accuracy: int = 10_000,
) -> DataFrame:
    """Deciles from approximate edges, for populations too large for an exact pass."""
    edges = approx_decile_edges(df, score_col, accuracy)
    return df.withColumn(decile_col, edges.decile(F.col(score_col)))
