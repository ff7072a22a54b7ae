"""The scored campaign table and the figures read from it.

``score_customers`` scores every feature row, then bins the rounded scores into
exact deciles and sub-deciles. ``campaign_report`` adds the campaign tier and
the row's own observed label. Every dashboard figure below is an aggregate
over that table: per-decile profiles, tier summaries, headline cards, segment
filters and exports.

Means of rounded values (scores at 6 dp, shares at 1 dp) are computed from
exact integer sums, so the result cannot depend on how Spark partitions the
rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwise.functions.labels import (
    DRIVER_LABELS,
    PLANNING_BASELINE,
    SHARE_COLUMNS,
    TIER_NAMES,
    campaign_tier,
    lift_band,
    lift_ratio,
    tier_rank,
)
from tierwise.functions.formats import multiplier, percent
from tierwise.functions.numeric import round_half_even, safe_divide
from tierwise.operators.binning import with_deciles
from tierwise.operators.ranking import exact_quantiles, with_positions
from tierwise.operators.scoring import (
    FIXED_MODEL,
    GROUP_ORDER,
    LABEL,
    SHARE_COLS,
    ScoringModel,
    score_rows,
)

SCORED_COLUMNS = [
    "customer_id",
    "predicted_score",
    "model_decile",
    "model_subdecile",
    *SHARE_COLS,
    *FIXED_MODEL.features,
]
REPORT_COLUMNS = [
    "customer_id",
    "predicted_score",
    "model_decile",
    "model_subdecile",
    *SHARE_COLS,
    "campaign_tier",
    LABEL,
]

# Column renames of the scored deliverable: (source column, output name, display label).
EXPORT_COLUMNS = (
    ("customer_id", "customer_id", "Customer ID"),
    ("predicted_score", "conversion_likelihood", "Conversion Likelihood"),
    ("campaign_tier", "campaign_tier", "Campaign Tier"),
    ("model_decile", "decile", "Decile"),
    ("model_subdecile", "subdecile", "Subdecile"),
    ("base_score_contribution_pct", "customer_health_score_pct", "Customer Health Score %"),
    ("recent_behavior_contribution_pct", "seasonal_return_signal_pct", "Seasonal Return Signal %"),
    ("momentum_contribution_pct", "recent_activity_signal_pct", "Recent Activity Signal %"),
)

# Column renames of the customer explorer: (source column, output name, display label).
EXPLORER_COLUMNS = (
    ("customer_id", "customer_id", "Customer ID"),
    ("model_subdecile", "subdecile", "Subdecile"),
    ("campaign_tier", "campaign_tier", "Campaign Tier"),
    ("predicted_score", "propensity_score", "Propensity Score"),
    (LABEL, "converted", "Converted"),
    ("base_score_contribution_pct", "health_score_pct", "Health Score %"),
    ("recent_behavior_contribution_pct", "seasonal_signal_pct", "Seasonal Signal %"),
    ("momentum_contribution_pct", "activity_signal_pct", "Activity Signal %"),
)


# ---------------------------------------------------------------- scoring


def score_customers(
    features: DataFrame,
    model: ScoringModel = FIXED_MODEL,
    clip_features: bool = False,
    carry: Sequence[str] = (),
    subdeciles: bool = True,
) -> DataFrame:
    """Score, decile and sub-decile every feature row (one output row per input row).

    ``carry`` lists extra input columns to keep (e.g. the label), so that
    nothing has to be joined back by id and repeated ids never fan out. With
    ``subdeciles=False`` the ``model_subdecile`` column is left out, which
    saves the job that finds sub-decile edges.
    """
    scored = score_rows(features, model, clip_features, keep=["customer_id", *carry])
    binned = with_deciles(
        scored, "predicted_score", "model_decile", "model_subdecile" if subdeciles else None
    )
    cols = [c for c in SCORED_COLUMNS if subdeciles or c != "model_subdecile"]
    return binned.select(*cols, *carry)


def campaign_report(
    features: DataFrame,
    model: ScoringModel = FIXED_MODEL,
    clip_features: bool = False,
    subdeciles: bool = True,
) -> DataFrame:
    """Scores, deciles, sub-deciles, shares, tier and the row's own label."""
    scored = score_customers(features, model, clip_features, carry=[LABEL], subdeciles=subdeciles)
    cols = [c for c in REPORT_COLUMNS if subdeciles or c != "model_subdecile"]
    return scored.withColumn("campaign_tier", campaign_tier("model_decile")).select(*cols)


# ---------------------------------------------------------------- exact means


def _mean_of_rounded(col: Column | str, digits: int) -> Column:
    """Exact mean of values rounded to ``digits`` places (NULL when there are none)."""
    c = F.col(col) if isinstance(col, str) else col
    scale = 10**digits
    units = F.sum(F.round(c * F.lit(float(scale))).cast("long"))
    return safe_divide(units, F.count(c) * F.lit(scale))


def _mean_share(col: str) -> Column:
    return _mean_of_rounded(col, 1)


def _mean_score(col: str = "predicted_score") -> Column:
    return _mean_of_rounded(col, 6)


# ---------------------------------------------------------------- per-decile figures


def decile_profile(scored: DataFrame) -> DataFrame:
    """Per decile: customers, mean score and mean driver shares, to 3 dp."""
    return (
        scored.where(F.col("model_decile").isNotNull())
        .groupBy("model_decile")
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            round_half_even(_mean_score(), 3).alias("avg_score"),
            round_half_even(_mean_share("base_score_contribution_pct"), 3).alias(
                "avg_base_contrib"
            ),
            round_half_even(_mean_share("recent_behavior_contribution_pct"), 3).alias(
                "avg_recency_contrib"
            ),
            round_half_even(_mean_share("momentum_contribution_pct"), 3).alias(
                "avg_momentum_contrib"
            ),
        )
        .orderBy("model_decile")
    )


def subdecile_profile(scored: DataFrame) -> DataFrame:
    """Per sub-decile: customers and the score range, best sub-decile first.

    Sub-decile ``d_1`` must hold the highest scores of decile ``d``, and score
    ranges of different sub-deciles must not overlap.
    """
    suffix = F.split(F.col("model_subdecile"), "_").getItem(1).cast("int")
    return (
        scored.where(F.col("model_subdecile").isNotNull())
        .groupBy("model_decile", "model_subdecile")
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            F.min("predicted_score").alias("min_score"),
            F.max("predicted_score").alias("max_score"),
            F.first(suffix).alias("__suffix"),
        )
        .orderBy("model_decile", "__suffix")
        .drop("__suffix")
    )


def lift_by_decile(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Per decile conversion and lift against the measured population rate.

    ``rows`` carries ``model_decile``, ``predicted_score`` and ``label``; rows
    with a NULL decile are left out of every figure, the baseline included.
    """
    per = (
        rows.where(F.col("model_decile").isNotNull())
        .groupBy("model_decile")
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            F.sum(F.col(label).cast("long")).alias("n_converters"),
            _mean_score().alias("avg_predicted_score"),
        )
    )
    everything = Window.partitionBy()
    population = safe_divide(
        F.sum("n_converters").over(everything), F.sum("n_customers").over(everything)
    )
    conversion = safe_divide(F.col("n_converters"), F.col("n_customers"))
    return (
        per.withColumn("population_rate", population)
        .withColumn("conversion_rate", conversion)
        .withColumn(
            "lift_vs_baseline",
            F.when(F.col("population_rate") == 0, F.lit(None).cast("double")).otherwise(
                safe_divide(F.col("conversion_rate"), F.col("population_rate"))
            ),
        )
        .select(
            "model_decile",
            "n_customers",
            "n_converters",
            "avg_predicted_score",
            "conversion_rate",
            "lift_vs_baseline",
            "population_rate",
        )
        .orderBy("model_decile")
    )


def formatted_lift_table(lift_table: DataFrame) -> DataFrame:
    """The lift table as display text: rates as percentages, lift as a multiplier."""
    return lift_table.select(
        "model_decile",
        "n_customers",
        "n_converters",
        F.format_string("%.4f", F.col("avg_predicted_score")).alias("avg_predicted_score"),
        percent("conversion_rate").alias("conversion_rate"),
        multiplier("lift_vs_baseline").alias("lift_vs_baseline"),
        percent("population_rate").alias("population_rate"),
    )


def lift_headline(lift_table: DataFrame) -> DataFrame:
    """Decile 1's converter share, rate and lift, with the population rate."""
    d1 = F.col("model_decile") == 1
    return lift_table.agg(
        safe_divide(
            F.sum(F.when(d1, F.col("n_converters"))), F.sum("n_converters")
        ).alias("decile_1_converter_share"),
        F.max(F.when(d1, F.col("conversion_rate"))).alias("decile_1_conversion_rate"),
        F.max("population_rate").alias("population_rate"),
        F.max(F.when(d1, F.col("lift_vs_baseline"))).alias("decile_1_lift"),
    ).select(
        F.when(
            F.col("decile_1_conversion_rate").isNotNull(), F.col("decile_1_converter_share")
        ).alias("decile_1_converter_share"),
        "decile_1_conversion_rate",
        "population_rate",
        "decile_1_lift",
    )


def lift_bands(report: DataFrame, baseline: float = PLANNING_BASELINE) -> DataFrame:
    """Per decile conversion rate against a fixed baseline, with its band."""
    per = (
        report.where(F.col("model_decile").isNotNull())
        .groupBy("model_decile")
        .agg(F.avg(F.col(LABEL).cast("double")).alias("conversion_rate"))
    )
    ratio = lift_ratio(F.col("conversion_rate"), baseline)
    return (
        per.withColumn("lift_ratio", ratio)
        .withColumn("lift_band", lift_band(F.col("lift_ratio")))
        .orderBy("model_decile")
    )


def decile_conversion(report: DataFrame, baseline: float = PLANNING_BASELINE) -> DataFrame:
    """Per decile conversion, the overall rate (all rows) and lift against a fixed baseline."""
    per = report.groupBy("model_decile").agg(
        F.sum(F.col(LABEL).cast("long")).alias("s"),
        F.count(F.col(LABEL)).alias("c"),
    )
    everything = Window.partitionBy()
    overall = safe_divide(F.sum("s").over(everything), F.sum("c").over(everything))
    ratio = lift_ratio(F.col("conversion_rate"), baseline)
    return (
        per.withColumn("overall_rate", overall)
        .where(F.col("model_decile").isNotNull())
        .withColumn("conversion_rate", safe_divide(F.col("s"), F.col("c")))
        .withColumn("lift_ratio", ratio)
        .withColumn("lift_band", lift_band(F.col("lift_ratio")))
        .select("model_decile", "conversion_rate", "overall_rate", "lift_ratio", "lift_band")
        .orderBy("model_decile")
    )


# ---------------------------------------------------------------- tiers


def _tier_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(name, i + 1) for i, name in enumerate(TIER_NAMES)],
        T.StructType(
            [
                T.StructField("campaign_tier", T.StringType(), False),
                T.StructField("tier_rank", T.IntegerType(), False),
            ]
        ),
    )


def tier_order(report: DataFrame) -> DataFrame:
    """Distinct tiers present, ranked in business order rather than by name."""
    return (
        report.where(F.col("campaign_tier").isNotNull())
        .select("campaign_tier")
        .distinct()
        .withColumn("tier_rank", tier_rank("campaign_tier"))
        .orderBy("tier_rank")
    )


def tier_summary(report: DataFrame, baseline: float = PLANNING_BASELINE) -> DataFrame:
    """Per non-empty tier: size, converters, rate, lift band and mean shares."""
    per = (
        report.where(F.col("campaign_tier").isNotNull())
        .groupBy("campaign_tier")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.coalesce(F.sum(F.col(LABEL).cast("long")), F.lit(0)).alias("converters"),
            F.avg(F.col(LABEL).cast("double")).alias("conversion_rate"),
            _mean_share("base_score_contribution_pct").alias("avg_health"),
            _mean_share("recent_behavior_contribution_pct").alias("avg_seasonal"),
            _mean_share("momentum_contribution_pct").alias("avg_activity"),
        )
    )
    ratio = lift_ratio(F.col("conversion_rate"), baseline)
    return (
        per.withColumn("tier_rank", tier_rank("campaign_tier"))
        .withColumn("lift_ratio", ratio)
        .withColumn("lift_band", lift_band(F.col("lift_ratio")))
        .select(
            "campaign_tier",
            "tier_rank",
            "customers",
            "converters",
            "conversion_rate",
            "lift_ratio",
            "lift_band",
            "avg_health",
            "avg_seasonal",
            "avg_activity",
        )
        .orderBy("tier_rank")
    )


def driver_mix(report: DataFrame, by: str = "tier") -> DataFrame:
    """Mean driver shares per tier (all four listed, NULL for an empty one) or per decile."""
    if by == "decile":
        return (
            report.where(F.col("model_decile").isNotNull())
            .groupBy("model_decile")
            .agg(*[_mean_share(c).alias(c) for c in SHARE_COLS])
            .orderBy("model_decile")
        )
    per = (
        report.where(F.col("campaign_tier").isNotNull())
        .groupBy("campaign_tier")
        .agg(*[_mean_share(c).alias(c) for c in SHARE_COLS])
    )
    return (
        _tier_table(report.sparkSession)
        .join(per, "campaign_tier", "left")
        .select("campaign_tier", "tier_rank", *SHARE_COLS)
        .orderBy("tier_rank")
    )


# ---------------------------------------------------------------- headline cards


def campaign_kpis(report: DataFrame) -> DataFrame:
    """Customers scored, decile-1 size and share, and its mean score over the overall mean."""
    d1 = F.col("model_decile") == 1
    agg = report.agg(
        F.count(F.lit(1)).alias("customers_scored"),
        F.count_if(d1).alias("priority_customers"),
        F.avg(F.when(d1, F.col("predicted_score"))).alias("m1"),
        F.avg("predicted_score").alias("m"),
    )
    return agg.select(
        "customers_scored",
        "priority_customers",
        safe_divide(F.col("priority_customers"), F.col("customers_scored")).alias(
            "priority_share"
        ),
        F.when(F.col("m").isNull() | (F.col("m") <= 0), F.lit(0.0))
        .when(F.col("m1").isNull(), F.lit(None).cast("double"))
        .otherwise(F.col("m1") / F.col("m"))
        .alias("score_lift"),
    )


def top_tier_driver(report: DataFrame) -> DataFrame:
    """Name and mean value of decile 1's largest driver share (ties: base, seasonal, momentum)."""
    d1 = report.where(F.col("model_decile") == 1)
    means = d1.agg(*[_mean_share(SHARE_COLUMNS[g]).alias(g) for g in GROUP_ORDER])
    best = F.greatest(*[F.col(g) for g in GROUP_ORDER])
    name = None
    for g in GROUP_ORDER:
        cond = F.col(g) == best
        name = (
            F.when(cond, F.lit(DRIVER_LABELS[g]))
            if name is None
            else name.when(cond, F.lit(DRIVER_LABELS[g]))
        )
    return means.select(name.alias("driver_name"), best.alias("driver_value"))


def budget_efficiency(
    report: DataFrame,
    tiers: Sequence[str] = ("Priority", "High Reach", "Broad Reach"),
    quantile: float = 0.8,
) -> DataFrame:
    """List share of the chosen tiers, their reach of high scorers, and the Suppress tier."""
    q, _ = exact_quantiles(report, ["predicted_score"], [quantile])
    t = q["predicted_score"][quantile]
    in_tiers = F.col("campaign_tier").isin(*tiers)
    if t is None:
        high = F.lit(False)
    else:
        high = F.col("predicted_score") >= F.lit(float(t))
    agg = report.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(in_tiers).alias("in_tiers"),
        F.count_if(in_tiers & high).alias("reached"),
        F.count_if(high).alias("high"),
        F.count_if(F.col("campaign_tier") == "Suppress").alias("suppress_count"),
    )
    return agg.select(
        (F.lit(100.0) * safe_divide(F.col("in_tiers"), F.col("n"))).alias("top_tiers_list_pct"),
        F.when(F.col("high") == 0, F.lit(0.0))
        .otherwise(F.lit(100.0) * safe_divide(F.col("reached"), F.col("high")))
        .alias("buyer_capture_pct"),
        F.col("suppress_count").cast("long").alias("suppress_count"),
        (F.lit(100.0) * safe_divide(F.col("suppress_count"), F.col("n"))).alias("suppress_pct"),
    )


# ---------------------------------------------------------------- segments and exports


def dominant_driver_filter(report: DataFrame, driver: str = "seasonal") -> DataFrame:
    """Rows whose chosen driver's share is at least each of the other two (ties pass)."""
    chosen = F.col(SHARE_COLUMNS[driver])
    cond = chosen.isNotNull()
    for g in GROUP_ORDER:
        if g != driver:
            other = F.col(SHARE_COLUMNS[g])
            cond = cond & other.isNotNull() & (chosen >= other)
    return report.where(cond)


def segment_condition(
    tiers: Sequence[str] = ("Priority", "High Reach"),
    driver: str | None = None,
    min_score: float | None = None,
) -> Column:
    """Rows in the tiers (empty means any), led by ``driver``, scoring ``min_score`` or more.

    ``min_score`` defaults to the smallest score in the file; every scored row
    reaches it, so the default only drops rows without a score.
    """
    cond = F.col("predicted_score").isNotNull()
    if tiers:
        cond = cond & F.col("campaign_tier").isin(*tiers)
    if driver is not None:
        chosen = F.col(SHARE_COLUMNS[driver])
        cond = cond & chosen.isNotNull()
        for g in GROUP_ORDER:
            if g != driver:
                other = F.col(SHARE_COLUMNS[g])
                cond = cond & other.isNotNull() & (chosen >= other)
    if min_score is not None:
        cond = cond & (F.col("predicted_score") >= F.lit(float(min_score)))
    return F.coalesce(cond, F.lit(False))


def segment_filter(
    report: DataFrame,
    tiers: Sequence[str] = ("Priority", "High Reach"),
    driver: str | None = None,
    min_score: float | None = None,
) -> DataFrame:
    """The customer explorer: eight relabelled columns, best score first."""
    rows = report.where(segment_condition(tiers, driver, min_score))
    return rows.select(*[F.col(s).alias(o) for s, o, _ in EXPLORER_COLUMNS]).orderBy(
        F.col("propensity_score").desc(), F.col("customer_id")
    )


def segment_summary(
    report: DataFrame,
    tiers: Sequence[str] = ("Priority", "High Reach"),
    driver: str | None = None,
    min_score: float | None = None,
) -> DataFrame:
    """Segment size and mean shares, with the whole file's score range, in one pass."""
    cond = segment_condition(tiers, driver, min_score)
    return report.agg(
        F.count_if(cond).cast("long").alias("n_rows"),
        _mean_of_rounded(F.when(cond, F.col("base_score_contribution_pct")), 1).alias(
            "avg_health"
        ),
        _mean_of_rounded(F.when(cond, F.col("recent_behavior_contribution_pct")), 1).alias(
            "avg_seasonal"
        ),
        _mean_of_rounded(F.when(cond, F.col("momentum_contribution_pct")), 1).alias(
            "avg_activity"
        ),
        F.min("predicted_score").alias("min_score"),
        F.max("predicted_score").alias("max_score"),
    )


def scored_export(report: DataFrame) -> DataFrame:
    """The eight-column scored deliverable with business column names."""
    return report.select(*[F.col(s).alias(o) for s, o, _ in EXPORT_COLUMNS])


def _ranked_order() -> list[Column]:
    return [
        F.col("model_decile").asc_nulls_last(),
        F.col("predicted_score").desc_nulls_last(),
        F.col("customer_id").asc(),
    ]


def ranked_customers(scored: DataFrame) -> DataFrame:
    """Every scored row with its 1-based list position: best decile, then highest score."""
    rows = scored.select("customer_id", "model_decile", "predicted_score")
    return with_positions(rows, _ranked_order(), "list_position")


def top_customers(report: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` rows of the scored export in ranked order (a top-k, not a sort)."""
    top = report.orderBy(*_ranked_order()).limit(n)
    return scored_export(top)


# ---------------------------------------------------------------- outcomes


def outcome_per_customer(outcomes: DataFrame) -> DataFrame:
    """One observed outcome per customer: the largest recorded value."""
    return outcomes.groupBy("customer_id").agg(F.max(LABEL).alias(LABEL))


def join_outcomes(scored: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Scored rows that have an outcome, with it (inner join; ids compared exactly)."""
    return scored.select("customer_id", "model_decile", "predicted_score").join(
        outcome_per_customer(outcomes), "customer_id", "inner"
    )


def attach_outcomes(scored: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every scored row with its outcome, NULL where none was recorded."""
    return scored.select("customer_id", "model_decile", "predicted_score").join(
        outcome_per_customer(outcomes), "customer_id", "left"
    )


def validate_campaign(scored: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per-decile conversion and lift of the scores against observed outcomes."""
    joined = join_outcomes(scored.where(F.col("model_decile").isNotNull()), outcomes)
    return lift_by_decile(joined, LABEL)


def send_list(
    report: DataFrame,
    suppressed_ids: DataFrame,
    tiers: Sequence[str] = ("Priority", "High Reach"),
    id_col: str = "customer_id",
) -> DataFrame:
    """The final send list: chosen tiers of the scored file, minus suppressed customers.

    Deciles, sub-deciles and tiers come from scoring everyone first; the
    suppression is applied afterwards with an anti join (ids compared exactly),
    so removing customers never shifts anyone's decile.
    """
    kept = report.where(F.col("campaign_tier").isin(*tiers))
    return kept.join(suppressed_ids.select(id_col).distinct(), id_col, "left_anti").select(
        id_col,
        "predicted_score",
        "model_decile",
        "model_subdecile",
        "campaign_tier",
        *SHARE_COLS,
    )
