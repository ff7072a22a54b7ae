"""Holdout evaluation: top-decile lift, decile table, exact ROC AUC and the
classification report. Inputs are DataFrames of (score, label) rows; nothing
is collected except a handful of decile edges and counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.functions.numeric import safe_divide
from tierwise.operators.binning import with_deciles
from tierwise.operators.ranking import ranked_values
from tierwise.operators.scoring import LABEL


def holdout_deciles(scored: DataFrame, score_col: str = "score") -> DataFrame:
    """Exact value-based deciles of unrounded holdout scores (column ``decile``)."""
    return with_deciles(
        scored, score_col, "decile", subdecile_col=None, rounded_probability=False
    )


def top_decile_lift(binned: DataFrame, label: str = LABEL) -> DataFrame:
    """Converter concentration in decile 1 against the holdout's own rate."""
    y = F.col(label).cast("long")
    d1 = F.col("decile") == 1
    agg = binned.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(y).alias("conv"),
        F.count_if(d1).alias("d1_rows"),
        F.sum(F.when(d1, y)).alias("d1_conv"),
    )
    pop = safe_divide(F.col("conv"), F.col("rows"))
    d1_rate = F.when(F.col("d1_rows") > 0, safe_divide(F.coalesce(F.col("d1_conv"), F.lit(0)), F.col("d1_rows")))
    return agg.select(
        F.when(F.col("conv") > 0, safe_divide(F.coalesce(F.col("d1_conv"), F.lit(0)), F.col("conv"))).alias(
            "decile_1_converter_share"
        ),
        d1_rate.alias("decile_1_conversion_rate"),
        pop.alias("population_conversion_rate"),
        F.when(pop == 0, F.lit(0.0)).otherwise(d1_rate / pop).alias("lift_multiplier"),
    )


def holdout_decile_table(binned: DataFrame, label: str = LABEL) -> DataFrame:
    """Per non-empty decile: customers, converters and rate, decile 1 first."""
    return (
        binned.where(F.col("decile").isNotNull())
        .groupBy("decile")
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            F.sum(F.col(label).cast("long")).alias("n_converters"),
        )
        .withColumn("conversion_rate", safe_divide(F.col("n_converters"), F.col("n_customers")))
        .orderBy("decile")
    )


# Bucket width for probability scores when every distinct score must be ranked.
AUC_GRID = 1.0 / 65536


def roc_auc(
    scored: DataFrame, score_col: str = "score", label: str = LABEL, probabilities: bool = True
) -> DataFrame:
    """Exact area under the ROC curve; tied scores count one half.

    AUC = sum over positives of (negatives scoring lower + half the negatives
    scoring the same) / (positives * negatives), from one histogram of scores
    with exact running counts of negatives. The sum is kept in exact integers
    (twice the count, as a 38-digit decimal) until the final division.
    Probability scores are bucketed on a fine fixed grid, so each window
    partition only holds scores within 1/65536 of each other.
    """
    rows = scored.where(F.col(score_col).isNotNull() & F.col(label).isNotNull())
    y = F.col(label)
    ranked = ranked_values(
        rows,
        [score_col],
        weights={"pos": (y == 1).cast("long"), "neg": (y == 0).cast("long")},
        grid={score_col: AUC_GRID} if probabilities else None,
    )
    frame = ranked.frame
    dec = "decimal(38,0)"
    twice = F.col("pos").cast(dec) * (
        F.lit(2).cast(dec) * F.col("neg_below").cast(dec) + F.col("neg").cast(dec)
    )
    agg = frame.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("n_neg"),
        F.sum(twice).alias("twice"),
    )
    denom = F.col("n_pos").cast("double") * F.col("n_neg").cast("double") * F.lit(2.0)
    result = agg.select(
        "n_pos",
        "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("twice").cast("double") / denom)
        .alias("auc"),
    )
    # One row, computed while the histogram is still cached.
    row = result.first()
    ranked.unpersist()
    return scored.sparkSession.createDataFrame([row], result.schema)


def _zdiv(a: Column, b: Column) -> Column:
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b.cast("double"))


def classification_report(
    rows: DataFrame, label: str = LABEL, prediction: str = "predicted_class"
) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means.

    A zero denominator gives 0. Rows: '0', '1', 'accuracy', 'macro avg',
    'weighted avg'.
    """
    y, p = F.col(label), F.col(prediction)
    agg = rows.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(p == k).alias(f"pred{k}") for k in (0, 1)],
        *[F.count_if(y == k).alias(f"sup{k}") for k in (0, 1)],
        *[F.count_if((y == k) & (p == k)).alias(f"hit{k}") for k in (0, 1)],
    )
    metrics = {}
    for k in (0, 1):
        prec = _zdiv(F.col(f"hit{k}"), F.col(f"pred{k}"))
        rec = _zdiv(F.col(f"hit{k}"), F.col(f"sup{k}"))
        metrics[k] = (prec, rec)
    cols = {}
    for k in (0, 1):
        prec, rec = metrics[k]
        cols[f"p{k}"] = prec
        cols[f"r{k}"] = rec
    with_pr = agg.withColumns(cols)
    f1 = {k: _zdiv(F.lit(2.0) * F.col(f"p{k}") * F.col(f"r{k}"), F.col(f"p{k}") + F.col(f"r{k}")) for k in (0, 1)}
    with_f1 = with_pr.withColumns({f"f{k}": f1[k] for k in (0, 1)}).withColumn(
        "acc", _zdiv(F.col("hit0") + F.col("hit1"), F.col("total"))
    )

    def weighted(m: str) -> Column:
        return _zdiv(
            F.col(f"{m}0") * F.col("sup0") + F.col(f"{m}1") * F.col("sup1"), F.col("total")
        )

    null = F.lit(None).cast("double")
    parts = [
        F.struct(F.lit("0").alias("label"), F.col("p0").alias("precision"), F.col("r0").alias("recall"), F.col("f0").alias("f1_score"), F.col("sup0").cast("long").alias("support")),
        F.struct(F.lit("1").alias("label"), F.col("p1").alias("precision"), F.col("r1").alias("recall"), F.col("f1").alias("f1_score"), F.col("sup1").cast("long").alias("support")),
        F.struct(F.lit("accuracy").alias("label"), null.alias("precision"), null.alias("recall"), F.col("acc").alias("f1_score"), F.col("total").cast("long").alias("support")),
        F.struct(
            F.lit("macro avg").alias("label"),
            ((F.col("p0") + F.col("p1")) / 2).alias("precision"),
            ((F.col("r0") + F.col("r1")) / 2).alias("recall"),
            ((F.col("f0") + F.col("f1")) / 2).alias("f1_score"),
            F.col("total").cast("long").alias("support"),
        ),
        F.struct(
            F.lit("weighted avg").alias("label"),
            weighted("p").alias("precision"),
            weighted("r").alias("recall"),
            weighted("f").alias("f1_score"),
            F.col("total").cast("long").alias("support"),
        ),
    ]
    return with_f1.select(F.explode(F.array(*parts)).alias("m")).select("m.*")
