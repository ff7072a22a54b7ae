"""Campaign report jobs: every dashboard figure as a DataFrame.

Each job scores the feature file (see ``plans.scoring.report``) and aggregates
the campaign report. A dashboard that shows many of them should build the
report once, ``persist()`` it, and call the ``operators.campaign`` functions on
it directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tierwise.operators import campaign
from tierwise.plans.scoring import report


def lift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample per-decile conversion and lift, using each row's own label."""
    return campaign.lift_by_decile(report(spark, data_dir, subdeciles=False))


def lift_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign.lift_headline(lift_table(spark, data_dir))


def decile_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign.decile_conversion(report(spark, data_dir, subdeciles=False))


def lift_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign.lift_bands(report(spark, data_dir, subdeciles=False))


def tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign.tier_summary(report(spark, data_dir, subdeciles=False))


def driver_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign.driver_mix(report(spark, data_dir, subdeciles=False))


def tier_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign.tier_order(report(spark, data_dir, subdeciles=False))


def campaign_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign.campaign_kpis(report(spark, data_dir, subdeciles=False))


def top_tier_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign.top_tier_driver(report(spark, data_dir, subdeciles=False))


def budget_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign.budget_efficiency(report(spark, data_dir, subdeciles=False))


def dominant_driver_filter(spark: SparkSession, data_dir: str, driver: str = "seasonal") -> DataFrame:
    """Customers led by one driver."""
    return campaign.dominant_driver_filter(report(spark, data_dir), driver)


def segment_filter(
    spark: SparkSession,
    data_dir: str,
    tiers: Sequence[str] = ("Priority", "High Reach"),
    driver: str | None = None,
    min_score: float | None = None,
) -> DataFrame:
    """The customer explorer: customers of some tiers, led by one driver, from a score up."""
    return campaign.segment_filter(report(spark, data_dir), tiers, driver, min_score)


def segment_summary(
    spark: SparkSession,
    data_dir: str,
    tiers: Sequence[str] = ("Priority", "High Reach"),
    driver: str | None = None,
    min_score: float | None = None,
) -> DataFrame:
    """Size and mean shares of the customers that the explorer shows with these filters."""
    return campaign.segment_summary(report(spark, data_dir, subdeciles=False), tiers, driver, min_score)


def send_list(
    spark: SparkSession,
    data_dir: str,
    suppressed_ids: DataFrame,
    tiers: Sequence[str] = ("Priority", "High Reach"),
) -> DataFrame:
    """Score everyone, keep ``tiers``, then drop the suppressed customer ids."""
    return campaign.send_list(report(spark, data_dir), suppressed_ids, tiers)
