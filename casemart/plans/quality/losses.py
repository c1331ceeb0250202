"""Reconciliation of rows dropped by the warehouse refresh, and the unmatched country names responsible."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.dates import report_day
from casemart.functions.numbers import any_nonzero, is_number, total
from casemart.operators.star import has_cases
from casemart.schemas import SITE_KEY
from casemart.sources.lake import read_countries, read_observations


def refresh_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily source row counts with the rows that are dropped or loaded into the fact table."""
    is_empty = ~has_cases().eqNullSafe(True)
    daily_counts = (
        read_observations(spark, data_dir)
        .groupBy(report_day(), "country")
        .agg(
            F.count("*").alias("reports"),
            F.count_if(is_empty).alias("empty"),
            F.count_if(is_empty & any_nonzero("recovered")).alias("recovered_only"),
            F.count_if(~is_empty & ~(is_number("lat_") & is_number("long_"))).alias(
                "unplaced"
            ),
        )
    )
    known_names = read_countries(spark, data_dir).select(
        "country", F.lit(True).alias("known")
    )
    is_matched = F.col("known").isNotNull()
    non_empty_count = F.col("reports") - F.col("empty")
    return (
        daily_counts.join(known_names, "country", "left")
        .groupBy("report_day")
        .agg(
            total("reports").alias("source_rows"),
            total("empty").alias("dropped_empty"),
            total(F.when(~is_matched, non_empty_count)).alias("dropped_unmatched"),
            total(F.when(is_matched, non_empty_count)).alias("facts"),
            total("recovered_only").alias("recovered_only"),
            total(F.when(is_matched, F.col("unplaced"))).alias("facts_unplaced"),
        )
    )


def country_join_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched join keys from both sides: reported names with no country, and countries with no reports."""
    site_stats = (
        read_observations(spark, data_dir)
        .groupBy(*SITE_KEY)
        .agg(
            F.count("*").alias("reports"),
            F.count_if(has_cases()).alias("facts"),
            F.max("confirmed").alias("peak"),
        )
    )
    country_stats = site_stats.groupBy("country").agg(
        F.sum("reports").alias("reports"),
        F.sum("facts").alias("lost_facts"),
        F.sum(F.when(is_number("lat_") & is_number("long_"), F.col("peak"))).alias(
            "lost_confirmed"
        ),
    )
    known_names = read_countries(spark, data_dir).select(
        "country", F.lit(True).alias("known")
    )
    side = F.when(F.col("known").isNull(), "observations").when(
        F.col("reports").isNull(), "countries"
    )
    unmatched = country_stats.join(known_names, "country", "full").filter(
        side.isNotNull()
    )
    return unmatched.select(side.alias("side"), *country_stats.columns).fillna(0)
