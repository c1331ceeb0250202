"""Report quality checks: rule violations, conflicting versions, reporting gaps, and decreasing or stale counts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemart.functions.columns import any_of, matching_condition_names
from casemart.functions.numbers import is_number, wide
from casemart.operators.series import (
    daily_increments,
    daily_readings,
    dated_reports,
    latest_per_day,
    site_timeline_window,
)
from casemart.operators.sites import GROUPED_SITE, SITE_GROUP, aggregate_by_site
from casemart.schemas import COUNT_COLUMNS, SITE_KEY
from casemart.sources.lake import read_observations


def get_violation_conditions() -> dict[str, Column]:
    """Map each validation rule name to the condition under which an observation violates it."""
    confirmed, deaths, recovered, active = counts = [
        wide(count) for count in COUNT_COLUMNS
    ]
    limits = {"lat_": 90, "long_": 180}
    return {
        "missing_country": F.col("country").isNull() | (F.trim("country") == ""),
        "missing_date": F.col("report_date").isNull(),
        "missing_coordinate": any_of(*[~is_number(axis) for axis in limits]),
        "coordinate_range": any_of(
            *[is_number(axis) & (F.abs(axis) > limit) for axis, limit in limits.items()]
        ),
        "missing_count": any_of(*[count.isNull() for count in counts]),
        "negative_count": any_of(*[count < 0 for count in counts]),
        "outcomes_exceed_cases": deaths + recovered > confirmed,
        "active_mismatch": active != confirmed - deaths - recovered,
    }


def observation_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per observation and violated validation rule."""
    rules = get_violation_conditions()
    invalid_rows = read_observations(spark, data_dir).filter(any_of(*rules.values()))
    return invalid_rows.select(
        "uuid", F.explode(matching_condition_names(rules)).alias("rule_name")
    )


def latest_site_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the latest report per site and day, adding a version count and a conflict flag."""
    version_count = F.count("*")
    conflicts = [
        (F.count(c) > 0) & ((F.count(c) < version_count) | (F.min(c) < F.max(c)))
        for c in COUNT_COLUMNS
    ]
    reports = dated_reports(read_observations(spark, data_dir))
    latest = latest_per_day(
        reports,
        version_count.alias("versions"),
        any_of(*conflicts).alias("conflicting"),
    )
    return latest.drop(SITE_GROUP)


def reporting_gaps(
    spark: SparkSession, data_dir: str, min_silent_days: int = 7
) -> DataFrame:
    """Find gaps of at least ``min_silent_days`` days in each site's reports, including open-ended gaps."""
    reports = dated_reports(read_observations(spark, data_dir))
    end_exclusive = F.date_add(reports.select(F.max("report_day")).scalar(), 1)
    site_days = aggregate_by_site(reports, ["report_day"])
    intervals = site_days.select(
        *SITE_KEY,
        F.col("report_day").alias("last_day"),
        F.lead("report_day").over(site_timeline_window()).alias("next_day")
    )
    gap_days = F.datediff(F.coalesce("next_day", end_exclusive), "last_day") - 1
    return intervals.withColumn("silent_days", gap_days).filter(
        F.col("silent_days") >= min_silent_days
    )


def repair_falling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate downward corrections to earlier readings so that each site's cumulative count is non-decreasing."""
    desc_window = Window.partitionBy(*GROUPED_SITE).orderBy(F.desc("report_day"))
    is_decrease = F.col("confirmed") < F.lead("confirmed").over(desc_window)
    return daily_readings(read_observations(spark, data_dir)).select(
        "uuid",
        "report_day",
        "confirmed",
        F.min("confirmed")
        .over(desc_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("repaired"),
        is_decrease.eqNullSafe(True).alias("is_correction"),
    )


def frozen_counts(
    spark: SparkSession, data_dir: str, min_readings: int = 4, min_catch_up: int = 20
) -> DataFrame:
    """Find runs in which a site repeated the same positive count and then jumped.

    The jump distinguishes a stale feed from a period with no new cases.
    """
    site_window = site_timeline_window()
    readings = daily_increments(read_observations(spark, data_dir)).withColumns(
        {
            "run": F.count_if(F.col("new_confirmed") != 0).over(site_window),
            "next_rise": F.lead("new_confirmed").over(site_window),
        }
    )
    runs = readings.groupBy(*GROUPED_SITE, "confirmed", "run").agg(
        F.min("report_day").alias("first_day"),
        F.max("report_day").alias("last_day"),
        F.count("*").alias("readings"),
        F.max_by("next_rise", "report_day").alias("catch_up"),
    )
    is_frozen = (
        (F.col("confirmed") > 0)
        & (F.col("readings") >= min_readings)
        & (F.col("catch_up") >= min_catch_up)
    )
    return runs.filter(is_frozen).drop("run", SITE_GROUP)
