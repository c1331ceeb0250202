"""Change auditing and point-in-time history, both of which a full reload would lose."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.numbers import total
from casemart.operators.changes import merge_changes, diff_snapshots, winning_changes
from casemart.operators.history import (
    build_version_history,
    change_days,
    end_of_day_versions,
    expand_as_of_days,
)
from casemart.operators.sites import filter_with_site
from casemart.schemas import COUNT_COLUMNS, SITE_KEY
from casemart.sources.lake import get_output_lake, read_changes, read_observations


def compare_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the reports added, removed or changed between two snapshots of the observations."""
    return diff_snapshots(old, new, "uuid").select(
        "uuid",
        "difference",
        F.array_join("changed_columns", ",").alias("changed_columns"),
        F.col("old.confirmed").alias("old_confirmed"),
        F.col("new.confirmed").alias("new_confirmed"),
    )


def snapshot_diff(
    spark: SparkSession, data_dir: str, new_data_dir: str | None = None
) -> DataFrame:
    """Diff the lake's snapshot against ``new_data_dir``, or by default against the result of applying its change log."""
    old = read_observations(spark, data_dir)
    if new_data_dir:
        return compare_snapshots(old, read_observations(spark, new_data_dir))
    return compare_snapshots(
        old, merge_changes(old, winning_changes(read_changes(spark, data_dir)))
    )


def observation_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every version of every report with its validity period (SCD Type 2), and return the stored table."""
    versions = build_version_history(
        read_observations(spark, data_dir), read_changes(spark, data_dir)
    )
    is_current = F.col("valid_to").isNull().alias("is_current")
    history = versions.select(
        "uuid",
        "version_no",
        "valid_from",
        "valid_to",
        is_current,
        "country",
        "report_date",
        *COUNT_COLUMNS
    )
    return get_output_lake(spark, data_dir, out_dir).replace(
        "observation_history", history
    )


def country_totals_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's total as of the end of every day with changes.

    Versions are first aggregated to one peak per site and period, so expanding by day fans out sites, not reports.
    """
    changes = read_changes(spark, data_dir)
    versions = filter_with_site(
        end_of_day_versions(read_observations(spark, data_dir), changes)
    )
    periods = versions.groupBy(*SITE_KEY, "known_from", "known_until").agg(
        F.max("confirmed").alias("peak")
    )
    peaks = (
        expand_as_of_days(periods, change_days(changes))
        .groupBy("known_on", *SITE_KEY)
        .agg(F.max("peak").alias("peak"))
    )
    return peaks.groupBy("known_on", "country").agg(
        F.count("*").alias("sites"), total("peak").alias("confirmed")
    )
