"""Test that jobs minimize shuffles of large tables and that per-task load stays bounded as tables grow."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from casemart import workspace
from casemart.operators import screening, sites
from casemart.operators.changes import merge_changes, winning_changes
from casemart.operators.history import build_version_history, end_of_day_versions
from casemart.plans.changes.incremental import incremental_star_refresh
from casemart.plans.models.curves import growth_curve_fit
from casemart.plans.models.nowcast import build_reporting_triangle
from casemart.queries import all_queries
from casemart.schemas import SITE_KEY
from casemart.sources.lake import read_changes, read_observations
from casemart.sources.warehouse import Warehouse
from tests.lakes import change, country, day, make_df, report, write_lake
from tests.plans import measure_shuffle_sizes

SERIES_QUERIES = [
    "case_spikes",
    "repair_falling_counts",
    "latest_site_reports",
    "growth_curve_fit",
    "reporting_gaps",
    "curve_shape_clusters",
    "national_monthly_ranking",
    "similar_country_curves",
    "doubling_times",
    "outbreak_milestones",
    "case_centre_track",
    "weekly_case_forecast",
    "frozen_counts",
    "site_new_cases",
]


@pytest.fixture(scope="module")
def barely_changed_lake(tmp_path_factory) -> str:
    """Create a lake with 2,000 reports across 20 sites and a change log that affects three reports."""
    reports = [
        report(uuid, uuid // 20, uuid + 1, lat_=float(uuid % 20))
        for uuid in range(2000)
    ]
    change_log = [
        change(1, "update", report(5)),
        change(2, "delete", report(6)),
        change(3, "update", report(7), at=101),
    ]
    lake_dir = tmp_path_factory.mktemp("barely_changed")
    return write_lake(
        lake_dir,
        observations=reports,
        observation_changes=change_log,
        countries=[country()],
    )


@pytest.mark.parametrize("words", [1, screening.FILTER_WORDS])
def test_prefiltered_joins_match_plain_joins_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(screening, "FILTER_WORDS", words)
    large_df = spark.range(-300, 300).select(
        F.nullif(F.col("id") % 200, F.lit(7)).alias("key"), "id"
    )
    small_df = spark.range(120).select(
        F.nullif(F.col("id") % 90 * 5 - 100, F.lit(0)).alias("key"),
        F.col("id").alias("n"),
    )
    joins = {
        "left": screening.left_join_few,
        "left_semi": screening.with_keys,
        "left_anti": screening.without_keys,
    }
    for how, join in joins.items():
        assert Counter(join(large_df, small_df, "key").collect()) == Counter(
            large_df.join(small_df, "key", how).collect()
        )


def test_unchanged_facts_are_rewritten_without_a_shuffle(
    spark, barely_changed_lake, like_a_cluster, monkeypatch
):
    shuffle_sizes = []
    monkeypatch.setattr(
        Warehouse,
        "replace_partitions",
        lambda self, name, df: shuffle_sizes.extend(measure_shuffle_sizes(df)),
    )
    incremental_star_refresh(spark, barely_changed_lake)
    assert max(size.rows for size in shuffle_sizes) == 3


def test_partitioned_write_uses_concurrent_writers_and_restores_config(
    spark, barely_changed_lake, monkeypatch
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_save = DataFrameWriter.saveAsTable
    recorded_values = []

    def save_spy(writer, name, **options):
        if options["partitionBy"]:
            recorded_values.append(spark.conf.get(config_key))
        original_save(writer, name, **options)

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", save_spy)
    incremental_star_refresh(spark, barely_changed_lake)
    assert (recorded_values, spark.conf.get(config_key)) == (["32"], "0")


def test_applying_changes_shuffles_only_the_changed_reports(
    spark, barely_changed_lake, like_a_cluster
):
    latest_changes_df = winning_changes(read_changes(spark, barely_changed_lake))
    merged_df = merge_changes(
        read_observations(spark, barely_changed_lake), latest_changes_df
    )
    assert max(size.rows for size in measure_shuffle_sizes(merged_df)) == 3
    assert merged_df.count() == 1999


def test_history_shuffles_only_the_changed_reports(
    spark, barely_changed_lake, like_a_cluster
):
    versions_df = build_version_history(
        read_observations(spark, barely_changed_lake),
        read_changes(spark, barely_changed_lake),
    )
    assert max(size.rows for size in measure_shuffle_sizes(versions_df)) == 3
    assert versions_df.count() == 2002


def test_reporting_triangle_shuffles_the_reports_once(
    spark, barely_changed_lake, like_a_cluster
):
    changes_df = read_changes(spark, barely_changed_lake)
    versions_df = end_of_day_versions(
        read_observations(spark, barely_changed_lake), changes_df
    )
    triangle_df = build_reporting_triangle(
        versions_df, day(100).date(), day(101).date(), ages=14
    )
    assert [
        size.rows for size in measure_shuffle_sizes(triangle_df) if size.rows > 3
    ] == [2002]


def test_skewed_site_is_preaggregated_before_shuffle_and_no_site_is_split(
    spark, monkeypatch
):
    monkeypatch.setattr(sites, "REPORTS_PER_TASK", 100)
    skewed_reports = [
        report(uuid, uuid % 2, lat_=-0.0 if uuid % 3 else 0.0) for uuid in range(1000)
    ]
    other_reports = [report(1000 + i, i % 3, lat_=1.0 + i % 10) for i in range(60)]
    reports_df = make_df(
        spark, "observations", skewed_reports + other_reports
    ).coalesce(2)
    max_uuid = F.max("uuid").alias("uuid")
    site_aggs = [F.count("*"), F.sum("uuid")]
    actual_df = (
        sites.aggregate_by_site(reports_df, ["report_date"], max_uuid)
        .groupBy(*sites.GROUPED_SITE)
        .agg(*site_aggs)
    )
    expected_df = (
        reports_df.groupBy(*SITE_KEY, "report_date")
        .agg(max_uuid)
        .groupBy(*SITE_KEY)
        .agg(*site_aggs)
    )
    assert max(size.rows for size in measure_shuffle_sizes(actual_df)) == len(
        other_reports
    )
    assert sorted(actual_df.drop(sites.SITE_GROUP).collect()) == sorted(
        expected_df.collect()
    )


@pytest.mark.parametrize("name", SERIES_QUERIES)
def test_reports_are_shuffled_once_with_partition_count_scaled_to_input(
    spark, barely_changed_lake, monkeypatch, name
):
    shuffle_sizes = []
    original_store = workspace._store

    def store_spy(df, scope):
        shuffle_sizes.extend(measure_shuffle_sizes(df))
        return original_store(df, scope)

    monkeypatch.setattr(workspace, "_store", store_spy)
    monkeypatch.setattr(sites, "REPORTS_PER_TASK", 200)
    result_df = all_queries()[name](spark, barely_changed_lake)
    shuffle_sizes.extend(measure_shuffle_sizes(result_df))
    assert [size for size in shuffle_sizes if size.rows > 1000] == [
        (2000, max(10, spark.sparkContext.defaultParallelism))
    ]


def test_curve_fit_reuses_partitioning_of_readings(
    spark, barely_changed_lake, monkeypatch
):
    monkeypatch.setattr(sites, "REPORTS_PER_TASK", 200)
    num_partitions = max(10, spark.sparkContext.defaultParallelism)
    fits_df = growth_curve_fit(spark, barely_changed_lake)
    assert [size for size in measure_shuffle_sizes(fits_df) if size.rows] == [
        (2000, num_partitions)
    ]
    assert fits_df.rdd.getNumPartitions() == num_partitions
    actual = sorted(fits_df.select("lat_", "readings", "peak_confirmed").collect())
    assert actual == [(site, 100, 1981 + site) for site in range(20)]
