"""Tests that physical plans remain efficient for large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from casemart import workspace
from casemart.operators.star import get_matched_reports
from casemart.plans.exploration.charts import country_monthly_trend
from casemart.plans.exploration.previews import slice_rows
from casemart.plans.exploration.rankings import (
    location_peaks,
    top_countries,
    top_sites_per_country,
)
from casemart.plans.series.sites import site_new_cases
from casemart.plans.warehouse.modelling import fact_table
from casemart.sources.lake import read_countries, read_observations
from tests.plans import get_physical_plan


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, small_lake):
    pruned_schema = "struct<country:string,lat_:float,long_:float,confirmed:int>"
    assert pruned_schema in get_physical_plan(top_countries(spark, small_lake))
    assert "EqualTo(country,Velmorra)" in get_physical_plan(
        country_monthly_trend(spark, small_lake)
    )


def test_fact_table_uses_broadcast_join_without_shuffle(spark, small_lake):
    plan = get_physical_plan(fact_table(spark, small_lake))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_first_pages_use_top_k_instead_of_global_sort(spark, small_lake):
    plan = get_physical_plan(slice_rows(spark, small_lake))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_top_sites_applies_window_group_limit_before_shuffle(spark, small_lake):
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_sites_per_country(spark, small_lake)
    )


@pytest.mark.parametrize(
    "query", [site_new_cases, location_peaks], ids=lambda query: query.__name__
)
def test_reports_are_partially_aggregated_before_first_shuffle(
    spark, small_lake, query
):
    operators_bottom_up = re.findall(
        r"^\(\d+\) (\w+)", get_physical_plan(query(spark, small_lake)), re.MULTILINE
    )
    assert (
        operators_bottom_up[operators_bottom_up.index("Exchange") - 1]
        == "HashAggregate"
    )


def test_skew_join_is_used_when_country_table_is_too_large_to_broadcast(
    spark, large_lake, configure, monkeypatch
):
    monkeypatch.setattr(workspace, "BROADCAST_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.files.maxPartitionBytes", "1m")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    skewed_join_key = F.when(F.col("uuid") % 3 == 0, "Ostrevane").otherwise(
        F.col("country")
    )
    observations_df = read_observations(spark, large_lake).withColumn(
        "country", skewed_join_key
    )
    joined_df = get_matched_reports(
        observations_df, read_countries(spark, large_lake)
    ).select("uuid")
    joined_df.toArrow()
    assert "SortMergeJoin(skew=true)" in get_physical_plan(joined_df)
