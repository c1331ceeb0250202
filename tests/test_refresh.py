"""Tests for the full load from an in-process embedded database, and for the resulting warehouse."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from casemart.operators.star import FACT_TABLE, DimensionKeyError
from casemart.plans.warehouse import keys
from casemart.plans.warehouse.daily import (
    RUN_LOG,
    PreviousRunMissingError,
    get_daily_control_totals,
    refresh_for_day,
)
from casemart.plans.warehouse.integrity import warehouse_integrity
from casemart.plans.warehouse.reports import get_map_markers, refresh_to_spread_map
from casemart.schemas import SITE_KEY
from casemart.sources.lake import Lake, IncompleteTableError
from casemart.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, assert_star_matches_full_build, select
from tests.failures import fail_on_call
from tests.lakes import country, read_rows, report, write_lake

MONDAY, TUESDAY, WEDNESDAY = (dt.date(2021, 3, day) for day in (1, 2, 3))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.at(spark, str(tmp_path / "the team's warehouse"))


def test_retry_recovers_from_failure_between_table_writes(
    spark, small_lake, awkward_lake, lake, warehouse, monkeypatch
):
    refresh_for_day(MONDAY, Lake(spark, small_lake), lake, warehouse)
    fail_on_call(
        monkeypatch,
        Warehouse,
        "replace",
        lambda _, table_name, *args: table_name == FACT_TABLE,
    )
    refresh_for_day(TUESDAY, Lake(spark, awkward_lake), lake, warehouse)

    assert_star_matches_full_build(warehouse.read, awkward_lake)
    control_totals_sql = """
        SELECT date_id, count(*) AS facts, coalesce(sum(confirmed), 0)::BIGINT AS confirmed_sum FROM facts GROUP BY ALL
    """
    assert_same_rows(
        get_daily_control_totals(warehouse), select(control_totals_sql, awkward_lake)
    )
    attempts = sorted(
        (row["run_day"], row["attempt"], row["outcome"])
        for row in read_rows(lake.root, RUN_LOG)
    )
    assert attempts == [
        (MONDAY, 1, "succeeded"),
        (TUESDAY, 1, "failed"),
        (TUESDAY, 2, "succeeded"),
    ]


def test_refresh_requires_successful_run_for_previous_day(
    spark, tmp_path, empty_lake, lake, warehouse
):
    with pytest.raises(AnalysisException):
        refresh_for_day(MONDAY, Lake(spark, str(tmp_path / "nowhere")), lake, warehouse)
    assert [row["outcome"] for row in read_rows(lake.root, RUN_LOG)] == [
        "failed",
        "failed",
    ]
    source = Lake(spark, empty_lake)
    with pytest.raises(PreviousRunMissingError):
        refresh_for_day(TUESDAY, source, lake, warehouse)
    refresh_for_day(MONDAY, source, lake, warehouse)
    with pytest.raises(PreviousRunMissingError):
        refresh_for_day(WEDNESDAY, source, lake, warehouse)


@pytest.mark.parametrize("data", ["small_lake", "awkward_lake", "empty_lake"])
def test_lossless_location_keys_are_unique_and_preserve_fact_counts(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    locations_df = keys.lossless_location_keys(spark, data_dir)
    expected_sql = "SELECT country, lat_, long_, continent, population, count(*) AS facts FROM facts GROUP BY ALL"
    assert_same_rows(locations_df.drop("location_key"), select(expected_sql, data_dir))
    assert (
        locations_df.select("location_key").dropna().distinct().count()
        == locations_df.count()
    )


@pytest.mark.parametrize(
    "faulty_key", [lambda country, *_: F.col(country), lambda *_: F.concat(*SITE_KEY)]
)
def test_lossless_location_keys_rejects_duplicate_or_null_keys(
    spark, awkward_lake, monkeypatch, faulty_key
):
    monkeypatch.setattr(keys, "exact_location_key", faulty_key)
    with pytest.raises(DimensionKeyError):
        keys.lossless_location_keys(spark, awkward_lake)


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def make_failing_df(spark):
    return spark.range(0, 100, 1, 4).selectExpr(
        "if(id < 90, id, raise_error('connection lost')) AS id"
    )


def test_task_failure_preserves_existing_lake_table(spark, lake, tmp_path):
    lake.replace("numbers", spark.range(5))
    with pytest.raises(PySparkException):
        lake.replace("numbers", make_failing_df(spark))
    assert_same_rows(lake.read("numbers"), spark.range(5))
    assert lake.replace("numbers", lake.read("numbers").filter("id < 2")).count() == 2
    assert [
        spark.read.parquet(str(backup_dir)).count()
        for backup_dir in tmp_path.glob("lake/_replaced/*")
    ] == [5]


@pytest.mark.parametrize("managed", [False, True])
def test_task_failure_preserves_existing_warehouse_table(spark, warehouse, managed):
    warehouse = Warehouse(spark, "managed_numbers") if managed else warehouse
    warehouse.create()
    warehouse.replace("numbers", spark.range(5))
    with pytest.raises(PySparkException):
        warehouse.replace("numbers", make_failing_df(spark))
    assert_same_rows(warehouse.read("numbers"), spark.range(5))
    parity_df = spark.range(3).selectExpr("id", "id % 2 AS parity")
    warehouse.replace("numbers", parity_df, partition_by="parity")
    assert_same_rows(warehouse.read("numbers"), parity_df)
    assert [table.name for table in spark.catalog.listTables(warehouse.database)] == [
        "numbers"
    ]


@pytest.mark.parametrize("leftover", ["", "_temporary/0"])
def test_reading_incomplete_table_raises(lake, tmp_path, leftover):
    (tmp_path / "lake" / "observations.parquet" / leftover).mkdir(parents=True)
    assert not lake.has("observations")
    with pytest.raises(IncompleteTableError):
        lake.read("observations")


def test_map_markers_read_only_latest_refresh_without_modifying_warehouse(
    spark, small_lake, tmp_path
):
    reports = [
        report(1, 0, 5),
        report(2, 0, 7, deaths=None),
        report(3, 0, 9, lat_=-0.75),
        report(4, None),
    ]
    out_dir = tmp_path / "out"
    for source_dir in (
        small_lake,
        write_lake(tmp_path / "source", observations=reports, countries=[country()]),
    ):
        refresh_to_spread_map(spark, source_dir, str(out_dir))
    mtimes_before = get_file_mtimes(out_dir)
    unregistered_warehouse = Warehouse(spark, "elsewhere", f"{out_dir}/warehouse")
    markers_df = get_map_markers(unregistered_warehouse).select(
        "reports", "confirmed", "deaths"
    )
    assert sorted(markers_df.collect()) == [(1, 9, 0), (2, 7, None)]
    assert get_file_mtimes(out_dir) == mtimes_before
