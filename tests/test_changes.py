"""Tests for applying changes to stored tables: idempotency, failure recovery and rewrite scope."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from casemart.operators.changes import ObservationTable
from casemart.plans.changes.audit import observation_history, snapshot_diff
from casemart.plans.changes.incremental import IncrementalWarehouse
from casemart.plans.changes.merging import (
    MONTHLY_OBSERVATIONS_TABLE,
    merge_country_edition,
    merge_observation_changes,
    rewrite_changed_months,
    store_by_month,
)
from casemart.plans.warehouse.modelling import read_matched_reports
from casemart.sources.lake import Lake, read_changes, read_countries
from casemart.sources.numbered import NumberedTable
from casemart.sources.warehouse import Warehouse
from tests.comparing import (
    assert_same_rows,
    assert_star_matches_full_build,
    select,
    run_reference_sql,
)
from tests.failures import InjectedFailure, fail_on_call
from tests.lakes import change, country, make_df, report, write_lake


def test_merge_is_idempotent(spark, awkward_lake, tmp_path):
    for _ in range(2):
        merged = merge_observation_changes(spark, awkward_lake, str(tmp_path))
        assert_same_rows(
            merged, run_reference_sql(merge_observation_changes, awkward_lake)
        )


def test_failed_merge_leaves_previous_version_readable(spark, tmp_path):
    table = ObservationTable(spark, str(tmp_path))
    table.create(make_df(spark, "observations", [report(1), report(2)]))
    changes = make_df(spark, "observation_changes", [change(1, "delete", {"uuid": 1})])
    with pytest.raises(PySparkException):
        table.apply(
            changes.withColumn("deaths", F.raise_error("disk full").cast("int"))
        )
    assert sorted(row.uuid for row in table.read().collect()) == [1, 2]
    table.apply(changes)
    assert [row.uuid for row in table.read().collect()] == [2]


def test_uncommitted_part_is_ignored_and_overwritten_on_retry(spark, tmp_path):
    table = NumberedTable(spark, str(tmp_path), "id bigint")
    table.write(0, spark.range(2))
    writer_without_marker = spark.range(50).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer_without_marker.parquet(f"{tmp_path}/part=1")
    assert (table.numbers(), table.read_last().count()) == ([0], 2)
    for row_count in (3, 99):
        table.write(1, spark.range(row_count))
        assert (table.read_last().count(), table.read_all().count()) == (3, 5)


@pytest.mark.parametrize("compact", [False, True])
def test_late_arriving_stale_change_does_not_undo_update_or_delete(
    spark, tmp_path, compact
):
    table = ObservationTable(spark, str(tmp_path))
    table.create(make_df(spark, "observations", [report(1), report(2), report(3)]))
    newer_changes = [
        change(10, "update", report(1, confirmed=10)),
        change(11, "delete", {"uuid": 2}),
    ]
    older_changes = [
        change(5, "update", report(1, confirmed=5)),
        change(6, "insert", report(2, confirmed=6)),
    ]
    for batch in (newer_changes, older_changes):
        table.apply(make_df(spark, "observation_changes", batch))
        if compact:
            table.compact()
    assert sorted(
        table.read().select("uuid", "confirmed", "last_change_id").collect()
    ) == [(1, 10, 10), (3, 1, None)]


def test_compacts_only_when_change_threshold_is_reached(spark, small_lake, tmp_path):
    table = ObservationTable(spark, str(tmp_path))
    table.create(Lake(spark, small_lake).read("observations"))
    for changes, snapshot_count in (
        (read_changes(spark, small_lake).limit(1), 1),
        (read_changes(spark, small_lake), 2),
    ):
        table.apply(changes)
        table.compact(min_share=0.1)
        assert len(list(tmp_path.glob("snapshots/part=*"))) == snapshot_count


def test_rewrites_only_changed_months_and_clears_emptied_partition(spark, tmp_path):
    march, april, may, june = 0, 35, 65, 95
    warehouse = Warehouse.at(spark, str(tmp_path))
    store_by_month(
        make_df(
            spark, "observations", [report(1, march), report(2, april), report(3, may)]
        ),
        warehouse,
    )

    def get_march_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.glob("*/report_month=2020-03/*.parquet")
        }

    original_mtimes = get_march_file_mtimes()
    updates = [report(1, march), report(2, june), report(3, may, confirmed=9)]
    changes = make_df(
        spark,
        "observation_changes",
        [change(i, "update", row) for i, row in enumerate(updates)],
    )
    for expected_months in ({"2020-04", "2020-05", "2020-06"}, set()):
        summary = rewrite_changed_months(changes, warehouse)
        assert {
            row.report_month for row in summary.filter("rewritten").collect()
        } == expected_months
        assert original_mtimes and get_march_file_mtimes() == original_mtimes
        for df in (
            warehouse.read(MONTHLY_OBSERVATIONS_TABLE),
            spark.read.parquet(f"{tmp_path}/{MONTHLY_OBSERVATIONS_TABLE}"),
        ):
            actual = sorted(df.select("uuid", "confirmed", "report_month").collect())
            assert actual == [(1, 1, "2020-03"), (2, 1, "2020-06"), (3, 9, "2020-05")]


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, awkward_lake, tmp_path
):
    warehouse = Warehouse.at(spark, str(tmp_path))
    star_schema = IncrementalWarehouse(warehouse)
    star_schema.build(read_matched_reports(Lake(spark, awkward_lake)))
    assert_star_matches_full_build(warehouse.read, awkward_lake)
    for _ in range(2):
        star_schema.apply(
            read_changes(spark, awkward_lake), read_countries(spark, awkward_lake)
        )
        assert_star_matches_full_build(warehouse.read, awkward_lake, "merged_facts")


def test_incremental_refresh_recovers_from_failure_during_fact_write(
    spark, awkward_lake, tmp_path, monkeypatch
):
    warehouse = Warehouse.at(spark, str(tmp_path))
    star_schema = IncrementalWarehouse(warehouse)
    star_schema.build(read_matched_reports(Lake(spark, awkward_lake)))
    inputs = read_changes(spark, awkward_lake), read_countries(spark, awkward_lake)
    fail_on_call(
        monkeypatch, Warehouse, "replace_partitions", lambda *_: True, after=True
    )
    with pytest.raises(InjectedFailure):
        star_schema.apply(*inputs)
    star_schema.apply(*inputs)
    assert_star_matches_full_build(warehouse.read, awkward_lake, "merged_facts")


def test_merged_country_table_has_all_columns(spark, awkward_lake, tmp_path):
    merge_country_edition(spark, awkward_lake, str(tmp_path))
    expected_sql = "FROM countries ANTI JOIN country_edition USING (country) UNION ALL BY NAME FROM country_edition"
    assert_same_rows(
        Lake(spark, str(tmp_path)).read("countries"), select(expected_sql, awkward_lake)
    )


def test_job_refuses_to_overwrite_input_lake(spark, tmp_path):
    data_dir = write_lake(tmp_path, countries=[country()])
    with pytest.raises(ValueError, match="out_dir"):
        merge_country_edition(spark, data_dir, f"file://{data_dir}/")
    assert read_countries(spark, data_dir).count() == 1


def test_snapshot_diff_reports_added_changed_and_removed_rows(spark, tmp_path):
    old = write_lake(
        tmp_path / "old",
        observations=[report(1), report(2), report(3, lat_=float("nan"))],
    )
    new = write_lake(
        tmp_path / "new",
        observations=[report(2, None, 5), report(3, lat_=float("nan")), {"uuid": 4}],
    )
    assert sorted(snapshot_diff(spark, old, new).collect()) == [
        (1, "removed", None, 1, None),
        (2, "changed", "report_date,confirmed,active", 1, 5),
        (4, "added", None, None, None),
    ]


def test_observation_history_handles_changes_across_partitions(
    spark, awkward_lake, like_a_cluster
):
    assert_same_rows(
        observation_history(spark, awkward_lake),
        run_reference_sql(observation_history, awkward_lake),
    )


def test_out_of_order_batches_with_redeliveries_match_full_rebuild(
    spark, awkward_lake, tmp_path
):
    warehouse, monthly = (
        Warehouse.at(spark, str(tmp_path / name)) for name in ("star", "monthly")
    )
    star_schema = IncrementalWarehouse(warehouse)
    star_schema.build(read_matched_reports(Lake(spark, awkward_lake)))
    store_by_month(Lake(spark, awkward_lake).read("observations"), monthly)
    for batch_filter in (
        "change_id > 600",
        "change_id % 2 = 0",
        "change_id < 700 AND change_id % 2 <> 0",
    ):
        changes = read_changes(spark, awkward_lake).filter(batch_filter)
        star_schema.apply(changes, read_countries(spark, awkward_lake))
        rewrite_changed_months(changes, monthly)
    assert_star_matches_full_build(warehouse.read, awkward_lake, "merged_facts")
    assert_same_rows(
        monthly.read(MONTHLY_OBSERVATIONS_TABLE).drop("report_month"),
        select("FROM merged", awkward_lake),
    )


def test_small_merge_does_not_rewrite_table(spark, tmp_path):
    change_log = [change(1, "delete", {"uuid": 1})]
    data_dir = write_lake(
        tmp_path / "lake",
        observations=map(report, range(20_000)),
        observation_changes=change_log,
    )
    assert (
        merge_observation_changes(spark, data_dir, str(tmp_path / "out")).count()
        == 19_999
    )
    assert len(list(tmp_path.glob("out/observations/snapshots/part=*"))) == 1


def test_table_expires_only_snapshots_from_current_run(spark, tmp_path):
    ObservationTable(spark, str(tmp_path)).create(
        make_df(spark, "observations", [report(1)])
    )
    table = ObservationTable(spark, str(tmp_path))
    for count in range(1, 5):
        table.apply(
            make_df(
                spark,
                "observation_changes",
                [change(count, "update", report(1, confirmed=count))],
            )
        )
        table.compact()
    assert sorted(path.name for path in tmp_path.glob("snapshots/*")) == [
        "part=0",
        "part=3",
        "part=4",
    ]
    assert table.read().first().confirmed == 4


def test_compaction_preserves_rows_limits_part_count_and_skips_large_part(
    spark, tmp_path
):
    table = NumberedTable(spark, str(tmp_path), "id bigint")
    table.write(0, spark.range(-50_000, 1))
    for part_number in range(1, 20):
        table.fold(before=part_number)
        table.write(
            part_number, spark.range(part_number, part_number + 1, numPartitions=1)
        )
        assert len(table.numbers()) <= 5 and len(list(tmp_path.iterdir())) <= 7
    assert table.numbers()[0] == 0
    assert_same_rows(table.read_all(), spark.range(-50_000, 20))
