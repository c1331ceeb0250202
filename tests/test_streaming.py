"""Streams end in the batch result whatever the order of arrival, and across stops and replayed batches."""

import datetime as dt
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from casemart.sources.lake import Lake
from casemart.sources.numbered import NumberedTable
from casemart.streaming import changes
from casemart.streaming.changes import (
    stream_change_upsert,
    stream_late_report_windows,
    stream_quick_corrections,
)
from casemart.streaming.files import FileLoader
from casemart.streaming.runner import Pace
from casemart.streaming.sites import stream_country_totals, stream_reporting_spells
from casemart.streaming.star import stream_star_load
from tests.comparing import assert_same_rows, select
from tests.failures import fail_on_call
from tests.lakes import (
    add_file,
    make_arrow_table,
    change,
    country,
    day,
    make_df,
    read_rows,
    report,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
STREAM_SOURCE_TABLES = {
    stream_star_load: "observations",
    stream_country_totals: "observations",
    stream_reporting_spells: "observations",
    stream_change_upsert: "observation_changes",
    stream_late_report_windows: "observation_changes",
    stream_quick_corrections: "observation_changes",
}


def crash_after_first_write_of_batch(monkeypatch, batch):
    fail_on_call(
        monkeypatch,
        NumberedTable,
        "write",
        lambda _, number, rows: number == batch,
        after=True,
    )


def test_late_report_joins_two_spells(spark, tmp_path):
    def spells_after(*days):
        add_file(
            tmp_path,
            "observations",
            make_arrow_table("observations", [report(on, on) for on in days]),
        )
        spells = stream_reporting_spells(
            spark, str(tmp_path), out_dir=str(tmp_path / "out")
        )
        return sorted(spells.select("first_day", "last_day", "reports").collect())

    first, last = day(0).date(), day(14).date()
    assert spells_after(0, 14) == [(first, first, 1), (last, last, 1)]
    assert spells_after(7) == [(first, last, 3)]


def test_each_landed_file_is_loaded_once_across_a_crash(
    spark, awkward_lake, tmp_path, monkeypatch
):
    files = {}
    for line in sorted(
        read_rows(awkward_lake, "load_file_lines"), key=lambda line: line["line_id"]
    ):
        files.setdefault(line["file_name"], []).append(line["line_text"] + "\n")
    landing = tmp_path / "landing"
    landing.mkdir()

    def land(contents, first_number):
        for number, lines in enumerate(contents, first_number):
            Path(landing, f"{number}.csv").write_bytes("".join(lines).encode())

    loader = FileLoader(spark, str(tmp_path / "out"))
    land(list(files.values())[:2], 0)
    crash_after_first_write_of_batch(monkeypatch, 1)
    with pytest.raises(StreamingQueryException):
        loader.load(str(landing), ONE_FILE_PER_BATCH)
    land(list(files.values())[2:], 2)
    for _ in range(2):
        loader.load(str(landing))

    accepted = select(
        "SELECT * EXCLUDE (file_name, line_id) FROM load_rows WHERE uuid IS NOT NULL",
        awkward_lake,
    )
    assert_same_rows(Lake(spark, str(tmp_path / "out")).read("observations"), accepted)
    data_lines = select(
        "SELECT line_id FROM data_lines WHERE source_table = 'load_file_lines'",
        awkward_lake,
    ).num_rows
    ledger = loader.ledger().toArrow().to_pydict()
    assert sorted(ledger["file_name"]) == [f"{number}.csv" for number in range(5)]
    assert sum(ledger["accepted"]) == accepted.num_rows
    assert (
        sum(ledger["quarantined"])
        == loader.quarantine.read_all().count()
        == data_lines - accepted.num_rows
    )
    assert max(ledger["last_day"]) == dt.date(2021, 3, 2)


@pytest.mark.parametrize("job", STREAM_SOURCE_TABLES, ids=lambda job: job.__name__)
def test_cost_of_a_batch_does_not_grow_with_history(
    spark, tmp_path, monkeypatch, configure, job
):
    configure("spark.sql.shuffle.partitions", 1)
    data_dir = str(tmp_path / "lake")
    out_dir = tmp_path / "out"
    add_file(data_dir, "countries", make_arrow_table("countries", [country()]))
    for on in range(20):
        reports = [
            report(5 * on + i, on, on + 1, lat_=float(5 * (on % 2) + i))
            for i in range(5)
        ]
        log = [
            change(row["uuid"], "update", {**row, "uuid": i}, at=on)
            for i, row in enumerate(reports)
        ]
        add_file(data_dir, "observations", make_arrow_table("observations", reports))
        add_file(
            data_dir,
            "observation_changes",
            make_arrow_table("observation_changes", log),
        )

    opened = [set()]
    written = []
    known = set()
    run = Pace.run
    read = DataFrameReader.parquet

    def noting_files(reader, *folders):
        rows = read(reader, *folders)
        opened[-1].update(file for file in rows.inputFiles() if str(out_dir) in file)
        return rows

    def measuring(pace, stream, store, folder):
        def store_and_measure(batch, number):
            store(batch, number)
            new_files = set(out_dir.rglob("part-*.parquet")) - known
            known.update(new_files)
            written.append(sum(pq.read_metadata(file).num_rows for file in new_files))
            opened.append(set())

        run(pace, stream, store_and_measure, folder)

    monkeypatch.setattr(DataFrameReader, "parquet", noting_files)
    monkeypatch.setattr(Pace, "run", measuring)
    job(spark, data_dir, out_dir=str(out_dir), pace=ONE_FILE_PER_BATCH)
    assert len(written) == 20
    assert max(map(len, opened[11:20])) <= max(map(len, opened[2:11]))
    # Now and then a batch also folds small parts; the usual one does not.
    assert sorted(written[11:])[4] <= sorted(written[2:11])[4]


def test_uuid_with_a_third_of_the_log_is_paired_in_even_tasks(
    spark, monkeypatch, like_a_cluster
):
    dice = random.Random(5)
    kinds = ["insert", "update", "delete"]
    log = [
        change(i, dice.choice(kinds), report(i % 3 and i // 9), at=dice.uniform(0, 3))
        for i in range(1500)
    ]
    expected = {
        (first["change_id"], second["change_id"])
        for first in log
        for second in log[first["change_id"] :]
        if first["change_kind"] == "insert" != second["change_kind"]
        and first["uuid"] == second["uuid"]
        if dt.timedelta()
        <= second["changed_at"] - first["changed_at"]
        <= dt.timedelta(hours=48)
    }
    monkeypatch.setattr(changes, "_TILE_SIDE", 8)
    events = make_df(spark, "observation_changes", log).withColumn(
        "is_new", F.lit(True)
    )
    pairs = (
        changes.join_quick_corrections(events, 48)
        .select("insert_id", "correction_id", F.spark_partition_id())
        .collect()
    )
    assert sorted(pair[:2] for pair in pairs) == sorted(expected)
    tasks = [task for _, _, task in pairs]
    assert max(map(tasks.count, set(tasks))) < 0.2 * len(pairs)
