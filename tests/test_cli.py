"""Tests for the command-line interface."""

import subprocess
import sys
from pathlib import Path

import pytest

import casemart
from casemart.cli import main
from tests.lakes import read_rows

# The second report is deliberately truncated.
REPORTS_CSV = (
    "header\nNorth,Velmorra,-0.7,-78.2,2020-03-02,5,1,0,4,Amber Coast\nNorth,Velm\n"
)
COUNTRIES_CSV = (
    "header\r\n1,VEL,Velmorra,Port,Aurendia,9,8,7,6,5,4,3,2,10,0.9,1.01,0.1\r\n"
)


def test_query_accepts_parameters_as_options(spark, small_lake, tmp_path):
    slice_args = ["--start", "3", "--stop", "5"]
    main(
        [
            "query",
            "slice_rows",
            "--lake",
            small_lake,
            *slice_args,
            "--output",
            f"{tmp_path}/r.parquet",
        ]
    )
    assert [row["row_index"] for row in read_rows(tmp_path, "r")] == [3, 4]


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "stream_country_totals" in capsys.readouterr().out


def test_import_clean_and_watch_files_end_to_end(spark, tmp_path):
    (tmp_path / "reports.csv").write_text(REPORTS_CSV)
    main(
        [
            "import-lines",
            "raw_report_lines",
            f"{tmp_path}/reports.csv",
            "--lake",
            f"{tmp_path}/lake",
        ]
    )
    (tmp_path / "countries.csv").write_text(COUNTRIES_CSV)
    main(
        [
            "import-lines",
            "country_file_lines",
            f"{tmp_path}/countries.csv",
            "--lake",
            f"{tmp_path}/lake",
        ]
    )
    csv_output_args = ["--output", f"{tmp_path}/csv", "--output-format", "csv"]
    main(["query", "clean_sources", "--lake", f"{tmp_path}/lake", *csv_output_args])
    main(["watch-files", f"{tmp_path}/csv", "--out-dir", f"{tmp_path}/live"])
    assert [
        (row["uuid"], row["confirmed"])
        for row in read_rows(tmp_path / "live", "observations")
    ] == [(1, 5)]


def test_hive_warehouse_persists_across_processes(tmp_path, monkeypatch):
    """Each process opens the embedded metastore in turn, so no metastore server is needed."""
    monkeypatch.setenv("PYTHONPATH", str(Path(casemart.__file__).parents[1]))
    (tmp_path / "reports.csv").write_text(REPORTS_CSV)
    (tmp_path / "countries.csv").write_text(COUNTRIES_CSV)

    def run_cli(*args):
        conf_args = [
            "--conf",
            "spark.sql.catalogImplementation=hive",
            "--conf",
            "spark.sql.shuffle.partitions=2",
        ]
        command = [
            sys.executable,
            "-m",
            "casemart",
            *args,
            "--database",
            "cases",
            *conf_args,
        ]
        return subprocess.run(
            command,
            cwd=tmp_path,
            capture_output=True,
            text=True,
            timeout=600,
            check=True,
        ).stdout

    file_args = ["--reports", "reports.csv", "--countries", "countries.csv"]
    run_cli(
        "load-files",
        *file_args,
        "--staging",
        "staging",
        "--lake",
        "lake",
        "--table-format",
        "hive",
    )
    output = run_cli(
        "sql", "SELECT pop_loc_id, continent FROM fact_cases NATURAL JOIN dim_location"
    )
    assert "|ve0-78    |Aurendia |" in output
    assert len(read_rows(tmp_path / "staging" / "quarantine", "misshapen_reports")) == 1
    assert list((tmp_path / "staging" / "tables" / "observations").glob("*.parquet"))
