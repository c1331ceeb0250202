"""Tests for CSV file I/O, cleaning, and bulk loads."""

import csv
import io
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from casemart.operators.csv_records import parse_typed_records
from casemart.plans.loading.bulk_load import load_observation_table, load_rejects
from casemart.plans.loading.cleaning import clean_sources
from casemart.plans.loading.inference import csv_read_by_header, csv_scan
from casemart.schemas import CLEANED_REPORT_FILE_SCHEMA
from casemart.sources.csv_files import read_csv, read_lines, write_csv
from tests.comparing import select, run_reference_sql
from tests.lakes import make_file_lines, make_df, read_rows, write_lake

THREE_STRING_SCHEMA = (
    StructType().add("a", "string").add("b", "string").add("c", "string")
)
FIELD = st.none() | st.text("ab ,\"\\#\t'é北", min_size=1, max_size=6)
TEXT_ROWS = st.lists(st.tuples(FIELD, FIELD, FIELD), min_size=60, max_size=120)


def make_load_line(uuid, confirmed=1):
    return f"Velmorra,1.5,2.5,2020-03-02,{confirmed},0,0,1,Amber Coast,{uuid}"


def test_lines_are_numbered_in_file_order_across_splits(spark, tmp_path, configure):
    files = {
        "b 1+1%.csv": [f"line {i}\r" if i % 3 else "" for i in range(900)],
        "a.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    configure("spark.sql.files.maxPartitionBytes", 500)
    configure("spark.sql.files.openCostInBytes", 0)
    actual = {
        (Path(path).name, line_no): text
        for line_no, path, text in read_lines(spark, str(tmp_path)).collect()
    }
    assert actual == {
        (name, n): text
        for name, lines in files.items()
        for n, text in enumerate(lines, 1)
    }


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(rows=TEXT_ROWS, quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
def test_parses_python_csv_writer_output(spark, rows, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows([("a", "b", "c"), *rows])
    lines_df = make_df(
        spark,
        "load_file_lines",
        make_file_lines({"f.csv": buffer.getvalue().split("\n")}),
    )
    actual = (
        parse_typed_records(lines_df, THREE_STRING_SCHEMA)
        .accepted("line_id")
        .orderBy("line_id")
        .drop("line_id")
        .collect()
    )
    assert [tuple(row) for row in actual] == rows


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(rows=TEXT_ROWS)
def test_csv_round_trip_preserves_rows(spark, tmp_path_factory, rows):
    csv_dir = str(tmp_path_factory.mktemp("csv") / "rows")
    write_csv(spark.createDataFrame(rows, THREE_STRING_SCHEMA), csv_dir)
    parsed_df = parse_typed_records(
        read_lines(spark, csv_dir), THREE_STRING_SCHEMA
    ).accepted()
    for actual_df in (read_csv(spark, csv_dir, THREE_STRING_SCHEMA), parsed_df):
        assert sorted(map(tuple, actual_df.collect()), key=repr) == sorted(
            rows, key=repr
        )


def test_cleaning_preserves_country_values_and_quarantines_malformed_lines(
    spark, awkward_lake, tmp_path
):
    clean_sources(spark, awkward_lake, str(tmp_path))
    written_rows = []
    for part_file in sorted((tmp_path / "cleaned" / "countries").glob("*.csv")):
        text = part_file.read_bytes().decode()
        assert text.startswith("pop_rank,cca3,country,") and "\r\n" not in text
        written_rows += [
            [field or None for field in row]
            for row in csv.reader(io.StringIO(text, newline=""))
        ][1:]
    well_formed_filter = (
        "source_table = 'country_file_lines' AND fault IS DISTINCT FROM 'bad_shape'"
    )
    expected = select(
        f"SELECT f FROM data_lines WHERE {well_formed_filter} ORDER BY file_name, line_id",
        awkward_lake,
    )
    assert written_rows == expected["f"].to_pylist()

    for table, name in (
        ("raw_report_lines", "misshapen_reports"),
        ("country_file_lines", "misshapen_countries"),
    ):
        malformed_sql = f"SELECT line_id FROM data_lines WHERE source_table = '{table}' AND fault = 'bad_shape'"
        malformed = select(malformed_sql, awkward_lake)
        assert sorted(
            row["line_id"] for row in read_rows(tmp_path / "quarantine", name)
        ) == sorted(malformed[0].to_pylist())


def test_cleaning_rerun_overwrites_previous_output(
    spark, awkward_lake, empty_lake, tmp_path
):
    assert clean_sources(spark, awkward_lake, str(tmp_path)).count() > 0
    assert clean_sources(spark, empty_lake, str(tmp_path)).count() == 0


def test_load_keeps_first_valid_line_per_key_and_overwrites_table(
    spark, awkward_lake, tmp_path
):
    # "many" is a synthetic corrupt value for the count field.
    files = {
        "b.csv": ["header", make_load_line(1, 30)],
        "a.csv": [
            make_load_line(9),
            make_load_line(1, "many"),
            make_load_line("01", 20),
        ],
    }
    data_dir = write_lake(tmp_path / "lake", load_file_lines=make_file_lines(files))
    out_dir = str(tmp_path / "out")
    load_observation_table(spark, awkward_lake, out_dir)
    for _ in range(2):
        assert load_observation_table(spark, data_dir, out_dir).select(
            "uuid", "confirmed"
        ).collect() == [(1, 20)]


def test_every_data_line_is_loaded_or_quarantined(spark, awkward_lake, tmp_path):
    loaded_count = load_observation_table(spark, awkward_lake, str(tmp_path)).count()
    quarantined = {
        row["line_id"]: row["reason"]
        for row in read_rows(tmp_path / "quarantine", "rejected_observations")
    }
    expected_rejects = run_reference_sql(load_rejects, awkward_lake).to_pylist()
    assert quarantined == {row["line_id"]: row["reason"] for row in expected_rejects}
    data_lines = select(
        "SELECT line_id FROM data_lines WHERE source_table = 'load_file_lines'",
        awkward_lake,
    )
    assert loaded_count + len(quarantined) == data_lines.num_rows


@pytest.mark.parametrize(
    ("last", "data_type", "values"),
    [
        ("3", "bigint", [1, None, 3]),
        ("3.5", "double", [1.0, None, 3.5]),
        ("3 ", "string", ["1", None, "3 "]),
    ],
)
def test_scan_infers_column_types_from_all_values(
    spark, tmp_path, last, data_type, values
):
    lines = [
        ",".join(CLEANED_REPORT_FILE_SCHEMA.names),
        make_load_line(1, 1),
        make_load_line(2, ""),
        "cut,off",
        make_load_line(3, last),
    ]
    scanned_df = csv_scan(
        spark,
        write_lake(tmp_path, load_file_lines=make_file_lines({"a.csv": lines})),
        "load_file_lines",
    )
    dtypes = dict(scanned_df.dtypes)
    assert (dtypes["confirmed"], dtypes["lat_"], dtypes["report_date"]) == (
        data_type,
        "double",
        "string",
    )
    assert [row.confirmed for row in scanned_df.orderBy("line_id").collect()] == values


def test_scan_keeps_all_well_formed_lines(spark, awkward_lake, tmp_path):
    lines = read_rows(awkward_lake, "raw_report_lines")
    header_by_file = {
        line["file_name"]: line
        for line in sorted(lines, key=lambda line: -line["line_id"])
    }
    for header in header_by_file.values():
        header["line_text"] = "a,b,c,d,e,f,g,h,i,j"
    scanned_df = csv_scan(spark, write_lake(tmp_path, raw_report_lines=lines))
    assert (
        scanned_df.count()
        == select("SELECT uuid FROM cleaned_rows", awkward_lake).num_rows
    )


@pytest.fixture
def unknown_layouts(tmp_path):
    files = {
        "wide.csv": [
            'beds,"ward, ""A""",Beds,,line_id\r',
            '3,"x, y",1.5,,7\r',
            "4,short",
            "",
            '5,"",2,,8',
        ],
        "narrow.csv": ["beds", "2.5", 'stray"quote'],
        "broken.csv": ['"open', "1"],
    }
    return write_lake(tmp_path / "lake", raw_report_lines=make_file_lines(files))


def test_scan_derives_columns_from_file_header(spark, unknown_layouts):
    scanned_df = csv_scan(spark, unknown_layouts, file_name="wide.csv").drop("line_id")
    assert scanned_df.dtypes == [
        ("beds", "bigint"),
        ('ward, "A"', "string"),
        ("Beds#2", "double"),
        ("field", "string"),
        ("line_id#2", "bigint"),
    ]
    assert sorted(scanned_df.collect()) == [
        (3, "x, y", 1.5, None, 7),
        (5, None, 2.0, None, 8),
    ]


def test_scan_unions_files_by_column_name(spark, unknown_layouts):
    union_df = csv_scan(spark, unknown_layouts).select("beds", "Beds#2")
    assert sorted(union_df.collect()) == [(2.5, None), (3, 1.5), (5, 2)]


def test_lines_not_matching_header_are_quarantined_and_counted(
    spark, unknown_layouts, tmp_path
):
    cells_df = csv_read_by_header(spark, unknown_layouts, str(tmp_path / "out"))
    narrow_df = cells_df.filter("file_name = 'narrow.csv'").drop(
        "source_table", "file_name", "line_id"
    )
    assert cells_df.count() == 11 and narrow_df.collect() == [
        (1, "beds", "double", "2.5", 2.5)
    ]
    assert {row["line_text"] for row in read_rows(tmp_path / "out", "quarantine")} == {
        "4,short",
        'stray"quote',
        "1",
    }
    counts = {
        row["file_name"]: (row["kept"], row["quarantined"])
        for row in read_rows(tmp_path / "out", "line_counts")
    }
    assert counts == {"wide.csv": (2, 1), "narrow.csv": (1, 1), "broken.csv": (0, 1)}
