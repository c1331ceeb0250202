"""Helpers for building small test data lakes from Python rows."""

import datetime as dt
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from casemart.schemas import TABLE_SCHEMAS

# A Monday.
FIRST_DAY = dt.datetime(2020, 3, 2)


def day(offset: float) -> dt.datetime:
    """Return the timestamp ``offset`` days after ``FIRST_DAY``."""
    return FIRST_DAY + dt.timedelta(days=offset)


def report(
    uuid: int, on: float | None = 0, confirmed: int | None = 1, **columns: object
) -> dict:
    """Build a valid observation for the default site at day offset ``on``, with ``columns`` as overrides."""
    row = {
        "uuid": uuid,
        "country": "Velmorra",
        "lat_": -0.7,
        "long_": -78.2,
        "who_region": "Amber Coast",
    }
    counts = {"confirmed": confirmed, "deaths": 0, "recovered": 0, "active": confirmed}
    return {**row, "report_date": None if on is None else day(on), **counts, **columns}


def change(
    change_id: int, kind: str, row: Mapping[str, object], at: float = 100
) -> dict:
    """Build a change event committed at day offset ``at``."""
    return {"change_id": change_id, "changed_at": day(at), "change_kind": kind, **row}


def country(
    name: str = "Velmorra", population: object = 1000, **columns: object
) -> dict:
    """Build a row for the countries table."""
    population_text = None if population is None else str(population)
    return {
        "country": name,
        "continent": "Aurendia",
        "population_2020": population_text,
        **columns,
    }


def make_file_lines(files: Mapping[str, Iterable[str]]) -> list[dict]:
    """Build CSV line records with non-contiguous IDs assigned in input order, not file name order."""
    lines = [(name, text) for name, texts in files.items() for text in texts]
    return [
        {"line_id": 3 * i - 7, "file_name": name, "line_text": text}
        for i, (name, text) in enumerate(lines)
    ]


def make_arrow_table(table_name: str, rows: Iterable[Mapping[str, object]]) -> pa.Table:
    """Build an Arrow table with the declared schema of ``table_name``. Missing columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Build a DataFrame with the declared schema of ``table_name``. Missing columns are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_lake(data_dir: Path, **tables: Iterable[Mapping[str, object]]) -> str:
    """Write a lake containing every declared table. Tables not provided are empty."""
    for table_name in TABLE_SCHEMAS:
        add_file(
            data_dir,
            table_name,
            make_arrow_table(table_name, tables.get(table_name, [])),
        )
    return str(data_dir)


def add_file(data_dir: Path | str, table_name: str, rows: pa.Table) -> None:
    """Append one Parquet file to a lake table."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"{len(list(table_dir.iterdir())):04}.parquet")


def read_rows(data_dir: Path | str, table_name: str) -> list[dict]:
    """Read a table's rows without using Spark."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()
