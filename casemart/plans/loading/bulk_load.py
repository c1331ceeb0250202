"""Bulk-load cleaned CSV files into typed tables, deduplicating by primary key."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casemart.operators.csv_records import LINE_ORDER, parse_unique_records
from casemart.operators.ordering import number_rows
from casemart.schemas import (
    CLEANED_REPORT_FILE_SCHEMA,
    COUNTRY_FILE_SCHEMA,
    OBSERVATIONS_SCHEMA,
)
from casemart.sources.lake import Lake
from casemart.sources.protocols import TableStore
from casemart.sources.warehouse import Warehouse
from casemart.workspace import resolve_output_folder, run_concurrently, scratch_scope


@dataclass(frozen=True)
class LoadTarget:
    """A target table, its primary key, and the schema of its source files."""

    name: str
    schema: StructType
    key: str
    layout: StructType


OBSERVATION_TARGET = LoadTarget(
    "observations", OBSERVATIONS_SCHEMA, "uuid", CLEANED_REPORT_FILE_SCHEMA
)
COUNTRY_TARGET = LoadTarget(
    "countries", COUNTRY_FILE_SCHEMA, "country", COUNTRY_FILE_SCHEMA
)


@scratch_scope()
def bulk_load(
    lines: DataFrame, target: LoadTarget, store: TableStore, quarantine: Lake
) -> DataFrame:
    """Recreate the table, load the valid records, and return it. Rejected lines are quarantined.

    The lines are validated before the old table is dropped, so unreadable input leaves that table in place.
    """
    records = parse_unique_records(lines, target.layout, target.key)

    def write_table() -> None:
        store.recreate(target.name, target.schema)
        store.append(target.name, records.accepted())

    def write_quarantine() -> None:
        quarantine.replace(f"rejected_{target.name}", records.rejected())

    run_concurrently(lines.sparkSession, [write_table, write_quarantine])
    return store.read(target.name)


def load_observation_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the cleaned report files into a new observation table, keeping the first valid record per uuid."""
    return _load_into_folder(
        Lake(spark, data_dir).read("load_file_lines"), OBSERVATION_TARGET, out_dir
    )


def load_country_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the country files into a new country table, keeping the first valid record per exact name."""
    return _load_into_folder(
        Lake(spark, data_dir).read("country_file_lines"), COUNTRY_TARGET, out_dir
    )


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the report lines that a load would reject, with their line number and rejection reason."""
    lines = Lake(spark, data_dir).read("load_file_lines")
    records, line_numbers = run_concurrently(
        spark,
        [
            lambda: parse_unique_records(
                lines, OBSERVATION_TARGET.layout, OBSERVATION_TARGET.key
            ),
            lambda: number_rows(
                lines.select(*LINE_ORDER), ["line_id"], "line_no", within=["file_name"]
            ),
        ],
    )
    rejected_lines = records.rejected().join(line_numbers, list(LINE_ORDER))
    return rejected_lines.select(
        "line_id", "file_name", "line_no", "reason", "winner_line_id", "line_text"
    )


def _load_into_folder(
    lines: DataFrame, target: LoadTarget, out_dir: str | None
) -> DataFrame:
    spark = lines.sparkSession
    out_dir = resolve_output_folder(spark, out_dir)
    return bulk_load(
        lines,
        target,
        Warehouse.at(spark, f"{out_dir}/tables"),
        Lake(spark, f"{out_dir}/quarantine"),
    )
