"""Clean raw CSV files. Values pass through as strings; only the structure of each line is validated."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from casemart.operators.csv_records import (
    LINE_ORDER,
    data_lines,
    matches_layout,
    with_text_fields,
)
from casemart.operators.ordering import number_rows
from casemart.operators.relational import drop_columns
from casemart.schemas import (
    CLEANED_REPORT_FILE_SCHEMA,
    COUNTRY_FILE_SCHEMA,
    RAW_REPORT_FILE_SCHEMA,
)
from casemart.sources.csv_files import read_csv, write_csv
from casemart.sources.lake import Lake
from casemart.workspace import resolve_output_folder, run_concurrently, scratch_scope

_CLEANED_STRING_SCHEMA = StructType(
    [
        field if field.name == "uuid" else StructField(field.name, StringType())
        for field in CLEANED_REPORT_FILE_SCHEMA
    ]
)


@dataclass(frozen=True)
class CleanedFiles:
    """Paths to the two folders of cleaned CSV files."""

    reports: str
    countries: str


@scratch_scope()
def clean_files(
    report_lines: DataFrame, country_lines: DataFrame, folder: str, quarantine: Lake
) -> CleanedFiles:
    """Write cleaned CSV files under ``folder``, overwriting existing ones, and quarantine malformed lines.

    For reports, drop ``province`` and add a sequential ``uuid`` from 1 in file order.
    For countries, preserve values and row order.
    """

    def clean_source(
        lines: DataFrame,
        schema: StructType,
        source_name: str,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Validate lines once while numbering them, well-formed first, then split them into output and quarantine."""
        flagged_lines = data_lines(lines).withColumn(
            "misshapen", ~matches_layout(schema)
        )
        numbered_lines = number_rows(flagged_lines, ["misshapen", *LINE_ORDER], "uuid")
        records = with_text_fields(numbered_lines.filter(~F.col("misshapen")), schema)
        writes = [
            lambda: quarantine.replace(
                f"misshapen_{source_name}",
                numbered_lines.filter("misshapen").drop("misshapen", "uuid"),
            ),
            lambda: write_csv(
                transform(records), f"{folder}/{source_name}", "overwrite"
            ),
        ]
        run_concurrently(quarantine.spark, writes)

    def transform_reports(records: DataFrame) -> DataFrame:
        return drop_columns(records, "province").select(
            *CLEANED_REPORT_FILE_SCHEMA.names
        )

    def transform_countries(records: DataFrame) -> DataFrame:
        return records.orderBy("uuid").select(*COUNTRY_FILE_SCHEMA.names)

    jobs = [
        partial(
            clean_source,
            report_lines,
            RAW_REPORT_FILE_SCHEMA,
            "reports",
            transform_reports,
        ),
        partial(
            clean_source,
            country_lines,
            COUNTRY_FILE_SCHEMA,
            "countries",
            transform_countries,
        ),
    ]
    run_concurrently(quarantine.spark, jobs)
    return CleanedFiles(f"{folder}/reports", f"{folder}/countries")


def clean_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the raw report and country files; return the cleaned reports as read back from CSV."""
    lake = Lake(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    lines = lake.read("raw_report_lines"), lake.read("country_file_lines")
    cleaned = clean_files(
        *lines, f"{out_dir}/cleaned", Lake(spark, f"{out_dir}/quarantine")
    )
    return read_csv(spark, cleaned.reports, _CLEANED_STRING_SCHEMA)
