"""Read CSV sources with schema inference."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.operators.csv_headers import HeadedFiles
from casemart.operators.csv_records import infer_field_types
from casemart.operators.relational import union_all
from casemart.schemas import FILE_SCHEMAS
from casemart.sources.lake import Lake, get_output_lake
from casemart.workspace import run_concurrently


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every field in the three CSV sources, without sampling."""

    def infer_table_types(table: str) -> DataFrame:
        field_types = infer_field_types(
            Lake(spark, data_dir).read(table), len(FILE_SCHEMAS[table])
        )
        return field_types.select(F.lit(table).alias("source_table"), "*")

    return union_all(
        run_concurrently(
            spark, [partial(infer_table_types, table) for table in FILE_SCHEMAS]
        )
    )


def csv_read_by_header(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse each source file using its own header; return each value with its column name and inferred type.

    Lines that do not match their header are written to the ``quarantine`` table in ``out_dir``, and their
    count per file to ``line_counts``.
    """
    lake = Lake(spark, data_dir)
    output_lake = get_output_lake(spark, data_dir, out_dir)
    parsed_sources = run_concurrently(
        spark, [partial(HeadedFiles, lake.read(table)) for table in FILE_SCHEMAS]
    )

    def union_sources(view_fn: Callable[[HeadedFiles], DataFrame]) -> DataFrame:
        views = zip(FILE_SCHEMAS, map(view_fn, parsed_sources))
        return union_all(
            df.select(F.lit(table).alias("source_table"), "*") for table, df in views
        )

    audit_views = {
        "quarantine": HeadedFiles.rejected,
        "line_counts": HeadedFiles.line_counts,
    }
    run_concurrently(
        spark,
        [
            partial(output_lake.replace, name, union_sources(view_fn))
            for name, view_fn in audit_views.items()
        ],
    )
    return union_sources(HeadedFiles.cells)


def csv_scan(
    spark: SparkSession,
    data_dir: str,
    table: str = "raw_report_lines",
    file_name: str | None = None,
) -> DataFrame:
    """Read a CSV source, or one of its files, with column names from the headers and inferred types."""
    lines = Lake(spark, data_dir).read(table)
    return HeadedFiles(
        lines if file_name is None else lines.filter(F.col("file_name") == file_name)
    ).table()
