"""Incremental loading of the star schema from the observation stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from casemart.operators.relational import join_null_safe
from casemart.operators.star import (
    DIMENSIONS,
    FACT_COLUMNS,
    FACT_TABLE,
    StarSchemaBuilder,
    get_matched_reports,
    count_facts_by_member,
)
from casemart.schemas import COUNTRIES_SCHEMA, OBSERVATIONS_SCHEMA
from casemart.sources.lake import Lake, read_countries
from casemart.sources.literals import create_empty_df
from casemart.sources.numbered import NumberedTable
from casemart.streaming.runner import DEFAULT_TRIGGER, Pace
from casemart.workspace import materialize, resolve_output_folder, run_concurrently


def get_star_tables(spark: SparkSession, out_dir: str) -> dict[str, NumberedTable]:
    """Return the fact table and four dimensions that ``stream_star_load`` maintains in ``out_dir``, keyed by name.

    The dimensions are compacted, so read them through these objects instead of directly from their directories.
    """
    builder = StarSchemaBuilder()
    reports = get_matched_reports(
        create_empty_df(spark, OBSERVATIONS_SCHEMA),
        create_empty_df(spark, COUNTRIES_SCHEMA),
    )
    table_columns = {FACT_TABLE: FACT_COLUMNS} | {
        dimension.name: dimension.columns for dimension in DIMENSIONS
    }
    return {
        name: NumberedTable(
            spark, f"{out_dir}/{name}.parquet", builder.project(reports, columns).schema
        )
        for name, columns in table_columns.items()
    }


def stream_star_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Append incoming observations as facts, inserting missing dimension rows first; return the fact table."""
    out_dir = resolve_output_folder(spark, out_dir)
    builder = StarSchemaBuilder()
    tables = get_star_tables(spark, out_dir)

    def process_batch(reports: DataFrame, number: int) -> None:
        dimensions = builder.dimensions(materialize(count_facts_by_member(reports)))
        dimension_writes = [
            partial(_append_new_rows, tables[d.name], rows, number)
            for d, rows in dimensions.items()
        ]
        run_concurrently(reports.sparkSession, dimension_writes)
        tables[FACT_TABLE].write(number, builder.facts(reports))

    observations = Lake(spark, data_dir).stream("observations", **pace.source_options())
    pace.run(
        get_matched_reports(observations, read_countries(spark, data_dir)),
        process_batch,
        out_dir,
    )
    return tables[FACT_TABLE].read_all()


def _append_new_rows(table: NumberedTable, rows: DataFrame, number: int) -> None:
    table.fold(before=number)
    table.write(
        number,
        join_null_safe(rows, table.read_all(before=number), rows.columns, "left_anti"),
    )
