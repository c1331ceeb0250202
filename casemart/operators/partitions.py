"""Incremental updates to tables partitioned by month, rewriting only the partitions that change."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.functions.columns import ColumnOrName
from casemart.functions.dates import year_month
from casemart.functions.numbers import total
from casemart.operators.screening import without_keys
from casemart.sources.warehouse import Warehouse
from casemart.workspace import materialize

MONTH_COLUMN = "report_month"


def with_month(df: DataFrame, date_column: ColumnOrName) -> DataFrame:
    """Add the partition column: ``date_column`` formatted as ``yyyy-MM``, or ``unknown`` if null."""
    return df.withColumn(
        MONTH_COLUMN, F.coalesce(year_month(date_column), F.lit("unknown"))
    )


def replace_rows(
    warehouse: Warehouse, table: str, key: str, old_rows: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Replace ``old_rows`` with ``new_rows`` in the table. Neither DataFrame may still read from the table.

    Returns a change summary with one row per month. A row replaced by an identical one counts as unchanged,
    and partitions without changes are not rewritten.
    """
    existing = warehouse.read(table)
    summary = materialize(_ledger(existing, old_rows, new_rows))
    row_counts = dict(
        summary.filter("rewritten").select(MONTH_COLUMN, "rows_after").collect()
    )
    needs_overwrite = F.col(MONTH_COLUMN).isin(
        [month for month, row_count in row_counts.items() if row_count]
    )
    if any(row_counts.values()):
        retained_rows = without_keys(existing.filter(needs_overwrite), old_rows, key)
        warehouse.replace_partitions(
            table, retained_rows.unionByName(new_rows.filter(needs_overwrite))
        )
    for month in [month for month, row_count in row_counts.items() if not row_count]:
        warehouse.empty_partition(table, MONTH_COLUMN, month)
    return summary


def _ledger(existing: DataFrame, old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    changes = old_rows.withColumn("move", F.lit(-1)).unionByName(
        new_rows.withColumn("move", F.lit(1))
    )
    deltas = (
        changes.groupBy(*existing.columns)
        .agg(F.sum("move").alias("move"))
        .select(MONTH_COLUMN, "move")
    )
    by_month = deltas.unionByName(
        existing.groupBy(MONTH_COLUMN).count(), allowMissingColumns=True
    ).groupBy(MONTH_COLUMN)
    rows_before = total("count")
    deleted = F.count_if(F.col("move") < 0)
    inserted = F.count_if(F.col("move") > 0)
    return by_month.agg(
        rows_before.alias("rows_before"),
        (rows_before - deleted + inserted).alias("rows_after"),
        deleted.alias("rows_out"),
        inserted.alias("rows_in"),
        (deleted + inserted > 0).alias("rewritten"),
    )
