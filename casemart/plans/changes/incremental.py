"""A star schema warehouse updated incrementally from the change log.

The short keys are lossy, so a fact's keys do not identify the dimension rows it references. This warehouse
therefore stores facts with their date and location, partitioned by month, and exposes the standard eight
columns of that table as ``fact_cases``. Fact counts per date and location are adjusted as rows are removed
and added, and a dimension row is retained as long as its count is above zero.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.operators.changes import ChangeLedger, get_upsert_rows
from casemart.operators.partitions import MONTH_COLUMN, replace_rows, with_month
from casemart.operators.relational import union_all
from casemart.operators.screening import with_keys
from casemart.operators.star import (
    FACT_COLUMNS,
    FACT_TABLE,
    LOCATION_COLUMNS,
    StarSchemaBuilder,
    get_matched_reports,
    count_facts_by_member,
)
from casemart.plans.warehouse.modelling import read_matched_reports
from casemart.plans.warehouse.refresh import store_dimensions, warehouse_in
from casemart.sources.lake import Lake, read_changes, read_countries
from casemart.sources.warehouse import Warehouse
from casemart.workspace import materialize, run_concurrently, scratch_scope

MONTHLY_FACT_TABLE = "fact_cases_by_month"
MEMBER_COUNTS_TABLE = "dimension_tally"


class IncrementalWarehouse:
    """Keeps the five star schema tables in ``warehouse`` equal to a full rebuild. Requires a dedicated database."""

    def __init__(self, warehouse: Warehouse, builder: StarSchemaBuilder | None = None):
        self._warehouse = warehouse
        self._star = builder or StarSchemaBuilder()

    @scratch_scope()
    def build(self, reports: DataFrame) -> None:
        """Rebuild all tables from the output of ``get_matched_reports``."""
        self._warehouse.create()
        self._warehouse.drop(MEMBER_COUNTS_TABLE)
        self._warehouse.replace(
            MONTHLY_FACT_TABLE, self._stored_form(reports), partition_by=MONTH_COLUMN
        )
        ChangeLedger(self._warehouse).reset()
        self._warehouse.expose(FACT_TABLE, MONTHLY_FACT_TABLE, FACT_COLUMNS)
        self._publish(materialize(count_facts_by_member(reports)))

    @scratch_scope()
    def apply(self, changes: DataFrame, countries: DataFrame) -> None:
        """Apply a batch of changes. Batches may arrive in any order, and replays are idempotent, even after a failure.

        The member counts table is dropped while the facts are rewritten; a run that finds it missing recomputes it.
        """
        warehouse = self._warehouse
        facts = self._warehouse.read(MONTHLY_FACT_TABLE)
        latest_changes = ChangeLedger(warehouse).admit(changes)
        old_rows = materialize(with_keys(facts, latest_changes, "uuid"))
        new_rows = self._stored_form(
            get_matched_reports(get_upsert_rows(latest_changes), countries)
        )

        current_counts = (
            warehouse.read(MEMBER_COUNTS_TABLE)
            if warehouse.has(MEMBER_COUNTS_TABLE)
            else count_facts_by_member(facts)
        )
        counts_and_deltas = [
            current_counts,
            count_facts_by_member(new_rows),
            count_facts_by_member(old_rows).withColumn("facts", -F.col("facts")),
        ]
        net_counts = (
            union_all(counts_and_deltas)
            .groupBy("report_day", *LOCATION_COLUMNS, "is_day")
            .agg(F.sum("facts").alias("facts"))
        )
        member_counts = materialize(net_counts.filter(F.col("facts") > 0))

        warehouse.drop(MEMBER_COUNTS_TABLE)
        replace_rows(warehouse, MONTHLY_FACT_TABLE, "uuid", old_rows, new_rows)
        self._publish(member_counts)

    def _stored_form(self, reports: DataFrame) -> DataFrame:
        return with_month(
            self._star.project(
                reports, [*FACT_COLUMNS, "report_day", *LOCATION_COLUMNS]
            ),
            "report_day",
        )

    def _publish(self, member_counts: DataFrame) -> None:
        writes = [
            lambda: store_dimensions(member_counts, self._warehouse, self._star),
            lambda: self._warehouse.replace(MEMBER_COUNTS_TABLE, member_counts),
        ]
        run_concurrently(self._warehouse.spark, writes)


def incremental_star_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the warehouse, apply the change log, and return the stored fact table."""
    warehouse = warehouse_in(spark, out_dir)
    incremental_warehouse = IncrementalWarehouse(warehouse)
    incremental_warehouse.build(read_matched_reports(Lake(spark, data_dir)))
    incremental_warehouse.apply(
        read_changes(spark, data_dir), read_countries(spark, data_dir)
    )
    return warehouse.read(FACT_TABLE)
