"""Merge changes into stored source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.dates import to_calendar_date
from casemart.operators.changes import ChangeLedger, ObservationTable, get_upsert_rows
from casemart.operators.csv_records import parse_unique_records
from casemart.operators.partitions import MONTH_COLUMN, replace_rows, with_month
from casemart.operators.screening import with_keys
from casemart.operators.star import has_cases
from casemart.schemas import COUNTRY_FILE_SCHEMA
from casemart.sources.lake import (
    Lake,
    get_output_lake,
    read_changes,
    read_countries,
    read_observations,
)
from casemart.sources.warehouse import Warehouse
from casemart.workspace import materialize, resolve_output_folder

MONTHLY_OBSERVATIONS_TABLE = "observations"


def merge_observation_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rewrite_share: float = 0.25,
) -> DataFrame:
    """Merge new, late-arriving, updated and deleted reports into a stored observation table, and return it.

    The table is initialised from the lake's snapshot, unless ``out_dir`` holds one from an earlier run.
    Merge cost scales with the changes; the table is compacted only when they reach ``rewrite_share`` of its size.
    """
    table = ObservationTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/observations"
    )
    table.create(read_observations(spark, data_dir))
    table.apply(read_changes(spark, data_dir))
    table.compact(rewrite_share)
    return table.read().drop("last_change_id")


def store_by_month(observations: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the stored observations, partitioned by month."""
    warehouse.create()
    warehouse.replace(
        MONTHLY_OBSERVATIONS_TABLE,
        with_month(observations, to_calendar_date("report_date")),
        partition_by=MONTH_COLUMN,
    )
    ChangeLedger(warehouse).reset()


def rewrite_changed_months(changes: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Apply changes to the ``store_by_month`` table and return a per-month summary. Batches may arrive in any order."""
    latest_changes = ChangeLedger(warehouse).admit(changes)
    old_rows = materialize(
        with_keys(warehouse.read(MONTHLY_OBSERVATIONS_TABLE), latest_changes, "uuid")
    )
    new_rows = with_month(
        get_upsert_rows(latest_changes), to_calendar_date("report_date")
    )
    return replace_rows(
        warehouse, MONTHLY_OBSERVATIONS_TABLE, "uuid", old_rows, new_rows
    )


def lake_month_rewrite(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the observations by month, rewrite only the changed partitions, and return a summary of all months."""
    warehouse = Warehouse.at(
        spark, f"{resolve_output_folder(spark, out_dir)}/monthly_lake"
    )
    store_by_month(read_observations(spark, data_dir), warehouse)
    return rewrite_changed_months(read_changes(spark, data_dir), warehouse)


def merge_country_edition(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a new version of the country file, and count the facts affected by each insert or update.

    Only continent and 2020 population are loaded into the warehouse, so only their changes count as ``revised``.
    """
    countries = read_countries(spark, data_dir)
    updates = parse_unique_records(
        Lake(spark, data_dir).read("country_file_lines"), COUNTRY_FILE_SCHEMA, "country"
    ).accepted()
    unmatched_countries = countries.join(updates, "country", "left_anti")
    merged = get_output_lake(spark, data_dir, out_dir).replace(
        "countries", unmatched_countries.unionByName(updates)
    )

    tracked_attributes = F.struct("continent", "population_2020")
    status = (
        F.when(F.col("before").isNull(), "added")
        .when(F.col("in_edition").isNull(), "absent")
        .when(F.col("before") != tracked_attributes, "revised")
        .otherwise("same")
    )
    report_counts = (
        read_observations(spark, data_dir)
        .filter(has_cases())
        .groupBy("country")
        .count()
    )
    affected_fact_count = F.zeroifnull(
        F.when(F.col("status").isin("added", "revised"), F.col("count"))
    )
    return (
        merged.join(
            countries.select("country", tracked_attributes.alias("before")),
            "country",
            "left",
        )
        .join(
            updates.select("country", F.lit(True).alias("in_edition")),
            "country",
            "left",
        )
        .join(report_counts, "country", "left")
        .withColumn("status", status)
        .select(
            "country",
            "continent",
            "population_2020",
            "status",
            affected_fact_count.alias("facts_touched"),
        )
    )
