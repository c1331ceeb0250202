"""Reporting queries over the stored warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.keys import exact_location_key
from casemart.functions.numbers import is_finite
from casemart.operators.star import (
    DIM_DATE,
    DIM_LOCATION,
    FACT_TABLE,
    StarSchemaBuilder,
    join_dimensions,
)
from casemart.plans.warehouse.refresh import load_warehouse, refresh, warehouse_in
from casemart.schemas import COUNT_COLUMNS
from casemart.sources.lake import Lake
from casemart.sources.warehouse import Warehouse
from casemart.workspace import resolve_output_folder

_DAY_AND_LOCATION_COLUMNS = ("report_day", *DIM_LOCATION.attributes)

# Pre-aggregate the facts before joining, and collapse regions to one row per key, so that facts
# are not double-counted when two regions share a key.
MONTHLY_REGION_SUMMARY_SQL = """
WITH daily AS (
    SELECT who_id, date_id, count(*) AS facts, max(confirmed) AS confirmed, max(deaths) AS deaths
    FROM fact_cases
    GROUP BY who_id, date_id
),
region_names AS (
    SELECT who_id, array_join(sort_array(collect_set(who_region)), '|') AS regions
    FROM dim_who_region
    GROUP BY who_id
)
SELECT who_id, year, month, regions, sum(facts) AS facts, count(*) AS report_days,
       max(confirmed) AS max_confirmed, max(deaths) AS max_deaths
FROM daily JOIN dim_date USING (date_id) JOIN region_names USING (who_id)
GROUP BY who_id, year, month, regions
"""


def get_map_points(warehouse: Warehouse) -> DataFrame:
    """Return each dated fact with its coordinates. Fails if the warehouse has location key collisions."""
    return _join_location_and_date(warehouse.read(FACT_TABLE), warehouse).select(
        "uuid", *_DAY_AND_LOCATION_COLUMNS, *COUNT_COLUMNS
    )


def get_map_markers(warehouse: Warehouse) -> DataFrame:
    """Return one marker per location and day, with the number of ``reports`` and the latest counts by ``uuid``.

    The warehouse is not modified. Fails if it has location key collisions.
    """
    latest_counts = [F.max_by(column, "uuid").alias(column) for column in COUNT_COLUMNS]
    daily_df = (
        warehouse.read(FACT_TABLE)
        .groupBy("date_id", "pop_loc_id")
        .agg(F.count("*").alias("reports"), *latest_counts)
    )
    return _join_location_and_date(daily_df, warehouse).select(
        *_DAY_AND_LOCATION_COLUMNS, "reports", *COUNT_COLUMNS
    )


def refresh_to_spread_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the scheduled refresh with exact location keys and return daily map markers from the stored tables."""
    out_dir = resolve_output_folder(spark, out_dir)
    warehouse = warehouse_in(spark, out_dir)
    refresh(
        Lake(spark, data_dir),
        Lake(spark, f"{out_dir}/lake"),
        warehouse,
        StarSchemaBuilder(exact_location_key),
    )
    return get_map_markers(warehouse)


def spread_map_data(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a warehouse with exact location keys and return the dataset for the world spread map."""
    warehouse = warehouse_in(spark, out_dir)
    load_warehouse(
        Lake(spark, data_dir), warehouse, StarSchemaBuilder(exact_location_key)
    )
    return get_map_points(warehouse)


def warehouse_sql_report(
    spark: SparkSession,
    data_dir: str,
    sql: str = MONTHLY_REGION_SUMMARY_SQL,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the warehouse and run ``sql`` against it. Defaults to a monthly summary per region key."""
    warehouse = warehouse_in(spark, out_dir)
    load_warehouse(Lake(spark, data_dir), warehouse)
    return warehouse.sql(sql)


def _join_location_and_date(facts: DataFrame, warehouse: Warehouse) -> DataFrame:
    dimensions = {
        dimension: warehouse.read(dimension.name)
        for dimension in (DIM_DATE, DIM_LOCATION)
    }
    geolocated_df = join_dimensions(facts, dimensions).filter(
        is_finite("lat_") & is_finite("long_")
    )
    return geolocated_df.withColumn("report_day", F.make_date("year", "month", "day"))
