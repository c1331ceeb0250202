"""Jobs that detect, handle and eliminate key collisions, where a short key maps to multiple dimension rows."""

import logging
import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.keys import exact_location_key
from casemart.functions.numbers import whole_number
from casemart.operators.star import (
    DIM_DATE,
    DIM_LOCATION,
    DIM_POPULATION,
    DIM_REGION,
    DIMENSIONS,
    FACT_TABLE,
    StarSchemaBuilder,
    find_duplicate_keys,
    require_unique_key,
    deduplicate_dimension,
    count_facts_by_member,
)
from casemart.plans.warehouse.modelling import read_matched_reports
from casemart.plans.warehouse.refresh import load_warehouse, warehouse_in
from casemart.schemas import SITE_KEY
from casemart.sources.lake import Lake
from casemart.sources.warehouse import Warehouse
from casemart.workspace import lookup_table, materialize, run_concurrently

logger = logging.getLogger(__name__)


def dimension_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate dimension keys and count the extra rows that each would add through join fan-out."""
    fact_counts = materialize(
        count_facts_by_member(read_matched_reports(Lake(spark, data_dir)))
    )
    collisions = find_duplicate_keys(
        StarSchemaBuilder().counted_dimensions(fact_counts)
    )
    return collisions.withColumn(
        "extra_rows", F.col("facts") * (F.col("dimension_rows") - 1)
    )


def star_join_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact to all four dimensions without fan-out, setting ambiguous attributes to null.

    ``joined_rows`` is the number of rows that plain inner joins would have produced for the fact.
    A warning is logged for each dimension with duplicate keys.
    """
    star_builder = StarSchemaBuilder()
    reports = read_matched_reports(Lake(spark, data_dir))
    dimensions = star_builder.counted_dimensions(
        materialize(count_facts_by_member(reports))
    )
    dates, regions, locations, populations = (
        deduplicate_dimension(dimensions[d], d) for d in DIMENSIONS
    )
    # Two dimensions share the location key. Joining them first saves one join against the fact table.
    lookups = {
        DIM_DATE.key: dates,
        DIM_REGION.key: regions,
        DIM_LOCATION.key: locations.join(populations, DIM_LOCATION.key),
    }
    *lookup_dfs, duplicate_key_counts = run_concurrently(
        spark,
        [
            *[partial(lookup_table, df) for df in lookups.values()],
            find_duplicate_keys(dimensions).groupBy("dimension").count().collect,
        ],
    )
    for dimension_name, key_count in duplicate_key_counts:
        logger.warning("%s has %d repeated key(s)", dimension_name, key_count)

    joined_df = star_builder.facts(reports)
    for join_key, lookup_df in zip(lookups, lookup_dfs):
        joined_df = joined_df.join(lookup_df, join_key, "left")
    joined_rows = math.prod(
        F.zeroifnull(f"{dimension.name}_rows") for dimension in DIMENSIONS
    )
    report_day = F.make_date("year", "month", "day").alias("report_day")
    return joined_df.select(
        "uuid",
        report_day,
        "who_region",
        *SITE_KEY,
        "population_2020",
        joined_rows.alias("joined_rows"),
    )


def load_exact_warehouse(lake: Lake, warehouse: Warehouse) -> None:
    """Load the warehouse with exact location keys and fail if they are not unique."""
    load_warehouse(lake, warehouse, StarSchemaBuilder(exact_location_key))
    require_unique_key(warehouse.read(DIM_LOCATION.name), DIM_LOCATION.key)


def lossless_location_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the star schema with collision-free location keys and return each location with its fact count."""
    warehouse = warehouse_in(spark, out_dir)
    load_exact_warehouse(Lake(spark, data_dir), warehouse)
    fact_counts = (
        warehouse.read(FACT_TABLE)
        .groupBy(DIM_LOCATION.key)
        .agg(F.count("*").alias("facts"))
    )
    locations = warehouse.read(DIM_LOCATION.name).join(
        warehouse.read(DIM_POPULATION.name), DIM_LOCATION.key
    )
    return locations.join(fact_counts, DIM_LOCATION.key).select(
        F.col(DIM_LOCATION.key).alias("location_key"),
        *SITE_KEY,
        "continent",
        whole_number("population_2020").alias("population"),
        "facts",
    )
