"""Star schema tables computed directly from the lake, for inspection before loading the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from casemart.functions.dates import report_day
from casemart.operators.star import (
    DIM_DATE,
    DIM_LOCATION,
    DIM_POPULATION,
    DIM_REGION,
    StarSchemaBuilder,
    join_countries,
    has_cases,
    get_matched_reports,
)
from casemart.schemas import COUNT_COLUMNS, SITE_KEY
from casemart.sources.lake import Lake, read_countries, read_observations

_ENRICHED_COLUMNS = (
    *SITE_KEY,
    *COUNT_COLUMNS,
    "who_region",
    "uuid",
    *DIM_DATE.columns,
    "who_id",
    "continent",
    "population_2020",
    "pop_loc_id",
)


def read_matched_reports(lake: Lake) -> DataFrame:
    """Read the lake's observations that qualify for the fact table."""
    return get_matched_reports(lake.read("observations"), lake.read("countries"))


def reports_with_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations with a non-zero confirmed, deaths or active count."""
    return read_observations(spark, data_dir).filter(has_cases())


def reports_with_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add continent and population to observations with a matching country, including those without cases."""
    return join_countries(
        read_observations(spark, data_dir), read_countries(spark, data_dir)
    )


def report_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive date parts and warehouse keys for all observations, including those excluded from the fact table."""
    reports = read_observations(spark, data_dir).select("*", report_day())
    return StarSchemaBuilder().project(
        reports,
        ["uuid", "report_day", *DIM_DATE.columns, DIM_REGION.key, DIM_LOCATION.key],
    )


def enrich_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each fact with country attributes, date parts and the three warehouse keys."""
    return StarSchemaBuilder().project(
        read_matched_reports(Lake(spark, data_dir)), _ENRICHED_COLUMNS
    )


def fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: the uuid, three foreign keys and four case counts."""
    return StarSchemaBuilder().facts(read_matched_reports(Lake(spark, data_dir)))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension: each date that has facts, with its key and date parts."""
    return StarSchemaBuilder().dimension(
        read_matched_reports(Lake(spark, data_dir)), DIM_DATE
    )


def dim_who_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the WHO region dimension: each region that has facts, with its three-letter key."""
    return StarSchemaBuilder().dimension(
        read_matched_reports(Lake(spark, data_dir)), DIM_REGION
    )


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension: each location that has facts, with its continent and key."""
    return StarSchemaBuilder().dimension(
        read_matched_reports(Lake(spark, data_dir)), DIM_LOCATION
    )


def dim_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the population dimension: the country populations for each location key."""
    return StarSchemaBuilder().dimension(
        read_matched_reports(Lake(spark, data_dir)), DIM_POPULATION
    )
