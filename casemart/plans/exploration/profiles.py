"""Exact and approximate profiles of the source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.dates import month_start
from casemart.operators.profiling import QUARTILES, describe_numbers, profile_columns
from casemart.operators.relational import union_all
from casemart.operators.series import dated_reports
from casemart.schemas import COUNT_COLUMNS, SITE_KEY
from casemart.sources.lake import Lake, read_observations

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000
# 2**14 registers give a standard error of 0.8% in about 8 kB.
_HLL_PRECISION_BITS = 14


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observations."""
    return read_observations(spark, data_dir).agg(F.count("*").alias("row_count"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each column of both source tables with its position, type and number of values."""
    lake = Lake(spark, data_dir)
    return union_all(
        profile_columns(lake.read(table)).select(F.lit(table).alias("table_name"), "*")
        for table in ("observations", "countries")
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for each numeric observation column."""
    return describe_numbers(read_observations(spark, data_dir))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the four count columns per WHO region in a single pass, with approximate quartiles."""
    summaries = [
        F.struct(
            F.lit(column).alias("measure"),
            F.count(column).alias("value_count"),
            F.min(column).alias("min_value"),
            F.percentile_approx(
                column, list(QUARTILES.values()), _QUANTILE_ACCURACY
            ).alias("quartiles"),
            F.max(column).alias("max_value"),
        )
        for column in COUNT_COLUMNS
    ]
    region_stats = (
        read_observations(spark, data_dir)
        .groupBy("who_region")
        .agg(F.array(*summaries).alias("measures"))
    )
    quartiles = [F.col("quartiles")[i].alias(name) for i, name in enumerate(QUARTILES)]
    return (
        region_stats.select("who_region", F.inline("measures"))
        .filter(F.col("value_count") > 0)
        .select(
            "who_region", "measure", "value_count", "min_value", *quartiles, "max_value"
        )
    )


def approx_reporting_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting sites per region and month; a null region or month marks a subtotal.

    Subtotals merge the HyperLogLog sketches of each region and month, so reports are read and hashed only once.
    """
    reports = dated_reports(read_observations(spark, data_dir)).filter(
        F.col("who_region").isNotNull()
    )
    sketches = reports.groupBy(
        "who_region", month_start("report_day").alias("month_start")
    ).agg(
        F.count("*").alias("reports"),
        F.hll_sketch_agg(F.xxhash64(*SITE_KEY), _HLL_PRECISION_BITS).alias("sketch"),
    )
    return sketches.cube("who_region", "month_start").agg(
        F.sum("reports").alias("reports"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("sites"),
    )
