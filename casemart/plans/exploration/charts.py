"""Data for the two exploratory charts: top countries by cases, and one country's monthly trend."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.dates import to_calendar_date, month_label
from casemart.operators.csv_records import parse_typed_records
from casemart.operators.profiling import describe_numbers, profile_columns
from casemart.plans.exploration.rankings import get_top_countries
from casemart.schemas import CLEANED_REPORT_FILE_SCHEMA
from casemart.sources.lake import Lake, get_output_lake, read_observations
from casemart.workspace import materialize, run_concurrently

_TREND_COUNTS = ("confirmed", "deaths", "recovered")


def get_max_counts_by_period(
    observations: DataFrame, period_fn: Callable[[Column], Column] = month_label
) -> DataFrame:
    """Return each count's maximum per country and ``month``: the highest site value, not a country total.

    ``period_fn`` maps a date to a label. The default merges the same month across years; ``year_month`` does not.
    """
    valid_observations = observations.dropna(subset=["country", "report_date"])
    grouped = valid_observations.groupBy(
        "country", period_fn(to_calendar_date("report_date")).alias("month")
    )
    return grouped.agg(*[F.max(column).alias(column) for column in _TREND_COUNTS])


def monthly_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly maximum of confirmed, deaths and recovered for every country."""
    return get_max_counts_by_period(read_observations(spark, data_dir))


def country_monthly_trend(
    spark: SparkSession, data_dir: str, country: str = "Velmorra"
) -> DataFrame:
    """Return the monthly maximum of confirmed, deaths and recovered for one country."""
    return _get_country_trend(read_observations(spark, data_dir), country).orderBy(
        "month"
    )


def explore_cleaned_files(
    spark: SparkSession,
    data_dir: str,
    country: str = "Velmorra",
    num_countries: int = 5,
    out_dir: str | None = None,
) -> DataFrame:
    """Profile the cleaned CSV files before they are loaded, and return the data points for both charts.

    The profile is written to ``out_dir`` as ``column_profile`` and ``numeric_summary``.
    """
    lines = Lake(spark, data_dir).read("load_file_lines")
    reports = materialize(
        parse_typed_records(lines, CLEANED_REPORT_FILE_SCHEMA).accepted()
    )
    output_lake = get_output_lake(spark, data_dir, out_dir)
    run_concurrently(
        spark,
        [
            lambda: output_lake.replace("column_profile", profile_columns(reports)),
            lambda: output_lake.replace("numeric_summary", describe_numbers(reports)),
        ],
    )
    top_country_points = get_top_countries(reports, num_countries).select(
        F.lit("top_countries").alias("series"),
        F.col("country").alias("label"),
        F.col("confirmed").alias("amount"),
    )
    trend_points = _get_country_trend(reports, country).unpivot(
        "month", _TREND_COUNTS, "series", "amount"
    )
    return top_country_points.unionByName(
        trend_points.withColumnRenamed("month", "label")
    )


def _get_country_trend(observations: DataFrame, country: str) -> DataFrame:
    return get_max_counts_by_period(
        observations.filter(F.col("country") == country)
    ).drop("country")
