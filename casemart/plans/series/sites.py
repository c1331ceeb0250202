"""Site-level time series."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemart.operators.series import (
    forward_fill,
    daily_increments,
    daily_readings,
    site_timeline_window,
)
from casemart.schemas import SITE_KEY
from casemart.sources.lake import read_observations

_BASELINE_READINGS = 7


def site_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each site's cumulative counts into new cases, deaths and recoveries since its previous reading."""
    increments = daily_increments(read_observations(spark, data_dir))
    return increments.select(
        "uuid",
        *SITE_KEY,
        "report_day",
        "days_since",
        "new_confirmed",
        "new_deaths",
        "new_recovered"
    )


def site_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each site's series to one row per day from its first reading to its last."""
    running_window = site_timeline_window().rowsBetween(Window.unboundedPreceding, 0)
    last_known = [
        F.last(name, ignorenulls=True).over(running_window).alias(name)
        for name in ("deaths", "recovered")
    ]
    readings = daily_readings(read_observations(spark, data_dir))
    return forward_fill(
        readings.select(*SITE_KEY, "report_day", "confirmed", *last_known),
        SITE_KEY,
        "report_day",
    )


def case_spikes(
    spark: SparkSession, data_dir: str, min_cases: int = 20, factor: int = 5
) -> DataFrame:
    """Return readings whose new cases exceed ``factor`` times the median of the site's previous seven readings."""
    lagged_cases = [
        F.lag("new_confirmed", lag).over(site_timeline_window())
        for lag in range(1, _BASELINE_READINGS + 1)
    ]
    increments = daily_increments(read_observations(spark, data_dir)).select(
        "uuid",
        "country",
        "report_day",
        F.col("new_confirmed").alias("new_cases"),
        F.array(*lagged_cases).alias("recent"),
    )
    return (
        increments.filter(
            (F.col("new_cases") >= min_cases) & F.element_at("recent", -1).isNotNull()
        )
        .withColumn("baseline", F.sort_array("recent")[_BASELINE_READINGS // 2])
        .filter(F.col("new_cases") > F.col("baseline") * factor)
        .drop("recent")
    )
