"""Correlations of national time series: deaths against lagged cases, and cases between countries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemart.functions.numbers import pearson
from casemart.operators.correlation import correlated_series
from casemart.operators.series import daily_increments, seven_day_sums
from casemart.plans.series.incidence import weekly_country_cases
from casemart.sources.lake import read_observations


def death_lag_correlation(
    spark: SparkSession, data_dir: str, max_lag_days: int = 28
) -> DataFrame:
    """Correlate each country's seven-day cases with its seven-day deaths 0 to ``max_lag_days`` days later."""
    rolling_sums = seven_day_sums(daily_increments(read_observations(spark, data_dir)))
    lead_window = (
        Window.partitionBy("country").orderBy("report_day").rowsBetween(0, max_lag_days)
    )
    pairs = (
        rolling_sums.withColumn(
            "deaths_ahead", F.collect_list("deaths_7d").over(lead_window)
        )
        .withColumn("lag_days", F.explode(F.sequence(F.lit(0), F.lit(max_lag_days))))
        .withColumn("later_deaths", F.get("deaths_ahead", "lag_days"))
    )
    return pairs.groupBy("country", "lag_days").agg(
        F.count("later_deaths").alias("pairs"),
        pearson("cases_7d", "later_deaths").alias("pearson_r"),
    )


def similar_country_curves(
    spark: SparkSession,
    data_dir: str,
    min_weeks: int = 12,
    min_correlation: float = 0.8,
) -> DataFrame:
    """Find pairs of countries whose weekly new cases are highly correlated."""
    weekly = weekly_country_cases(read_observations(spark, data_dir)).toDF(
        "key", "period", "value"
    )
    return correlated_series(weekly, min_weeks, min_correlation).toDF(
        "country_a", "country_b", "weeks", "pearson_r"
    )
