"""New cases per country: rolling incidence, monthly rankings and wave detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemart.functions.dates import month_start, week_start
from casemart.functions.numbers import rate, total
from casemart.operators.ordering import shared_places
from casemart.operators.series import daily_increments, seven_day_sums
from casemart.plans.countries.comparison import join_country_attributes
from casemart.sources.lake import read_countries, read_observations


def weekly_country_cases(observations: DataFrame) -> DataFrame:
    """Sum new ``cases`` per country and ``week`` (the Monday it starts on), omitting weeks with no data."""
    increments = daily_increments(observations).filter(
        F.col("new_confirmed").isNotNull()
    )
    by_week = increments.groupBy("country", week_start("report_day").alias("week"))
    return by_week.agg(F.sum("new_confirmed").alias("cases"))


def country_rolling_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each known country's seven-day incidence per 100,000 inhabitants and its week-over-week growth."""
    rolling_sums = seven_day_sums(daily_increments(read_observations(spark, data_dir)))
    country_window = Window.partitionBy("country").orderBy("report_day")
    rolling_sums = rolling_sums.withColumn(
        "week_before", F.lag("cases_7d", 7).over(country_window)
    )
    return join_country_attributes(
        rolling_sums, read_countries(spark, data_dir)
    ).select(
        "country",
        "report_day",
        "cases_7d",
        rate("cases_7d", "population", per=100_000).alias("incidence"),
        rate("cases_7d", "week_before").alias("growth"),
    )


def national_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all countries by new cases in each calendar month, with the month-over-month rank change."""
    increments = daily_increments(read_observations(spark, data_dir))
    by_month = increments.groupBy(
        "country", month_start("report_day").alias("month_start")
    )
    monthly = by_month.agg(total("new_confirmed").alias("new_cases"))
    ranked = shared_places(monthly, "new_cases", key="country", within=["month_start"])
    country_window = Window.partitionBy("country").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(country_window) == F.add_months(
        "month_start", -1
    )
    return ranked.withColumn(
        "places_gained",
        F.when(is_consecutive, F.lag("place").over(country_window) - F.col("place")),
    )


def epidemic_waves(
    spark: SparkSession, data_dir: str, high_share: float = 0.25
) -> DataFrame:
    """Detect each country's waves: runs of consecutive weeks with at least ``high_share`` of its peak weekly cases."""
    weekly = weekly_country_cases(read_observations(spark, data_dir)).filter(
        F.col("cases") > 0
    )
    by_country = Window.partitionBy("country")
    wave_weeks = weekly.withColumn("worst", F.max("cases").over(by_country)).filter(
        F.col("cases") >= F.col("worst") * high_share
    )
    week_window = by_country.orderBy("week")
    is_wave_start = ~F.lag("week").over(week_window).eqNullSafe(F.date_sub("week", 7))
    numbered = wave_weeks.withColumn("starts", is_wave_start).withColumn(
        "wave_no", F.count_if("starts").over(week_window)
    )
    return numbered.groupBy(
        "country", F.col("wave_no").cast("int").alias("wave_no")
    ).agg(
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        F.sum("cases").alias("cases"),
        F.min_by("week", F.struct(-F.col("cases"), "week")).alias("peak_week"),
        F.max("cases").alias("peak_cases"),
    )
