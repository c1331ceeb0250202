"""National cumulative time series, aggregated from sites that report on different days."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemart.functions.numbers import rate
from casemart.operators.series import (
    forward_fill,
    daily_readings,
    last_reading_day,
    as_of_totals,
)
from casemart.sources.lake import read_observations
from casemart.workspace import materialize

# Every power of ten that fits in a bigint.
_THRESHOLDS = [10**exponent for exponent in range(19)]
# Log-scale buckets for the range join: each day is joined only to the increases that overlap its bucket.
_STEPS_PER_DOUBLING = 16


def country_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each site's latest reading, regardless of its age, per country and day."""
    observations = read_observations(spark, data_dir)
    totals = as_of_totals(daily_readings(observations), ["country"])
    return forward_fill(
        totals, ["country"], "report_day", through=last_reading_day(observations)
    ).select(
        "country",
        "report_day",
        "confirmed",
        "deaths",
        "sites",
        F.when(F.col("age_days") == 0, F.col("readings"))
        .otherwise(0)
        .alias("fresh_sites"),
        rate("deaths", "confirmed").alias("fatality_ratio"),
    )


def outbreak_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the day on which each country's total first reached 1, 10, 100 and each further power of ten."""
    totals = as_of_totals(
        daily_readings(read_observations(spark, data_dir)), ["country"]
    )
    preceding_window = (
        Window.partitionBy("country")
        .orderBy("report_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_reached = F.filter(
        F.lit(_THRESHOLDS), lambda t: (t > F.col("record")) & (t <= F.col("confirmed"))
    )
    milestones = totals.withColumn(
        "record", F.zeroifnull(F.max("confirmed").over(preceding_window))
    ).select(
        "country",
        F.explode(newly_reached).alias("threshold"),
        F.col("report_day").alias("reached_on"),
        "confirmed",
    )
    prev_reached_on = F.lag("reached_on").over(
        Window.partitionBy("country").orderBy("threshold")
    )
    return milestones.withColumn(
        "days_from_previous", F.datediff("reached_on", prev_reached_on)
    )


def doubling_times(
    spark: SparkSession, data_dir: str, min_cases: int = 100
) -> DataFrame:
    """Compute the doubling time of confirmed cases per country and day.

    ``confirmed`` is the day's total from ``country_daily_totals``. ``doubling_days`` is the number of days since the
    latest earlier day with at most half that total, or null if there is none. The total must have increased on the
    following day, so only days followed by an increase need to be searched.
    """
    next_total = (
        F.lead("confirmed")
        .over(Window.partitionBy("country").orderBy("report_day"))
        .alias("next_total")
    )
    daily = materialize(
        country_daily_totals(spark, data_dir).select(
            "country", "report_day", "confirmed", next_total
        )
    )
    total = F.col("confirmed")
    low = F.col("low")
    high = F.col("high")

    def to_log_bucket(value: Column) -> Column:
        return F.floor(F.log2(F.greatest(value, F.lit(1))) * _STEPS_PER_DOUBLING)

    doubled_bounds = (2 * total).alias("low"), (2 * F.col("next_total")).alias("high")
    increases = daily.select(
        "country", F.col("report_day").alias("day"), *doubled_bounds
    ).filter(low < high)
    increases = increases.withColumn(
        "step", F.explode(F.sequence(to_log_bucket(low), to_log_bucket(high)))
    )
    eligible_days = daily.filter(total >= max(min_cases, 1)).withColumn(
        "step", to_log_bucket(total)
    )
    has_doubled = (F.col("day") < F.col("report_day")) & (low <= total)
    return (
        eligible_days.join(increases, ["country", "step"], "left")
        .groupBy("country", "report_day", "confirmed")
        .agg(
            F.datediff("report_day", F.max(F.when(has_doubled, F.col("day")))).alias(
                "doubling_days"
            )
        )
    )
