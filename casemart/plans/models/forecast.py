"""One-week-ahead forecast of new cases per site.

A single linear model, pooled across all sites, predicts the change in log cases from the site's lagged weekly
values and its country's trend. Without training data, it predicts no change.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemart.functions.dates import week_start
from casemart.operators.regression import least_squares
from casemart.operators.series import daily_increments
from casemart.operators.sites import GROUPED_SITE
from casemart.schemas import SITE_KEY
from casemart.sources.lake import read_observations
from casemart.workspace import lookup_table, materialize

_LAG_WEEKS = (2, 3, 4, 5, 6)
# Shrinks coefficients and national trends toward 0, like adding this many weeks with no change.
_RIDGE_PENALTY = 10.0
# A change in log cases beyond this (about sevenfold) is more likely a data entry error than a trend.
_MAX_LOG_CHANGE = 2.0


def weekly_case_forecast(
    spark: SparkSession, data_dir: str, held_out_weeks: int = 4
) -> DataFrame:
    """Train on all but the last ``held_out_weeks`` weeks, then forecast each holdout week from earlier readings."""
    examples = materialize(
        _build_lagged_examples(
            _aggregate_weekly_site_cases(read_observations(spark, data_dir))
        )
    )
    holdout_start = F.date_sub(
        examples.select(F.max("week_start")).scalar(), 7 * (held_out_weeks - 1)
    )
    is_held_out = F.col("week_start") >= holdout_start

    national_trends = examples.groupBy(
        "country", F.date_add("week_start", 7).alias("week_start")
    ).agg(
        (
            F.sum(_clip_log_change(F.col("change")))
            / (F.count("change") + _RIDGE_PENALTY)
        ).alias("national_change")
    )
    features = _build_feature_columns()
    dataset = (
        examples.filter(F.col("previous_actual").isNotNull())
        .join(lookup_table(national_trends), ["country", "week_start"], "left")
        .withColumns(features)
    )
    model = least_squares(
        dataset.filter(~is_held_out), "change", list(features), _RIDGE_PENALTY
    )

    forecast = F.expm1(
        F.greatest(F.log1p("previous_actual") + model.predict(), F.lit(0.0))
    ).alias("forecast")
    return dataset.filter(is_held_out).select(
        *SITE_KEY, "week_start", "previous_actual", "actual", forecast
    )


def _aggregate_weekly_site_cases(observations: DataFrame) -> DataFrame:
    """Sum new cases (``actual``, floored at 0) and the ``days`` they cover per site and week."""
    increments = daily_increments(observations).filter(
        F.col("new_confirmed").isNotNull()
    )
    return increments.groupBy(
        *GROUPED_SITE, week_start("report_day").alias("week_start")
    ).agg(
        F.greatest(F.sum("new_confirmed"), F.lit(0)).alias("actual"),
        F.sum("days_since").alias("days"),
    )


def _build_lagged_examples(site_weeks: DataFrame) -> DataFrame:
    """Return each site-week with its target, the ``change`` in log cases, and its lagged log seven-day case rates."""
    site_window = Window.partitionBy(*GROUPED_SITE).orderBy("week_start")
    is_consecutive = F.lag("week_start").over(site_window) == F.date_sub(
        "week_start", 7
    )
    log_rate = F.log1p(F.col("actual") * 7 / F.col("days"))
    return site_weeks.select(
        *SITE_KEY,
        "week_start",
        "actual",
        F.when(is_consecutive, F.lag("actual").over(site_window)).alias(
            "previous_actual"
        ),
        *[
            F.lag(log_rate, lag).over(site_window).alias(f"pace_{lag}")
            for lag in (1, *_LAG_WEEKS)
        ],
    ).withColumn("change", F.log1p("actual") - F.log1p("previous_actual"))


def _build_feature_columns() -> dict[str, Column]:
    """Build the features, centring lagged rates on a three-week median that is robust to a stale or backlog week."""
    level = F.log1p("previous_actual")
    log_rates = {
        lag: F.coalesce(*[f"pace_{i}" for i in range(lag, 0, -1)])
        for lag in (1, *_LAG_WEEKS)
    }
    recent_rates = F.sort_array(F.array(log_rates[1], log_rates[2], log_rates[3]))
    min_rate = recent_rates[0]
    median_rate = recent_rates[1]
    return {
        "level": level,
        "was_zero": (F.col("previous_actual") == 0).cast("double"),
        "median_pace": median_rate - level,
        "lowest_pace": _clip_log_change(min_rate - median_rate),
        **{
            f"relative_pace_{lag}": _clip_log_change(log_rate - median_rate)
            for lag, log_rate in log_rates.items()
        },
        "national_trend": F.zeroifnull("national_change"),
    }


def _clip_log_change(log_change: Column) -> Column:
    return F.signum(log_change) * F.least(F.abs(log_change), F.lit(_MAX_LOG_CHANGE))
