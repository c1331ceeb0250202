"""Estimation of the effective reproduction number R, the mean number of secondary infections per case.

Follows Cori et al., American Journal of Epidemiology 178(9), 2013. Weekly cases are modelled as Poisson
with mean R times the week's infection pressure: the sum of earlier cases weighted by the serial interval.
With a gamma prior, R has a closed-form gamma posterior, so only aggregations and window functions are needed.
Reported counts are heavily overdispersed, so cases and pressure are divided by the measured dispersion. A
backlog reported in one batch then carries about as much weight as a single case.
"""

from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemart.functions.dates import week_start
from casemart.functions.numbers import wide
from casemart.operators.series import daily_readings
from casemart.schemas import SITE_KEY
from casemart.sources.lake import read_observations

# Cases stay infectious for at most this many weeks.
_INFECTIOUS_WEEKS = 3
# Days of history a site needs before R is estimated; until then, much of its infection pressure is unobserved.
_WARM_UP_DAYS = 14
# The prior has mean 1 and the weight of a single case.
_PRIOR_SHAPE = _PRIOR_RATE = 1.0
# Below this infection pressure, a week carries almost no information about R.
_MIN_INFECTION_PRESSURE = 1.0
# A site's latest reading is treated as an outlier until the next one arrives if its increase exceeds this factor
# times the increase expected at the recent rate, plus this many cases.
_DOUBTED_FACTOR = 5
_DOUBTED_CASES = 20
_RECENT_READINGS = 7
_EVIDENCE_COLUMNS = ("cases", "pressure", "variance", "recent_cases")


def reproduction_number(
    spark: SparkSession,
    data_dir: str,
    serial_mean_days: float = 4.7,
    serial_sd_days: float = 2.9,
    credibility: float = 0.95,
) -> DataFrame:
    """Estimate weekly R for every site and country, with a credible interval and a trend label.

    ``scope`` is ``site`` or ``country``; country rows pool their sites and have null coordinates. There is a row
    for every week from a site's first reading to its last, including the current partial week. If R cannot be
    estimated, the estimates are null and ``reason`` is ``too_early`` (warm-up period), ``no_news`` (after the last
    plausible change in the count) or ``too_few_cases``. Country estimates exclude the first two kinds of site-week.
    """
    weights = serial_interval_weights(serial_mean_days, serial_sd_days)
    site_weeks = _compute_weekly_infection_pressure(
        _compute_daily_cases(read_observations(spark, data_dir)), weights
    )
    totals = site_weeks.groupingSets(
        [[*SITE_KEY, "week_start"], ["country", "week_start"]], *SITE_KEY, "week_start"
    ).agg(
        F.when(F.grouping("lat_") == 0, "site").otherwise("country").alias("scope"),
        *[
            F.sum(F.when(F.col("reason").isNull(), F.col(name))).alias(name)
            for name in _EVIDENCE_COLUMNS
        ],
        F.min("reason").alias("reason"),
    )
    pressure = F.col("pressure")
    dispersion = F.when(
        pressure >= _MIN_INFECTION_PRESSURE,
        F.greatest(F.try_divide("variance", "recent_cases"), F.lit(1.0)),
    )
    shape = F.col("cases") / dispersion + _PRIOR_SHAPE
    rate = pressure / dispersion + _PRIOR_RATE
    low, high = (
        _gamma_quantile(shape, rate, 0.5 + sign * credibility / 2) for sign in (-1, 1)
    )
    trend = (
        F.when(low > 1, "growing")
        .when(high < 1, "shrinking")
        .when(dispersion.isNotNull(), "uncertain")
    )
    return totals.select(
        "scope",
        *SITE_KEY,
        "week_start",
        "cases",
        "pressure",
        dispersion.alias("dispersion"),
        (shape / rate).alias("r_mean"),
        low.alias("r_low"),
        high.alias("r_high"),
        trend.alias("trend"),
        F.when(pressure.isNull(), F.col("reason"))
        .when(pressure < _MIN_INFECTION_PRESSURE, "too_few_cases")
        .alias("reason"),
    )


def serial_interval_weights(mean_days: float, sd_days: float) -> np.ndarray:
    """Return the discretised gamma serial interval distribution, indexed by lag in days, with weight 0 on day 0."""
    days = np.arange(1, 7 * _INFECTIOUS_WEEKS + 1)
    log_density = ((mean_days / sd_days) ** 2 - 1) * np.log(
        days
    ) - days * mean_days / sd_days**2
    density = np.exp(log_density - log_density.max())
    return np.concatenate([[0.0], density / density.sum()])


def _smooth_count_outliers(observations: DataFrame) -> DataFrame:
    """Smooth each reading's ``count`` so that data entry errors are not mistaken for outbreaks.

    Applies a centred three-point median filter, which leaves an increasing series unchanged. The last reading has
    no successor to confirm it, so after an implausible jump it is replaced with the previous count.
    """
    site_window = Window.partitionBy(*SITE_KEY).orderBy("report_day")
    window_counts = [
        F.coalesce(F.lag("confirmed", lag).over(site_window), "confirmed")
        for lag in (1, 0, -1)
    ]
    readings = daily_readings(observations).select(
        *SITE_KEY,
        "report_day",
        wide(F.sort_array(F.array(*window_counts))[1]).alias("count"),
        F.lead("report_day").over(site_window).isNull().alias("is_last"),
    )
    count = F.col("count")
    prev_count = F.lag("count").over(site_window)
    prev_day = F.lag("report_day").over(site_window)
    lookback = site_window.rowsBetween(-1 - _RECENT_READINGS, -1)
    daily_rate = F.try_divide(
        prev_count - F.min(count).over(lookback),
        F.datediff(prev_day, F.min("report_day").over(lookback)),
    )
    max_increase = (
        _DOUBTED_FACTOR * daily_rate * F.datediff("report_day", prev_day)
        + _DOUBTED_CASES
    )
    is_outlier = F.col("is_last") & (count - prev_count > max_increase)
    return readings.withColumn("count", F.when(is_outlier, prev_count).otherwise(count))


def _compute_daily_cases(observations: DataFrame) -> DataFrame:
    """Compute new ``cases`` per site and ``day``; null on the first day and after the last change (``last_news``).

    Each increase is spread evenly over the days since the count last changed, so a stale feed's backlog does not
    look like an outbreak. A downward correction says nothing about new cases, so the previous rate is forward-filled.
    """
    site_window = Window.partitionBy(*SITE_KEY).orderBy("report_day")
    delta = F.col("count") - F.lag("count").over(site_window)
    flagged = _smooth_count_outliers(observations).withColumn(
        "is_repeat", delta.eqNullSafe(0)
    )
    days = F.coalesce(
        F.datediff("report_day", F.lag("report_day").over(site_window)), F.lit(1)
    )
    intervals = flagged.filter(~F.col("is_repeat") | F.col("is_last")).withColumns(
        {"days": days, "pace": delta / days}
    )
    rate = F.col("pace")
    site_partition = Window.partitionBy(*SITE_KEY)
    intervals = intervals.withColumns(
        {
            "cases": F.when(
                rate != 0,
                F.zeroifnull(
                    F.last(F.when(rate > 0, rate), ignorenulls=True).over(site_window)
                ),
            ),
            "last_news": F.max(F.when(rate != 0, F.col("report_day"))).over(
                site_partition
            ),
        }
    )
    exploded = intervals.withColumn(
        "back", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
    )
    return exploded.select(
        *SITE_KEY, F.date_sub("report_day", "back").alias("day"), "cases", "last_news"
    )


def _compute_weekly_infection_pressure(
    daily: DataFrame, weights: np.ndarray
) -> DataFrame:
    """Compute ``cases``, infection ``pressure`` over the same days, and any exclusion ``reason`` per site and week.

    ``variance`` and ``recent_cases`` cover all weeks that contribute to the pressure. The variance is that of the
    detrended daily cases: a second difference of independent counts has six times the variance of a single count.
    """
    cases = F.col("cases")
    cdf = F.lit(np.cumsum(weights))
    week_lags = range(_INFECTIOUS_WEEKS + 1)

    def cdf_at_week_end(weeks_ahead: int) -> Column:
        """Evaluate a day's serial interval CDF at the end of the given week, or at ``last_news`` if earlier."""
        days = F.least(
            7 * weeks_ahead + 6 - F.weekday("day"),
            F.datediff("last_news", "day"),
            F.lit(len(weights) - 1),
        )
        return cdf[F.greatest(days, F.lit(0))]

    day_window = Window.partitionBy(*SITE_KEY).orderBy("day")
    second_diff = (
        sum(F.coalesce(F.lag(cases, lag).over(day_window), cases) for lag in (1, -1))
        - 2 * cases
    )
    pressure_by_lag = {
        lag: cases * (cdf_at_week_end(lag) - cdf_at_week_end(lag - 1))
        for lag in week_lags
    }
    site_weeks = (
        daily.withColumn("bend", second_diff)
        .groupBy(*SITE_KEY, week_start("day").alias("week_start"))
        .agg(
            F.sum(cases).alias("cases"),
            F.count(cases).alias("days"),
            F.sum(F.col("bend") ** 2 / 6).alias("variance"),
            *[
                F.zeroifnull(F.sum(pressure)).alias(f"passed_on_{lag}")
                for lag, pressure in pressure_by_lag.items()
            ],
        )
    )
    week_window = Window.partitionBy(*SITE_KEY).orderBy("week_start")
    infectious_window = week_window.rowsBetween(-_INFECTIOUS_WEEKS, 0)
    is_warm_up = F.sum("days").over(week_window) - F.col("days") < _WARM_UP_DAYS
    is_stale = cases.isNull() & (F.row_number().over(week_window) > 1)
    return site_weeks.withColumns(
        {
            "pressure": sum(
                F.lag(f"passed_on_{lag}", lag, 0.0).over(week_window)
                for lag in week_lags
            ),
            "variance": F.sum("variance").over(infectious_window),
            "recent_cases": F.sum(cases).over(infectious_window),
            "reason": F.when(is_stale, "no_news").when(is_warm_up, "too_early"),
        }
    )


def _gamma_quantile(shape: Column, rate: Column, probability: float) -> Column:
    """Approximate a gamma quantile using Wilson-Hilferty: the cube root of a gamma variable is nearly normal."""
    variance = 1 / (9 * shape)
    cube_root = 1 - variance + NormalDist().inv_cdf(probability) * F.sqrt(variance)
    return shape / rate * F.greatest(cube_root, F.lit(0.0)) ** 3
