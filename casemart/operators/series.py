"""Time series for sites and groups of sites.

Reports are first deduplicated to one reading per site and day, partitioned by site with a partition count that
scales with the table. Every later window then holds at most one row per calendar day, however often a site
reports, and steps keyed on ``GROUPED_SITE`` need no further shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from casemart.functions.dates import report_day
from casemart.functions.numbers import total, wide
from casemart.operators.sites import GROUPED_SITE, aggregate_by_site, filter_with_site
from casemart.schemas import COUNT_COLUMNS, SITE_KEY


def dated_reports(observations: DataFrame) -> DataFrame:
    """Return the observations that have a site and a date, with ``report_day`` added."""
    return (
        filter_with_site(observations)
        .filter(F.col("report_date").isNotNull())
        .select("*", report_day())
    )


def reports_with_confirmed_count(observations: DataFrame) -> DataFrame:
    """Return the ``dated_reports`` with a non-null confirmed count."""
    return dated_reports(observations).filter(F.col("confirmed").isNotNull())


def latest_per_day(reports: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return the highest ``uuid`` per site and day, with that report's counts and any ``extra_aggregates``."""
    latest_counts = [F.max_by(column, "uuid").alias(column) for column in COUNT_COLUMNS]
    return aggregate_by_site(
        reports,
        ["report_day"],
        F.max("uuid").alias("uuid"),
        *latest_counts,
        *extra_aggregates,
    )


def daily_readings(observations: DataFrame) -> DataFrame:
    """Return one reading per site and day: the latest report that has a confirmed count."""
    return latest_per_day(reports_with_confirmed_count(observations))


def last_reading_day(observations: DataFrame) -> Column:
    """Return the date of the latest reading across all sites, as a scalar subquery."""
    return (
        reports_with_confirmed_count(observations).select(F.max("report_day")).scalar()
    )


def site_timeline_window() -> WindowSpec:
    """Return a window over each site's daily rows from ``aggregate_by_site``, ordered by date."""
    return Window.partitionBy(*GROUPED_SITE).orderBy("report_day")


def daily_increments(observations: DataFrame) -> DataFrame:
    """Return readings with ``days_since`` and ``new_<count>`` deltas from the site's previous one, or null if none."""
    site_window = site_timeline_window()
    deltas = {
        f"new_{column}": wide(column) - F.lag(column).over(site_window)
        for column in COUNT_COLUMNS
    }
    days_since = F.datediff("report_day", F.lag("report_day").over(site_window))
    return daily_readings(observations).withColumns(
        {"days_since": days_since, **deltas}
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    date_column: str,
    through: Column | None = None,
    step_days: int = 1,
) -> DataFrame:
    """Repeat each row every ``step_days`` until the key's next row, and its last row up to ``through`` inclusive.

    Adds ``age_days``, the number of days since the original row's date.
    """
    day_before_next = F.date_sub(
        F.lead(date_column).over(Window.partitionBy(*keys).orderBy(date_column)), 1
    )
    last_day = F.coalesce(
        day_before_next, F.col(date_column) if through is None else through
    )
    return (
        df.withColumn("_reach", F.datediff(last_day, date_column))
        .withColumn(
            "age_days", F.explode(F.sequence(F.lit(0), "_reach", F.lit(step_days)))
        )
        .withColumn(date_column, F.date_add(date_column, "age_days"))
        .drop("_reach")
    )


def as_of_totals(
    readings: DataFrame, group_keys: Sequence[str], period: str = "report_day"
) -> DataFrame:
    """Sum each site's latest reading to date, for every group of sites and ``period`` that has a reading.

    Returns ``confirmed``, ``deaths``, the number of ``sites`` that have reported, and the period's ``readings``.
    Each reading contributes only its delta from the previous one, so no site is expanded to a full calendar.
    """
    site_keys = [
        *GROUPED_SITE,
        *[column for column in group_keys if column not in SITE_KEY],
    ]
    site_window = Window.partitionBy(*site_keys).orderBy("report_day")
    metrics = {
        "confirmed": wide("confirmed"),
        "deaths": F.zeroifnull(wide("deaths")),
        "sites": F.lit(1),
    }
    deltas = [
        (metric - F.lag(metric, 1, 0).over(site_window)).alias(name)
        for name, metric in metrics.items()
    ]
    per_period = (
        readings.select(*group_keys, period, *deltas)
        .groupBy(*group_keys, period)
        .agg(
            *[F.sum(name).alias(name) for name in metrics],
            F.count("*").alias("readings"),
        )
    )
    running_window = Window.partitionBy(*group_keys).orderBy(period)
    return per_period.withColumns(
        {name: F.sum(name).over(running_window) for name in metrics}
    )


def seven_day_sums(increments: DataFrame) -> DataFrame:
    """Return trailing ``cases_7d`` and ``deaths_7d`` for each day from a country's first reading to its last."""
    daily = increments.groupBy("country", "report_day").agg(
        total("new_confirmed").alias("cases"), total("new_deaths").alias("deaths")
    )
    rolling_window = (
        Window.partitionBy("country").orderBy("report_day").rowsBetween(-6, 0)
    )
    sums = [
        F.sum(F.when(F.col("age_days") == 0, F.col(name)).otherwise(0))
        .over(rolling_window)
        .alias(f"{name}_7d")
        for name in ("cases", "deaths")
    ]
    return forward_fill(daily, ["country"], "report_day").select(
        "country", "report_day", *sums
    )
