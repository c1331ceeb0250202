"""Nowcast of recent national totals, accounting for late and corrected reports.

The change log is replayed into a reporting triangle: the count for each site and day as of each later day.
A site with overdue reports has an estimated shortfall of its recent daily case rate times the days those reports
would cover. The full log is used to estimate the share of that shortfall that actually arrives, by age and number
of overdue reports, and the revision factor for up-to-date counts. Estimates are made per site and then summed.
New sites can also appear, adding their full cumulative count. A country's estimate includes them only if it has
enough sites that at least one new site is nearly certain; otherwise they only widen the interval.
"""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemart.functions.dates import to_calendar_date
from casemart.functions.numbers import rate, wide
from casemart.operators.history import end_of_day_versions
from casemart.operators.series import reports_with_confirmed_count
from casemart.operators.sites import GROUPED_SITE, aggregate_by_site
from casemart.sources.lake import read_changes, read_observations
from casemart.sources.literals import create_empty_df
from casemart.workspace import materialize

_INTERVAL_QUANTILES = {"nowcast_low": 0.05, "nowcast_high": 0.95}
# To estimate intervals, countries are pooled into size classes of 1 to 3 sites, 4 to 15 sites, and so on.
_SIZE_CLASS_RATIO = 4.0
# Clip historical arrivals to between 0 and this multiple of the shortfall to limit the effect of data entry errors.
_MAX_ARRIVED_SHARE = 2.0
# A new site's count is imputed as the mean of these quantiles of its country's site counts, which resists outliers.
_SITE_QUANTILES = [i / 20 for i in range(1, 20)]
_SCHEMA = (
    "country string, report_day date, known_on date, reported bigint, "
    "nowcast double, nowcast_low double, nowcast_high double, precedents bigint"
)


def nowcast_recent_totals(
    spark: SparkSession,
    data_dir: str,
    recent_days: int = 7,
    settle_days: int = 7,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Estimate each country's total for each recent day as it will be reported ``settle_days`` after ``as_of``.

    ``reported`` is the total known at the end of ``as_of``, which defaults to the last day of the change log; later
    changes are ignored. ``nowcast_low`` and ``nowcast_high`` bound a 90% prediction interval. ``precedents`` is the
    number of settled totals used to estimate it; if there are none, the nowcast is the reported total with no interval.
    """
    changes = read_changes(spark, data_dir)
    commit_day = to_calendar_date("changed_at")
    if as_of:
        changes = changes.filter(commit_day <= as_of)
    first_day, last_day = changes.agg(F.min(commit_day), F.max(commit_day)).first()
    if first_day is None:
        return create_empty_df(spark, _SCHEMA)
    as_of = as_of or last_day

    def get_settled_value(value_col: str, *keys: str) -> Column:
        settle_window = (
            Window.partitionBy(*keys, "report_day")
            .orderBy("age")
            .rangeBetween(settle_days, settle_days)
        )
        return F.max(value_col).over(settle_window)

    versions = end_of_day_versions(read_observations(spark, data_dir), changes)
    triangle = build_reporting_triangle(
        versions, first_day, as_of, recent_days + settle_days
    )
    sites = materialize(
        triangle.withColumn("settled", get_settled_value("reported", *GROUPED_SITE))
    )
    country_sums = (
        _add_site_nowcasts(sites)
        .groupBy("country", "report_day", "known_on", "age")
        .agg(
            F.sum("reported").alias("reported"),
            F.sum("nowcast").alias("nowcast"),
            F.count("*").alias("sites"),
        )
    )
    # Quantiles force a sort, so compute them only for the as-of date and for settled historical totals.
    needs_quantiles = (F.col("known_on") == as_of) | (
        F.date_add("known_on", settle_days) <= as_of
    )
    group_keys = ["country", "known_on", "age"]
    quantiles = (
        sites.filter(needs_quantiles & (F.col("age") < recent_days))
        .groupBy(*group_keys)
        .agg(F.percentile_approx("reported", _SITE_QUANTILES).alias("site_counts"))
    )
    totals = country_sums.join(quantiles, group_keys, "left")
    outcomes = {
        "settled": get_settled_value("reported", "country"),
        "settled_sites": get_settled_value("sites", "country"),
    }
    recent = _adjust_for_new_sites(
        materialize(totals.withColumns(outcomes).filter(F.col("age") < recent_days))
    ).withColumns(
        {
            "miss": rate("settled", "nowcast"),
            "size_class": F.floor(F.log(_SIZE_CLASS_RATIO, "sites")),
        }
    )
    intervals = recent.groupBy("size_class", "age").agg(
        F.percentile_approx("miss", list(_INTERVAL_QUANTILES.values())).alias("misses"),
        F.count("miss").alias("precedents"),
    )
    bounds = [
        (F.col("nowcast") * F.col("misses")[i]).alias(name)
        for i, name in enumerate(_INTERVAL_QUANTILES)
    ]
    nowcasts = recent.filter(F.col("known_on") == as_of).join(
        intervals, ["size_class", "age"]
    )
    return nowcasts.select(
        "country",
        "report_day",
        "known_on",
        "reported",
        "nowcast",
        *bounds,
        "precedents",
    )


def build_reporting_triangle(
    versions: DataFrame, start_date: dt.date, end_date: dt.date, ages: int
) -> DataFrame:
    """Return each site's ``reported`` count as of each ``known_on``, for report days with ``age`` below ``ages``.

    ``overdue`` is the number of reports expected between the site's last reading and ``report_day``, given its median
    reporting interval. ``shortfall`` is the number of cases they would add at its recent daily rate.
    """
    readings = F.col("readings")
    half_size = F.floor(F.size(readings) / 2).cast("int")

    def median_over_pairs(
        offset: Column, metric: Callable[[Column, Column], Column]
    ) -> Column:
        shifted = F.slice(readings, offset + 1, F.size(readings))
        values = F.sort_array(
            F.transform(shifted, lambda end, i: metric(readings[i], end))
        )
        return F.get(values, F.floor(F.size(shifted) / 2).cast("int"))

    def days_between(start: Column, end: Column) -> Column:
        return F.datediff(end["day"], start["day"])

    def daily_case_rate(start: Column, end: Column) -> Column:
        return F.try_divide(
            end["confirmed"] - start["confirmed"], days_between(start, end)
        )

    reporting_stats = {
        "rhythm": F.coalesce(median_over_pairs(F.lit(1), days_between), F.lit(1)),
        "pace": F.greatest(median_over_pairs(half_size, daily_case_rate), F.lit(0.0)),
    }
    readings_by_age = (
        _get_readings_as_of(versions, start_date, end_date, ages)
        .withColumns(reporting_stats)
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(ages - 1))))
        .withColumn("report_day", F.date_sub("known_on", "age"))
        .withColumn(
            "last",
            F.try_element_at(
                F.filter(readings, lambda r: r["day"] <= F.col("report_day")), F.lit(-1)
            ),
        )
    )
    overdue = F.floor(F.datediff("report_day", "last.day") / F.col("rhythm"))
    return readings_by_age.filter(readings[0]["day"] <= F.col("report_day")).select(
        *GROUPED_SITE,
        "report_day",
        "known_on",
        "age",
        F.col("last.confirmed").alias("reported"),
        overdue.alias("overdue"),
        (overdue * F.col("rhythm") * F.col("pace")).alias("shortfall"),
    )


def _get_readings_as_of(
    versions: DataFrame, start_date: dt.date, end_date: dt.date, ages: int
) -> DataFrame:
    """Collect the ``readings`` of the last ``ages`` days, plus the preceding reading, per site and ``known_on``.

    A version is replayed only until the current version of a later day's report is known and ``ages`` days old.
    """
    latest = F.max(F.struct("uuid", wide("confirmed").alias("confirmed"))).alias(
        "latest"
    )
    reports = aggregate_by_site(
        reports_with_confirmed_count(versions),
        ["report_day", "known_from", "known_until"],
        latest,
    )
    aged_out_on = F.when(
        F.col("known_until").isNull(),
        F.greatest("known_from", F.date_add("report_day", ages)),
    )
    desc_window = Window.partitionBy(*GROUPED_SITE).orderBy(-F.unix_date("report_day"))
    superseded_on = F.min(aged_out_on).over(
        desc_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    periods = reports.withColumns(
        {
            "first": F.greatest("known_from", "report_day", F.lit(start_date)),
            "last": F.least(
                F.date_sub(F.least("known_until", superseded_on), 1), F.lit(end_date)
            ),
        }
    )
    snapshots = periods.filter("first <= last").withColumn(
        "known_on", F.explode(F.sequence("first", "last"))
    )
    confirmed = F.max("latest")["confirmed"].alias("confirmed")
    daily = snapshots.groupBy(*GROUPED_SITE, "known_on", "report_day").agg(confirmed)
    reading = F.struct(F.col("report_day").alias("day"), "confirmed")
    return daily.groupBy(*GROUPED_SITE, "known_on").agg(
        F.sort_array(F.collect_list(reading)).alias("readings")
    )


def _add_site_nowcasts(sites: DataFrame) -> DataFrame:
    """Add each site's ``nowcast``.

    The correction factors have one row per age and log2 bucket of overdue reports, so they can be broadcast.
    """
    reported = F.col("reported")
    shortfall = F.col("shortfall")
    bucketed = sites.withColumn("lateness", F.ceil(F.log2(F.col("overdue") + 1)))
    arrived_share = rate(F.col("settled") - reported, shortfall)
    clipped = F.when(
        arrived_share.isNotNull(),
        F.least(F.greatest(arrived_share, F.lit(0.0)), F.lit(_MAX_ARRIVED_SHARE)),
    )
    correction_factors = bucketed.groupBy("age", "lateness").agg(
        F.avg(clipped).alias("arrives"),
        F.percentile_approx(
            F.when(F.col("overdue") == 0, rate("settled", reported)), 0.5
        ).alias("revision"),
    )
    nowcast = reported * F.coalesce("revision", F.lit(1.0)) + shortfall * F.zeroifnull(
        "arrives"
    )
    return bucketed.join(
        F.broadcast(correction_factors), ["age", "lateness"]
    ).withColumn("nowcast", nowcast)


def _adjust_for_new_sites(totals: DataFrame) -> DataFrame:
    """Add the expected cases from new sites to ``nowcast`` where the probability of any new site is at least 95%."""
    sites = F.col("sites")
    settled_sites = F.col("settled_sites")
    growth = rate(
        F.sum(settled_sites - sites), F.sum(F.when(settled_sites.isNotNull(), sites))
    )
    growth_by_age = F.broadcast(
        totals.groupBy("age").agg(F.greatest(growth, F.lit(0.0)).alias("site_growth"))
    )
    expected_new_sites = sites * F.col("site_growth")
    new_sites = F.when(
        F.exp(-expected_new_sites) <= 0.05, expected_new_sites
    ).otherwise(0)
    cases_per_site = F.aggregate(
        "site_counts", F.lit(0.0), lambda acc, x: acc + x
    ) / len(_SITE_QUANTILES)
    return totals.join(growth_by_age, "age").withColumn(
        "nowcast", F.col("nowcast") + new_sites * cases_per_site
    )
