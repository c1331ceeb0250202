"""Reporting sites and their peak counts. A site is an exact (country, lat_, long_), none of them null or NaN.

Counts are cumulative, so a site's total is its maximum. After a downward revision this differs from its latest value.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions.dates import to_calendar_date
from casemart.functions.geo import is_valid_coordinate
from casemart.functions.numbers import is_number, total
from casemart.schemas import COUNT_COLUMNS, SITE_KEY
from casemart.workspace import materialize

SITE_GROUP = "site_group"
# Identifies a site like SITE_KEY, and lets Spark reuse the partitioning of ``aggregate_by_site`` without a shuffle.
GROUPED_SITE = (SITE_GROUP, *SITE_KEY)
REPORTS_PER_TASK = 500_000
_SITE_GROUPS = 2**16


def filter_with_site(observations: DataFrame) -> DataFrame:
    """Return the observations that have a complete site key."""
    return observations.filter(
        F.col("country").isNotNull() & is_number("lat_") & is_number("long_")
    )


def filter_valid_coordinates(observations: DataFrame) -> DataFrame:
    """Return the observations of sites whose coordinates are in range."""
    return observations.filter(
        F.col("country").isNotNull() & is_valid_coordinate("lat_", "long_")
    )


def aggregate_by_site(
    reports: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``GROUPED_SITE`` and ``keys``, partitioned by site at about ``REPORTS_PER_TASK`` reports per task.

    Intended for keys with about one report per output row, where map-side aggregation would hold all of a
    scan task's rows in memory without reducing the shuffle. Only skewed site groups that would overload a task
    are pre-aggregated. There are fewer of those than tasks, so their list can be broadcast.
    """
    bucketed = reports.withColumn(
        SITE_GROUP, F.pmod(F.hash(*SITE_KEY), F.lit(_SITE_GROUPS))
    )
    group_sizes = materialize(bucketed.groupBy(SITE_GROUP).count())
    min_partitions = math.ceil(
        group_sizes.agg(total("count")).first()[0] / REPORTS_PER_TASK
    )
    num_partitions = max(
        min_partitions, reports.sparkSession.sparkContext.defaultParallelism
    )
    skewed_groups = F.broadcast(group_sizes.filter(F.col("count") > REPORTS_PER_TASK))

    def aggregate(df: DataFrame) -> DataFrame:
        group_keys = [*GROUPED_SITE, *keys]
        return (
            df.groupBy(*group_keys).agg(*aggregates)
            if aggregates
            else df.select(*group_keys).distinct()
        )

    skewed = aggregate(
        bucketed.join(skewed_groups, SITE_GROUP, "left_semi")
    ).repartition(num_partitions, SITE_GROUP)
    unskewed = aggregate(
        bucketed.join(skewed_groups, SITE_GROUP, "left_anti").repartition(
            num_partitions, SITE_GROUP
        )
    )
    return skewed.unionByName(unskewed)


def site_peaks(observations: DataFrame) -> DataFrame:
    """Return one row per site with the maximum of each count column, under its original name."""
    return (
        filter_with_site(observations)
        .groupBy(*SITE_KEY)
        .agg(*[F.max(name).alias(name) for name in COUNT_COLUMNS])
    )


def country_totals(observations: DataFrame) -> DataFrame:
    """Return the number of ``sites`` and the sum of their peaks for each count, grouped by exact country name."""
    sums = [total(name).alias(name) for name in COUNT_COLUMNS]
    return (
        site_peaks(observations)
        .groupBy("country")
        .agg(F.count("*").alias("sites"), *sums)
    )


def mapped_sites(observations: DataFrame) -> DataFrame:
    """Return ``site_id`` (smallest uuid), ``peak`` and the ``first_day`` with cases per site with valid coordinates."""
    day_with_cases = F.when(F.col("confirmed") > 0, to_calendar_date("report_date"))
    return (
        filter_valid_coordinates(observations)
        .groupBy(*SITE_KEY)
        .agg(
            F.min("uuid").alias("site_id"),
            F.max("confirmed").alias("peak"),
            F.min(day_with_cases).alias("first_day"),
        )
    )
