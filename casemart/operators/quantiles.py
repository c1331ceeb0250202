"""Exact quantiles for any number of rows.

Spark's ``percentile`` collects all distinct values of a column in one task. This module uses histogram-based
selection instead: each pass bins the values and keeps only the bin containing the target rank, until that
bin determines the exact value. Only bin counts are shuffled, and two or three passes are typical.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemart.workspace import materialize

_BINS_PER_DOUBLING = 256
_BINS_PER_PASS = 65_536
# No positive double is smaller than 2**-1074, so this offset makes every binary logarithm positive.
_LOG_OFFSET = 1075


def exact_quantiles(
    df: DataFrame, columns: Sequence[Column], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the named, linearly interpolated quantiles per ``column_no`` of the double ``columns`` with values.

    Each search row looks for the value at zero-based ``rank`` among those between ``low`` and ``high``. There
    are two searches per column and probability regardless of table size, so they can be broadcast.
    Later passes read only the columns that still have an unresolved search.
    """

    def unpivot_columns(indices: Sequence[int]) -> DataFrame:
        exploded = df.select(
            F.posexplode(F.array(*[columns[index] for index in indices])).alias(
                "at", "value"
            )
        )
        return exploded.select(
            F.lit(list(indices))[F.col("at")].alias("column_no"), "value"
        ).dropna(subset="value")

    searches = materialize(
        _first_pass(unpivot_columns(range(len(columns))), probabilities)
    )
    is_unresolved = F.col("low") < F.col("high")
    while pending_indices := sorted(
        {
            index
            for index, in searches.filter(is_unresolved).select("column_no").collect()
        }
    ):
        narrowed = _narrow_searches(
            unpivot_columns(pending_indices), searches.filter(is_unresolved)
        )
        searches = materialize(searches.filter(~is_unresolved).unionByName(narrowed))

    bounds = searches.groupBy("column_no", "name", "weight").agg(
        F.min("low").alias("below"), F.max("low").alias("above")
    )
    lower = F.col("below")
    upper = F.col("above")
    weight = F.col("weight")
    quantile = F.when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )
    return bounds.groupBy("column_no").agg(
        *[
            F.max(F.when(F.col("name") == name, quantile)).alias(name)
            for name in probabilities
        ]
    )


def _first_pass(values: DataFrame, probabilities: Mapping[str, float]) -> DataFrame:
    """Start the searches with logarithmic bins, which need no prior min/max scan and are robust to outliers."""
    magnitude = F.rint((F.log2(F.abs("value")) + _LOG_OFFSET) * _BINS_PER_DOUBLING)
    bins = _histogram(
        values, ["column_no"], F.signum("value") * F.zeroifnull(magnitude)
    )
    bins = bins.withColumn(
        "last", F.sum("size").over(Window.partitionBy("column_no")) - 1
    )
    targets = []
    for name, probability in probabilities.items():
        position = F.col("last") * float(probability)
        labels = F.lit(name).alias("name"), (position % 1).alias("weight")
        targets += [
            F.struct(*labels, rank.alias("rank"))
            for rank in (F.floor(position), F.ceil(position))
        ]
    return _select_target_bins(bins.select("*", F.inline(F.array(*targets))))


def _narrow_searches(values: DataFrame, searches: DataFrame) -> DataFrame:
    interval_keys = ["column_no", "low", "high"]
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    intervals = F.broadcast(searches.select(*interval_keys).distinct())
    values_in_range = values.join(intervals, "column_no").filter(
        value.between(low, high)
    )
    bins = _histogram(
        values_in_range,
        interval_keys,
        F.rint((value - low) / (high - low) * _BINS_PER_PASS),
    )
    return _select_target_bins(bins.join(F.broadcast(searches), interval_keys))


def _histogram(
    values: DataFrame, group_keys: list[str], monotonic_bin: Column
) -> DataFrame:
    bins = values.groupBy(*group_keys, monotonic_bin.alias("bin")).agg(
        F.count("*").alias("size"),
        F.min("value").alias("least"),
        F.max("value").alias("most"),
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy(*group_keys).orderBy("bin")
    )
    return bins.withColumn("before", cumulative_count - F.col("size"))


def _select_target_bins(candidates: DataFrame) -> DataFrame:
    """Narrow each search to the bin containing its rank. A rank at either end resolves to the bin's min or max."""
    rank = F.col("rank") - F.col("before")
    last_rank = F.col("size") - 1
    return candidates.filter(rank.between(0, last_rank)).select(
        "column_no",
        "name",
        "weight",
        rank.alias("rank"),
        F.when(rank == last_rank, F.col("most")).otherwise(F.col("least")).alias("low"),
        F.when(rank == 0, F.col("least")).otherwise(F.col("most")).alias("high"),
    )
