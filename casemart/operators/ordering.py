"""Row numbers, running sums, ranks and pagination, without sending a table or a large group to one task.

A plain window sorts each of its partitions in a single task. Here the rows are instead range-partitioned
and sorted, and each partition is offset by the totals of the preceding ones. A skewed group simply spans
many partitions. Every ``order`` must be free of ties within its group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from casemart.functions.columns import ColumnOrName
from casemart.operators.relational import join_null_safe
from casemart.workspace import materialize

# Maximum number of rows to select with a top-k, which merges its candidates in one task.
TOP_K_LIMIT = 10_000


def number_rows(
    frame: DataFrame,
    order: Sequence[ColumnOrName],
    name: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the bigint column ``name`` with the 1-based row number by ``order`` within each group."""
    partitioned = _range_partition(frame, [*within, *order])
    range_keys = [*within, "_range"]
    sizes = partitioned.groupBy(*range_keys).agg(
        F.count("*").alias("_size"), F.max("_slot").alias("_last_slot")
    )
    cumulative_count = F.sum("_size").over(_cumulative_window(0, within, "_range"))
    offsets = sizes.select(
        *range_keys, (cumulative_count - F.col("_last_slot")).alias("_shift")
    )
    if not within:
        offsets = F.broadcast(offsets)  # One row per shuffle partition.
    row_number = F.col("_slot") + F.col("_shift")
    return join_null_safe(partitioned, offsets, range_keys).select(
        *frame.columns, row_number.alias(name)
    )


def running_sums(
    frame: DataFrame,
    order: Sequence[ColumnOrName],
    terms: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running sum per group for each named expression in ``terms``, which must be non-null."""
    partitioned = _range_partition(frame.withColumns(dict(terms)), [*within, *order])
    range_keys = [*within, "_range"]
    subtotals = partitioned.groupBy(*range_keys).agg(
        *[F.sum(name).alias(name) for name in terms]
    )
    offset_names = {name: f"_carried_{name}" for name in terms}
    prior_ranges = _cumulative_window(-1, within, "_range")
    offsets = subtotals.select(
        *range_keys,
        *[F.sum(name).over(prior_ranges).alias(offset_names[name]) for name in terms],
    )
    # Only the first group of a range can start in an earlier one, which leaves one row per shuffle partition.
    offsets = F.broadcast(offsets.dropna(subset=list(offset_names.values())))
    running_window = _cumulative_window(0, range_keys, "_slot")
    sums = [
        (F.sum(name).over(running_window) + F.zeroifnull(offset_names[name])).alias(
            name
        )
        for name in terms
    ]
    return join_null_safe(partitioned, offsets, range_keys, "left").select(
        *frame.columns, *sums
    )


def shared_places(
    frame: DataFrame,
    score: str,
    key: str,
    name: str = "place",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the int column ``name`` with the rank by descending ``score`` per group. Ties share their minimum rank."""
    return _rank_with_ties(
        frame, score, key, within, F.min("_position").cast("int").alias(name)
    )


def average_places(
    frame: DataFrame,
    score: str,
    key: str,
    name: str = "place",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the column ``name`` with the rank by descending ``score`` per group. Ties share their average rank."""
    return _rank_with_ties(frame, score, key, within, F.avg("_position").alias(name))


def top_n_per_group(
    frame: DataFrame,
    within: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    name: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark limits every input partition to ``n`` rows per group before the shuffle, so a large group is cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    return frame.withColumn(name, row_number).filter(F.col(name) <= n)


def paginate(
    frame: DataFrame, order: Sequence[ColumnOrName], start: int, stop: int, name: str
) -> DataFrame:
    """Return the rows at zero-based positions ``[start, stop)``, with the position as the first column ``name``."""
    if start < 0 or stop < 0:
        raise ValueError("row positions cannot be negative")
    if stop <= TOP_K_LIMIT:
        row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint")
        numbered = frame.orderBy(*order).limit(stop).withColumn(name, row_number)
    else:
        numbered = number_rows(frame, order, name)
    page = numbered.filter(F.col(name).between(start + 1, stop))
    return page.select((F.col(name) - 1).alias(name), *frame.columns)


def top_n(
    frame: DataFrame, order: Sequence[ColumnOrName], n: int, name: str
) -> DataFrame:
    """Return the first ``n`` rows, with a 1-based int row number as the first column ``name``."""
    return paginate(frame, order, 0, n, name).withColumn(
        name, (F.col(name) + 1).cast("int")
    )


def tail(frame: DataFrame, order: Sequence[str], n: int, name: str) -> DataFrame:
    """Return the last ``n`` rows by ascending ``order``, numbered from 1 in that same order."""
    last_rows = top_n(frame, [F.desc(column) for column in order], n, name).drop(name)
    return top_n(last_rows, order, n, name)


def _range_partition(frame: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Add a partition ID ``_range`` and increasing row ID ``_slot``. Materialized because range bounds are sampled."""
    partitioned = frame.repartitionByRange(*order).sortWithinPartitions(*order)
    id_columns = {
        "_range": F.spark_partition_id(),
        "_slot": F.monotonically_increasing_id(),
    }
    return materialize(partitioned.withColumns(id_columns))


def _cumulative_window(
    offset: int, partition_keys: Sequence[str], order: str
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, offset)
    )


def _rank_with_ties(
    frame: DataFrame, score: str, key: str, within: Sequence[str], rank_expr: Column
) -> DataFrame:
    """Rank rows by descending ``score``. ``key`` is a sort tiebreaker that spreads large ties across partitions."""
    numbered = number_rows(frame, [F.desc(score), key], "_position", within)
    tie_keys = [*within, score]
    return join_null_safe(
        numbered, numbered.groupBy(*tie_keys).agg(rank_expr), tie_keys
    ).drop("_position")
