"""Array expressions that Spark lacks, composed from its built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CONTEXT_CHARS = 40


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers in log2(n) passes, doubling the stride each pass."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc, lambda value, i: combine(value, F.zeroifnull(F.get(acc, i - stride)))
        )

    return bind(
        values,
        lambda items: F.aggregate(
            F.sequence(F.lit(0), _log2(F.size(items))), items, scan_step
        ),
    )


def find_all(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a pattern, which must never match the empty string.

    Each match has its ``value``, its zero-based ``start`` and exclusive ``end`` offsets in code points, and the
    context just ``before`` and ``after`` it, which stops at the adjacent matches.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(segment_lengths, lambda a, b: a + b),
            lambda end, i: F.struct(
                values[i].alias("value"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        matches = bind(F.split(text, pattern), lambda gaps: build_matches(values, gaps))
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), build_matches_or_empty)


def _log2(size: Column) -> Column:
    return F.log2(F.greatest(size, F.lit(1))).cast("int")
