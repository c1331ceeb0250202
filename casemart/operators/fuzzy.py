"""Fuzzy join on edit distance without a cross join.

If a name is split into d + 1 segments, any text within d edits must contain one segment unchanged, shifted by
at most d positions (Li et al., "Pass-Join", VLDB 2011). The segments can therefore serve as equi-join keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_by_edit_distance(
    texts: DataFrame, text_col: str, names: DataFrame, name_col: str, max_edits: int
) -> DataFrame:
    """Return the distinct (``text_col``, ``name_col``) pairs whose Levenshtein distance is at most ``max_edits``."""
    segment_index = _explode_range(0, max_edits)
    name_segments = names.select(
        name_col, F.length(name_col).alias("_length"), segment_index.alias("_segment")
    )
    name_keys = name_segments.withColumn(
        "_piece", _segment_of(name_col, max_edits, shift=F.lit(0))
    )
    text_keys = (
        texts.select(text_col, segment_index.alias("_segment"))
        .withColumn(
            "_length",
            _explode_range(
                F.length(text_col) - max_edits, F.length(text_col) + max_edits
            ),
        )
        .withColumn("_shift", _explode_range(-max_edits, max_edits))
        .withColumn("_piece", _segment_of(text_col, max_edits, shift=F.col("_shift")))
    )
    candidates = text_keys.join(name_keys, ["_length", "_segment", "_piece"])
    return (
        candidates.filter(F.levenshtein(text_col, name_col, max_edits) >= 0)
        .select(text_col, name_col)
        .distinct()
    )


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def _segment_of(column: str, max_edits: int, shift: Column) -> Column:
    """Extract the substring at segment ``_segment`` of a name of length ``_length``, offset by ``shift``."""
    start, stop = (
        F.floor(F.col("_length") * (F.col("_segment") + offset) / (max_edits + 1)).cast(
            "int"
        )
        for offset in (0, 1)
    )
    return F.when(
        start + shift >= 0, F.substring(column, start + shift + 1, stop - start)
    )
