"""Find pairs of correlated time series.

Series cover different periods and are compared only where they overlap, so candidate pairs cannot be pruned
with a per-series signature. Instead, series are hash-partitioned into blocks of a fixed target size. Each task
compares two blocks as dense matrices and emits only qualifying pairs; other pairs are never materialized as rows.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.workspace import materialize

_PAIR_COLUMNS = ["key_a", "key_b", "shared", "pearson_r"]
_PAIR_SCHEMA = "key_a string, key_b string, shared bigint, pearson_r double"


def correlated_series(
    points: DataFrame, min_overlap: int, min_correlation: float, block_size: int = 256
) -> DataFrame:
    """Return the correlated pairs ``key_a`` < ``key_b``, given rows of ``key``, ``period`` and integer ``value``.

    ``shared`` is the number of overlapping periods, and ``pearson_r`` is computed over those periods.
    """
    points_by_key = points.groupBy("key").agg(
        F.collect_list(F.struct("period", "value")).alias("points")
    )
    series = materialize(points_by_key.where(F.size("points") >= min_overlap))
    num_blocks = max(1, math.ceil(series.count() / block_size))
    replicated = series.select(
        "key",
        F.col("points.period").alias("periods"),
        F.col("points.value").alias("amounts"),
        F.pmod(F.xxhash64("key"), num_blocks).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias("opponent"),
    )

    def compare_block_pair(block_pair: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return _compare_blocks(block_pair, pdf, min_overlap, min_correlation)

    block_pairs = replicated.groupBy(
        F.least("block", "opponent"), F.greatest("block", "opponent")
    )
    return block_pairs.applyInPandas(compare_block_pair, _PAIR_SCHEMA)


def _compare_blocks(
    block_pair: tuple, pdf: pd.DataFrame, min_overlap: int, min_correlation: float
) -> pd.DataFrame:
    periods, col_indices = np.unique(
        np.concatenate(pdf["periods"].to_list()), return_inverse=True
    )
    row_indices = np.repeat(np.arange(len(pdf)), pdf["periods"].map(len))
    matrix = np.full((len(pdf), len(periods)), np.nan)
    matrix[row_indices, col_indices] = np.concatenate(pdf["amounts"].to_list())

    keys = pdf["key"].to_list()
    left_rows, right_rows = (
        np.flatnonzero(pdf["block"] == block) for block in block_pair
    )
    pairs = []
    for row in left_rows:
        candidates = (
            right_rows[right_rows > row]
            if block_pair[0] == block_pair[1]
            else right_rows
        )
        overlap, r = _correlate(matrix[row], matrix[candidates])
        for i in np.flatnonzero((overlap >= min_overlap) & (r >= min_correlation)):
            pairs.append((*sorted((keys[row], keys[candidates[i]])), overlap[i], r[i]))
    return pd.DataFrame(pairs, columns=_PAIR_COLUMNS)


def _correlate(
    series: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlap count and Pearson correlation between ``series`` and each candidate.

    Values are centred on the mean of the overlapping periods, so outliers outside them cannot cause precision loss.
    """
    mask = ~np.isnan(series) & ~np.isnan(candidates)
    overlap = mask.sum(axis=1)
    with np.errstate(invalid="ignore", divide="ignore"):
        x, y = (np.where(mask, values, 0.0) for values in (series, candidates))
        x, y = (
            (values - (values.sum(axis=1) / overlap)[:, None]) * mask
            for values in (x, y)
        )
        return overlap, (x * y).sum(axis=1) / np.sqrt(
            (x * x).sum(axis=1) * (y * y).sum(axis=1)
        )
