"""Deterministic k-means whose result is independent of how the input is partitioned.

Spark ML initializes centres by per-partition random sampling, so a rerun on another Spark cluster can give
different assignments. Here, random values are derived from a hash of the vector. Initialization and Lloyd's
iterations use every row, and only centres are collected to the driver.
"""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)

_MAX_PASSES = 50
# Stop iterating once at most this fraction of rows would be reassigned to another cluster.
_CONVERGENCE_TOLERANCE = 0.01
# Centres are rounded because the low-order bits of floating-point sums depend on row order.
_CENTRE_DECIMALS = 12


def cluster_vectors(
    df: DataFrame, vector_col: str, num_clusters: int, seed: int = 0
) -> DataFrame:
    """Add ``cluster_no`` and the ``distance`` from the array in ``vector_col`` to its cluster's mean.

    No cluster is empty if there are at least ``num_clusters`` distinct vectors. ``df`` is scanned repeatedly,
    so materialize it first.
    """
    centres = _seed_centres(df, vector_col, num_clusters, seed)
    if not len(centres):
        return df.withColumns(
            {
                "cluster_no": F.lit(None).cast("int"),
                "distance": F.lit(None).cast("double"),
            }
        )
    means, _ = _cluster_means(df, vector_col, centres, centres)
    for _ in range(_MAX_PASSES):
        new_centres, new_means, changed_ratio = _next_centres(
            df, vector_col, means.round(_CENTRE_DECIMALS), centres
        )
        if changed_ratio <= _CONVERGENCE_TOLERANCE:
            break
        centres, means = new_centres, new_means
    else:
        logger.warning(
            "k-means ended after %d passes with %.1f%% of rows moving",
            _MAX_PASSES,
            100 * changed_ratio,
        )
    assigned = df.withColumn(
        "cluster_no", _nearest_centre(vector_col, centres)["number"]
    )
    cluster_mean = F.get(_matrix_literal(means), "cluster_no")
    return assigned.withColumn(
        "distance", F.sqrt(_squared_distance(vector_col, cluster_mean))
    )


def _matrix_literal(rows: np.ndarray) -> Column:
    return F.array(*[F.lit(row) for row in rows])


def _squared_distance(vector_col: str, centre: Column) -> Column:
    return F.aggregate(
        F.zip_with(vector_col, centre, lambda a, b: (a - b) * (a - b)),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def _nearest_centre(vector_col: str, centres: np.ndarray) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centre and that centre's index, ``number``."""

    def score_centre(centre: Column, index: Column) -> Column:
        return F.struct(
            _squared_distance(vector_col, centre).alias("distance"),
            index.alias("number"),
        )

    return F.array_min(F.transform(_matrix_literal(centres), score_centre))


def _cluster_means(
    df: DataFrame, vector_col: str, centres: np.ndarray, prev_centres: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return each cluster's mean (NaN if empty) and the fraction of rows reassigned relative to ``prev_centres``."""
    cluster, prev_cluster = (
        _nearest_centre(vector_col, c)["number"] for c in (centres, prev_centres)
    )
    assigned = df.select(vector_col, cluster.alias("now"), prev_cluster.alias("before"))
    mean = F.array(
        *[F.avg(F.col(vector_col)[axis]) for axis in range(centres.shape[1])]
    )
    stats = (
        assigned.groupBy("now")
        .agg(mean, F.count_if(F.col("now") != F.col("before")), F.count("*"))
        .collect()
    )
    cluster_nos, averages, changed_counts, sizes = zip(*stats)
    means = np.full(centres.shape, np.nan)
    means[list(cluster_nos)] = averages
    return means, sum(changed_counts) / sum(sizes)


def _next_centres(
    df: DataFrame, vector_col: str, centres: np.ndarray, prev_centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the centres and their ``_cluster_means`` results after reseeding empty clusters.

    The centre of an empty cluster is moved to the vector farthest from its nearest centre.
    """
    while True:
        means, changed_ratio = _cluster_means(df, vector_col, centres, prev_centres)
        if not np.isnan(means).any():
            return centres, means, changed_ratio
        farthest = df.orderBy(
            _nearest_centre(vector_col, centres)["distance"].desc(), vector_col
        ).first()[vector_col]
        centres[np.isnan(means[:, 0]).argmax()] = farthest


def _seed_centres(
    df: DataFrame, vector_col: str, num_clusters: int, seed: int
) -> np.ndarray:
    """Initialize centres with k-means++, weighting vectors by squared distance to the nearest chosen centre.

    Each centre is sampled in one pass: every vector gets an exponential variate derived from its hash and
    divided by its weight, and the vector with the smallest value is selected.
    """
    centres = []
    for i in range(num_clusters):
        weight = (
            _nearest_centre(vector_col, np.array(centres))["distance"]
            if centres
            else F.lit(1.0)
        )
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(i), vector_col), 12)
            + 0.5
        ) / 2**52
        candidates = df.select(
            F.try_divide(-F.log(uniform), weight).alias("wait"), vector_col
        )
        sampled_row = candidates.orderBy(F.asc_nulls_last("wait"), vector_col).first()
        if sampled_row is None or sampled_row["wait"] is None:
            break
        centres.append(sampled_row[vector_col])
    return np.array(centres)
