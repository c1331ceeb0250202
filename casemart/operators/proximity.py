"""Geospatial single-linkage clustering, without enumerating the links between sites.

Space is divided into cubic grid cells small enough that all sites in a cell are linked. Only links between
cells are then needed, and one close pair of sites confirms a link. The globe bounds the number of cells, so the
graph size is bounded regardless of the number of sites (Gan and Tao, "DBSCAN Revisited", SIGMOD 2015).
"""

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions import geo
from casemart.operators.graphs import connected_components
from casemart.operators.ordering import number_rows
from casemart.operators.relational import union_all
from casemart.workspace import lookup_table, materialize

_CELL_PAIR = ["cell_a", "cell_b"]
# Neighbouring cells are joined on tiles with this many cells per side.
_CELLS_PER_TILE_SIDE = 8
# Each refinement splits a patch (a subset of a cell's points) into 2**5 smaller ones.
_SPLIT_BITS = 5
# Components are first computed in blocks of 2**6 cells per side, then in blocks 2**4 times as wide.
_BLOCK_BITS, _BLOCK_GROWTH_BITS = 6, 4
_MAX_AXIS_BITS = 21


def with_linked_area(sites: DataFrame, link_km: float) -> DataFrame:
    """Add the cluster label ``area``, shared by exactly the sites connected by hops of at most ``link_km``."""
    max_distance = geo.chord_km(link_km)
    cell_size = max_distance / math.sqrt(3)
    if cell_size * 2**_MAX_AXIS_BITS <= 2 * geo.EARTH_RADIUS_KM:
        raise ValueError("link_km must be at least 0.011")
    axis_bits = int(2 * geo.EARTH_RADIUS_KM / cell_size).bit_length()

    point = F.col("point")
    cell = geo.interleave_bits(
        [F.floor((point[axis] + geo.EARTH_RADIUS_KM) / cell_size) for axis in geo.AXES]
    )
    indexed = materialize(
        sites.withColumn("point", geo.to_cartesian("lat_", "long_")).withColumn(
            "cell", cell
        )
    )
    edges = _linked_cells(
        indexed.select("cell", "point", "lat_", "long_"),
        max_distance,
        cell_size * _CELLS_PER_TILE_SIDE,
    )
    components = connected_components(
        edges.toDF("a", "b"), 3 * axis_bits, 3 * _BLOCK_BITS, 3 * _BLOCK_GROWTH_BITS
    )
    labelled = indexed.join(
        lookup_table(components.withColumnRenamed("vertex", "cell")), "cell", "left"
    )
    return labelled.select(
        *sites.columns, F.coalesce("component", "cell").alias("area")
    )


def _linked_cells(
    points: DataFrame, max_distance: float, tile_size: float
) -> DataFrame:
    """Find linked cell pairs by comparing whole cells, then progressively smaller patches of unresolved pairs."""
    cells = _summarise_patches(points, F.lit(0), F.lit(0)).drop("parent")
    pairs = _classify_pairs(
        _candidate_cell_pairs(cells, max_distance, tile_size), max_distance
    )
    edges = [_confirmed_cell_pairs(pairs)]
    unresolved = _unresolved_pairs(pairs)
    max_points = unresolved.select(F.max(F.greatest("size_a", "size_b"))).first()[0]
    if max_points is None:
        return edges[0]

    unresolved_cells = lookup_table(
        unresolved.select(F.explode(F.array(*_CELL_PAIR)).alias("cell")).distinct()
    )
    positions = points.join(unresolved_cells, "cell", "left_semi").distinct()
    # If any cell has enough points, add levels between cells and single points by bucketing consecutive positions.
    buckets = [
        F.shiftright("position", bits)
        for bits in range(_SPLIT_BITS, max_points.bit_length(), _SPLIT_BITS)
    ]
    if buckets:
        z_indexed = positions.withColumn("z", geo.z_order("lat_", "long_"))
        positions = number_rows(z_indexed, ["cell", "z", "lat_", "long_"], "position")
    for parent, patch in pairwise([F.lit(0), *reversed(buckets), F.col("point")]):
        pairs = _classify_pairs(
            _subdivide_pairs(unresolved, _summarise_patches(positions, parent, patch)),
            max_distance,
        )
        edges.append(_confirmed_cell_pairs(pairs))
        unresolved = _unresolved_pairs(pairs)
    return union_all(edges)


def _summarise_patches(points: DataFrame, parent: Column, patch: Column) -> DataFrame:
    """Return the bounding box, point count and a representative point (``witness``) for each patch of a cell."""
    return points.groupBy("cell", parent.alias("parent"), patch.alias("patch")).agg(
        geo.bounding_box(F.col("point")).alias("box"),
        F.min("point").alias("witness"),
        F.count("*").alias("size"),
    )


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*[f"{column}_{suffix}" for column in df.columns])


def _candidate_cell_pairs(
    cells: DataFrame, max_distance: float, tile_size: float
) -> DataFrame:
    """Self-join cells on tile, replicating each to every tile that could hold the low corner of a cell in range."""
    cell_size = tile_size / _CELLS_PER_TILE_SIDE
    left = _suffix_columns(cells, "a")
    right = _suffix_columns(cells, "b")
    for axis in geo.AXES:
        first_tile = F.floor(
            (F.col(f"box_a.low.{axis}") - max_distance - cell_size) / tile_size
        )
        last_tile = F.floor((F.col(f"box_a.high.{axis}") + max_distance) / tile_size)
        left = left.withColumn(axis, F.explode(F.sequence(first_tile, last_tile)))
        right = right.withColumn(axis, F.floor(F.col(f"box_b.low.{axis}") / tile_size))
    return left.join(right, list(geo.AXES)).filter(F.col("cell_a") < F.col("cell_b"))


def _subdivide_pairs(pairs: DataFrame, patches: DataFrame) -> DataFrame:
    """Expand each pair of patches into all pairs of their child patches. The fan-out is bounded."""
    child_pairs = pairs.select(
        *_CELL_PAIR,
        F.col("patch_a").alias("parent_a"),
        F.col("patch_b").alias("parent_b"),
    )
    for suffix in "ab":
        child_pairs = child_pairs.join(
            _suffix_columns(patches, suffix), [f"cell_{suffix}", f"parent_{suffix}"]
        )
    return child_pairs


def _classify_pairs(pairs: DataFrame, max_distance: float) -> DataFrame:
    """Prune patch pairs by bounding box distance, and flag those whose representative points are in range."""
    candidates = pairs.filter(
        geo.min_box_distance(F.col("box_a"), F.col("box_b")) <= max_distance
    )
    linked = (
        geo.euclidean_distance(F.col("witness_a"), F.col("witness_b")) <= max_distance
    )
    return materialize(
        candidates.select(
            *_CELL_PAIR,
            "patch_a",
            "patch_b",
            "size_a",
            "size_b",
            linked.alias("linked"),
        )
    )


def _confirmed_cell_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.filter("linked").select(*_CELL_PAIR).distinct()


def _unresolved_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.join(_confirmed_cell_pairs(pairs), _CELL_PAIR, "left_anti")
