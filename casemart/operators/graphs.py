"""Connected components and tree roots.

Each iteration is materialized, so losing an executor recomputes only part of one iteration.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.workspace import broadcast_if_small, materialize

_JUMPS_PER_PASS = 3


def connected_components(
    edges: DataFrame, id_bits: int, block_bits: int, growth_bits: int
) -> DataFrame:
    """Label each ``vertex`` of the edges ``a``-``b`` with the smallest vertex of its ``component``.

    Vertices are integers below 2**id_bits that mostly connect to nearby ids, such as Z-order codes.
    Each block of 2**block_bits ids is solved independently. The much smaller graph of labels that meet at
    block boundaries is then solved recursively, with ``block_bits`` increased by ``growth_bits``.
    """
    blocks = edges.groupBy(F.shiftright("a", min(block_bits, id_bits)))
    local_components = materialize(
        blocks.applyInPandas(_label_block, "vertex bigint, component bigint")
    )
    if block_bits >= id_bits:
        return local_components
    labels = local_components.groupBy("vertex").agg(F.min("component").alias("label"))
    boundary_edges = local_components.join(labels, "vertex").where(
        F.col("component") != F.col("label")
    )
    boundary_edges = boundary_edges.select(
        F.col("label").alias("a"), F.col("component").alias("b")
    ).distinct()
    merged_components = connected_components(
        boundary_edges, id_bits, block_bits + growth_bits, growth_bits
    )
    relabelled = labels.join(
        merged_components.withColumnRenamed("vertex", "label"), "label", "left"
    )
    return relabelled.select(
        "vertex", F.coalesce("component", "label").alias("component")
    )


def _label_block(edges: pd.DataFrame) -> pd.DataFrame:
    """Label one block's components using union-find with path compression, linking larger roots to smaller ones."""
    vertices, endpoints = np.unique(
        edges[["a", "b"]].to_numpy().ravel(), return_inverse=True
    )
    a, b = endpoints[0::2], endpoints[1::2]
    root = np.arange(len(vertices))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return pd.DataFrame({"vertex": vertices, "component": vertices[root]})


def find_roots(forest: DataFrame) -> DataFrame:
    """Return each node's ``root`` and the number of ``hops`` to it, given rows of ``node`` and nullable ``parent``.

    Uses pointer jumping, so the number of iterations is logarithmic in the tree depth.
    Nodes that have reached their root are not updated in later iterations.
    """
    has_parent = F.col("parent").isNotNull()
    paths = materialize(
        forest.select(
            "node",
            F.coalesce("parent", "node").alias("root"),
            has_parent.cast("int").alias("hops"),
            has_parent.alias("is_open"),
        )
    )
    while not paths.where("is_open").isEmpty():
        ancestors = broadcast_if_small(paths).toDF(
            "root", "next_root", "next_hops", "next_is_open"
        )
        active_paths = paths.where("is_open")
        for _ in range(_JUMPS_PER_PASS):
            active_paths = active_paths.join(ancestors, "root").select(
                "node",
                F.col("next_root").alias("root"),
                (F.col("hops") + F.col("next_hops")).alias("hops"),
                F.col("next_is_open").alias("is_open"),
            )
        paths = materialize(paths.where(~F.col("is_open")).unionByName(active_paths))
    return paths.drop("is_open")
