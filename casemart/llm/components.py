"""Connected components of a graph with arbitrary vertex ids, by repeated hooking and contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.operators.graphs import find_roots
from casemart.sources.literals import create_empty_df
from casemart.workspace import broadcast_if_small, materialize


def label_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``doc_id`` in the edges ``a``-``b`` with the smallest id in its component, as ``component_id``.

    Each iteration hooks every vertex to its smallest lower-id neighbour and contracts the resulting trees. Two
    iterations at least halve a component's vertex count. High-degree vertices are only aggregated or joined; their
    neighbours are never collected in a single task. The result is materialised.
    """
    labels = create_empty_df(
        input_edges.sparkSession, "doc_id bigint, component_id bigint"
    )
    edges = materialize(input_edges.filter(F.col("a") != F.col("b")))
    while not edges.isEmpty():
        endpoints = edges.select(
            F.explode(F.array("a", "b")).alias("node"), F.least("a", "b").alias("low")
        )
        roots = find_roots(
            endpoints.groupBy("node").agg(
                F.nullif(F.min("low"), F.col("node")).alias("parent")
            )
        )
        labelled_nodes = broadcast_if_small(labels).select(
            F.col("doc_id").alias("node")
        )
        new_labels = roots.join(labelled_nodes, "node", "left_anti").select(
            "node", "root"
        )
        labels = materialize(_contract(labels, "component_id", roots).union(new_labels))
        edges = materialize(
            _contract(_contract(edges, "a", roots), "b", roots).filter(
                F.col("a") != F.col("b")
            )
        )
    return labels


def _contract(df: DataFrame, vertex_col: str, roots: DataFrame) -> DataFrame:
    """Replace each vertex in ``vertex_col`` with its root, if it has one."""
    lookup = broadcast_if_small(roots).select(F.col("node").alias(vertex_col), "root")
    return (
        df.join(lookup, vertex_col, "left")
        .withColumn(vertex_col, F.coalesce("root", vertex_col))
        .select(*df.columns)
    )
