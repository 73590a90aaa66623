"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.shapes import explode_rows
from orderlake.operators.checkpoints import settle, staging
from orderlake.operators.joins import join_on


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` in an edge list to ``root``, the smallest node in its component. Roots have no row.

    Each iteration redirects edges towards smaller nodes without adding any, until every component is a star. The
    iteration count grows logarithmically with the longest path. Neighbourhoods are only aggregated to their minimum,
    so even a hub with a third of all edges is never collected into one task.
    """
    edges = df.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    with staging(df.sparkSession) as stage:
        edges = stage(edges.filter(F.col("node") != F.col("root")).distinct())
        while not _is_star_forest(edges):
            edges = stage(_small_star(stage(_large_star(edges))))
        return settle(edges)


def _edge(node: str, root: str) -> dict[str, Column]:
    return {"node": F.col(node), "root": F.col(root)}


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(explode_rows([_edge("node", "root"), _edge("root", "node")]))


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least(F.min("root"), F.col("node")).alias("smallest")
    )
    return join_on(edges, min_neighbours, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    larger_neighbours = _with_smallest_neighbour(_symmetrize_edges(edges)).filter(
        F.col("root") > F.col("node")
    )
    return larger_neighbours.select(
        F.col("root").alias("node"), F.col("smallest").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_edges = explode_rows([_edge("node", "smallest"), _edge("root", "smallest")])
    return (
        _with_smallest_neighbour(edges)
        .select(new_edges)
        .filter(F.col("node") != F.col("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    has_root = F.bool_or(F.col("root") < F.col("node"))
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), has_root.alias("has_root"))
    )
    return degrees.filter(F.col("has_root") & (F.col("degree") > 1)).isEmpty()
