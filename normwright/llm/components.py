"""Distributed connected components using the alternating large-star/small-star algorithm."""

from pyspark.sql import DataFrame

from normwright.llm.corpus import look_up
from normwright.operators.frames import aggregate_by
from normwright.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root `node` of a two-column edge list to its `root`, the smallest id in its component.

    The number of iterations is polylogarithmic even for a long chain. No step collects a node's adjacency list.
    """
    pairs = edge_list.toDF("one", "other").filter("one != other")
    edges = materialize(
        pairs.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS root"
        ).distinct()
    )
    while not _is_star_forest(edges):
        min_neighbors = _find_min_neighbors(edges).withColumnRenamed("node", "root")
        joined = look_up(edges, min_neighbors, ["root"], "left", ["node"])
        large_star = joined.selectExpr("node", "coalesce(lowest, root) AS root")
        small_star = look_up(
            large_star, _find_min_neighbors(large_star), ["node"], "inner", ["root"]
        )
        edges = materialize(
            small_star.selectExpr(
                "if(root = lowest, node, root) AS node", "lowest AS root"
            ).distinct()
        )
    return edges


def _find_min_neighbors(edges: DataFrame) -> DataFrame:
    return aggregate_by(edges, ["node"], lowest="min(root)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, is_larger)")
    degrees = aggregate_by(
        endpoints, ["id"], degree="count(*)", has_smaller="bool_or(is_larger)"
    )
    return degrees.filter("has_smaller AND degree > 1").count() == 0
