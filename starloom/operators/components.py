"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is roughly logarithmic in the longest path, and the edge count never grows. Neighbours
are accessed only through ``min`` and a join, so high-degree nodes are not a bottleneck.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from starloom.operators.joins import lookup
from starloom.sources.scratch import Scratch


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        expr("least(node, min(other)) AS smallest")
    )
    return lookup(edges, min_neighbours, "node", "inner")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    larger_neighbours = _with_min_neighbour(symmetric_edges).where("other > node")
    return larger_neighbours.selectExpr(
        "other AS node", "smallest AS other", "smallest < node AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest node in its neighbourhood."""
    return _with_min_neighbour(edges).selectExpr(
        "if(other = smallest, node, other) AS node",
        "smallest AS other",
        "moved OR other > smallest AS moved",
    )


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the smallest id in its ``component``.

    The smallest node of each component is omitted from the result.
    """
    edges = edges.toDF("a", "b").where("a <> b")
    edges = scratch.keep(
        edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
    )
    while True:
        star_edges = _small_star(_large_star(edges)).groupBy("node", "other")
        star_edges = star_edges.agg(expr("bool_or(moved) AS moved"))
        observation = Observation()
        edges = scratch.keep(
            star_edges.observe(observation, expr("count_if(moved) AS moved"))
        )
        if not observation.get["moved"]:
            return edges.selectExpr("node", "other AS component")
