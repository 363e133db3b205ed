"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and a chain of n nodes converges in about log2(n) iterations, whereas label
propagation would take n.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cachetally.operators.joins import with_group_aggregates
from cachetally.scratch import cached, materialise


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, identified by the component's minimum node.

    `node_pairs` must have two non-null columns of the same type. The result excludes isolated
    nodes and the minimum node of each component.
    """
    endpoints = node_pairs.columns
    edges = node_pairs.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("neighbour")
    )
    edges = materialise(edges.filter("node != neighbour").distinct())
    while not _is_star_forest(edges):
        edges = _checkpoint_with_stats(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("neighbour", "component")


def _checkpoint_with_stats(edges: DataFrame) -> DataFrame:
    """Truncate the lineage and replace Spark's size estimate with the actual size.

    A checkpoint inherits the estimate and every self-join squares it. After a dozen iterations it
    would have millions of digits, and query planning would stall on the arithmetic.
    """
    with cached(edges):
        edges.count()
        return materialise(edges)


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    aggregates = {"least": (F.min, F.least("node", "neighbour"))}
    return with_group_aggregates(
        edges, aggregates, groups=["node"], spread_by=["neighbour"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours.

    Many nodes can emit the same edge for a high-degree node. Salting can't distribute identical
    rows, so the edges are deduplicated.
    """
    return (
        _with_min_neighbour(_symmetrise_edges(edges))
        .filter("neighbour > node")
        .selectExpr("neighbour AS node", "least AS neighbour")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return (
        _with_min_neighbour(edges)
        .selectExpr(
            "IF(neighbour = least, node, neighbour) AS node", "least AS neighbour"
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    edges_by_node = _symmetrise_edges(edges).groupBy("node")
    not_converged = F.expr("any(neighbour < node) AND count(*) > 1").alias("unfinished")
    return edges_by_node.agg(not_converged).filter("unfinished").isEmpty()
