"""Graph algorithms that traverse paths of any length in a logarithmic number of checkpointed iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from reelwright.operators.skew import skew_shuffle_join
from reelwright.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the undirected (node, neighbour) edges to ``root``, the smallest node in its component.

    The roots themselves get no row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Neither step collects adjacency lists, so giant components are safe.
    """
    directed_edges = edges.filter("node != neighbour").selectExpr(
        "greatest(node, neighbour) AS node", "least(node, neighbour) AS neighbour"
    )
    directed_edges = materialize(directed_edges.distinct())
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
    return directed_edges.withColumnRenamed("neighbour", "root")


def find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Map each node to ``last``, the node in its chain with a null successor, using pointer jumping.

    The (node, successor) edges must be acyclic.
    """
    pointers = materialize(
        edges.selectExpr(
            "node", "coalesce(successor, node) AS last", "successor IS NULL AS arrived"
        )
    )
    while not pointers.filter("NOT arrived").isEmpty():
        next_hops = pointers.selectExpr("node AS via", "last", "arrived")
        advanced = (
            pointers.filter("NOT arrived")
            .selectExpr("node", "last AS via")
            .join(next_hops, "via")
            .drop("via")
        )
        pointers = materialize(
            pointers.filter("arrived").unionByName(advanced).hint("rebalance")
        )
    return pointers.drop("arrived")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("hub")).agg(
        F.min("neighbour").alias("smallest")
    )
    joined = skew_shuffle_join(
        edges.withColumnRenamed("neighbour", "hub"), min_neighbours, "hub", "left"
    )
    return joined.selectExpr("node", "coalesce(smallest, hub) AS neighbour")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("neighbour").alias("smallest"))
    joined = skew_shuffle_join(edges, min_neighbours, "node")
    return joined.selectExpr(
        "if(neighbour = smallest, node, neighbour) AS node", "smallest AS neighbour"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, 1, neighbour, 0) AS (node, is_upper)")
    violations = (
        endpoints.groupBy("node")
        .agg(expr("max(is_upper) = 1 AND count(*) > 1 AS tangled"))
        .filter("tangled")
    )
    return violations.isEmpty()
