"""Large-star/small-star algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from treeledger.operators.skew import salt_hot_keys_and_join
from treeledger.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Compute `(node, component)` from `(a, b)` edges, using each component's minimum node as its id.

    The minimum node itself is omitted. Nodes may be of any orderable type. The iteration count is logarithmic in the
    length of the longest path, and no node's adjacency list is ever collected in one place.
    """
    edges = materialize(
        input_edges.filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _has_converged(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salt_hot_keys_and_join(
        edges, _min_neighbours(edges).toDF("low", "least"), ["low"], "high", "left"
    )
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salt_hot_keys_and_join(edges, _min_neighbours(edges), ["high"], "low")
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(points) AND count(*) > 1 AS loose"))
        .filter("loose")
        .isEmpty()
    )
