"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al.

See "Connected Components in MapReduce and Beyond", SoCC 2014. The number of edges never grows, and
long chains shrink geometrically instead of by one edge per iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from pinglake.workspace import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of undirected ``(node, other)`` edges with their component's minimum node.

    Returns ``node`` and ``root`` for every connected node except the roots themselves.
    """
    edges = stage(_orient_edges(edges))
    while not _is_star_forest(edges):
        edges = stage(_orient_edges(_small_star(_large_star(edges))))
    return edges.withColumnRenamed("other", "root")


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping self-loops and duplicates."""
    return (
        edges.filter(col("node") != col("other"))
        .select(
            greatest("node", "other").alias("node"),
            least("node", "other").alias("other"),
        )
        .distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("other").alias("node"), col("node").alias("other"))
    return edges.select(inline(array(struct("node", "other"), reversed_edge)))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    # Use a join instead of a window so that AQE can split the edges of a high-degree node.
    return edges.join(edges.groupBy("node").agg(F.min("other").alias("least")), "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    return (
        _with_min_neighbour(_symmetrize_edges(edges))
        .filter(col("other") > col("node"))
        .select(col("other").alias("node"), least("least", "node").alias("other"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    source = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    return _with_min_neighbour(edges).select(
        source.alias("node"), col("least").alias("other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("other").alias("least"))
    )
    return degrees.filter((col("least") < col("node")) & (col("degree") > 1)).isEmpty()
