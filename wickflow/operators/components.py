"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and even a long path converges in a polylogarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickflow.operators.skew import KeyProfile, salted_join
from wickflow.workspace import Scratch


def component_roots(edges: DataFrame) -> DataFrame:
    """Find each component's root (minimum node), given distinct ``(low, high)`` edges with ``low < high``.

    Returns one row per non-root node, with the node as ``high`` and its root as ``low``.
    """
    with Scratch() as scratch:
        while not _is_star_forest(edges):
            previous_edges, edge_count = edges, edges.count()
            # Materializing this join side lets Spark split even a hot key that is too small to be salted.
            min_neighbours = scratch.table(_min_neighbours(edges), "least")
            edges = scratch.table(
                _small_star(_large_star(edges, min_neighbours, edge_count), edge_count),
                "links",
            )
            scratch.free(previous_edges, min_neighbours)
        return scratch.keep(edges)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return nodes.where((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _with_min_neighbour(
    edges: DataFrame, min_neighbours: DataFrame, node_col: str, edge_count: int
) -> DataFrame:
    """Add a ``least`` column holding the minimum of the node in ``node_col`` and its neighbours."""
    profile = KeyProfile.measure(edges, [node_col], row_count=edge_count)
    joined = salted_join(
        edges,
        min_neighbours.toDF(node_col, "least"),
        [node_col],
        "left",
        spread_by=["low", "high"],
        profile=profile,
    )
    return joined.withColumn("least", F.coalesce("least", node_col))


def _large_star(
    edges: DataFrame, min_neighbours: DataFrame, edge_count: int
) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, min_neighbours, "low", edge_count).select(
        F.col("least").alias("low"), "high"
    )


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    relinked_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = _with_min_neighbour(edges, _min_neighbours(edges), "high", edge_count)
    return joined.select(
        F.col("least").alias("low"), relinked_node.alias("high")
    ).distinct()
