"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). A path of n edges converges in about
log n iterations. Each step is a per-node minimum and a join, so no task has to hold a node's adjacency list.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftledger.operators.joins import skew_join
from liftledger.sources.scratch import materialize


def build_edges_by_attribute(
    rows: DataFrame, node: Column, attribute: Column
) -> DataFrame:
    """Connect each node to the smallest node with the same attribute: n edges for n nodes, rather than one per pair."""
    nodes = rows.select(node.alias("node"), attribute.alias("trait"))
    node_ranges = nodes.groupBy("trait").agg(
        F.min("node").alias("first"), F.max("node").alias("last")
    )
    return skew_join(
        nodes, node_ranges.filter(F.col("first") < F.col("last")), "trait", "inner"
    ).select("node", "first")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots themselves are omitted.

    ``input_edges`` has two columns of node ids, in either order. Duplicate edges and self-loops are allowed.
    """
    endpoint_columns = input_edges.columns
    edges = input_edges.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("root"),
    )
    edges = materialize(edges.filter(F.col("node") != F.col("root")).distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, i.e. each node that points to a smaller one has no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("degree") > 1)).isEmpty()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    return (
        skew_join(edges, min_neighbours, "root")
        .select("node", F.coalesce("smallest", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        skew_join(edges, _get_min_neighbours(edges), "node")
        .select(source_node.alias("node"), F.col("smallest").alias("root"))
        .distinct()
    )
