"""Connected components of a graph.

Implements the alternating large-star and small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The edge count never grows, and the number of
iterations is logarithmic rather than linear in the length of the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from roomtally.operators.skew import with_group_aggregates
from roomtally.workspace import iterate_until


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    """Return each edge in both directions, as ``node`` and ``neighbour``."""
    forward = struct("node", col("parent").alias("neighbour"))
    reverse = struct(col("parent").alias("node"), col("node").alias("neighbour"))
    return links.select(inline(array(forward, reverse)))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_node = F.min(least("node", "neighbour")).alias("smallest")
    neighbours = with_group_aggregates(
        _symmetrize_edges(links), "node", "neighbour", min_node
    )
    larger_neighbours = neighbours.filter(col("neighbour") > col("node"))
    return larger_neighbours.select(
        col("neighbour").alias("node"), col("smallest").alias("parent")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    parents = with_group_aggregates(
        links, "node", "parent", F.min("parent").alias("smallest")
    )
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    return parents.select(
        child.alias("node"), col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a parent has no other edge."""
    has_parent = bool_or(col("neighbour") < col("node"))
    not_converged = (has_parent & (count("*") > 1)).alias("unsettled")
    return (
        _symmetrize_edges(links)
        .groupBy("node")
        .agg(not_converged)
        .filter("unsettled")
        .isEmpty()
    )


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected ``node`` to its ``component``, identified by the smallest node in it.

    The smallest node of each component and isolated nodes are omitted: each is its own component id.
    """
    links = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    )
    star_forest = iterate_until(
        links, lambda df: _small_star(_large_star(df)), _is_star_forest, "links"
    )
    return star_forest.withColumnRenamed("parent", "component")
