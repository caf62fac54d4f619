"""Compute connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and a path converges in a number of iterations that is polylogarithmic in its length. An edge
is always stored as (high, low), with the larger node first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from viewlens.operators.joins import with_group_aggregates
from viewlens.storage.workspace import materialize, replace_scratch_table


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    """Return each edge in both directions, as (node, neighbour)."""
    directed_edges = [
        struct(col(node).alias("node"), col(neighbour).alias("neighbour"))
        for node, neighbour in (("high", "low"), ("low", "high"))
    ]
    return links.select(inline(array(*directed_edges)))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = _symmetrize_edges(links)
    return (
        with_group_aggregates(
            adjacency, "node", "neighbour", smallest=(F.min, "neighbour")
        )
        .filter(col("neighbour") > col("node"))
        .select(col("neighbour").alias("high"), least("node", "smallest").alias("low"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    needs_rewiring = col("low") != col("smallest")
    return with_group_aggregates(links, "high", "low", smallest=(F.min, "low")).select(
        when(needs_rewiring, col("low")).otherwise(col("high")).alias("high"),
        col("smallest").alias("low"),
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    node_degrees = (
        _symmetrize_edges(links)
        .groupBy("node")
        .agg(
            count("*").alias("links"),
            bool_or(col("neighbour") < col("node")).alias("has_smaller"),
        )
    )
    return node_degrees.filter("has_smaller AND links > 1").isEmpty()


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return (node, component) for every node that is connected to a smaller one.

    A component's id is its smallest node. That node and isolated nodes are omitted, as each is its
    own component id.
    """
    endpoints = greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias(
        "low"
    )
    links = materialize(
        edges.filter(col(src_col) != col(dst_col)).select(*endpoints).distinct()
    )
    while not _is_star_forest(links):
        for step in (_small_star, _large_star):
            links = replace_scratch_table(links, step(links).distinct())
    return links.toDF("node", "component")


def with_component(
    nodes: DataFrame, node_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Add the component id of ``node_col`` as ``output_col``, defaulting to the node itself."""
    joined = nodes.join(components.toDF(node_col, output_col), node_col, "left")
    return joined.withColumn(output_col, coalesce(output_col, node_col))
