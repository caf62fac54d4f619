"""Shared similarity join utilities: bounded-size tiling, link counting and clustering.

Each group of candidate items is split into partitions, and every pair of partitions forms a tile
that one task compares as a matrix. For each item, a tile emits only its link count and one
connected item, so the pairs within a group of near-duplicates are never fully materialised.
"""

from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from viewlens.llm.batches import Columns, map_groups
from viewlens.operators.components import connected_components, with_component
from viewlens.operators.joins import join_salted, with_group_aggregates
from viewlens.storage.workspace import materialize

# Takes a tile's rows and its left and right row indices, and yields linked pairs as two arrays.
# Pairs are not deduplicated: each one is counted every time it is yielded.
TileComparator = Callable[
    [pa.RecordBatch, np.ndarray, np.ndarray], Iterable[tuple[np.ndarray, ...]]
]


def deduplicate_by_content(items: DataFrame, *payload_cols: str) -> DataFrame:
    """Return one ``node`` per non-null ``content``, with its ``copies`` count and ``first`` item.

    Items must have an ``id`` and an ``edition``, which distinguishes rows with the same id.
    """
    nodes = items.filter(col("content").isNotNull()).groupBy("content")
    nodes = nodes.agg(
        count("*").alias("copies"),
        F.min(_leader_sort_key()).alias("first"),
        *[first(name).alias(name) for name in payload_cols],
    )
    return materialize(nodes.withColumn("node", monotonically_increasing_id()))


def node_partition_id(n_partitions: Column) -> Column:
    """Hash each row's ``node`` to one of ``n_partitions`` partitions."""
    return pmod(xxhash64(lit("part"), "node"), n_partitions)


def compare_in_tiles(
    df: DataFrame,
    group_col: str,
    comparator: TileComparator,
    part: Column,
    partners: Column,
) -> DataFrame:
    """Compare each row with the rows in the first ``partners`` partitions of its group.

    Requires ``node`` and ``copies`` columns. Returns one row per tile and linked node, with the
    number of ``links`` to copies of other nodes and the smallest connected node as ``root``.
    """
    tiled = df.withColumn("part", part)
    tiled = tiled.withColumn("partner", explode(sequence(lit(0), partners - 1)))
    tile_cols = "low_part", "high_part"
    tiled = tiled.withColumn(tile_cols[0], least("part", "partner"))
    tiled = tiled.withColumn(tile_cols[1], greatest("part", "partner")).drop("partner")

    def compare_batch(batch: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        nodes, copies, parts, low_parts, high_parts = (
            batch[name].to_numpy() for name in ("node", "copies", "part", *tile_cols)
        )
        links = np.zeros(len(batch), np.int64)
        roots = nodes.copy()
        for start, end in pairwise(offsets):
            left = np.flatnonzero(parts[start:end] == low_parts[start])
            right = np.flatnonzero(parts[start:end] == high_parts[start])
            if len(left) and len(right):
                pairs = comparator(batch[start:end], left, right)
                links[start:end], labels = _summarise_links(pairs, copies[start:end])
                roots[start:end] = nodes[start + labels]
        return {
            "node": nodes[links > 0],
            "links": links[links > 0],
            "root": roots[links > 0],
        }

    schema = "node long, links long, root long"
    return map_groups(
        tiled, [group_col, *tile_cols], schema, compare_batch, order=["node"]
    )


def unique_pairs(
    left: np.ndarray, right: np.ndarray, adjacency: np.ndarray, is_one_part: bool
) -> tuple:
    """Return the pairs in an adjacency matrix, excluding symmetric duplicates and self-links."""
    rows, columns = np.nonzero(
        adjacency & (left[:, None] < right) if is_one_part else adjacency
    )
    return left[rows], right[columns]


def with_clusters(items: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``id``, ``edition``, ``n_links`` and cluster ``leader`` of every item.

    The leader is the item with the smallest id in the cluster, with nulls last. ``is_leader`` is
    true for all rows of that item.
    """
    links = materialize(links)
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = nodes.select("node", "content", "copies", "first").join(
        degrees, "node", "left"
    )
    nodes = nodes.withColumn("n_links", zeroifnull("links") + col("copies") - 1)
    components = connected_components(links, "node", "root")
    nodes = materialize(
        with_component(nodes.filter("n_links > 0"), "node", components, "component")
    )
    clusters = with_group_aggregates(
        nodes, "component", "node", leader=(F.min, "first")
    )
    clusters = materialize(clusters.select("content", "copies", "n_links", "leader"))

    items = items.select("id", "edition", "content")
    has_content = col("content").isNotNull()
    joined = join_salted(
        items.filter(has_content), clusters, ["content"], "copies", ["id"], "left"
    )
    joined = joined.unionByName(items.filter(~has_content), allowMissingColumns=True)
    leader = coalesce("leader", _leader_sort_key())
    return joined.select(
        "id",
        "edition",
        zeroifnull("n_links").alias("n_links"),
        leader["id"].alias("leader"),
        (leader == _leader_sort_key()).alias("is_leader"),
    )


def _leader_sort_key() -> Column:
    return struct(col("id").isNull().alias("lacks_id"), "id", "edition")


def _summarise_links(
    pairs: Iterable[Sequence[np.ndarray]], copies: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each tile row's count of linked copies and the lowest row index in its component."""
    link_counts = np.zeros(len(copies), np.int64)
    labels = np.arange(len(copies))
    for src, dst in pairs:
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        while len(unmerged := np.flatnonzero(labels[src] != labels[dst])):
            src = labels[src[unmerged]]
            dst = labels[dst[unmerged]]
            np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
            while (labels[labels] != labels).any():
                labels = labels[labels]
    return link_counts, labels
