"""Find near-duplicate embeddings with an exact range join in a metric space.

On the unit sphere, a cosine similarity threshold is equivalent to a distance threshold. Each vector
is assigned to the Voronoi cell of its nearest pivot (its home cell). By the triangle inequality, it
can have a neighbor in another cell only if that cell's pivot is nearly as close, and only then is
it replicated there, flagged with ``is_guest``. Each cell is joined independently. See Das Sarma, He
and Chaudhuri, "ClusterJoin" (2014).
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    exists,
    explode,
    forall,
    lit,
    reverse,
    size,
    struct,
    when,
    xxhash64,
)

from viewlens.llm import arrays, links
from viewlens.llm.batches import Columns, with_computed_columns
from viewlens.storage.workspace import materialize

MAX_PIVOTS = 2048

# Well above the rounding error of a float32 cosine similarity or a distance derived from it.
_TOLERANCE = 1e-3
_ROWS_PER_CHUNK = 256


def cosine_components(
    vectors: DataFrame,
    threshold: float = 0.9,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    cell_size: int = 4096,
) -> DataFrame:
    """Find connected components, linking exactly the rows with cosine similarity >= ``threshold``.

    Returns each row's id, ``n_links`` (number of other rows linked directly), ``component_id`` (the
    smallest id in its component) and ``kept`` (whether that id is its own). ``cell_size`` bounds
    the work per task and does not affect the result.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Shorter vectors are zero-padded. Duplicate rows are linked like any other identical vectors. A
    null id is used as the component id only if there is no other. No other columns are read.
    """
    vector = col("vector")
    fingerprint = struct(xxhash64(vector), xxhash64(size(vector), reverse(vector)))
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    items = vectors.select(
        col(id_column).cast("long").alias("id"),
        lit(0).alias("edition"),
        col(vector_column).cast("array<double>").alias("vector"),
    ).withColumn(
        "content", when(is_finite & exists(vector, lambda x: x != 0), fingerprint)
    )
    nodes = links.deduplicate_by_content(items, "vector")

    partitioned = _partition_by_pivot(
        nodes, math.sqrt(max(2 - 2 * threshold, 0)), cell_size
    )
    part_counts = partitioned.groupBy("cell").agg(
        ceil(count_if(~col("is_guest")) / cell_size).alias("home_parts"),
        ceil(count_if("is_guest") / cell_size).alias("guest_parts"),
    )
    home_parts = col("home_parts")
    replica_parts = col("guest_parts")
    replica_part_id = when(
        col("is_guest"), home_parts + links.node_partition_id(replica_parts)
    )
    matches = links.compare_in_tiles(
        partitioned.join(broadcast(part_counts.filter("home_parts > 0")), "cell"),
        "cell",
        partial(_compare_vectors, threshold),
        part=replica_part_id.otherwise(links.node_partition_id(home_parts)),
        partners=when(col("is_guest"), home_parts).otherwise(
            home_parts + replica_parts
        ),
    )
    return links.with_clusters(items, nodes, matches).select(
        col("id").alias(id_column),
        "n_links",
        col("leader").alias("component_id"),
        col("is_leader").alias("kept"),
    )


def _partition_by_pivot(nodes: DataFrame, radius: float, cell_size: int) -> DataFrame:
    """Assign each node to its home cell and any replica cells, using a bounded sample as pivots."""
    n_cells = min(nodes.count() // cell_size + 1, MAX_PIVOTS)
    sample = nodes.orderBy("content").limit(n_cells).select("vector").collect()
    pivots = _directions(
        _to_scaled_matrix(
            pa.array([row.vector for row in sample], pa.list_(pa.float64()))
        )
    )
    assign = partial(_assign_cells, pivots, radius)
    assigned = with_computed_columns(
        nodes, col("vector"), "home int, cells array<int>", assign
    )
    assigned = materialize(assigned.select("node", "copies", "vector", "home", "cells"))
    exploded = assigned.withColumn("cell", explode("cells"))
    return exploded.withColumn("is_guest", col("cell") != col("home")).drop(
        "home", "cells"
    )


def _assign_cells(pivots: np.ndarray, radius: float, vectors: pa.Array) -> Columns:
    """Return each vector's home cell and all cells in which it must be compared.

    If x has a neighbor in cell j, then d(x, j) - d(x, home) <= 2 * radius. On a sphere the bound
    tightens by a factor of d(home, j) / (d(x, home) + d(x, j)), since x must lie within the radius
    of the hyperplane separating the two cells. Replication between two cells goes in only one
    direction, so each pair is compared once.
    """
    unit_vectors = _directions(_to_scaled_matrix(vectors))
    cell_ids = np.arange(len(pivots))
    home_cells, counts, cells = [], [], []
    for start in range(0, len(unit_vectors), _ROWS_PER_CHUNK):
        distances = _pairwise_distances(
            unit_vectors[start : start + _ROWS_PER_CHUNK], pivots
        )
        home = distances.argmin(axis=1)
        min_distance = distances.min(axis=1, keepdims=True)
        bound = 2 * radius * _pairwise_distances(pivots[home], pivots) + _TOLERANCE
        within_bound = (distances - min_distance) * (distances + min_distance) <= bound
        is_target = ((cell_ids + home[:, None]) % 2 == 0) == (cell_ids >= home[:, None])
        home_cells.append(home)
        counts.append((within_bound & is_target).sum(axis=1))
        cells.append(np.nonzero(within_bound & is_target)[1])
    offsets = arrays.lengths_to_offsets(np.concatenate(counts))
    return {
        "home": np.concatenate(home_cells),
        "cells": arrays.to_list_array(np.concatenate(cells), offsets),
    }


def _compare_vectors(
    threshold: float, tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> Iterator[tuple]:
    """Prefilter pairs in single precision, then verify the candidates in double precision."""
    vectors = _to_scaled_matrix(tile["vector"])
    is_self_join = left[0] == right[0]
    sq_norms = (vectors**2).sum(axis=1)
    unit_f32 = _directions(vectors).astype(np.float32)
    right_f32 = unit_f32[right]
    for start in range(0, len(left), _ROWS_PER_CHUNK):
        left_idx = left[start : start + _ROWS_PER_CHUNK]
        right_start = start if is_self_join else 0
        is_candidate = (
            unit_f32[left_idx] @ right_f32[right_start:].T >= threshold - _TOLERANCE
        )
        left_idx = left_idx[is_candidate.any(axis=1)]
        right_idx = right[right_start:][is_candidate.any(axis=0)]
        cosines = (
            vectors[left_idx]
            @ vectors[right_idx].T
            / np.sqrt(sq_norms[left_idx, None] * sq_norms[right_idx])
        )
        yield links.unique_pairs(
            left_idx, right_idx, cosines >= threshold, is_self_join
        )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to a matrix, scaling each by a power of two so squaring cannot overflow."""
    matrix = arrays.to_padded_matrix(vectors)
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )


def _directions(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    n_dims = min(left.shape[1], right.shape[1])
    return np.sqrt(np.maximum(2 - 2 * left[:, :n_dims] @ right[:, :n_dims].T, 0))
