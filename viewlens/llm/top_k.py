"""Exact top-k inner products by norm-bucketed retrieval.

See Teflioudi, Gemulla and Mykytiuk, "LEMP" (2015). Vectors are sorted by norm and split into
buckets. A query's current k-th best score, divided by its norm and a bucket's maximum norm, is the
minimum cosine similarity a candidate in that bucket must reach. If it exceeds 1, that bucket and
all lower-norm buckets are skipped. Otherwise, the bucket is pruned by norm or by coordinates,
whichever is cheaper, and the remaining candidates are scored exactly.

Consecutive buckets form stripes, and each task searches one stripe for one block of queries. The
highest-norm stripe is searched first, and its scores determine which other stripes each query
needs to probe.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from viewlens.llm import arrays
from viewlens.llm.batches import Columns, map_groups
from viewlens.operators.joins import broadcast_if_small
from viewlens.operators.ranking import top_per_group, with_running_totals
from viewlens.storage.workspace import materialize

BUCKET_SIZE = 512

_FOCUS_COORDINATES = 4
# Below this cosine, the feasible range of a coordinate is too wide to be worth an index.
_COORDINATE_COSINE = 0.7
# Approximate per-product cost of scoring scattered candidates, relative to a dense block.
_SCATTER_COST = 8
_TOLERANCE = 1e-6


def top_k_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    stripe_size: int = 8192,
    block_size: int = 4096,
) -> DataFrame:
    """Return up to ``k`` vectors with the highest inner product per query, excluding its own id.

    The result has ``query_id``, a 1-based ``rank``, the vector's id, and ``score``. Ties go to the
    smaller id. Scores are exact longs if both inputs hold integers, and doubles otherwise.
    ``stripe_size`` and ``block_size`` bound the work per task and do not affect the result.

    A row is dropped if its id or vector is null, a component is null or non-finite, or its squared
    norm overflows the score type. Vectors with fewer dimensions are zero-padded. Ids are
    deduplicated by keeping the smallest vector. No other columns are read.
    """
    if k < 1:
        raise ValueError("k must be positive")
    dfs = [
        df.select(id_column, vector_column).toDF("id", "vector")
        for df in (queries, vectors)
    ]
    element_types = [df.schema["vector"].dataType.elementType for df in dfs]
    score_type = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    queries, vectors = (_prepare_vectors(df, score_type) for df in dfs)

    queries = materialize(queries)
    block = pmod(xxhash64("id"), lit(queries.count() // block_size + 1))
    queries = queries.withColumn("block", block)
    stripes = _assign_stripes(vectors, k, stripe_size)
    max_norms = materialize(
        stripes.groupBy("stripe").agg(F.max("norm").alias("longest"))
    )

    initial_probes = queries.withColumns({"stripe": lit(0), "floor": lit(-np.inf)})
    initial_hits = materialize(_search_stripes(initial_probes, stripes, k, score_type))
    thresholds = initial_hits.groupBy(col("query_id").alias("id")).agg(
        when(count("*") == k, F.min("score").cast("double"))
        .otherwise(-np.inf)
        .alias("floor")
    )
    bounded = queries.join(thresholds, "id", "left").fillna({"floor": -np.inf})
    probes = bounded.withColumn(
        "stripe", explode(sequence(lit(1), lit(max_norms.count())))
    )
    probes = probes.join(broadcast_if_small(max_norms), "stripe")
    probes = probes.filter(
        col("norm") * col("longest") * (1 + _TOLERANCE) >= col("floor")
    )
    hits = initial_hits.union(
        _search_stripes(probes.drop("longest"), stripes, k, score_type)
    )

    top_hits = top_per_group(hits, ["query_id"], [desc("score"), "id"], k)
    return top_hits.select("query_id", "rank", col("id").alias(id_column), "score")


def _prepare_vectors(df: DataFrame, score_type: str) -> DataFrame:
    squared_norm = aggregate(
        col("vector").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    typed_columns = col("id").cast("long"), col("vector").cast(f"array<{score_type}>")
    df = df.select(*typed_columns, squared_norm.alias("square"))
    limit = 2.0**63 * (1 - _TOLERANCE) if score_type == "long" else np.inf
    df = df.filter(col("id").isNotNull() & (col("square") < limit))
    min_vector = F.min(struct("vector", sqrt("square").alias("norm"))).alias("smallest")
    return df.groupBy("id").agg(min_vector).select("id", "smallest.*")


def _assign_stripes(vectors: DataFrame, k: int, stripe_size: int) -> DataFrame:
    """Assign stripes by descending norm. Only k + 1 copies of a vector can ever be in a top k."""
    candidates = top_per_group(vectors, ["vector"], ["id"], k + 1).drop("rank")
    ranked = with_running_totals(candidates, [], [desc("norm"), "id"], place=lit(1))
    stripe = floor((col("place") - 1) / stripe_size).alias("stripe")
    return materialize(ranked.select("id", "vector", "norm", stripe))


def _search_stripes(
    probes: DataFrame, stripes: DataFrame, k: int, score_type: str
) -> DataFrame:
    """Return the top ``k`` hits for each (query, stripe) pair in ``probes``."""
    tile_keys = broadcast_if_small(probes.select("stripe", "block").distinct())
    tiled_df = probes.unionByName(
        stripes.join(tile_keys, "stripe"), allowMissingColumns=True
    )

    def search_batch(batch: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        tiles = (batch[start:end] for start, end in zip(offsets, offsets[1:]))
        columns = map(np.concatenate, zip(*map(partial(_search_tile, k), tiles)))
        return dict(zip(("query_id", "id", "score"), columns))

    return map_groups(
        tiled_df,
        ["stripe", "block"],
        f"query_id long, id long, score {score_type}",
        search_batch,
    )


def _search_tile(k: int, tile: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Scan a stripe's buckets, raising each query's score threshold as better hits are found."""
    matrix = arrays.to_padded_matrix(tile["vector"])
    ids = tile["id"].to_numpy()
    norms = tile["norm"].to_numpy()
    thresholds = tile["floor"].to_numpy(zero_copy_only=False, writable=True)
    queries = np.flatnonzero(~np.isnan(thresholds))
    stripe = np.flatnonzero(np.isnan(thresholds))
    stripe = stripe[np.argsort(-norms[stripe])]

    top_hits = queries[:0], stripe[:0], matrix[:0].sum(axis=1)
    for start in range(0, len(stripe), BUCKET_SIZE):
        bucket = stripe[start : start + BUCKET_SIZE]
        queries = queries[
            norms[queries] * norms[bucket[0]] * (1 + _TOLERANCE) >= thresholds[queries]
        ]
        if not len(queries):
            break
        candidates = _retrieve_candidates(
            matrix, norms, thresholds, queries, bucket, k + 1
        )
        query_idx, vector_idx, scores = map(np.concatenate, zip(top_hits, *candidates))
        order = np.lexsort((ids[vector_idx], -scores, query_idx))
        order = order[ids[query_idx[order]] != ids[vector_idx[order]]]
        rank = arrays.concat_ranges(1, np.diff(arrays.run_offsets(query_idx[order])))
        np.maximum.at(thresholds, query_idx[order[rank == k]], scores[order[rank == k]])
        top_hits = tuple(
            column[order[rank <= k]] for column in (query_idx, vector_idx, scores)
        )
    return ids[top_hits[0]], ids[top_hits[1]], top_hits[2]


def _retrieve_candidates(
    matrix: np.ndarray,
    norms: np.ndarray,
    thresholds: np.ndarray,
    queries: np.ndarray,
    bucket: np.ndarray,
    limit: int,
) -> list[tuple[np.ndarray, ...]]:
    """Return (query index, vector index, score) candidates for the bucket's top ``limit``."""
    min_norms = np.zeros(len(queries))
    np.divide(
        thresholds[queries],
        norms[queries] * (1 + _TOLERANCE),
        out=min_norms,
        where=thresholds[queries] > 0,
    )
    candidate_counts = np.searchsorted(-norms[bucket], -min_norms, "right")

    candidates = []
    selective = np.flatnonzero(min_norms > _COORDINATE_COSINE * norms[bucket[0]])
    if len(selective):
        vector_rows = bucket[: candidate_counts[selective].max()]
        query_rows = queries[selective]
        index = CoordinateIndex(matrix[vector_rows] / norms[vector_rows, None])
        within_budget, query_idx, vector_idx = index.candidates(
            matrix[query_rows] / norms[query_rows, None],
            cosines=min_norms[selective] / norms[bucket[0]],
            budgets=candidate_counts[selective] / _SCATTER_COST,
        )
        query_idx = query_rows[query_idx]
        vector_idx = vector_rows[vector_idx]
        candidates.append(
            (
                query_idx,
                vector_idx,
                np.einsum("ij,ij->i", matrix[query_idx], matrix[vector_idx]),
            )
        )
        candidate_counts[selective[within_budget]] = 0

    vector_rows = bucket[: candidate_counts.max()]
    query_rows = queries[candidate_counts > 0]
    # Floating point is exact for integers up to 2 ** 53, and much faster.
    dtype = (
        float
        if norms[query_rows].max(initial=0) * norms[bucket[0]] < 2**52
        else matrix.dtype
    )
    scores = matrix[query_rows].astype(dtype) @ matrix[vector_rows].astype(dtype).T
    cutoffs = thresholds[query_rows]
    over_limit = np.flatnonzero((scores >= cutoffs[:, None]).sum(axis=1) > limit)
    if len(over_limit):
        cutoffs[over_limit] = np.partition(scores[over_limit], -limit, axis=1)[
            :, -limit
        ]
    query_idx, vector_idx = np.nonzero(scores >= cutoffs[:, None])
    return [
        *candidates,
        (
            query_rows[query_idx],
            vector_rows[vector_idx],
            scores[query_idx, vector_idx].astype(matrix.dtype),
        ),
    ]


class CoordinateIndex:
    """An index of a bucket's unit vectors, sorted along each coordinate."""

    def __init__(self, directions: np.ndarray):
        self._directions = directions
        self._members = np.argsort(directions.T, axis=1).ravel()
        # Offset each coordinate into a disjoint range so that one sorted array holds all values.
        self._values = (
            np.sort(directions.T) + 4 * np.arange(directions.shape[1])[:, None]
        ).ravel()

    def candidates(
        self, queries: np.ndarray, cosines: np.ndarray, budgets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return a mask of queries under their candidate budget, and their (query, vector) indices.

        Queries must be unit vectors. If a vector is within a given angle of the query, their angles
        to any axis differ by at most that angle. This bound is tightest for the query's
        largest-magnitude coordinates.
        """
        focus_dims = np.argsort(-np.abs(queries), axis=1)[:, :_FOCUS_COORDINATES]
        axis_angles = np.arccos(
            np.take_along_axis(queries, focus_dims, axis=1).clip(-1, 1)
        )
        max_angles = np.arccos(cosines.clip(-1, 1))[:, None] + _TOLERANCE
        lower = np.cos(np.minimum(axis_angles + max_angles, np.pi)) - _TOLERANCE
        upper = np.cos(np.maximum(axis_angles - max_angles, 0)) + _TOLERANCE

        starts = np.searchsorted(self._values, lower[:, 0] + 4 * focus_dims[:, 0])
        counts = (
            np.searchsorted(self._values, upper[:, 0] + 4 * focus_dims[:, 0]) - starts
        )
        within_budget = counts < budgets
        query_idx = arrays.owners(arrays.lengths_to_offsets(counts * within_budget))
        vector_idx = self._members[arrays.concat_ranges(starts, counts * within_budget)]
        values = self._directions[vector_idx[:, None], focus_dims[query_idx]]
        in_bounds = ((lower[query_idx] <= values) & (values <= upper[query_idx])).all(
            axis=1
        )
        return within_budget, query_idx[in_bounds], vector_idx[in_bounds]
