"""Test that norm-bucketed top-k retrieval exactly matches brute-force scoring."""

import math

import numpy as np
import pytest

from tests.llm.corpus import table
from viewlens.llm import queries, tables
from viewlens.llm.top_k import CoordinateIndex, top_k_inner_products


def brute_force_top_k(query_ids, vectors, k):
    def rank_neighbors(query_id):
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], v))
            for vec_id, v in vectors.items()
        }
        return sorted(
            (-score, vec_id) for vec_id, score in scores.items() if vec_id != query_id
        )[:k]

    return [
        (q, i + 1, n, -neg_score)
        for q in sorted(query_ids)
        for i, (neg_score, n) in enumerate(rank_neighbors(q))
    ]


def collect_sorted_rows(df):
    return sorted(tuple(row) for row in df.collect())


@pytest.mark.parametrize("dimensions, length_spread", [(3, 0.01), (16, 1.5)])
def test_inner_products_match_brute_force(spark, dimensions, length_spread):
    """Low dimensionality favors coordinate pruning; varied norms favor norm pruning."""
    rng = np.random.default_rng(dimensions)
    directions = rng.normal(size=(4000, dimensions))
    scales = (
        300 * rng.lognormal(0, length_spread, 4000) / np.linalg.norm(directions, axis=1)
    )
    vectors = (directions * scales[:, None]).astype(int).tolist()
    vectors = dict(enumerate([[0] * dimensions, *vectors, *[vectors[7]] * 2000]))
    df = table(spark, vectors.items(), "vec_id long, embedding array<int>")
    result_df = top_k_inner_products(
        df.filter("vec_id % 97 = 0"), df, 5, stripe_size=1500, block_size=25
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        range(0, len(vectors), 97), vectors, 5
    )


def test_sample_matches_brute_force(spark, sample_dir):
    rows = tables.embeddings(spark, sample_dir).collect()
    vectors = {row.vec_id: [math.floor(256 * x) for x in row.embedding] for row in rows}
    query_ids = [vec_id for vec_id in vectors if vec_id % 50 == 0]
    assert collect_sorted_rows(
        queries.best_inner_products(spark, sample_dir)
    ) == brute_force_top_k(query_ids, vectors, 5)


def test_edge_case_vectors_and_ids(spark):
    valid = {1: [1.0, 2.0], 2: [-3.0], 3: [], 4: [1.0, 2.0]}
    invalid = [None, [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    rows = [
        *valid.items(),
        *enumerate(invalid, 10),
        (None, [9.0]),
        (1, [1.0, 2.0]),
        (2, [5.0]),
    ]
    rows = table(spark, rows, "vec_id long, embedding array<float>")
    assert collect_sorted_rows(
        top_k_inner_products(rows, rows, 5, stripe_size=2)
    ) == brute_force_top_k(valid, valid, 5)


def test_integer_scores_stay_exact_beyond_double_precision(spark):
    vectors = {1: [2**30, 1], 2: [2**30, 2], 3: [2**30, 3]}
    df = table(
        spark, [*vectors.items(), (4, [2**40, 0])], "vec_id long, embedding array<long>"
    )
    assert collect_sorted_rows(top_k_inner_products(df, df, 1)) == brute_force_top_k(
        vectors, vectors, 1
    )


def test_empty_table_returns_no_rows(spark):
    df = table(spark, [], "vec_id long, embedding array<float>")
    assert top_k_inner_products(df, df, 5).collect() == []


def test_coordinate_index_prunes_most_vectors_without_false_negatives():
    directions = np.random.default_rng(0).normal(size=(2000, 4))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    index = CoordinateIndex(directions)
    query_vectors = directions[:50]
    used_index, query_idx, candidate_idx = index.candidates(
        query_vectors, np.full(50, 0.97), np.full(50, 2000)
    )
    assert used_index.all() and len(query_idx) < 50 * 2000 / 20
    assert set(zip(*np.nonzero(query_vectors @ directions.T >= 0.97))) <= set(
        zip(query_idx, candidate_idx)
    )
