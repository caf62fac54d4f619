"""Test that the range join finds the same edges as a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import table
from viewlens.llm.range_join import cosine_components

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def are_close(one, other):
    return one @ other / math.sqrt((one @ one) * (other @ other)) >= 0.9


@pytest.mark.parametrize("dimensions", [6, 64])
def test_components_match_brute_force(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    random_vectors = rng.normal(size=(300, dimensions))
    cluster = random_vectors[0] + 0.33 * rng.normal(size=(150, dimensions))
    vectors = dict(
        enumerate(
            rng.permutation(
                [*random_vectors, *cluster, *[cluster[0]] * 40, 7 * cluster[1]]
            )
        )
    )
    df = table(
        spark,
        [(vec_id, vector.tolist()) for vec_id, vector in vectors.items()],
        VECTOR_SCHEMA,
    )
    actual = {tuple(row) for row in cosine_components(df, cell_size=25).collect()}
    assert actual == brute_force.duplicate_clusters(vectors, are_close)


def test_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = list(enumerate(invalid_vectors))
    rows += [
        (20, [1e300, 0.0]),
        (21, [1e-300]),
        (None, [1.0, 0.1, 0.0]),
        *[(30, [0.0, 1.0])] * 2,
    ]
    actual = [
        tuple(row)
        for row in cosine_components(table(spark, rows, VECTOR_SCHEMA)).collect()
    ]
    expected = [(i, 0, i, True) for i in range(len(invalid_vectors))] + [
        (30, 1, 30, True)
    ] * 2
    expected += [(20, 2, 20, True), (21, 2, 20, False), (None, 2, 20, False)]
    assert sorted(map(str, actual)) == sorted(map(str, expected))


def test_empty_table_has_no_components(spark):
    assert cosine_components(table(spark, [], VECTOR_SCHEMA)).collect() == []
