"""Test the Chosen Path join's matches and clusters against a brute-force all-pairs comparison."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    random_words,
    make_documents_df,
    table,
    replace_random_words,
)
from viewlens.llm import jaccard_join, queries, tables
from viewlens.llm.jaccard_join import (
    SearchPlan,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from viewlens.operators import joins


def collect_clusters(clusters_df):
    return {
        tuple(row)
        for row in clusters_df.select("doc_id", "n_links", "class_id", "kept").collect()
    }


def expected_clusters(documents):
    shingle_sets = {
        row.doc_id: brute_force.word_shingles(
            row.text, min(len(row.text.split()), 5) or 5
        )
        for row in documents.fillna({"text": ""}).collect()
    }
    return brute_force.duplicate_clusters(
        shingle_sets, lambda a, b: a and 9 * len(a & b) >= 4 * (len(a) + len(b))
    )


def make_adversarial_corpus():
    """Build near duplicates around the threshold, a long match chain and boilerplate texts."""
    rng = random.Random(1)
    base, boilerplate, chain_words = (random_words(rng, n) for n in (120, 40, 400))
    texts = [replace_random_words(rng, base, rng.randint(0, 4)) for _ in range(150)]
    texts += [boilerplate + random_words(rng, rng.randint(3, 60)) for _ in range(150)]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 9)]
    texts += [
        chain_words[:12],
        chain_words[:14],
        "one two",
        "ONE\ntwo",
        "one",
        None,
        "",
        " ",
    ]
    rng.shuffle(texts)
    return texts


def test_clusters_match_brute_force_when_buckets_and_groups_are_split(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "TASK_SKETCHES", 100)
    monkeypatch.setattr(jaccard_join, "PART_SETS", 40)
    monkeypatch.setattr(joins, "ROWS_PER_SHARE", 10)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    documents = make_documents_df(spark, make_adversarial_corpus())
    assert collect_clusters(cluster_by_jaccard(documents)) == expected_clusters(
        documents
    )


def test_sample_clusters_match_brute_force(spark, sample_dir):
    clusters = collect_clusters(queries.near_duplicate_classes(spark, sample_dir))
    assert clusters == expected_clusters(tables.documents(spark, sample_dir))
    assert sum(not is_kept for *_, is_kept in clusters) > 50


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    rng = random.Random(2)
    long_doc = random_words(rng, 250_000)
    a, b, c, d = (" ".join(random_words(rng, 30)) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (None, a), (1, b), (None, c), (None, c), (None, d)]
    rows += [
        (5, None),
        (6, None),
        (7, ""),
        (8, " ".join(long_doc)),
        (9, " ".join(long_doc[100:])),
    ]
    documents = table(spark, rows)
    deduped_df = drop_near_duplicates(documents)
    assert deduped_df.columns == documents.columns
    expected = [
        (1, a),
        (1, b),
        (None, c),
        (None, d),
        (5, None),
        (6, None),
        (7, ""),
        rows[-2],
    ]
    assert sorted(map(str, (row[:2] for row in deduped_df.collect()))) == sorted(
        map(str, expected)
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_jaccard(table(spark, [])).collect() == []


def test_higher_recall_requires_more_runs_and_lower_min_agreement():
    low_recall = SearchPlan.reaching(0.9, 0.8)
    high_recall = SearchPlan.reaching(0.99999, 0.8)
    assert low_recall.runs < high_recall.runs
    assert low_recall.min_agreement > high_recall.min_agreement
    assert SearchPlan.reaching(0.99999, 1.0) == SearchPlan(
        1.0, 1, jaccard_join.NUM_MINHASHES
    )
    with pytest.raises(ValueError):
        SearchPlan.reaching(1.0, 0.8)
