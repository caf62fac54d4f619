"""Test that shards store each row once, are balanced by size and rebalance with little movement."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.builders import row_multiset
from tests.llm.corpus import make_documents_df, table
from viewlens.llm import queries, tables
from viewlens.llm.sharding import rebalance, load_slot_map, write_shards


def max_shard_imbalance(rows, position_col="position"):
    """Return the maximum relative deviation from mean shard size, asserting contiguous positions."""
    positions, sizes = defaultdict(list), Counter()
    for row in rows:
        positions[row.shard].append(row[position_col])
        sizes[row.shard] += row.size
    assert all(
        sorted(values) == list(range(len(values))) for values in positions.values()
    )
    assert sorted(sizes) == list(range(len(sizes)))
    return max(abs(size * len(sizes) / sizes.total() - 1) for size in sizes.values())


def test_sample_is_balanced_and_duplicate_texts_are_colocated(spark, sample_dir):
    rows = queries.document_shards(spark, sample_dir).collect()
    texts = tables.documents(spark, sample_dir).select("doc_id", "text").collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in texts
    ]
    assert row_multiset(row[:4] for row in rows) == row_multiset(expected)
    assert (
        max_shard_imbalance(rows, "slot") < 0.01
        and len({row.shard for row in rows}) == 16
    )
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {text for _, text in texts}
    )


def test_hot_key_is_spread_across_shards(spark, tmp_path):
    texts = [f"{n if n % 3 else 0:0200}" for n in range(9_000)]
    assert (
        max_shard_imbalance(
            write_shards(make_documents_df(spark, texts), tmp_path, 8).collect()
        )
        < 0.01
    )
    assert len(load_slot_map(spark, tmp_path).spread_slots) == 1


def test_adding_shard_updates_slot_map_and_moves_rows_only_to_new_shard(
    spark, tmp_path
):
    documents_df = make_documents_df(
        spark, [f"text {n} " * (n % 9) + str(n) for n in range(5_000)]
    )
    before = {
        row.doc_id: row.shard
        for row in write_shards(documents_df, tmp_path, 4).collect()
    }
    after = write_shards(documents_df, tmp_path, 5).collect()
    assert load_slot_map(spark, tmp_path).version == 2
    assert max_shard_imbalance(after) <= 0.01
    assert all(row.shard in (before[row.doc_id], 4) for row in after)


def test_preserves_edge_case_rows_and_extra_columns(spark, tmp_path):
    rows = [
        (None, None),
        (None, None),
        (1, ""),
        (2, "é"),
        (2, "é"),
        (3, "long " * 600_000),
    ]
    documents_df = table(spark, rows)
    stored_df = write_shards(documents_df, tmp_path, 3)
    assert sorted(stored_df.columns) == sorted([*documents_df.columns, "virtual_slot"])
    expected = [
        (doc_id, text, len((text or "").encode()) + 1, "extra") for doc_id, text in rows
    ]
    assert row_multiset(
        stored_df.select("doc_id", "text", "size", "key")
    ) == row_multiset(expected)


def test_empty_table_writes_no_rows(spark, tmp_path):
    assert write_shards(table(spark, []), tmp_path, 16).collect() == []
    with pytest.raises(ValueError):
        write_shards(table(spark, []), tmp_path, 0)


def test_rebalance_is_idempotent_and_reassigns_only_slots_of_removed_shard():
    weights = np.random.default_rng(0).integers(1, 100, 4096)
    assignments = rebalance(np.full(4096, -1), weights, 8, 0.01)
    assert (rebalance(assignments, weights, 8, 0.01) == assignments).all()
    assert (
        (rebalance(assignments, weights, 7, 0.01) == assignments) == (assignments != 7)
    ).all()
