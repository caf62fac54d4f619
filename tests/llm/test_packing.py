"""Test that packed sequences have no gaps and reproduce the reference tokenizer's ids exactly."""

import zlib
from collections import Counter

import numpy as np

from tests.llm.corpus import table, make_edge_case_texts
from viewlens.llm import queries, tables
from viewlens.llm.packing import assemble_sequences, pack_documents


def assert_contiguous_pieces(pieces_df, sequence_length):
    """Assert that the pieces fill the sequences without gaps, and return them in sequence order."""
    rows = sorted(pieces_df.collect(), key=lambda row: (row.sequence_id, row.offset))
    position = 0
    for row in rows:
        assert (row.sequence_id, row.offset) == divmod(position, sequence_length)
        assert 0 < row.length <= sequence_length - row.offset
        position += row.length
    return rows


def test_packing_round_trips_rows_with_null_and_duplicate_ids(
    spark, bpe_path, library_ids
):
    rows = [
        *enumerate(make_edge_case_texts(500)),
        (None, "no id"),
        (3, "same"),
        (3, "other"),
    ]
    documents = []
    for piece in assert_contiguous_pieces(
        pack_documents(table(spark, rows), bpe_path, 7, 100), 100
    ):
        if piece.start == 0:
            documents.append([piece.doc_id, piece.doc_tokens])
        assert piece.start == len(documents[-1]) - 2
        documents[-1] += np.frombuffer(piece.ids, "<u4").tolist()
    expected = [
        (doc_id, len(token_ids := library_ids(text)) + 1, *token_ids, 7)
        for doc_id, text in rows
    ]
    assert Counter(map(tuple, documents)) == Counter(expected)


def test_sample_checksums_match_reference_tokenizer(spark, sample_dir, library_ids):
    texts = tables.documents(spark, sample_dir).select("doc_id", "text").collect()
    token_ids = {
        doc_id: np.array([*library_ids(text), 0], "<u4") for doc_id, text in texts
    }
    pieces = assert_contiguous_pieces(queries.packed_pieces(spark, sample_dir), 1024)
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )


def test_sequences_include_padding_and_document_boundaries(
    spark, bpe_path, library_ids
):
    documents = table(spark, [(1, "a b"), (2, "c d")]).coalesce(1)
    pieces_df = pack_documents(documents, bpe_path, end_id=0, sequence_length=4)
    first, second = sorted(
        assemble_sequences(pieces_df, pad_id=9, sequence_length=4).collect()
    )
    token_ids = np.frombuffer(first.ids + second.ids, "<u4").tolist()
    assert token_ids == [*library_ids("a b"), 0, *library_ids("c d"), 0, 9, 9]
    assert (first.n_tokens, first.boundaries) == (4, [(0, 1, 0, 3), (3, 2, 0, 1)])
    assert (second.n_tokens, second.boundaries) == (2, [(0, 2, 1, 2)])


def test_empty_input_returns_no_pieces(spark, bpe_path):
    assert pack_documents(table(spark, []), bpe_path, 0).collect() == []
