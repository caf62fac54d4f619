"""Test that transducer token counts exactly match the reference tokenizer."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import make_documents_df, table, make_edge_case_texts
from viewlens.llm import byte_bpe, queries, tables
from viewlens.llm.token_counts import MergeTransducer, count_tokens
from viewlens.llm.transducer import Transducer
from viewlens.llm.vocabularies import get_tokenizer_path


def test_edge_case_counts_match_reference(spark, bpe_path, library_ids):
    texts = make_edge_case_texts(5_000)
    documents_df = make_documents_df(spark, texts)
    counts_df = count_tokens(documents_df, bpe_path)
    assert counts_df.columns == documents_df.columns
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()
    counts = dict(counts_df.select("doc_id", "n_tokens").collect())
    assert counts == {
        doc_id: len(library_ids(text)) for doc_id, text in enumerate(texts)
    }


def test_sample_counts_match_reference(spark, sample_dir, library_ids):
    texts = dict(tables.documents(spark, sample_dir).select("doc_id", "text").collect())
    for doc_id, *actual in queries.document_token_counts(spark, sample_dir).collect():
        text = texts.pop(doc_id)
        token_count = len(library_ids(text))
        assert actual == [len(text.encode()), token_count, token_count > 512]
    assert not texts


@pytest.mark.parametrize("rows", [[], [(None, None), (None, None)]])
def test_handles_empty_table_and_missing_text(spark, bpe_path, rows):
    counts_df = count_tokens(table(spark, rows), bpe_path)
    assert [row.n_tokens for row in counts_df.collect()] == [0] * len(rows)


def test_non_synchronizing_transducer_carries_state_across_chunks():
    rng = np.random.default_rng(0)
    next_state = np.column_stack([rng.permutation(5) for _ in range(3)])
    output = rng.integers(9, size=(5, 3))
    symbols = rng.integers(3, size=10_000)
    state, expected = 0, []
    for symbol in symbols:
        expected.append(output[state, symbol])
        state = next_state[state, symbol]
    assert Transducer(next_state, output).run(symbols).tolist() == expected


def test_recompiling_preserves_counts(bpe_path, library_ids):
    transducer = MergeTransducer(
        byte_bpe.loaded(byte_bpe.read_tokenizer_json(bpe_path)), capacity=10
    )
    for word in (" internationalisation", "=" * 200, " internationalisation"):
        assert transducer.count(pa.array([word])).tolist() == [len(library_ids(word))]
        assert len(transducer) <= len(word)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(table(spark, []), get_tokenizer_path("word_bpe_49k.json"))
