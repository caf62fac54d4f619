"""Test that token IDs, byte spans and decoded text match the sentencepiece library."""

from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.corpus import make_documents_df, table, make_edge_case_texts
from viewlens.llm import queries, tables
from viewlens.llm.sentence_pieces import decode_pieces, encode_pieces
from viewlens.llm.vocabularies import get_tokenizer_path


@pytest.fixture
def model_path():
    return get_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)


def make_normalizer_override(
    use_nfkc: bool, add_dummy_prefix: bool, trim_whitespace: bool
) -> bytes:
    """Build serialized normalization rules that override a model's when appended to its file."""
    nfkc = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    return (nfkc if use_nfkc else b"") + bytes(
        [26, 6, 24, add_dummy_prefix, 32, trim_whitespace, 40, True]
    )


@pytest.mark.parametrize(
    "rules",
    [
        None,
        (False, True, True),
        (True, True, True),
        (True, True, False),
        (True, False, True),
    ],
)
def test_ids_spans_and_decoded_text_match_reference(spark, tmp_path, model_path, rules):
    model_file = tmp_path / "changed.model"
    model_file.write_bytes(
        Path(model_path).read_bytes()
        + (make_normalizer_override(*rules) if rules else b"")
    )
    reference = SentencePieceProcessor(model_file=str(model_file))
    texts = make_edge_case_texts(2_000)
    result = decode_pieces(
        encode_pieces(make_documents_df(spark, texts), model_file), model_file
    )
    result = (
        result.select("doc_id", "ids", "byte_offsets", "decoded")
        .toArrow()
        .sort_by("doc_id")
    )
    for row, text in zip(
        result.to_pylist(), (text or "" for text in texts), strict=True
    ):
        assert row["ids"] == reference.encode(text, add_bos=True, add_eos=True)
        assert row["decoded"] == reference.decode(row["ids"])
        bos_span, *spans, eos_span = pairwise(row["byte_offsets"])
        assert bos_span[0] == bos_span[1] and eos_span[0] == eos_span[1]
        byte_offsets = np.cumsum([0, *(len(char.encode()) for char in text)]).tolist()
        char_spans = reference.encode_as_offset_mapping(text)["offsets"]
        assert spans == [
            (byte_offsets[start], byte_offsets[stop]) for start, stop in char_spans
        ]


def test_sample_digests_match_reference(spark, sample_dir, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    texts = dict(tables.documents(spark, sample_dir).select("doc_id", "text").collect())
    for doc_id, *actual in queries.piece_round_trips(spark, sample_dir).collect():
        text = texts.pop(doc_id)
        ids = reference.encode(text, add_bos=True, add_eos=True)
        digests = sha256(np.array(ids, "<u4")), sha256(reference.decode(ids).encode())
        assert actual == [
            len(ids),
            *(digest.hexdigest() for digest in digests),
            len(text.encode()),
        ]
    assert not texts


@pytest.mark.parametrize("rows", [[], [(None, None), (None, "")]])
def test_handles_empty_table_and_missing_text(spark, model_path, rows):
    encoded_df = encode_pieces(table(spark, rows), model_path, add_begin_and_end=False)
    decoded_df = decode_pieces(encoded_df, model_path).select(
        "ids", "byte_offsets", "decoded"
    )
    assert decoded_df.collect() == [([], [0], "")] * len(rows)


def test_decode_skips_null_ids(spark, model_path):
    df = spark.createDataFrame([(None,), ([None, 264],)], "ids array<long>")
    assert [row.decoded for row in decode_pieces(df, model_path).collect()] == ["", "a"]
