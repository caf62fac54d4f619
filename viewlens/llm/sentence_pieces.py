"""SentencePiece encoding with source byte offsets, and decoding.

Normalisation is done here so that each character stays aligned with its source byte offset. The
model then only has to segment each distinct normalised word once, and the piece boundaries are
mapped back to the source text through the alignment.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from sentencepiece import SentencePieceProcessor

from viewlens.llm import arrays
from viewlens.llm.batches import Columns, sanitize_text, with_computed_columns
from viewlens.llm.normalizer import SPACE_MARK, AlignedTexts, CharacterMap, Normalizer
from viewlens.llm.vocabularies import WordEncodingCache

_ENCODED_SCHEMA = "ids array<int>, byte_offsets array<int>"

# Protobuf field numbers in the model file.
_TRAINER_SPEC, _NORMALIZER_SPEC = 2, 3
_WHITESPACE_AS_SUFFIX = 24
_CHARSMAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5
# Appending this spec to a model clears its character map and disables dummy prefix and trimming.
_NO_NORMALIZATION = bytes(
    [_NORMALIZER_SPEC << 3 | 2, 6]
    + [
        _CHARSMAP << 3 | 2,
        0,
        _ADD_DUMMY_PREFIX << 3,
        0,
        _REMOVE_EXTRA_WHITESPACES << 3,
        0,
    ]
)


def encode_pieces(
    documents: DataFrame,
    model_path: str,
    text_col: str = "text",
    add_begin_and_end: bool = True,
) -> DataFrame:
    """Add token ``ids`` matching the sentencepiece library's output, and their ``byte_offsets``.

    There is one more offset than there are ids: piece ``i`` covers the UTF-8 bytes from
    ``byte_offsets[i]`` up to ``byte_offsets[i + 1]``. BOS and EOS have empty spans. When several
    pieces map to one source character, its span is assigned to the last piece.

    Null text is treated as empty and produces no ids other than BOS and EOS. Each row is encoded
    in full and independently, without a shuffle. Existing output columns are replaced.
    """
    model = _read_model(model_path, add_begin_and_end)

    def encode(texts: pa.Array) -> Columns:
        return _get_encoder(model).encode(texts, add_begin_and_end)

    return with_computed_columns(
        documents, sanitize_text(text_col), _ENCODED_SCHEMA, encode
    )


def decode_pieces(df: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """Add or replace ``decoded`` with the text for the token ids. Null ids produce no text."""
    model = Path(model_path).read_bytes()
    token_ids = coalesce(col(ids_col), array()).cast("array<int>")
    return with_computed_columns(
        df, token_ids, "decoded string", partial(_decode, model)
    )


def round_trip_pieces(
    documents: DataFrame, model_path: str, text_col: str = "text"
) -> DataFrame:
    """Combine ``encode_pieces`` and ``decode_pieces`` in one pass using a single Python worker.

    Also adds ``packed_ids``, the ids as little-endian unsigned 32-bit integers.
    """
    model = _read_model(model_path, needs_begin_and_end=True)

    def encode_and_decode(texts: pa.Array) -> Columns:
        encoded = _get_encoder(model).encode(texts, add_begin_and_end=True)
        ids = encoded["ids"]
        packed = arrays.to_binary_array(
            ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
        )
        return {**encoded, **_decode(model, ids), "packed_ids": packed}

    schema = f"{_ENCODED_SCHEMA}, decoded string, packed_ids binary"
    return with_computed_columns(
        documents, sanitize_text(text_col), schema, encode_and_decode
    )


class PieceEncoder:
    """Normalises and segments text for a single SentencePiece model."""

    def __init__(self, model: bytes):
        self._normalizer = _read_normalizer(model)
        self.segmenter = SentencePieceProcessor(model_proto=model + _NO_NORMALIZATION)
        pieces = self.segmenter.id_to_piece(list(range(len(self.segmenter))))
        self._pieces_span_words = any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces
        )
        self._new_characters = np.array(
            [self._characters_begun(*p) for p in enumerate(pieces)]
        )
        self._word_ids = WordEncodingCache(self._segment, capacity=400_000)

    def encode(self, texts: pa.Array, add_begin_and_end: bool) -> Columns:
        """Return each text's token ids and the byte offsets of its token boundaries."""
        normalized = self._normalizer.normalize(texts)
        word_bounds = self._word_edges(normalized)
        ids, word_offsets = self._word_ids.of(
            arrays.to_binary_array(normalized.points, word_bounds)
        )
        offsets = word_offsets[np.searchsorted(word_bounds, normalized.offsets)]

        char_counts = np.where(
            ids < 0, -ids, self._new_characters.take(ids, mode="clip")
        )
        char_starts = np.cumsum(char_counts) - np.maximum(char_counts, 1)
        text_starts = arrays.flatten_bytes(texts)[1][:-1]
        starts = normalized.origins[char_starts] - np.repeat(
            text_starts, np.diff(offsets)
        )
        byte_offsets = np.insert(
            starts.astype(np.int32), offsets[1:], normalized.ends - text_starts
        )
        ids = np.where(ids < 0, self.segmenter.unk_id(), ids)

        rows = np.arange(len(offsets))
        if add_begin_and_end:
            first = byte_offsets[offsets[:-1] + rows[:-1]]
            last = byte_offsets[offsets[1:] + rows[:-1]]
            byte_offsets = _add_boundary_values(
                byte_offsets, offsets + rows, first, last
            )
            ids = _add_boundary_values(
                ids, offsets, self.segmenter.bos_id(), self.segmenter.eos_id()
            )
            offsets = offsets + 2 * rows
        return {
            "ids": arrays.to_list_array(ids, offsets),
            "byte_offsets": arrays.to_list_array(byte_offsets, offsets + rows),
        }

    def _characters_begun(self, piece_id: int, piece: str) -> int:
        """Count the characters starting in a piece. A UTF-8 continuation byte counts as 0."""
        if self.segmenter.is_byte(piece_id):
            return int(int(piece[1:-1], 16) & 0xC0 != 0x80)
        return len(piece)

    def _word_edges(self, texts: AlignedTexts) -> np.ndarray:
        """Return text boundaries, plus the starts of space runs unless pieces can span words."""
        is_boundary = np.zeros(len(texts.points) + 1, bool)
        if not self._pieces_span_words:
            is_space = texts.points == ord(SPACE_MARK)
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def _segment(self, words: list[bytes]) -> list[list[int]]:
        """Return each word's ids, representing unknown pieces by their negated character count."""
        texts = [str(word, "utf-32-le") for word in words]
        unk_id = self.segmenter.unk_id()
        segmented = self.segmenter.encode(texts, num_threads=1)
        for text, ids in zip(texts, segmented):
            if unk_id in ids:
                pieces = self.segmenter.encode_as_pieces(text)
                ids[:] = [
                    -len(piece) if id_ == unk_id else id_
                    for id_, piece in zip(ids, pieces)
                ]
        return segmented


@lru_cache(maxsize=1)
def _get_encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


@lru_cache(maxsize=1)
def _get_decoder(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def _read_model(path: str, needs_begin_and_end: bool) -> bytes:
    model = Path(path).read_bytes()
    segmenter = _get_encoder(model).segmenter
    if needs_begin_and_end and min(segmenter.bos_id(), segmenter.eos_id()) < 0:
        raise ValueError(f"{path} has no begin or no end id")
    return model


def _decode(model: bytes, lists: pa.Array) -> Columns:
    ids, offsets = lists.flatten(), arrays.lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )
    if ids.null_count:
        offsets = arrays.lengths_to_offsets(
            ids.is_valid().to_numpy(zero_copy_only=False)
        )[offsets]
    ids, decoder = ids.drop_null().to_numpy(), _get_decoder(model)
    return {
        "decoded": [
            decoder.decode(ids[a:b].tolist()) or "" for a, b in pairwise(offsets)
        ]
    }


def _add_boundary_values(
    values: np.ndarray, offsets: np.ndarray, first, last
) -> np.ndarray:
    """Prepend ``first`` and append ``last`` to each sequence."""
    boundary_values = np.empty((len(offsets) - 1, 2), values.dtype)
    boundary_values[:, 0], boundary_values[:, 1] = first, last
    return np.insert(values, np.repeat(offsets, 2)[1:-1], boundary_values.ravel())


def _read_normalizer(model: bytes) -> Normalizer:
    fields = list(_iter_protobuf_fields(model))
    trainer_spec, norm_spec = (
        dict(
            _iter_protobuf_fields(
                b"".join(value for number, value in fields if number == target)
            )
        )
        for target in (_TRAINER_SPEC, _NORMALIZER_SPEC)
    )
    if trainer_spec.get(_WHITESPACE_AS_SUFFIX) or not norm_spec.get(
        _ESCAPE_WHITESPACES, True
    ):
        raise ValueError(
            "only models whose words begin with the space mark are supported"
        )
    return Normalizer(
        CharacterMap(norm_spec[_CHARSMAP]) if norm_spec.get(_CHARSMAP) else None,
        add_dummy_prefix=bool(norm_spec.get(_ADD_DUMMY_PREFIX, True)),
        remove_extra_whitespaces=bool(norm_spec.get(_REMOVE_EXTRA_WHITESPACES, True)),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield each protobuf field's number and value: an int for varints, otherwise raw bytes."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        fixed_size = {1: 8, 5: 4}.get(wire_type)
        value, position = (
            (fixed_size, position) if fixed_size else _read_varint(message, position)
        )
        if wire_type != 0:
            value, position = message[position : position + value], position + value
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value |= (message[position] & 0x7F) << shift
        shift, position = shift + 7, position + 1
    return value | message[position] << shift, position + 1
