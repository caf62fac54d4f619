"""A byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library."""

import json
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from viewlens.llm import arrays, splitter
from viewlens.llm.vocabularies import WordEncodingCache

# Printable bytes map to themselves. All others map to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_TO_UNICODE = "".join(
    chr(byte if byte in _PRINTABLE else 0x100 + _UNPRINTABLE.index(byte))
    for byte in range(256)
)


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer JSON file, raising ``ValueError`` unless it is plain byte-level BPE."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type"), config["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return definition


class ByteBpeTokenizer:
    """Pre-tokenizes text into words and applies BPE to each. Special tokens are single-token words."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self.tokenize = self._tokenizer.model.tokenize
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self.special_ids = {
            token.content.encode(): token_id for token_id, token in added_tokens.items()
        }
        longest_first = map(re.escape, sorted(self.special_ids, key=len, reverse=True))
        self._special = re.compile(b"(%s)" % (b"|".join(longest_first) or b"(?!)"))
        self._word_ids = WordEncodingCache(lambda words: map(self._ids_of_word, words))

    def tokens(self) -> list[str]:
        """Return the vocabulary in its byte-to-Unicode encoding, excluding added tokens."""
        return list(self._tokenizer.get_vocab(with_added_tokens=False))

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts, returning a binary array of words and per-text offsets into it."""
        data, text_offsets = arrays.flatten_bytes(texts)
        fragments = (
            self._apart_from_specials(texts)
            if self._special.search(data.data)
            else texts
        )
        code_points, offsets = arrays.code_points(fragments)
        is_word_start = splitter.word_starts(code_points, offsets)
        if fragments is not texts:
            for i, fragment in enumerate(fragments.cast(pa.large_binary()).to_pylist()):
                if fragment in self.special_ids:
                    is_word_start[offsets[i] + 1 : offsets[i + 1]] = False
        character_starts = np.flatnonzero(data & 0xC0 != 0x80)
        word_offsets = np.append(
            character_starts[np.flatnonzero(is_word_start)], len(data)
        )
        return arrays.to_binary_array(data, word_offsets), np.searchsorted(
            word_offsets, text_offsets
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts, returning a flat array of token ids and per-text offsets into it."""
        words, offsets = self.words(texts)
        ids, word_offsets = self._word_ids.of(words)
        return ids, word_offsets[offsets]

    def _apart_from_specials(self, texts: pa.Array) -> pa.Array:
        text_bytes = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [p for text in text_bytes for p in self._special.split(text)], pa.string()
        )

    def _ids_of_word(self, word: bytes) -> list[int]:
        if word in self.special_ids:
            return [self.special_ids[word]]
        unicode_word = word.decode("latin-1").translate(BYTE_TO_UNICODE)
        return [token.id for token in self.tokenize(unicode_word)]


@lru_cache(maxsize=1)
def loaded(definition: str) -> ByteBpeTokenizer:
    """Return the cached tokenizer shared by all tasks in this process."""
    return ByteBpeTokenizer(definition)
