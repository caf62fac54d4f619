"""Tokenizer path resolution and a cache of word encodings."""

import os
from array import array
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa

from viewlens.llm import arrays


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class WordEncodingCache:
    """Caches token ids per word. At ``capacity``, evicts words that are not in the current batch."""

    def __init__(
        self,
        encode: Callable[[list[bytes]], Iterable[list[int]]],
        capacity: int = 80_000,
    ):
        self._encode = encode
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened int32 token ids of all words, and the per-word offsets."""
        encoded = words.dictionary_encode()
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) >= self._capacity:
            self._known = {
                word: self._known[word] for word in unique_words if word in self._known
            }
        misses = [word for word in unique_words if word not in self._known]
        self._known.update(
            zip(misses, (array("i", ids).tobytes() for ids in self._encode(misses)))
        )
        packed = pa.array(
            [self._known[word] for word in unique_words], pa.large_binary()
        )
        data, offsets = arrays.flatten_bytes(packed.take(encoded.indices))
        return data.view(np.int32), offsets // 4
