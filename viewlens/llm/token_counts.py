"""Count byte-level BPE tokens with a cascade of two deterministic transducers.

The first (``splitter``) splits text into words. It processes all chunks of a batch at once, after
a prefix scan over the chunks' state maps. The second consumes each word's bytes, and every
transition emits the number of tokens finalized by that byte. A document's token list is never
materialized.
"""

from array import array
from functools import lru_cache, reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from viewlens.llm import arrays, byte_bpe
from viewlens.llm.batches import Columns, sanitize_text, with_computed_columns

# Below this many active words, a vectorized step is slower than processing each word separately.
_LOCKSTEP_WORDS = 64


class MergeTransducer(dict):
    """A BPE transducer whose transitions are compiled lazily on first use.

    A state represents the pending bytes whose tokens are not yet final. For any continuation of a
    word, the last token boundary so far is either at the end or at a position where the remaining
    bytes are a prefix of a longer token. The tokens before a boundary depend only on that prefix,
    so tokens common to all these prefixes are final and can be emitted and dropped from the state.
    See Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023), for why the number of
    states is finite.

    Maps ``state << 8 | byte`` to ``next state << 16 | tokens emitted``. Token boundaries are stored
    as integer bitmasks. The cache is reset after reaching ``capacity`` transitions, which bounds
    memory usage without affecting results.
    """

    def __init__(self, tokenizer: byte_bpe.ByteBpeTokenizer, capacity: int = 800_000):
        super().__init__()
        self._tokenize = tokenizer.tokenize
        self._capacity = capacity
        self._unfinished = {
            token[:n] for token in tokenizer.tokens() for n in range(1, len(token))
        }
        self._restart()

    def count(self, words: pa.Array) -> np.ndarray:
        """Return the token count of each word, advancing all words one byte per step."""
        data, offsets = arrays.flatten_bytes(words)
        counts = np.zeros(len(words), np.int64)
        if len(self) >= self._capacity:
            self._restart()
        states = np.zeros_like(counts)
        positions = offsets[:-1].copy()
        active = np.flatnonzero(np.diff(offsets))
        while len(active) >= _LOCKSTEP_WORDS:
            transitions, inverse = np.unique(
                states[active] << 8 | data[positions[active]], return_inverse=True
            )
            targets = np.fromiter(
                map(self.__getitem__, transitions.tolist()), np.int64
            )[inverse]
            states[active] = targets >> 16
            counts[active] += targets & 0xFFFF
            positions[active] += 1
            active = active[positions[active] < offsets[active + 1]]
        for word in active:
            suffix = data[positions[word] : offsets[word + 1]].tobytes()
            states[word], counts[word] = self._follow(
                int(states[word]), int(counts[word]), suffix
            )
        return counts + np.array(self._tokens_at_end)[states]

    def _follow(self, state: int, token_count: int, data: bytes) -> tuple[int, int]:
        for byte in data:
            state, emitted = divmod(self[state << 8 | byte], 1 << 16)
            token_count += emitted
        return state, token_count

    def __missing__(self, transition: int) -> int:
        pending, *masks = self._states[transition >> 8]
        pending += byte_bpe.BYTE_TO_UNICODE[transition & 0xFF]
        full_mask = self._boundaries(pending)
        masks = [m for m in masks if pending[m.bit_length() - 1 :] in self._unfinished]
        prefix_len = reduce(and_, masks, full_mask).bit_length() - 1
        state = self._state(
            pending[prefix_len:], [m >> prefix_len for m in (*masks, full_mask)]
        )
        self[transition] = state << 16 | (
            full_mask.bit_count() - 1 - self._tokens_at_end[state]
        )
        return self[transition]

    def _boundaries(self, byte_chars: str) -> int:
        boundaries = 1
        for token in reversed(self._tokenize(byte_chars)):
            boundaries = boundaries << len(token.value) | 1
        return boundaries

    def _state(self, pending: str, masks: list[int]) -> int:
        if pending not in self._numbers:
            self._numbers[pending] = len(self._states)
            self._states.append((pending, *masks))
            self._tokens_at_end.append(masks[-1].bit_count() - 1)
        return self._numbers[pending]

    def _restart(self) -> None:
        self.clear()
        self._numbers, self._states, self._tokens_at_end = {}, [], array("H")
        self._state("", [1])


@lru_cache(maxsize=1)
def _merge_transducer(definition: str) -> MergeTransducer:
    return MergeTransducer(byte_bpe.loaded(definition))


def count_tokens(
    documents: DataFrame, tokenizer_path: str, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the number of ids the ``tokenizers`` library produces for the full text.

    Special tokens are not added, but one that appears in the text counts as a single token. Null
    and empty texts have zero tokens. Rows are counted independently, regardless of length or other
    columns, and without a shuffle. An existing ``n_tokens`` column is replaced.
    """
    definition = byte_bpe.read_tokenizer_json(tokenizer_path)

    def count_batch(texts: pa.Array) -> Columns:
        tokenizer = byte_bpe.loaded(definition)
        words, offsets = tokenizer.words(texts)
        encoded = words.dictionary_encode()
        counts = _merge_transducer(definition).count(encoded.dictionary)
        special_tokens = pa.array(tokenizer.special_ids.keys(), words.type)
        counts[
            pc.is_in(encoded.dictionary, special_tokens).to_numpy(zero_copy_only=False)
        ] = 1
        return {
            "n_tokens": np.diff(
                arrays.lengths_to_offsets(counts[encoded.indices.to_numpy()])[offsets]
            )
        }

    return with_computed_columns(
        documents, sanitize_text(text_column), "n_tokens long", count_batch
    )
