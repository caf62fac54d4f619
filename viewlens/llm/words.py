"""Split batches of texts into lowercase words and hash word n-grams."""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from viewlens.llm import arrays

_HASH_BASE = 0x9E3779B97F4A7C15
_SEPARATOR = 0x110000
# Small enough for a batch's 64-bit hashes to fit in the CPU cache.
_CODE_POINTS_PER_BATCH = 2**16
_LISTED_PLACES, _LISTED_POINTS = 32, 2048


@dataclass(frozen=True)
class Strings:
    """Strings stored as a flat array of code points with offsets."""

    points: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array | list[str]) -> "Strings":
        return cls(*arrays.code_points(pa.array(strings, pa.string())))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each string."""
        sums = np.empty(len(self), np.uint64)
        for batch in arrays.batch_slices(self.offsets, _CODE_POINTS_PER_BATCH):
            offsets = self.offsets[batch.start : batch.stop + 1]
            sums[batch] = _sum_character_hashes(
                self.points[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
        return arrays.mix(sums)

    def distinct(self) -> tuple["Strings", np.ndarray]:
        """Dictionary-encode the strings, returning the distinct values and each string's index."""
        encoded = arrays.to_binary_array(self.points, self.offsets).dictionary_encode()
        data, offsets = arrays.flatten_bytes(encoded.dictionary)
        return Strings(data.view("<u4"), offsets // 4), encoded.indices.to_numpy()

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> "Strings":
        """Extract substrings by start offset and length from the flat code point array."""
        return Strings(
            self.points[arrays.concat_ranges(starts, lengths)],
            arrays.lengths_to_offsets(lengths),
        )

    def to_list(self) -> list[str]:
        joined = self.points.tobytes().decode("utf-32-le")
        offsets = self.offsets.tolist()
        return [joined[start:end] for start, end in zip(offsets, offsets[1:])]


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts. ``starts`` and ``ends`` are character offsets in the batch."""

    strings: Strings
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_offsets: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.strings.hashes()

    def run_hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return a 64-bit rolling hash of each word n-gram, at a cost independent of its length."""
        prefix_sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(
            self.hashes * _powers(_HASH_BASE, len(self.hashes)), out=prefix_sums[1:]
        )
        inverse_powers = _powers(pow(_HASH_BASE, -1, 2**64), len(self.hashes))[starts]
        return arrays.mix(
            (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers
        )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on whitespace, keeping punctuation."""
    return _split(texts, _normalize_non_whitespace)


def split_on_non_letters(texts: pa.Array) -> Words:
    """Split texts into runs of letters and combining marks."""
    return _split(texts, _normalize_letter)


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``size``-word shingle hashes and their offsets. A shorter text is a single shingle."""
    words = split_on_whitespace(texts)
    lengths = np.minimum(np.diff(words.offsets), size)
    counts = np.diff(words.offsets) - np.maximum(lengths, 1) + 1
    starts = arrays.concat_ranges(words.offsets[:-1], counts)
    return words.run_hashes(
        starts, np.repeat(lengths, counts)
    ), arrays.lengths_to_offsets(counts)


@arrays.per_character
def is_letter(character: str) -> int:
    return character.isalpha()


@arrays.per_character
def _normalize_non_whitespace(character: str) -> int:
    return _SEPARATOR if character.isspace() else ord(character.lower()[0])


@arrays.per_character
def _normalize_letter(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SEPARATOR
    )


def _split(texts: pa.Array, normalize: Callable[[np.ndarray], np.ndarray]) -> Words:
    code_points, text_offsets = arrays.code_points(texts)
    normalized = normalize(code_points)
    in_word = normalized != _SEPARATOR
    is_continuation = np.zeros(len(code_points) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[text_offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
    strings = Strings(
        normalized[in_word].view(np.uint32), arrays.lengths_to_offsets(ends - starts)
    )
    return Words(
        strings, starts, ends, np.searchsorted(starts, text_offsets), text_offsets
    )


def _sum_character_hashes(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the hashes of each string's (position, code point) pairs."""
    starts = np.repeat(offsets[:-1].astype(np.uint32), np.diff(offsets))
    positions = np.arange(len(code_points), dtype=np.uint32) - starts
    hashes = _precompute_character_hashes().take(
        positions * _LISTED_POINTS + code_points, mode="clip"
    )
    misses = np.flatnonzero(
        (positions >= _LISTED_PLACES) | (code_points >= _LISTED_POINTS)
    )
    hashes[misses] = arrays.mix(
        positions[misses].astype(np.int64) << 21 | code_points[misses]
    )
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(hashes, out=prefix_sums[1:])
    return np.diff(prefix_sums.take(offsets))


@cache
def _precompute_character_hashes() -> np.ndarray:
    return arrays.mix(
        np.arange(_LISTED_PLACES)[:, None] << 21 | np.arange(_LISTED_POINTS)
    ).ravel()


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
