"""SentencePiece text normalisation that tracks the source byte offset of every character."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from viewlens.llm import arrays

SPACE_MARK = "▁"
_SPACE, _MARK = ord(" "), ord(SPACE_MARK)


@dataclass(frozen=True)
class AlignedTexts:
    """Code points aligned to their source texts.

    ``origins`` holds the start of each character, and ``ends`` the end of each text's last
    character. Both are byte offsets into the source texts, relative to the start of the batch.
    """

    points: np.ndarray
    origins: np.ndarray
    offsets: np.ndarray
    ends: np.ndarray

    def without(self, drop_mask: np.ndarray, ends: np.ndarray) -> "AlignedTexts":
        keep_mask = ~drop_mask
        offsets = arrays.lengths_to_offsets(keep_mask)[self.offsets]
        return AlignedTexts(
            self.points[keep_mask], self.origins[keep_mask], offsets, ends
        )

    def origins_at(self, positions: np.ndarray) -> np.ndarray:
        """Map one position per text to its source offset, or to the text's end if past the end."""
        in_bounds = np.flatnonzero(positions < self.offsets[1:])
        origins = self.ends.copy()
        origins[in_bounds] = self.origins[positions[in_bounds]]
        return origins


class CharacterMap:
    """A compiled character map: a double-array trie of UTF-8 keys followed by replacements."""

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_bytes // 4, 4).astype(np.int64)
        # Unpack each unit's bit fields using the darts-clone layout.
        self._label = units & 0x800000FF
        self._ends_key = (units >> 8 & 1).astype(bool)
        self._children = np.arange(len(units)) ^ (units >> 10 << (units >> 6 & 8))
        self._value = units & 0x7FFFFFFF
        self._replacements = np.frombuffer(compiled, np.uint8, offset=4 + trie_bytes)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def apply(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Apply replacements from left to right using longest-prefix matching.

        Returns the mapped texts, the source offset of each output byte, and the source offset of
        the first segment in each text that was not mapped to a single space.
        """
        data, offsets = arrays.flatten_bytes(texts)
        starts = _character_starts(data)
        widths = np.diff(starts, append=len(data))
        text_ends = offsets[np.searchsorted(offsets, starts, "right")]
        lengths, values = self._longest_keys(data, starts, text_ends)

        is_consumed = np.zeros(len(starts), bool)
        for idx in np.flatnonzero(lengths > widths):
            if not is_consumed[idx]:
                is_consumed[
                    idx + 1 : starts.searchsorted(starts[idx] + lengths[idx])
                ] = True
        starts = starts[~is_consumed]
        widths = widths[~is_consumed]
        values = values[~is_consumed]

        buffer = np.concatenate([self._replacements, data])
        replacement_ends = self._terminators[np.searchsorted(self._terminators, values)]
        sizes = np.where(values < 0, widths, replacement_ends - values)
        sources = np.where(values < 0, len(self._replacements) + starts, values)
        new_offsets = arrays.lengths_to_offsets(sizes)[np.searchsorted(starts, offsets)]
        mapped = arrays.to_binary_array(
            buffer[arrays.concat_ranges(sources, sizes)], new_offsets
        )
        non_space_starts = starts[(sizes != 1) | (buffer[sources] != _SPACE)]
        return (
            mapped.cast(pa.large_string()),
            np.repeat(starts, sizes),
            _first_position_per_text(non_space_starts, offsets),
        )

    def _longest_keys(
        self, data: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the length and value of the longest key at each start in one vectorised trie walk.

        The value is -1 where no key matches.
        """
        lengths = np.zeros(len(starts), np.int64)
        values = np.full(len(starts), -1)
        active = np.arange(len(starts))
        nodes = np.full(len(starts), self._children[0])
        depth = 0
        while len(active):
            byte = data[starts[active] + depth]
            units, depth = nodes ^ byte, depth + 1
            is_match = self._label[units] == byte
            active, units = active[is_match], units[is_match]
            nodes = self._children[units]
            has_leaf = self._ends_key[units]
            lengths[active[has_leaf]], values[active[has_leaf]] = (
                depth,
                self._value[nodes[has_leaf]],
            )
            has_next = starts[active] + depth < text_ends[active]
            active, nodes = active[has_next], nodes[has_next]
        return lengths, values


@dataclass(frozen=True)
class Normalizer:
    """A model's normalisation rules. Character mapping is skipped if ``character_map`` is None."""

    character_map: CharacterMap | None
    add_dummy_prefix: bool
    remove_extra_whitespaces: bool

    def normalize(self, texts: pa.Array) -> AlignedTexts:
        """Normalise texts for the model, replacing every space with ``SPACE_MARK``."""
        data, source_offsets = arrays.flatten_bytes(texts)
        if self.character_map:
            texts, origins, non_space_starts = self.character_map.apply(texts)
            origins = origins[_character_starts(arrays.flatten_bytes(texts)[0])]
        else:
            origins = _character_starts(data)
            non_space_starts = None
        code_points, offsets = arrays.code_points(texts)
        aligned = AlignedTexts(code_points, origins, offsets, source_offsets[1:])

        starts = source_offsets[:-1]
        if self.remove_extra_whitespaces:
            aligned = _collapse_spaces(aligned)
            first_origins = aligned.origins_at(aligned.offsets[:-1])
            starts = non_space_starts if self.character_map else first_origins
        aligned = _escape_spaces(aligned, starts, self.add_dummy_prefix)
        return (
            _strip_trailing_space_marks(aligned)
            if self.remove_extra_whitespaces
            else aligned
        )


def _character_starts(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(data & 0xC0 != 0x80)


def _first_position_per_text(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the first of the sorted ``positions`` in each text, or its end if there is none."""
    first_positions = np.append(positions, offsets[-1])[
        np.searchsorted(positions, offsets[:-1])
    ]
    return np.minimum(first_positions, offsets[1:])


def _collapse_spaces(texts: AlignedTexts) -> AlignedTexts:
    """Drop leading spaces and spaces that follow a space from a different source character."""
    positions = np.arange(len(texts.points))
    text_starts = texts.offsets[arrays.owners(texts.offsets)]
    is_space = texts.points == _SPACE
    run_starts = np.minimum(
        np.maximum.accumulate(np.where(is_space, 0, positions + 1)), positions
    )
    is_extra = (run_starts <= text_starts) | (
        texts.origins[run_starts] != texts.origins
    )
    return texts.without(is_space & is_extra, texts.ends)


def _escape_spaces(
    texts: AlignedTexts, starts: np.ndarray, add_prefix: bool
) -> AlignedTexts:
    needs_prefix = (starts < texts.ends) & add_prefix
    positions = texts.offsets[:-1][needs_prefix]
    code_points = np.insert(texts.points, positions, _MARK)
    code_points[code_points == _SPACE] = _MARK
    origins = np.insert(texts.origins, positions, starts[needs_prefix])
    return AlignedTexts(
        code_points,
        origins,
        texts.offsets + arrays.lengths_to_offsets(needs_prefix),
        texts.ends,
    )


def _strip_trailing_space_marks(texts: AlignedTexts) -> AlignedTexts:
    positions = np.arange(len(texts.points))
    non_space_ends = np.where(texts.points == _MARK, 0, positions + 1)
    stops = arrays.reduce_segments(np.maximum, non_space_ends, texts.offsets, 0)
    stops = np.maximum(stops, texts.offsets[:-1])
    return texts.without(
        positions >= stops[arrays.owners(texts.offsets)], texts.origins_at(stops)
    )
