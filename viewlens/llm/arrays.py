"""Ragged array utilities. Sequence ``i`` is stored as ``values[offsets[i]:offsets[i + 1]]``.

This matches Arrow's layout, so batches move between Spark and NumPy without a per-row loop.
"""

from collections.abc import Callable, Iterator
from functools import cache, wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, fill_value
) -> np.ndarray:
    """Reduce each sequence with a ufunc such as ``np.add``, using ``fill_value`` for empty ones."""
    result = np.full((len(offsets) - 1, *values.shape[1:]), fill_value, values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    result[non_empty] = ufunc.reduceat(values, offsets[non_empty])
    return result


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def batch_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Batch consecutive sequences up to ``max_size`` values. Longer sequences get their own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the SplitMix64 finalizer."""
    bits = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of a string array, which must not contain nulls."""
    utf32 = str(flatten_bytes(strings)[0].data, "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32, "<u4"), lengths_to_offsets(
        pc.utf8_length(strings).to_numpy()
    )


def per_character(rule: Callable[[str], int]) -> Callable[[np.ndarray], np.ndarray]:
    """Vectorize a per-character function over code point arrays, caching each result."""

    @cache
    def get_lookup_table() -> np.ndarray:
        return np.full(0x110000, -1, np.int32)

    def look_up(points: np.ndarray) -> np.ndarray:
        cached = get_lookup_table().take(points)
        missing = np.unique(points[cached < 0])
        get_lookup_table()[missing] = [rule(chr(point)) for point in missing]
        return get_lookup_table().take(points) if len(missing) else cached

    return wraps(rule)(look_up)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each sequence."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def rows_to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each matrix row."""
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per sequence."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert numeric lists to matrix rows, padding shorter lists with zeros."""
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    width = lengths.max(initial=0)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix
