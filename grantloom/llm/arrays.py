"""NumPy utilities for ragged arrays, hashing, and conversion to and from Arrow.

A ragged array is a flat ``values`` array paired with ``offsets``, where row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa

Ragged = tuple[np.ndarray, np.ndarray]
ArrowColumn = pa.Array | pa.ChunkedArray


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert row lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def row_numbers(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ragged_ranges(starts, lengths: np.ndarray) -> Ragged:
    """Build a ragged array of ranges ``start, start + 1, ...`` with the given lengths."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(len(values))
    return values, offsets


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive runs in which all key arrays are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def row_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.float64) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(offsets) - 1, dtype)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(values, offsets[nonempty_rows], dtype=dtype)
    return sums


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair of uint64 values."""
    # The three constants come from the SplitMix64 generator.
    hashes = first * 0x9E3779B97F4A7C15
    hashes += second
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        hashes ^= hashes >> 31
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def from_binary(column: ArrowColumn, dtype=np.uint8) -> Ragged:
    """Reinterpret a string or binary column as a ragged ``dtype`` array. Nulls become empty rows."""
    array = _contiguous(column).cast(pa.large_binary()).fill_null(b"")
    if not len(array):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, array.offset * 8)
    values = np.frombuffer(memoryview(data)[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary column holding each row's raw bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_list(column: ArrowColumn) -> Ragged:
    """Convert a numeric Arrow list column to a ragged array. Nulls become empty rows."""
    array = _contiguous(column)
    return array.flatten().to_numpy(), lengths_to_offsets(
        array.value_lengths().fill_null(0).to_numpy()
    )


def to_list(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct column from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _contiguous(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
