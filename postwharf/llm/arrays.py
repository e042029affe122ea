"""NumPy helpers for hashing, grouping and ragged arrays within a single task.

A ragged array is stored as a flat array of values plus the ``lengths`` of its rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_ROW_OVERHEAD_BYTES = 64


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    hashes = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def get_positions_in_row(lengths: np.ndarray) -> np.ndarray:
    """Return the position of each value within its row."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each row, returning 0 for empty rows. For booleans, count the true values."""
    non_empty = lengths > 0
    non_empty_sums = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty]
    )
    sums = np.zeros((len(lengths), *values.shape[1:]), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value in each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value and length of each run of consecutive equal values."""
    starts = np.flatnonzero(is_run_start(values))
    return values[starts], np.diff(starts, append=len(values))


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative integers. Sorting packed (value, position) keys is much faster."""
    position_bits = len(values).bit_length()
    truncated_bits = max(
        int(values.max(initial=0)).bit_length() + position_bits - 64, 0
    )
    packed = values.astype(np.uint64)
    packed >>= truncated_bits
    packed <<= position_bits
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    packed &= (1 << position_bits) - 1
    order = packed.view(np.int64)
    return order[np.argsort(values[order], kind="stable")] if truncated_bits else order


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input's index into them. Values must be non-negative integers."""
    order = stable_argsort(values)
    sorted_values = values[order]
    is_first = is_run_start(sorted_values)
    codes = np.empty(len(values), np.int64)
    codes[order] = np.cumsum(is_first) - 1
    return sorted_values[is_first], codes


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)


def get_byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary column as a ragged byte array. The column must have no nulls."""
    binary_column = column.cast(pa.large_binary())
    _, offsets, data = binary_column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_column.offset : binary_column.offset + len(binary_column) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def iter_slices(column: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return row slices that split a string or binary column into chunks of roughly ``max_bytes``."""
    _, lengths = get_byte_view(column)
    _, row_counts = run_length_encode(
        lengths_to_offsets(lengths + _ROW_OVERHEAD_BYTES)[:-1] // max_bytes
    )
    bounds = lengths_to_offsets(row_counts).tolist()
    return map(slice, bounds, bounds[1:])
