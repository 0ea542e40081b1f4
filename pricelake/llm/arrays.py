"""Utilities for ragged arrays, stored as a flat array of values plus row offsets."""

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
# 2^64 divided by the golden ratio, an odd multiplier that distributes values evenly.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIER_1
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIER_2
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first position and every position where any column changes value."""
    is_run_start = np.ones(len(columns[0]), bool)
    np.not_equal(columns[0][1:], columns[0][:-1], out=is_run_start[1:])
    for column in columns[1:]:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to row offsets."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def reduce_rows(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, empty=0, dtype=None
) -> np.ndarray:
    """Reduce each row with `ufunc`, using `empty` as the result for empty rows."""
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    result = np.full(len(offsets) - 1, empty, dtype or values.dtype)
    result[nonempty_rows] = ufunc.reduceat(
        values[: offsets[-1]], offsets[nonempty_rows], dtype=dtype
    )
    return result


def argmax_rows(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the flat index of the first maximum in each row, or -1 for an empty row."""
    row_max = np.repeat(reduce_rows(np.maximum, values, offsets), np.diff(offsets))
    max_indices = np.append(np.flatnonzero(values == row_max), len(values))
    return np.where(
        np.diff(offsets) > 0,
        max_indices[np.searchsorted(max_indices, offsets[:-1])],
        -1,
    )


def matches(
    sorted_keys: np.ndarray, probe_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Inner-join two key arrays, returning the matching indices in (`probe_keys`, `sorted_keys`)."""
    starts = np.searchsorted(sorted_keys, probe_keys)
    counts = np.searchsorted(sorted_keys, probe_keys, "right") - starts
    return np.repeat(np.arange(len(probe_keys)), counts), concat_ranges(starts, counts)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list array, treating null lists as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Wrap ragged UTF-8 bytes in an Arrow string array without copying them."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def from_string_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, which must have no nulls."""
    _, offsets_buffer, data = strings.buffers()
    if not len(strings) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(strings) + 1, np.int64)
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
