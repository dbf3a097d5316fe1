"""NumPy helpers for run detection, ragged arrays and hashing."""

import numpy as np
import pyarrow as pa


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end indices of runs where all the equal-length ``keys`` are constant."""
    size = len(keys[0])
    is_boundary = np.ones(size + 1, bool)
    is_boundary[1:size] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    bounds = np.flatnonzero(is_boundary)
    return bounds[:-1], bounds[1:]


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the total size."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)``."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array, returning 0 for empty rows."""
    return reduce_rows(
        np.add, values.astype(np.result_type(values, np.int64), copy=False), bounds
    )


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Reduce each row of a ragged array with ``ufunc``, returning 0 for empty rows."""
    result = np.zeros(len(bounds) - 1, values.dtype)
    is_nonempty = bounds[1:] > bounds[:-1]
    result[is_nonempty] = ufunc.reduceat(values, bounds[:-1][is_nonempty])
    return result


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list column, treating null lists as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_bounds(sizes)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign dense IDs to distinct pairs of non-negative integers, in order of first appearance."""
    packed = (first.astype(np.int64) << 32) | second
    return pa.array(packed).dictionary_encode().indices.to_numpy()


def is_repeated(ids: np.ndarray) -> np.ndarray:
    """Return a mask of the dense IDs that occur more than once."""
    return np.bincount(ids)[ids] > 1


def find_sorted(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's index in a sorted array, or -1 if not found."""
    if not len(sorted_values):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == keys, indices, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    mixed ^= mixed >> 31
    return mixed
