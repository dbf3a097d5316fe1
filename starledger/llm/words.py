"""Vectorised whitespace tokenization over the UTF-8 bytes of a text column.

A word is a maximal run of bytes other than ASCII whitespace (space and tab to carriage return).
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from starledger.llm.arrays import mix64, bounds_to_row_indices

# Must be odd to have an inverse modulo 2**64.
_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a text or binary column, treating nulls as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from bytes and row offsets. Inverse of :func:`text_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract ascending, non-overlapping byte ranges into a binary array."""
    bounds = np.append(np.column_stack([starts, ends]), len(data))
    return to_binary_array(data, bounds).take(np.arange(0, 2 * len(starts), 2))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class Words:
    """The words of a text column, indexed consecutively across all rows.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Row ``r`` has the words from ``bounds[r]`` up to
    ``bounds[r + 1]``. If ``lower`` is set, ASCII letters are lowercased.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        data, self.byte_bounds = text_bytes(texts)
        self.data = data | ((data - 0x41 < 26).view(np.uint8) << 5) if lower else data
        is_word_byte = (data != 0x20) & (data - 0x09 > 4)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1 : len(data)] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each word."""
        return bounds_to_row_indices(self.bounds)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return extract_byte_ranges(
            self.data, self.starts, self.ends
        ).dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words, as bytes."""
        return self._encoded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """The index of each word in :attr:`vocabulary`. Distinct words never share an ID."""
        return self._encoded.indices.to_numpy()

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words within a single row."""
        remaining_words = np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))
        return np.flatnonzero(remaining_words >= length)

    @cached_property
    def _rolling(self) -> tuple[np.ndarray, np.ndarray]:
        vocabulary = self.vocabulary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(
            hashes[self.ids] * _powers(_ROLLING_HASH_BASE, len(self)),
            out=prefix_sums[1:],
        )
        return prefix_sums, _powers(pow(_ROLLING_HASH_BASE, -1, 2**64), len(self))

    def fingerprints(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return a 64-bit hash of each non-empty word sequence, deterministic across tasks."""
        prefix_sums, inverse_powers = self._rolling
        return mix64(
            (prefix_sums[starts + lengths] - prefix_sums[starts])
            * inverse_powers[starts]
        )
