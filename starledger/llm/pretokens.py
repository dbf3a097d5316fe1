"""Split texts at boundaries no token can cross, so each distinct pre-token is tokenised once."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from starledger.llm.arrays import find_runs
from starledger.llm.words import to_binary_array, text_bytes

# Each of these characters starts a new pre-token unless it follows whitespace.
PRETOKEN_DELIMITERS = " \n"

# Keep batches small: a tokenizer's internal objects take several hundred times the input size.
_UNCACHED_BATCH_BYTES = 16 << 10


def read_tokenizer_file(path: str | os.PathLike) -> bytes:
    """Read a tokenizer file, resolving relative paths against ``$TOKENIZER_DIR`` if it is set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


def split_pretokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split a text column losslessly into pre-tokens and return them with the row bounds."""
    data, byte_bounds = text_bytes(texts)
    is_start = np.zeros(len(data) + 1, bool)
    is_delimiter = np.logical_or.reduce(
        [data[1:] == byte for byte in PRETOKEN_DELIMITERS.encode()]
    )
    is_start[1 : len(data)] = is_delimiter & (data[:-1] > 0x20)
    # Every non-ASCII whitespace character has a UTF-8 lead byte of C2 or E1 to E3.
    is_start[np.flatnonzero(data[:-2] == 0xC2) + 2] = False
    is_start[np.flatnonzero(data[:-3] - 0xE1 < 3) + 3] = False
    is_start[byte_bounds] = True
    offsets = np.flatnonzero(is_start)
    return to_binary_array(data, offsets), np.searchsorted(offsets, byte_bounds)


class PretokenCache:
    """Applies an expensive function to pre-tokens and caches the results in Arrow arrays.

    Above ``max_bytes``, the newest half is evicted, since frequent pre-tokens tend to appear early.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], max_bytes: int = 16 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._known = pa.array([], pa.large_binary())
        self._values = compute([])

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the result for each pre-token in a text column, and the row bounds."""
        pretokens, bounds = split_pretokens(texts)
        num_cached = len(self._known)
        encoded = pa.concat_arrays([self._known, pretokens]).dictionary_encode()
        misses = encoded.dictionary[num_cached:].cast(pa.large_string())
        _, miss_bounds = text_bytes(misses)
        batches = (
            misses[start:end]
            for start, end in zip(*find_runs(miss_bounds[1:] // _UNCACHED_BATCH_BYTES))
        )
        computed = [
            self._compute(batch.to_numpy(zero_copy_only=False).tolist())
            for batch in batches
        ]
        self._known, self._values = encoded.dictionary, pa.concat_arrays(
            [self._values, *computed]
        )
        results = self._values.take(encoded.indices[num_cached:])
        while self._known.nbytes + self._values.nbytes > self._max_bytes:
            half = len(self._known) // 2
            self._known, self._values = self._known[:half], self._values[:half]
        return results, bounds
