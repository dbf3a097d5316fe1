"""Task-local Jaccard similarity join between probe sets and the indexed sets of a shard."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starledger.llm.arrays import (
    find_sorted,
    flatten_list_array,
    bounds_to_row_indices,
    concat_ranges,
    find_runs,
)

# Fixed overhead added to each set's element count, so a weight limit also caps the number of sets.
SET_WEIGHT = 256

_PROBE_BATCH_WEIGHT = 1 << 15
# A posting list covering more than this fraction of the sets is cheaper as a dense matrix row.
_DENSITY_THRESHOLD = 1 / 32
_MIN_DENSE = 8


class InvertedIndex:
    """Index from each element to the sets that contain it."""

    def __init__(self, elements: np.ndarray, bounds: np.ndarray):
        self._size = len(bounds) - 1
        order = np.argsort(elements)
        self._members = bounds_to_row_indices(bounds)[order]
        self._starts, ends = find_runs(elements[order])
        self._elements, self._lengths = (
            elements[order[self._starts]],
            ends - self._starts,
        )
        dense_ids = np.flatnonzero(
            self._lengths > max(_MIN_DENSE, _DENSITY_THRESHOLD * self._size)
        )
        self._dense_rows = np.full(len(ends), -1)
        self._dense_rows[dense_ids] = np.arange(len(dense_ids))
        self._dense = np.zeros((len(dense_ids), self._size), np.float32)
        self._dense[self._scan(np.arange(len(dense_ids)), dense_ids)] = 1

    def _scan(
        self, rows: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = self._lengths[list_ids]
        return (
            np.repeat(rows, lengths),
            self._members[concat_ranges(self._starts[list_ids], lengths)],
        )

    def overlaps(self, elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the intersection size of each probe set (row) with each indexed set (column)."""
        list_ids = find_sorted(self._elements, elements)
        n_probes = len(bounds) - 1
        rows = bounds_to_row_indices(bounds)[list_ids >= 0]
        list_ids = list_ids[list_ids >= 0]
        is_dense = self._dense_rows[list_ids] >= 0
        indicators = np.zeros((n_probes, len(self._dense)), np.float32)
        indicators[rows[is_dense], self._dense_rows[list_ids[is_dense]]] = 1
        rows, members = self._scan(rows[~is_dense], list_ids[~is_dense])
        hits = np.bincount(rows * self._size + members, minlength=n_probes * self._size)
        return hits.reshape(n_probes, self._size) + (indicators @ self._dense).astype(
            np.int64
        )


def _iter_similarity_masks(
    probes: pa.Table, shard: pa.Table, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the row offset and probe-by-shard similarity mask for each batch of probe sets."""
    index = InvertedIndex(*flatten_list_array(shard["elements"]))
    elements, bounds = flatten_list_array(probes["elements"])
    probe_sizes = probes["size"].to_numpy()
    shard_sizes = shard["size"].to_numpy()
    cumulative_weights = bounds[:-1] + SET_WEIGHT * np.arange(len(probe_sizes))
    for start, end in zip(*find_runs(cumulative_weights // _PROBE_BATCH_WEIGHT)):
        offsets = bounds[start : end + 1]
        overlap = index.overlaps(
            elements[offsets[0] : offsets[-1]], offsets - offsets[0]
        )
        yield start, 100 * overlap >= percent * (
            probe_sizes[start:end, None] + shard_sizes - overlap
        )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    sources, targets = np.nonzero(adjacency | adjacency.T)
    roots = np.arange(len(adjacency))
    while (roots_differ := roots[sources] != roots[targets]).any():
        sources = sources[roots_differ]
        targets = targets[roots_differ]
        np.minimum.at(roots, roots[sources], roots[targets])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def spanning_links(meeting: pa.Table, percent: int) -> pa.Table:
    """Return at most one edge per set, preserving the similarity graph's connected components."""
    probes = meeting.filter(pc.field("visits"))
    shard = meeting.filter(~pc.field("visits")).sort_by("key")
    first_matches = np.full(len(probes), -1)
    adjacency = np.zeros((len(shard), len(shard)), bool)
    for offset, is_similar in _iter_similarity_masks(probes, shard, percent):
        rows, shard_rows = np.nonzero(is_similar)
        first_matches[offset + rows] = is_similar.argmax(1)[rows]
        adjacency[first_matches[offset + rows], shard_rows] = True
    shard_keys = shard["key"].to_numpy()
    roots = shard_keys[_find_component_roots(adjacency)]
    node_a = np.concatenate([roots, roots[first_matches[first_matches >= 0]]])
    node_b = np.concatenate([shard_keys, probes["key"].to_numpy()[first_matches >= 0]])
    return pa.table({"node_a": node_a, "node_b": node_b}).filter(node_a != node_b)


def link_counts(meeting: pa.Table, percent: int) -> pa.Table:
    """Count each probe set's matches in the shard, weighted by ``copies`` and excluding itself."""
    probes = meeting.filter(pc.field("visits"))
    shard = meeting.filter(~pc.field("visits"))
    keys = probes["key"].to_numpy()
    shard_keys = shard["key"].to_numpy()
    copies = shard["copies"].to_numpy()
    counts = np.zeros(len(keys), np.int64)
    for offset, is_similar in _iter_similarity_masks(probes, shard, percent):
        rows = slice(offset, offset + len(is_similar))
        counts[rows] = is_similar @ copies - (
            is_similar & (keys[rows, None] == shard_keys)
        ).sum(1)
    return pa.table({"key": keys, "links": counts})
