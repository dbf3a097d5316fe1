"""Build the suffix subtrees for one prefix group and find repeats at their deep nodes.

The word-level trees are built top-down, one level at a time. A suffix that is the only one in its
node is a leaf and is pruned, so the cost scales with the amount of repeated text. A deep internal
node represents a repeat extending right from the anchors of its suffixes. Extending it left while
those suffixes match gives a maximal repeat, which is reported if it spans at least one window.
Words are compared exactly, not by hash.
"""

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starledger.llm.arrays import is_repeated, factorize_pairs, find_runs
from starledger.llm.blocks import Records
from starledger.llm.suffix_groups import prefix_lengths
from starledger.llm.words import Words

SPAN_SCHEMA = "order long, variant long, start int, end int"


class Level(NamedTuple):
    """The internal nodes at one depth: the suffixes that share a node, and their node ids."""

    suffixes: np.ndarray
    nodes: np.ndarray


def _iter_levels(
    level: Level,
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    step: int,
) -> Iterator[Level]:
    """Yield this and deeper levels. Suffix ``s`` reads ``lengths[s]`` symbols from ``starts[s]``."""
    depth = 0
    while True:
        yield level
        has_next = lengths[level.suffixes] > depth
        suffixes = level.suffixes[has_next]
        children = factorize_pairs(
            level.nodes[has_next], symbols[starts[suffixes] + step * depth]
        )
        is_internal = is_repeated(children)
        level = Level(suffixes[is_internal], children[is_internal])
        depth = depth + 1


def _find_repeated_windows(
    records: Records, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix index and offset of each window that occurred earlier, in corpus order."""
    fields = records.fields
    words = Words(records.texts)
    symbols = words.ids
    n_left = fields["lead"]
    min_length = prefix_lengths(window)[0]
    anchors = words.bounds[:-1] + n_left
    n_right = words.bounds[1:] - anchors
    suffixes = np.flatnonzero(fields["size"])
    root = Level(suffixes, np.zeros(len(suffixes), np.int32))
    base_level = next(
        islice(_iter_levels(root, symbols, anchors, n_right, 1), min_length, None)
    )

    # Sort suffixes into corpus order so that the first in each node is the earliest occurrence.
    sort_order = np.lexsort(
        [fields[name][base_level.suffixes] for name in ("start", "variant", "order")]
    )
    candidates = base_level.suffixes[sort_order]
    base_level = Level(np.arange(len(candidates)), base_level.nodes[sort_order])
    anchors = anchors[candidates]
    n_right = n_right[candidates]
    n_left = n_left[candidates]
    max_extension = window - min_length
    left_levels = list(
        islice(
            _iter_levels(base_level, symbols, anchors - 1, n_left, -1),
            max_extension + 1,
        )
    )
    right_levels = _iter_levels(
        base_level, symbols, anchors + min_length, n_right - min_length, 1
    )

    is_duplicate = np.zeros((len(candidates), max_extension + 1), bool)
    for left_depth, level in zip(range(max_extension, -1, -1), right_levels):
        left_nodes = np.full(len(candidates), -1, np.int32)
        left_nodes[left_levels[left_depth].suffixes] = left_levels[left_depth].nodes
        has_left_match = left_nodes[level.suffixes] >= 0
        suffixes = level.suffixes[has_left_match]
        passage_ids = factorize_pairs(level.nodes[has_left_match], left_nodes[suffixes])
        duplicates = suffixes[
            np.diff(np.maximum.accumulate(passage_ids), prepend=-1) == 0
        ]
        is_duplicate[duplicates, n_left[duplicates] - left_depth] = True
    suffixes, offsets = np.nonzero(is_duplicate)
    return candidates[suffixes], offsets


def repeated_spans(records: Records, window: int) -> pa.Table:
    """Return the word spans covered by the group's duplicate windows, as ``SPAN_SCHEMA`` rows."""
    fields = records.fields
    suffixes, offsets = _find_repeated_windows(records, window)
    starts = fields["start"][suffixes] + offsets
    document_keys = (fields[name][suffixes] for name in ("order", "variant"))
    run_starts, run_ends = find_runs(*document_keys, starts - np.arange(len(starts)))
    duplicate_runs = fields[suffixes[run_starts]]
    duplicate_runs["start"], duplicate_runs["windows"] = (
        starts[run_starts],
        run_ends - run_starts,
    )
    spans = np.concatenate([duplicate_runs, fields[fields["size"] == 0]])
    columns = {name: spans[name].copy() for name in ("order", "variant", "start")}
    return pa.table(columns | {"end": spans["start"] + spans["windows"] + (window - 1)})
