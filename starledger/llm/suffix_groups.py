"""Partition a corpus's suffixes by variable-length prefix into groups that fit in memory.

Finding repeats of a given length does not require every suffix. Each word window selects one of
its words as an *anchor*, based only on content (a minimiser: Grabowski and Raniszewski, 2015), so
identical windows select the same word. Only suffixes starting at anchors are shuffled. Each
includes the words of all windows sharing that anchor (about eight windows), which reduces the
shuffle from twenty times the corpus size to three.

Suffixes are assigned to groups by their first few words. A hot prefix, one with too many suffixes,
is doubled in length until its partitions are small enough (vertical partitioning: Mansour et al.,
2011), extending left once it reaches the end of the window. A full window that is still hot needs
no tree: every occurrence after a known early one is a duplicate and is shuffled without its text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.arrays import to_list_array, find_sorted, mix64, find_runs
from starledger.llm.blocks import Records, choose_group_count, make_structured_array
from starledger.llm.tasks import Batches, map_batches, slice_batches_by_bytes
from starledger.llm.words import Words
from starledger.sources.scratch import materialize

# A run of ``windows`` consecutive windows beginning at word offset ``start`` in a document, with
# its anchor ``lead`` words later. Runs already known to be duplicates carry no text.
SUFFIX_DTYPE = np.dtype(
    [("group", "i4"), ("order", "i8"), ("variant", "i8"), ("start", "i4")]
    + [("windows", "i4"), ("lead", "i4"), ("size", "i4")]
)

_SAMPLE_SCHEMA = "order long, variant long, start int, weight double, words double, prefixes array<long>"

# A prefix is hot once it reaches this fraction of the average group size.
_HOT_PREFIX_FRACTION = 1 / 8
# Windows sampled per full group to estimate sizes. This affects load balance, not results.
_SAMPLES_PER_GROUP = 1024
_MIN_SAMPLES = 4
# The plan stores only the hottest prefixes, using at most 28 MB. The rest are not split.
_MAX_HOT_PREFIXES = 1 << 20
# Text with words longer than this, as in scripts without spaces, is weighted by byte size. Its
# windows are oversampled in proportion, since a few copies of one can fill a group.
_WORD_BYTES = 12
# Partitioning holds a few dozen numbers per word, so it uses smaller batches than other tasks.
_SLICE_BYTES = 1 << 19
_SUFFIX_BATCH_SIZE = 10_000


def prefix_lengths(window: int) -> list[int]:
    """Return the allowed prefix lengths, doubling from a quarter of the window to its full size."""
    lengths = [max(1, window // 4)]
    while lengths[-1] < window:
        lengths.append(min(window, 2 * lengths[-1]))
    return lengths


class _Windows:
    """All sliding word windows in a batch of documents, with their anchors."""

    def __init__(self, batch: pa.RecordBatch, window: int):
        self.window = window
        self.words = Words(batch["text"])
        self.starts = self.words.window_starts(window)
        self.rows = self.words.rows[self.starts]
        self._identities = batch["order"].to_numpy(), batch["variant"].to_numpy()

        # Pack (hash, position) so that the minimum is the leftmost position of the smallest hash.
        length = prefix_lengths(window)[0]
        positions = np.arange(max(0, len(self.words) - length + 1))
        minima = (
            self.words.fingerprints(positions, length).view(np.int64) >> 32 << 32
            | positions
        )
        covered, n_candidates = 1, window - length + 1
        while (step := min(covered, n_candidates - covered)) > 0:
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        self.anchors = minima[self.starts] & 0xFFFFFFFF

    def prefixes(self, indices: np.ndarray, length: int) -> np.ndarray:
        """Fingerprint ``length`` words from each anchor, shifting left to fit inside the window."""
        starts = np.minimum(
            self.anchors[indices], self.starts[indices] + self.window - length
        )
        return self.words.fingerprints(starts, length).view(np.int64)

    def byte_ranges(
        self, first_windows: np.ndarray, last_windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of each run of windows."""
        last_words = self.starts[last_windows] + self.window - 1
        return (
            self.words.starts[self.starts[first_windows]],
            self.words.ends[last_words],
        )

    def bulks(self) -> np.ndarray:
        """Return each window's byte size relative to a nominal window, with a minimum of 1."""
        sizes = (
            self.words.ends[self.starts + self.window - 1]
            - self.words.starts[self.starts]
        )
        return np.maximum(1, sizes / (self.window * _WORD_BYTES))

    def locations(self, indices: np.ndarray) -> dict[str, np.ndarray]:
        """Return each selected window's document key and word offset within that document."""
        rows = self.rows[indices]
        order, variant = (values[rows] for values in self._identities)
        start = self.starts[indices] - self.words.bounds[rows]
        return {"order": order, "variant": variant, "start": start.astype(np.int32)}


@dataclass(frozen=True)
class PrefixPlan:
    """Partitioning plan holding the sorted hot prefixes and the earliest sampled window of each."""

    window: int
    groups: int
    crowded: np.ndarray
    witnesses: dict[str, np.ndarray]

    def _route(self, windows: _Windows) -> np.ndarray:
        """Return each window's group id, or -1 if it duplicates an earlier window in the plan."""
        min_length, *longer_lengths = prefix_lengths(self.window)
        starts, ends = find_runs(windows.anchors)
        prefixes = windows.prefixes(starts, min_length)
        group_ids, prefix_indices = (
            np.repeat(values, ends - starts)
            for values in (prefixes % self.groups, find_sorted(self.crowded, prefixes))
        )
        hot_windows = np.flatnonzero(prefix_indices >= 0)
        for length in longer_lengths:
            prefixes = windows.prefixes(hot_windows, length)
            group_ids[hot_windows] = prefixes % self.groups
            prefix_indices[hot_windows] = find_sorted(self.crowded, prefixes)
            hot_windows = hot_windows[prefix_indices[hot_windows] >= 0]
        is_later = np.zeros(len(hot_windows), bool)
        for name, current in reversed(windows.locations(hot_windows).items()):
            reference = self.witnesses[name][prefix_indices[hot_windows]]
            is_later = (current > reference) | ((current == reference) & is_later)
        group_ids[hot_windows[is_later]] = -1
        return group_ids

    def deal(self, batches: Batches) -> Iterator[Records]:
        """Yield the documents' anchored suffixes, each tagged with its group id."""
        for batch in slice_batches_by_bytes(batches, size=_SLICE_BYTES):
            yield from self._suffixes(_Windows(batch, self.window))

    def _suffixes(self, windows: _Windows) -> Iterator[Records]:
        group_ids = self._route(windows)
        # Known duplicates need no anchor, so consecutive ones are merged into a single run.
        anchors = np.where(group_ids < 0, -1, windows.anchors)
        run_starts, run_ends = find_runs(group_ids, anchors, windows.rows)
        data = windows.words.data.tobytes()
        for offset in range(0, len(run_starts), _SUFFIX_BATCH_SIZE):
            starts, ends = (
                bounds[offset : offset + _SUFFIX_BATCH_SIZE]
                for bounds in (run_starts, run_ends)
            )
            locations = windows.locations(starts)
            needs_text = group_ids[starts] >= 0
            byte_starts, byte_ends = windows.byte_ranges(starts, ends - 1)
            byte_ends = np.where(needs_text, byte_ends, byte_starts)
            location_keys = (locations["order"] ^ locations["variant"]) + locations[
                "start"
            ]
            fields = make_structured_array(
                SUFFIX_DTYPE,
                group=np.where(
                    needs_text, group_ids[starts], mix64(location_keys) % self.groups
                ),
                windows=ends - starts,
                lead=windows.anchors[starts] - windows.starts[starts],
                size=byte_ends - byte_starts,
                **locations,
            )
            texts = [
                data[a:b] for a, b in zip(byte_starts.tolist(), byte_ends.tolist())
            ]
            yield Records(fields, pa.array(texts, pa.large_binary()))


def plan_prefixes(texts: DataFrame, window: int, group_words: int) -> PrefixPlan:
    """Choose the group count and prefix lengths from a weighted sample of windows in ``texts``."""
    lengths = prefix_lengths(window)
    stride = max(1, group_words // _SAMPLES_PER_GROUP)

    def sample_windows(batches: Batches) -> Batches:
        for batch in slice_batches_by_bytes(batches, size=_SLICE_BYTES):
            windows = _Windows(batch, window)
            order, variant, start = windows.locations(
                np.arange(len(windows.starts))
            ).values()
            buckets = mix64(mix64(order ^ variant).view(np.int64) + start) % stride
            relative_sizes = windows.bulks()
            thresholds = np.minimum(relative_sizes, stride).astype(np.uint64)
            sampled = np.flatnonzero(buckets < thresholds)
            weights = relative_sizes[sampled] / thresholds[sampled]
            anchors = windows.anchors
            sampled_anchors = windows.anchors[sampled]
            windows_per_anchor = anchors.searchsorted(
                sampled_anchors + 1
            ) - anchors.searchsorted(sampled_anchors)
            prefixes = np.column_stack(
                [windows.prefixes(sampled, length) for length in lengths]
            )
            bounds = np.arange(len(sampled) + 1) * len(lengths)
            yield pa.record_batch(
                windows.locations(sampled)
                | {
                    "weight": weights,
                    "words": weights * (1 + (window - 1) / windows_per_anchor),
                }
                | {"prefixes": to_list_array(prefixes.ravel(), bounds)}
            )

    samples = materialize(map_batches(texts, sample_windows, _SAMPLE_SCHEMA))
    total_weight, total_words = (
        total or 0.0 for total in samples.agg(F.sum("weight"), F.sum("words")).first()
    )
    spark = texts.sparkSession
    hot_threshold = (
        _HOT_PREFIX_FRACTION
        * total_weight
        / choose_group_count(spark, total_words * stride, group_words)
    )
    earliest = F.min(F.struct("order", "variant", "start"))
    hot_prefixes = (
        samples.select("*", F.posexplode("prefixes").alias("level", "prefix"))
        .groupBy("level", "prefix")
        .agg(F.sum("weight").alias("probes"), earliest.alias("at"))
        .filter(F.col("probes") >= max(hot_threshold, _MIN_SAMPLES))
        .orderBy(F.desc("probes"), "level", "prefix")
        .limit(_MAX_HOT_PREFIXES)
        .select("level", "prefix", "probes", "at.*")
    )
    table = hot_prefixes.toArrow().sort_by("prefix")
    columns = {name: table[name].to_numpy() for name in table.column_names}
    level = columns.pop("level")
    sizes = columns.pop("probes")
    # Each window that a longer prefix splits from its neighbours is shuffled with its full text.
    n_split = int(sizes[level == 0].sum() - sizes[level == len(lengths) - 1].sum())
    n_groups = choose_group_count(
        spark, (total_words + n_split * window) * stride, group_words
    )
    return PrefixPlan(window, n_groups, columns.pop("prefix"), columns)
