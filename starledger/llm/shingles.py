"""Build each document's set of word shingles, keeping only those shared with another document.

A shingle is stored as a 56-bit fingerprint. An *element* adds a rank in the high bits, which grows
with the logarithm of the shingle's document frequency, so elements sort from rare to frequent.
Shingles that occur in only one document need no element.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.arrays import to_list_array, find_sorted, mix64, find_runs
from starledger.llm.blocks import (
    BLOCK_SCHEMA,
    BlockShuffle,
    Records,
    choose_group_count,
    make_structured_array,
)
from starledger.llm.tasks import Batches, map_batches, slice_batches_by_bytes
from starledger.llm.words import Words
from starledger.sources.scratch import materialize

_FINGERPRINT_BITS = 56
_RANKS_PER_DOUBLING = 3
_MAX_RANK = 127
_POSTING_DTYPE = np.dtype([("group", "i4"), ("key", "i8"), ("element", "i8")])

# To avoid skew, shingles that would fill this fraction of a group are spread across groups and
# ranked by estimated frequency. Any ranking gives the same edges, so this only affects run time.
_HOT_SHINGLE_FRACTION = 1 / 16
_SAMPLES_PER_GROUP = 2048
_MIN_SAMPLES = 4
_MAX_HOT_SHINGLES = 1 << 20


def distinct_shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and fingerprints of each lowercased text's distinct shingles, by row.

    A text with fewer than ``length`` words has one shingle, and a text with no words has none.
    """
    words = Words(texts, lower=True)
    lengths = np.minimum(words.counts, length)[words.rows]
    starts = np.flatnonzero(
        np.arange(len(words)) + lengths <= words.bounds[1:][words.rows]
    )
    rows = words.rows[starts]
    shingles = words.fingerprints(starts, lengths[starts]) >> (64 - _FINGERPRINT_BITS)
    # Pack the row index into the unused high byte to sort 256 rows per call.
    shingles |= rows.astype(np.uint64) << _FINGERPRINT_BITS
    for start, end in zip(*find_runs(rows >> (64 - _FINGERPRINT_BITS))):
        shingles[start:end].sort()
    run_starts, _ = find_runs(rows, shingles)
    return rows[run_starts], (shingles[run_starts] & (2**_FINGERPRINT_BITS - 1)).view(
        np.int64
    )


def _encode_frequency_rank(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    ranks = np.clip(np.rint(_RANKS_PER_DOUBLING * np.log2(counts)), 1, _MAX_RANK)
    return ranks.astype(np.int64) << _FINGERPRINT_BITS | shingles


def approx_document_frequency(element: Column) -> Column:
    """Estimate an element's document frequency from its encoded rank."""
    return F.pow(2.0, F.shiftright(element, _FINGERPRINT_BITS) / _RANKS_PER_DOUBLING)


class ShingleSets:
    """Shingle sets for ``texts``, in which rows with the same ``key`` must have equal ``text``."""

    def __init__(self, texts: DataFrame, length: int, group_size: int):
        self._texts = texts
        self._length = length
        self._group_size = group_size
        self._stride = stride = max(1, group_size // _SAMPLES_PER_GROUP)

        def count_and_sample(batches: Batches) -> Batches:
            for batch in slice_batches_by_bytes(batches):
                rows, shingles = distinct_shingles(batch["text"], length)
                is_sampled = (
                    mix64(batch["key"].to_numpy()[rows] ^ shingles) % stride == 0
                )
                samples = to_list_array(
                    shingles[is_sampled],
                    rows[is_sampled].searchsorted(range(len(batch) + 1)),
                )
                sizes = pa.array(np.bincount(rows, minlength=len(batch)))
                with_sizes = batch.drop_columns("text").append_column("size", sizes)
                yield with_sizes.append_column("probes", samples)

        new_columns = {
            "size": F.lit(None).cast("long"),
            "probes": F.lit(None).cast("array<long>"),
        }
        schema = texts.drop("text").withColumns(new_columns).schema
        self._measured = materialize(map_batches(texts, count_and_sample, schema))

    @property
    def sizes(self) -> DataFrame:
        """The rows of ``texts``, with ``text`` replaced by the ``size`` of its shingle set."""
        return self._measured.drop("probes")

    def _hot_shingles(self, min_count: float) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted shingles with estimated frequency >= ``min_count``, and their elements."""
        grouped = self._measured.select(F.explode("probes").alias("shingle")).groupBy(
            "shingle"
        )
        hot = grouped.count().filter(
            F.col("count") >= max(min_count / self._stride, _MIN_SAMPLES)
        )
        table = (
            hot.orderBy(F.desc("count"), "shingle")
            .limit(_MAX_HOT_SHINGLES)
            .toArrow()
            .sort_by("shingle")
        )
        shingles, sample_counts = (column.to_numpy() for column in table.columns)
        return shingles, _encode_frequency_rank(shingles, sample_counts * self._stride)

    def shared_elements(self) -> DataFrame:
        """Return the ``key`` and sorted ``elements`` of each document with a shared shingle."""
        n_postings = self._measured.agg(F.sum("size")).first()[0] or 0
        length = self._length
        n_groups = choose_group_count(
            self._texts.sparkSession, n_postings, self._group_size
        )
        hot_shingles, hot_elements = self._hot_shingles(
            _HOT_SHINGLE_FRACTION * n_postings / n_groups
        )
        shuffle = BlockShuffle(_POSTING_DTYPE, n_groups)

        def emit_postings(batches: Batches) -> Iterator[Records]:
            for batch in slice_batches_by_bytes(batches):
                rows, elements = distinct_shingles(batch["text"], length)
                keys = batch["key"].to_numpy()[rows]
                group_ids = elements % n_groups
                indices = find_sorted(hot_shingles, elements)
                hot = np.flatnonzero(indices >= 0)
                elements[hot], group_ids[hot] = (
                    hot_elements[indices[hot]],
                    mix64(keys[hot]) % n_groups,
                )
                yield Records(
                    make_structured_array(
                        _POSTING_DTYPE, group=group_ids, key=keys, element=elements
                    )
                )

        def repartition_shared_postings(records: Records) -> pa.Table:
            keys, elements = _find_shared_postings(records.fields)
            fields = make_structured_array(
                _POSTING_DTYPE, group=mix64(keys) % n_groups, key=keys, element=elements
            )
            return pa.Table.from_batches(shuffle.pack([Records(fields)]))

        texts = self._texts.select("key", "text")
        by_shingle = map_batches(
            texts, lambda batches: shuffle.pack(emit_postings(batches)), BLOCK_SCHEMA
        )
        by_document = shuffle.reduce(
            by_shingle, repartition_shared_postings, BLOCK_SCHEMA
        )
        element_sets = shuffle.reduce(
            by_document, _group_elements_by_key, "key long, elements array<long>"
        )
        return element_sets.withColumn("elements", F.sort_array("elements"))


def _find_shared_postings(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and elements of shared shingles, given all postings for a shingle group."""
    elements = postings["element"].copy()
    order = np.argsort(elements)
    is_duplicate = np.diff(elements[order], prepend=-1, append=-1) == 0
    order = order[is_duplicate[:-1] | is_duplicate[1:]]
    order = order[elements[order] >> _FINGERPRINT_BITS == 0]
    starts, ends = find_runs(elements[order])
    elements[order] = _encode_frequency_rank(
        elements[order], np.repeat(ends - starts, ends - starts)
    )
    has_rank = elements >> _FINGERPRINT_BITS > 0
    return postings["key"][has_rank], elements[has_rank]


def _group_elements_by_key(records: Records) -> pa.Table:
    order = np.argsort(records.fields["key"])
    keys = records.fields["key"][order]
    starts, ends = find_runs(keys)
    elements = to_list_array(records.fields["element"][order], np.append(0, ends))
    return pa.table({"key": keys[starts], "elements": elements})
