"""Exact substring deduplication of a corpus, using prefix-partitioned suffix trees."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.arrays import (
    to_list_array,
    sizes_to_bounds,
    flatten_list_array,
    bounds_to_row_indices,
    row_sums,
)
from starledger.llm.blocks import BLOCK_SCHEMA, BlockShuffle
from starledger.llm.corpus import (
    restore_document_columns,
    deduplicate_by_document_key,
    unique_column_name,
    with_document_key,
)
from starledger.llm.suffix_groups import SUFFIX_DTYPE, plan_prefixes
from starledger.llm.suffix_tree import SPAN_SCHEMA, repeated_spans
from starledger.llm.tasks import map_batches, with_text_columns
from starledger.llm.words import Words, to_binary_array, extract_byte_ranges, text_bytes
from starledger.sources.scratch import materialize_steps

_OUTPUT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start long, end long>>"


def _find_repeats(texts: DataFrame, window: int, group_words: int) -> DataFrame:
    """Return packed (start, end) word spans of duplicate passages for each affected document."""
    plan = plan_prefixes(texts, window, group_words)
    shuffle = BlockShuffle(SUFFIX_DTYPE, plan.groups)
    blocks = map_batches(
        texts, lambda batches: shuffle.pack(plan.deal(batches)), BLOCK_SCHEMA
    )
    spans = shuffle.reduce(blocks, partial(repeated_spans, window=window), SPAN_SCHEMA)
    spans_by_document = spans.groupBy("order", "variant").agg(
        F.collect_list(
            F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
        ).alias("spans")
    )
    return spans_by_document.select(
        F.struct("order", "variant").alias("identity"), "spans"
    )


def _merge_spans(
    words: Words, spans: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per text; return rows, starts and ends in ``words``."""
    packed, bounds = flatten_list_array(spans)
    rows = bounds_to_row_indices(bounds)
    starts = np.sort((packed >> 32) + words.bounds[rows])
    ends = np.sort((packed & 0xFFFFFFFF) + words.bounds[rows])
    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1 : len(rows)] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    return rows[is_boundary[1:]], starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list:
    """Remove each span and its trailing whitespace (leading whitespace at the end of a text)."""
    words = Words(texts)
    rows, starts, ends = _merge_spans(words, spans)
    row_starts = words.bounds[rows]
    at_text_end = ends == words.bounds[rows + 1]
    cut_starts = np.where(at_text_end, words.ends[starts - 1], words.starts[starts])
    cut_starts = np.where(starts == row_starts, words.byte_bounds[rows], cut_starts)
    cut_ends = np.where(
        at_text_end, words.byte_bounds[rows + 1], words.starts.take(ends, mode="clip")
    )

    retained_segments = extract_byte_ranges(
        words.data, np.append(0, cut_ends), np.append(cut_starts, len(words.data))
    )
    span_bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    byte_bounds = (
        words.byte_bounds - sizes_to_bounds(cut_ends - cut_starts)[span_bounds]
    )
    deduplicated = to_binary_array(text_bytes(retained_segments)[0], byte_bounds).cast(
        texts.type
    )
    removed_spans = pa.StructArray.from_arrays(
        [starts - row_starts, ends - row_starts], ["start", "end"]
    )
    return [
        pc.if_else(texts.is_valid(), deduplicated, texts),
        words.counts,
        row_sums(ends - starts, span_bounds),
        to_list_array(removed_spans, span_bounds),
    ]


def _apply_span_edits(
    documents: DataFrame,
    window: int,
    group_words: int,
    edit_fn: Callable[..., list],
    schema: str,
) -> DataFrame:
    """Apply ``edit_fn`` to each text and its duplicate spans, adding the columns in ``schema``."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    key_col = unique_column_name(documents, "identity")
    spans_col = unique_column_name(documents, "spans")
    keyed = with_document_key(documents, key_col)
    texts = deduplicate_by_document_key(keyed, key_col).select(
        f"{key_col}.*", F.col("text").cast("string")
    )
    duplicate_spans = materialize_steps(
        documents.sparkSession, lambda: _find_repeats(texts, window, group_words)
    )
    with_spans = keyed.join(
        duplicate_spans.toDF(key_col, spans_col), key_col, "left"
    ).drop(key_col)
    return with_text_columns(with_spans, "text", edit_fn, schema, also=[spans_col])


def deduplicate_passages_with_stats(
    documents: DataFrame, window: int = 20, group_words: int = 1_000_000
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by start position, and are matched on the original
    input. Adds ``n_words`` (before removal), ``n_removed`` and ``removed``, the maximal duplicate
    spans as word offsets, end exclusive. The remaining text keeps its whitespace. Each task holds
    suffix trees for about ``group_words`` words at a time, regardless of corpus size.

    All rows are preserved, as are input columns unless an added column has the same name. Null
    texts stay null and have zero words. Null ids sort last. Rows with the same id and text count as
    one document and get the same result; different texts with the same id are ordered by hash.
    """
    return _apply_span_edits(
        documents, window, group_words, _remove_spans, _OUTPUT_SCHEMA
    )


def deduplicate_passages(
    documents: DataFrame, window: int = 20, group_words: int = 1_000_000
) -> DataFrame:
    """Deduplicate as in :func:`deduplicate_passages_with_stats`, returning only the input columns.

    Documents that lose all their words are dropped. Documents that had no words are kept.
    """
    is_emptied_col = unique_column_name(documents, "is_emptied")

    def deduplicate_batch(texts: pa.Array, spans: pa.Array) -> list:
        deduplicated, n_words, n_removed, _ = _remove_spans(texts, spans)
        return [deduplicated, (n_removed > 0) & (n_removed == n_words)]

    edited = _apply_span_edits(
        documents,
        window,
        group_words,
        deduplicate_batch,
        f"text string, {is_emptied_col} boolean",
    )
    return restore_document_columns(edited.filter(~F.col(is_emptied_col)), documents)
