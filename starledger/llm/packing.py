"""Pack tokenised documents into as few training sequences as possible.

Only documents longer than a sequence are split (Ding et al., 2024). The pieces are counted by
length, :mod:`starledger.llm.packing_plan` turns that histogram into packing patterns, and each
piece is assigned a slot based on its rank among pieces of the same length.
"""

import os
import re
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from starledger.llm.arrays import (
    to_list_array,
    sizes_to_bounds,
    flatten_list_array,
    bounds_to_row_indices,
    concat_ranges,
)
from starledger.llm.corpus import unique_column_name
from starledger.llm.packing_plan import plan_sequences
from starledger.llm.pretokens import PretokenCache, read_tokenizer_file
from starledger.llm.tasks import (
    Batches,
    map_batches,
    per_worker,
    slice_batches_by_bytes,
)
from starledger.llm.words import to_binary_array
from starledger.sources.scratch import materialize

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
CAPACITY = 1024

_SLOT_COLUMNS = ("length", "first", "end", "copies", "sequence", "offset")

# Pre-tokens longer than this, such as an encoded file or a line of Chinese, are tokenised in parts.
_PART_CHARS = 8192
# Split at the end of a run of letters or digits, where the byte-level pre-tokenizer splits anyway.
_SPLIT_PATTERN = re.compile(
    r"[A-Za-zぁ-ん一-龥](?=[0-9+,./:;、。，])|[0-9](?=[A-Za-z+,./:;])"
)


class ColumnTokenizer:
    """Encodes Arrow text columns with a ``tokenizers`` model, without adding special tokens."""

    def __init__(self, content: bytes):
        self._tokenizer = tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        can_cache_pretokens = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and not any(
                token.rstrip or len(token.content.split()) != 1
                for token in added_tokens
            )
        )
        self._memo = (
            PretokenCache(self._encode_pretokens) if can_cache_pretokens else None
        )
        self._stays_within_parts = not any(
            token.single_word or _SPLIT_PATTERN.search(token.content)
            for token in added_tokens
        )

    def _encode_in_parts(self, pretoken: str) -> np.ndarray:
        parts, start = [], 0
        while start < len(pretoken):
            split_match = _SPLIT_PATTERN.search(pretoken, start + _PART_CHARS)
            end = split_match.end() if split_match else len(pretoken)
            encoding = self._tokenizer.encode(
                pretoken[start:end], add_special_tokens=False
            )
            parts.append(np.array(encoding.ids, np.int32))
            start = end
        return np.concatenate(parts)

    def _encode_pretokens(self, pretokens: list[str]) -> pa.ListArray:
        if (
            max(map(len, pretokens), default=0) > _PART_CHARS
            and self._stays_within_parts
        ):
            return pa.array(
                list(map(self._encode_in_parts, pretokens)), pa.list_(pa.int32())
            )
        encoding = self._tokenizer.encode(
            pretokens, is_pretokenized=True, add_special_tokens=False
        )
        bounds = np.searchsorted(encoding.word_ids, np.arange(len(pretokens) + 1))
        return to_list_array(np.array(encoding.ids, np.int32), bounds)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of a text column and its row bounds."""
        if self._memo is None:
            full_texts = texts.fill_null("").to_pylist()
            encodings = (
                self._tokenizer.encode(text, add_special_tokens=False)
                for text in full_texts
            )
            return flatten_list_array(
                pa.array([e.ids for e in encodings], pa.list_(pa.int32()))
            )
        encoded, pretoken_bounds = self._memo(texts)
        ids, bounds = flatten_list_array(encoded)
        return ids, bounds[pretoken_bounds]


@per_worker
def tokenizer_for(content: bytes) -> ColumnTokenizer:
    """Build a tokenizer from the file's bytes, cached per Python worker."""
    return ColumnTokenizer(content)


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str | os.PathLike = DEFAULT_TOKENIZER,
    capacity: int = CAPACITY,
    eos_id: int = 2,
) -> DataFrame:
    """Tokenise each text, append ``eos_id`` and split into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. The output columns are
    ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). A null or empty text yields one piece containing only the EOS
    token. Every input row is processed, including duplicates and rows with a null id. Other input
    columns are dropped.
    """
    content = read_tokenizer_file(tokenizer_path)

    def split_documents(batches: Batches) -> Batches:
        for batch in slice_batches_by_bytes(batches):
            ids, bounds = tokenizer_for(content).encode(batch["text"])
            ids = np.insert(ids.astype("<u4"), bounds[1:], eos_id)
            doc_lengths = np.diff(bounds) + 1
            piece_counts = -(-doc_lengths // capacity)
            rows = bounds_to_row_indices(sizes_to_bounds(piece_counts))
            piece_indices = concat_ranges(0, piece_counts)
            ends = doc_lengths[rows] - capacity * (
                piece_counts[rows] - 1 - piece_indices
            )
            lengths = np.minimum(ends, capacity)
            id_bytes = to_binary_array(
                ids.view(np.uint8), 4 * sizes_to_bounds(lengths)
            ).cast(pa.binary())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": id_bytes,
                }
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(texts, split_documents, schema, uses=tokenizer_for)


def _build_slot_table(spark: SparkSession, plan: Counter) -> DataFrame:
    """Map each length's piece ranks in ``[first, end)`` to slots, ``copies`` per sequence."""
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern, count in sorted(plan.items()):
        offsets = accumulate(pattern, initial=0)
        for length, run in groupby(zip(pattern, offsets), key=lambda slot: slot[0]):
            (_, offset), *rest = run
            first_rank = assigned_counts[length]
            copies = 1 + len(rest)
            assigned_counts[length] += count * copies
            slots.append(
                (
                    length,
                    first_rank,
                    assigned_counts[length],
                    copies,
                    sequence_id,
                    offset,
                )
            )
        sequence_id += count
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(list(columns), names=_SLOT_COLUMNS))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, based on ``length``.

    Sequence ids start at 0, and each sequence is filled without gaps. Lengths must be between 1
    and ``capacity``. All rows are preserved, including duplicates, and only the two output columns
    are overwritten. Only the length histogram is collected, and only the plan (a few rows per
    length) is broadcast.
    """
    rank_col = unique_column_name(pieces, "own")
    lookup_col = unique_column_name(pieces, "slot")
    indexed = materialize(
        pieces.sortWithinPartitions("length").withColumn(
            rank_col,
            F.struct(
                F.spark_partition_id().alias("part"),
                F.monotonically_increasing_id().alias("serial"),
            ),
        )
    )
    runs = indexed.groupBy("length", f"{rank_col}.part").agg(
        F.min(f"{rank_col}.serial").alias("serial"), F.count("*").alias("pieces")
    )
    histogram = dict(runs.groupBy("length").sum("pieces").limit(capacity + 1).collect())
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"every length must be from 1 to {capacity}")

    # Each length has at most one run per input partition, however skewed the lengths are.
    running_count = F.sum("pieces").over(Window.partitionBy("length").orderBy("part"))
    rank_offset = (running_count - F.col("pieces") - F.col("serial")).alias("shift")
    rank_offsets = materialize(
        runs.select(F.struct("length", "part", rank_offset).alias(lookup_col))
    )
    rank = F.col(rank_col)
    lookup = F.col(lookup_col)
    same_length = F.col("length") == F.col(lookup_col)["length"]
    ranked = indexed.join(rank_offsets, same_length & (rank["part"] == lookup["part"]))
    ranked = ranked.withColumn(rank_col, rank["serial"] + lookup["shift"]).drop(
        lookup_col
    )

    slots = _build_slot_table(pieces.sparkSession, plan_sequences(histogram, capacity))
    slots = F.broadcast(slots.select(F.struct("*").alias(lookup_col)))
    slot_idx = rank - lookup["first"]
    copies = lookup["copies"]
    return (
        ranked.join(slots, same_length & (slot_idx >= 0) & (rank < lookup["end"]))
        .withColumn(
            "sequence_id", lookup["sequence"] + F.call_function("div", slot_idx, copies)
        )
        .withColumn("offset", lookup["offset"] + slot_idx % copies * F.col("length"))
        .drop(rank_col, lookup_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces by ``sequence_id`` into its ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id",
        F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
