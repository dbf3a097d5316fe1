"""Audit formatted conversations for dropped, injected or incorrectly masked turns."""

import hashlib
from collections.abc import Iterable
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starledger.llm.chat_templates import parse_turns, unescape
from starledger.llm.tasks import Batches, map_batches, slice_batches_by_bytes

_DIGEST_SCHEMA = """
    conv_id long, n_turns long, turns_sha256 string,
    loss_chars long, loss_sha256 string, formatted_chars long
"""
_DIGEST_BATCH_SIZE = 1024


def _compute_digests(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        output = part["text"]
        totals["formatted_chars"] += len(output)
        for role, text in parse_turns(output):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for span in part["turns"]:
            if span["loss"]:
                text = unescape(output[span["text_start"] : span["text_end"]])
                loss_hash.update(text.encode())
                totals["loss_chars"] += len(text)
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    """Compute per-conversation digests from the default template's output.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. Turns are parsed
    from the output independently of their spans. ``loss_sha256`` hashes all text selected by the
    loss mask. Text is unescaped before hashing. Hashing is sequential, so a conversation's parts
    are streamed through a single task in small batches.
    """
    schema = StructType.fromDDL(_DIGEST_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Batches) -> Batches:
        parts = (
            part
            for batch in slice_batches_by_bytes(batches)
            for part in batch.to_pylist()
        )
        conversations = groupby(parts, itemgetter("conv_id"))
        rows = (
            {"conv_id": conv_id} | _compute_digests(group)
            for conv_id, group in conversations
        )
        while batch_rows := list(islice(rows, _DIGEST_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    sorted_parts = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return map_batches(sorted_parts, digest_partition, schema)
