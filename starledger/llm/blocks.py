"""Shuffle large numbers of small records as compressed blocks instead of individual Spark rows.

With one record per word in the corpus, row overhead would dominate. Instead, each task sorts its
records by destination and emits one block per destination. If there are too many groups for a task
to fill a block for each, the shuffle runs in multiple hops, each narrowing the range of groups.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from itertools import count
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.arrays import sizes_to_bounds, find_runs
from starledger.llm.tasks import Batches, map_groups
from starledger.llm.words import to_binary_array, text_bytes

BLOCK_SCHEMA = "destination int, fields binary, texts binary"

_BLOCK_ARROW_SCHEMA = pa.schema(
    {"destination": pa.int32(), "fields": pa.binary(), "texts": pa.binary()}
)
_BUFFER_BYTES = 16 << 20
_FAN_OUT = 4096
# Groups below this fraction of the target size do not justify the Python call overhead.
_MIN_FILL_RATIO = 1 / 32


class Records(NamedTuple):
    """A structured array with a ``group`` field, plus optional texts (byte lengths in ``size``)."""

    fields: np.ndarray
    texts: pa.Array | None = None

    @property
    def nbytes(self) -> int:
        return self.fields.nbytes + (0 if self.texts is None else self.texts.nbytes)


def make_structured_array(dtype: np.dtype, **columns: np.ndarray | int) -> np.ndarray:
    """Build a structured array with the length of the ``group`` column. Omitted fields are 0."""
    fields = np.zeros(len(columns["group"]), dtype)
    for name, values in columns.items():
        fields[name] = values
    return fields


def choose_group_count(
    spark: SparkSession, total_size: float, max_group_size: int
) -> int:
    """Choose enough groups to stay within ``max_group_size`` and use all shuffle partitions."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    full_groups = total_size / max_group_size
    return max(
        1,
        ceil(full_groups),
        min(4 * num_partitions, ceil(full_groups / _MIN_FILL_RATIO)),
    )


@dataclass(frozen=True)
class BlockShuffle:
    """Shuffles records by their ``group`` ID, which is in the range ``[0, groups)``."""

    dtype: np.dtype
    groups: int
    fan_out: int = _FAN_OUT

    def _widths(self) -> list[int]:
        """Return the number of groups per destination at each hop."""
        hops = next(hops for hops in count(1) if self.fan_out**hops >= self.groups)
        radix = next(radix for radix in count(1) if radix**hops >= self.groups)
        return [radix**remaining_hops for remaining_hops in reversed(range(hops))]

    def _blocks(self, chunks: list[Records], width: int) -> pa.RecordBatch:
        """Build one block per destination. Clears ``chunks`` as soon as it has been copied."""
        destinations = (
            np.concatenate([chunk.fields["group"] for chunk in chunks]) // width
        )
        order = np.argsort(
            (destinations % self.fan_out).astype(np.uint16), kind="stable"
        )
        starts, ends = find_runs(destinations[order])
        compress = zstandard.ZstdCompressor(level=1).compress
        raw = np.concatenate([chunk.fields.view(np.uint8) for chunk in chunks])
        raw = raw.reshape(-1, self.dtype.itemsize).take(order, axis=0)
        # Transpose into byte planes so that high-order bytes compress to almost nothing.
        fields = [
            compress(raw[start:end].T.tobytes()) for start, end in zip(starts, ends)
        ]
        all_texts = (
            None
            if chunks[0].texts is None
            else pa.concat_arrays([c.texts for c in chunks])
        )
        chunks.clear()
        texts = [None] * len(fields)
        if all_texts is not None:
            data, bounds = text_bytes(all_texts.take(order))
            texts = [
                compress(data[start:end])
                for start, end in zip(bounds[starts], bounds[ends])
            ]
        return pa.record_batch(
            [destinations[order[starts]], fields, texts], _BLOCK_ARROW_SCHEMA
        )

    def pack(self, chunks: Iterable[Records]) -> Batches:
        """Serialize records into ``BLOCK_SCHEMA`` rows within a task."""
        buffered, buffered_bytes = [], 0
        for chunk in chunks:
            buffered.append(chunk)
            if (buffered_bytes := buffered_bytes + chunk.nbytes) >= _BUFFER_BYTES:
                yield self._blocks(buffered, self._widths()[0])
                buffered_bytes = 0
        if buffered:
            yield self._blocks(buffered, self._widths()[0])

    def _unpack(self, blocks: pa.Table) -> Records:
        decompress = zstandard.ZstdDecompressor().decompress
        decoded_blocks = [
            np.frombuffer(decompress(block), np.uint8)
            .reshape(self.dtype.itemsize, -1)
            .T.copy()
            for block in blocks["fields"].to_pylist()
        ]
        fields = np.concatenate(decoded_blocks).view(self.dtype).ravel()
        if blocks["texts"].null_count:
            return Records(fields)
        data = np.frombuffer(
            b"".join(map(decompress, blocks["texts"].to_pylist())), np.uint8
        )
        return Records(fields, to_binary_array(data, sizes_to_bounds(fields["size"])))

    def _forward(self, width: int, blocks: pa.Table) -> pa.Table:
        return pa.table(self._blocks([self._unpack(blocks)], width))

    def reduce(
        self, blocks: DataFrame, reducer: Callable[[Records], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``reducer`` to each group's records. Record order is not guaranteed."""
        widths = self._widths()
        for width, next_width in zip(widths, widths[1:]):
            # Salt each destination into as many lanes as it has groups, so a lane is roughly the
            # size of a group. Use the source partition ID as the salt, since a task retry may
            # split the same records into different blocks.
            salted = blocks.withColumn("lane", F.spark_partition_id() % width)
            forward = partial(self._forward, next_width)
            blocks = map_groups(salted, ["destination", "lane"], forward, BLOCK_SCHEMA)
        return map_groups(
            blocks, ["destination"], lambda group: reducer(self._unpack(group)), schema
        )
