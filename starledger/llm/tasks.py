"""Helpers for running vectorised Python on executors over size-bounded Arrow batches."""

import gc
import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from starledger.llm.arrays import find_runs
from starledger.sources.files import write_atomically
from starledger.sources.scratch import new_temporary_path

Batches = Iterable[pa.RecordBatch]

# Target bytes of text a task processes at a time. A longer text is never split across slices.
SLICE_BYTES = 2 << 20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_initialized_contexts = weakref.WeakSet()
_worker_caches = []

# Spark's default 64 MB batch would be buffered several times, in the JVM and each Python worker.
_ARROW_BATCH_BYTES_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size if not already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF[0], None) is None:
        spark.conf.set(*_ARROW_BATCH_BYTES_CONF)
    sc = spark.sparkContext
    if sc in _initialized_contexts or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    zip_path = f"{new_temporary_path(spark)}.zip"
    write_atomically(spark, zip_path, zip_buffer.getvalue())
    sc.addPyFile(zip_path)
    _initialized_contexts.add(sc)


def per_worker(build: Callable) -> Callable:
    """Cache the last result of ``build`` per Python worker until it runs another kind of task."""
    _worker_caches.append(lru_cache(maxsize=1)(build))
    return _worker_caches[-1]


def _free_worker_memory(active_cache: Callable | None = None) -> None:
    """Clear all worker caches except ``active_cache`` and release unused Arrow memory.

    Workers are reused across tasks, so memory retained by one stage would add to the next's peak.
    """
    for cache in _worker_caches:
        if cache is not active_cache and cache.cache_info().currsize:
            cache.cache_clear()
            gc.collect()
    # Share one allocator between Arrow and NumPy so each can reuse memory the other has freed.
    pa.set_memory_pool(pa.system_memory_pool())
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Batches],
    schema: str | StructType,
    uses: Callable | None = None,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package available on the executors.

    Each task first clears all :func:`per_worker` caches except ``uses``.
    """

    def wrapper(batches: Batches) -> Batches:
        _free_worker_memory(uses)
        yield from func(batches)

    prepare_session(df.sparkSession)
    return df.mapInArrow(wrapper, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``applyInArrow``, making this package available on the executors.

    The caller is responsible for limiting group sizes.
    """

    def wrapper(group: pa.Table) -> pa.Table:
        _free_worker_memory()
        return func(group)

    prepare_session(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(wrapper, schema)


def slice_batches_by_bytes(
    batches: Batches, text_col: str = "text", size: int = SLICE_BYTES
) -> Batches:
    """Split batches at row boundaries into slices of about ``size`` bytes of text each."""
    for batch in batches:
        byte_lengths = pc.binary_length(batch[text_col]).fill_null(0).to_numpy()
        for start, end in zip(*find_runs(np.cumsum(byte_lengths) // size)):
            yield batch.slice(start, end - start)


def with_text_columns(
    df: DataFrame,
    text_col: str,
    func: Callable[..., Sequence],
    fields_ddl: str,
    also: Sequence[str] = (),
    uses: Callable | None = None,
) -> DataFrame:
    """Add the columns in ``fields_ddl`` by applying ``func`` to slices of ``text_col``.

    Columns in ``also`` are passed to ``func`` as extra arguments and then dropped. Like
    ``withColumns``, this replaces columns of the same name (case-insensitive) and keeps the rest.
    """
    added_schema = StructType.fromDDL(fields_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]
    input_names = [name.lower() for name in df.columns]
    dropped_names = {name.lower() for name in (*added_schema.names, *also)}
    passthrough_indices = [
        i for i, name in enumerate(input_names) if name not in dropped_names
    ]
    # Rename columns by position to avoid conflicts with the caller's column names.
    source_cols = [f"_{input_names.index(name.lower())}" for name in (text_col, *also)]
    input_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    input_df = input_df.withColumn(source_cols[0], F.col(source_cols[0]).cast("string"))
    schema = StructType(
        [input_df.schema[i] for i in passthrough_indices] + added_schema.fields
    )
    names = schema.names

    def append_columns(batches: Batches) -> Batches:
        for batch in slice_batches_by_bytes(batches, source_cols[0]):
            values = zip(
                func(*batch.select(source_cols).columns), arrow_types, strict=True
            )
            columns = [pa.array(value, data_type) for value, data_type in values]
            yield pa.record_batch(
                [batch[i] for i in passthrough_indices] + columns, names=names
            )

    result_df = map_batches(input_df, append_columns, schema, uses)
    return result_df.toDF(
        *(df.columns[i] for i in passthrough_indices), *added_schema.names
    )
