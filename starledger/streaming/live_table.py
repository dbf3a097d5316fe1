"""Streaming aggregate tables with exactly-once updates and support for arbitrarily late data.

Sales can arrive years late, so there are no watermarks and no row is ever dropped. Aggregates that
grow with the number of invoices or customers are kept in the state store, and each micro-batch
writes only the changed keys. Smaller aggregates are merged with the stored rows for the affected
keys. Each table commit records the batch ID, so replaying a batch after a restart is idempotent.
"""

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starledger.operators.joins import null_safe_join, union_by_name, key_range_filter
from starledger.session import configured
from starledger.sources.schema import conform_to_schema, resolve_stored_schema
from starledger.sources.scratch import materialize, scratch_scope
from starledger.sources.tables import KeyedTable
from starledger.sources.warehouse import Warehouse, table_path

Folder = str | os.PathLike

MAX_BATCH_BYTES = 256 * 2**30

# State grows with the data, so keep it on disk in RocksDB unless the session sets its own provider.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Spark rejects chained aggregations in update mode because they can double-count. Here the
# downstream aggregation sees each row once or keeps only the latest, and no watermark drops rows.
_CHAINED_AGGREGATION_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}


def read_stream(
    spark: SparkSession,
    folder: Folder,
    table: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Validate a warehouse table's schema and read its Parquet files as a stream."""
    Warehouse.from_folder(spark, folder).require(table)
    schema = resolve_stored_schema(
        table, spark.read.parquet(table_path(folder, table)).columns
    )
    # By default Spark ignores a file that is over a week older than the newest one.
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge="36500d"
    )
    # A glob pattern lets the path be either a single file or a folder.
    path_glob = table_path(folder, f"{{{table}}}")
    return conform_to_schema(table, reader.schema(schema).parquet(path_glob))


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first arrives.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task. Partial aggregation
    combines them before the shuffle. A row is new if its min and max batch timestamps are equal.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg(is_new.alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


class LiveTable:
    """A streaming job that stores its output ``table`` and ``checkpoint`` under one folder."""

    def __init__(self, stream: DataFrame, folder: Folder, keys: Sequence[str]):
        self._stream = stream
        self.folder = os.fspath(folder)
        self.table = KeyedTable(stream.sparkSession, f"{self.folder}/table", keys)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Idempotently upsert one micro-batch into the table.

        By default the batch holds the new state of the changed keys, so the table is not read.
        """
        self.table.merge(batch_df, batch_id=batch_id)

    def read(self) -> DataFrame:
        """Return the result as of the last committed micro-batch."""
        return self.table.read()

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query, passing keyword arguments to ``DataStreamWriter.trigger``."""
        writer = (
            self._stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._apply_and_tidy)
        )
        conf = self._stream.sparkSession.conf
        defaults = {
            name: value
            for name, value in _STATE_SETTINGS.items()
            if conf.get(name, None) is None
        }
        with configured(
            self._stream.sparkSession, defaults | _CHAINED_AGGREGATION_SETTINGS
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.read()

    def _apply_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.table.spark):
            self.apply_batch(batch_df, batch_id)

    def _accumulate(
        self,
        updates: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch_id: int,
    ) -> None:
        """Apply ``combine`` to the new and stored rows of the affected keys, then upsert."""
        # Materialize even for a replayed batch, because evaluating it advances the streaming state.
        df = materialize(updates)
        if self.table.has_batch(batch_id):
            return
        if self.table.exists():
            df = union_by_name([df, self._stored_under(df)])
        self.table.merge(combine(df), batch_id=batch_id)

    def _stored_under(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose keys appear in ``df``."""
        pruned_df = self.table.read().filter(key_range_filter(df, self.table.keys[0]))
        return null_safe_join(pruned_df, df, self.table.keys, "semi")
