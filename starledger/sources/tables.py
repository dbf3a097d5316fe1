"""Output tables with atomic commits and snapshot reads.

Each write goes to a new folder under ``data/``; a commit file then lists the folders that make up
the table. An interrupted write leaves an orphaned folder and does not change the table. Nothing
is overwritten or deleted, and only one writer at a time is supported per table.
"""

import logging
import os
import uuid
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starledger.operators.joins import null_safe_join
from starledger.sources.commits import Commit, CommitLog
from starledger.sources.files import get_size_bytes

logger = logging.getLogger(__name__)


class StoredTable:
    """A Parquet table that supports full overwrites and appends."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")
        self._log = CommitLog(spark, self.path)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._log.latest() is not None

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the given streaming micro-batch has already been committed."""
        last_batch = self._latest_or_empty().last_batch
        return last_batch is not None and batch_id <= last_batch

    def live_folders(self) -> list[str]:
        """List active folders. Others under ``data/`` can be deleted once no reader uses them."""
        commit = self._latest()
        folders = commit.folders + commit.merged_rows + commit.merged_keys
        return [self._absolute(folder) for folder in folders]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        commit = self._latest()
        base_df = self._scan(commit.folders, StructType.fromJson(commit.schema))
        if not commit.merged_keys:
            return base_df
        upserts_df, keys_df = self._merges(commit)
        unchanged_df = null_safe_join(base_df, keys_df, commit.key_columns, "anti")
        return unchanged_df.unionByName(upserts_df.drop("_version"))

    def is_based_on(self, basis: str) -> bool:
        """Return whether the table's recorded source fingerprint matches ``basis``."""
        return self._latest_or_empty().basis == basis

    def write(
        self, df: DataFrame, batch_id: int | None = None, basis: str | None = None
    ) -> None:
        """Overwrite the table with ``df``, recording ``basis`` as its source fingerprint."""
        previous = replace(
            self._latest_or_empty(), merged_rows=[], merged_keys=[], basis=basis
        )
        self._commit(
            previous, batch_id, schema=df.schema.jsonValue(), folders=self._save(df)
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df``, creating the table if it does not exist."""
        previous = self._log.latest()
        if previous is None:
            self.write(df, batch_id)
        else:
            self._commit(previous, batch_id, folders=previous.folders + self._save(df))

    def compact(self) -> None:
        """Compact the table into a single data folder to speed up reads."""
        self.write(self.read(), basis=self._latest().basis)

    def _latest(self) -> Commit:
        commit = self._log.latest()
        if commit is None:
            raise FileNotFoundError(f"no finished table at {self.path}")
        return commit

    def _latest_or_empty(self) -> Commit:
        return self._log.latest() or Commit()

    def _commit(self, previous: Commit, batch_id: int | None, **updates) -> None:
        last_batch = previous.last_batch if batch_id is None else batch_id
        commit = replace(
            previous, version=previous.version + 1, last_batch=last_batch, **updates
        )
        self._log.add(commit)
        logger.info("stored version %d of %s", commit.version, self.path)

    def _absolute(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def _save(self, df: DataFrame) -> list[str]:
        folder = f"load={datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(self._absolute(folder))
        return [folder]

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(1).select(*columns).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self._absolute(""))
        return reader.parquet(*map(self._absolute, folders)).select(*schema.names)

    def _merges(self, commit: Commit, start: int = 0) -> tuple[DataFrame, DataFrame]:
        """Return the latest rows per key and all affected keys, from merge index ``start`` on."""
        schema = StructType.fromJson(commit.schema).add("_version", "long")
        join_keys = [*commit.key_columns, "_version"]
        upserts_df = self._scan(commit.merged_rows[start:], schema)
        keys_df = self._scan(
            commit.merged_keys[start:], StructType([schema[n] for n in join_keys])
        )
        if len(commit.merged_keys) > 1:
            latest_df = keys_df.groupBy(*commit.key_columns).agg(
                F.max("_version").alias("_version")
            )
            upserts_df = null_safe_join(upserts_df, latest_df, join_keys, "semi")
        return upserts_df, keys_df


class KeyedTable(StoredTable):
    """A merge-on-read table that upserts by key, writing only the affected rows.

    Keys need not be unique, and key matching is null-safe. Merges are stored separately from the
    base data. When more than ``max_pending`` accumulate, the most recent are compacted into one.
    The base data is rewritten only once the merges have reached its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | os.PathLike,
        keys: Sequence[str],
        max_pending: int = 24,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.max_pending = max_pending

    def merge(
        self,
        df: DataFrame,
        delete: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Upsert ``df``, removing all existing rows whose keys appear in ``df`` or ``delete``."""
        previous = self._log.latest()
        if previous is None:
            self.write(df, batch_id)
            return
        if previous.merged_keys and previous.key_columns != self.keys:
            raise ValueError(
                f"{self.path} is keyed by {previous.key_columns}, not {self.keys}"
            )
        schema = StructType.fromJson(previous.schema).toNullable()
        version = F.lit(previous.version + 1).cast("long").alias("_version")
        df = df.select(*schema.names).to(schema).select("*", version)
        upsert_folders = self._save(df)
        keys_df = self._scan(upsert_folders, df.schema).select(*self.keys)
        if delete is not None:
            keys_df = keys_df.unionByName(delete.select(*self.keys))
        key_folders = previous.merged_keys + self._save(
            keys_df.distinct().select("*", version)
        )
        self._commit(
            previous,
            batch_id,
            key_columns=self.keys,
            merged_rows=previous.merged_rows + upsert_folders,
            merged_keys=key_folders,
        )
        if len(key_folders) > self.max_pending:
            self._fold_newest()

    def _fold_newest(self) -> None:
        """Compact recent merges, stopping at a segment larger than all newer segments combined."""
        commit = self._latest()
        segments = [commit.folders, *zip(commit.merged_rows, commit.merged_keys)]
        sizes = [
            sum(get_size_bytes(self.spark, self._absolute(name)) for name in segment)
            for segment in segments
        ]
        start = len(commit.merged_keys) - 2
        while start >= 0 and sizes[start] <= sum(sizes[start + 1 :]):
            start -= 1
        if start < 0:
            self.compact()
            return
        upserts_df, keys_df = self._merges(commit, start)
        keys_df = keys_df.groupBy(*self.keys).agg(F.max("_version").alias("_version"))
        self._commit(
            commit,
            None,
            merged_rows=commit.merged_rows[:start] + self._save(upserts_df),
            merged_keys=commit.merged_keys[:start] + self._save(keys_df),
        )


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the new snapshot."""
    table = StoredTable(df.sparkSession, path)
    table.write(df)
    return table.read()
