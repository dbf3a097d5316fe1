"""Hive-style partitioned folders for output that external systems read directly by path.

Each write is staged in ``<folder>.history``, and its completed partitions are then renamed into
place. Replaced partitions are archived in the same history folder, so the output contains no stale
copies and nothing is deleted. ``_SUCCESS`` is absent during the renames, so its presence means the
output is complete. Only one writer at a time is supported, and each write first completes any
renames left pending by an interrupted run.
"""

import json
import os
import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from starledger.sources import files

_SUCCESS_MARKER = "_SUCCESS"
# Spark's placeholder for a null value in a partition folder name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionedFolder:
    """Partitioned Parquet, overwritten by its first partition column, which must be an integer."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | os.PathLike,
        partition_cols: Sequence[str],
    ):
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")
        self._columns = list(partition_cols)
        self._marker = f"{self.path}/{_SUCCESS_MARKER}"
        self._pending = f"{self.path}.history/pending.json"

    def exists(self) -> bool:
        """Return whether the ``_SUCCESS`` marker exists, meaning the output is complete."""
        return files.exists(self.spark, self._marker)

    def notes(self) -> dict:
        """Return the custom metadata recorded by the last write."""
        return self._description()["notes"]

    def read(self) -> DataFrame:
        """Read all partitions using the schema recorded by the last write."""
        schema = StructType.fromJson(self._description()["schema"])
        return self._reader().schema(schema).load(self.path).select(*schema.names)

    def write(
        self,
        df: DataFrame,
        replaces: Callable[[int | None], bool] = lambda value: True,
        notes: dict | None = None,
    ) -> None:
        """Write ``df``, overwriting the partitions that match ``replaces`` (all by default)."""
        self.resume()
        write_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        self._writer(df).partitionBy(*self._columns).save(
            f"{self.path}.history/{write_id}/new"
        )
        replaced = [
            name
            for name, value in self._partitions(self.path).items()
            if replaces(value)
        ]
        manifest = {
            "schema": df.schema.jsonValue(),
            "notes": notes or {},
            "change": write_id,
            "replaced": replaced,
        }
        files.publish_text(self.spark, self._pending, json.dumps(manifest))
        self.resume()

    def resume(self) -> Self:
        """Commit a fully staged write, if any, by renaming its partitions into place."""
        if files.exists(self.spark, self._pending):
            manifest = json.loads(files.read_text(self.spark, self._pending))
            write_dir = f"{self.path}.history/{manifest['change']}"
            for name in [_SUCCESS_MARKER, *manifest["replaced"]]:
                current = f"{self.path}/{name}"
                backup = f"{write_dir}/replaced/{name.split('=')[-1]}"
                if files.exists(self.spark, current) and not files.exists(
                    self.spark, backup
                ):
                    files.move(self.spark, current, backup)
            for name in self._partitions(f"{write_dir}/new"):
                files.move(self.spark, f"{write_dir}/new/{name}", f"{self.path}/{name}")
            files.move(self.spark, self._pending, self._marker)
        return self

    def _partitions(self, folder: str) -> dict[str, int | None]:
        prefix = f"{self._columns[0]}="
        return {
            name: (
                None
                if name.endswith(_NULL_PARTITION)
                else int(name.removeprefix(prefix))
            )
            for name in files.list_names(self.spark, folder)
            if name.startswith(prefix)
        }

    def _description(self) -> dict:
        if not self.exists():
            raise FileNotFoundError(f"no finished output at {self.path}")
        return json.loads(files.read_text(self.spark, self._marker))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("parquet")


class CsvFolder(PartitionedFolder):
    """Partitioned UTF-8 CSV with headers, configured to round-trip values losslessly.

    Quotes inside a value are doubled. Null is an empty field and the empty string is ``""``.
    """

    _DIALECT = {
        "header": True,
        "encoding": "UTF-8",
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("csv").options(**self._DIALECT)

    def _reader(self) -> DataFrameReader:
        # Spark reads a quoted empty string as null unless nullValue is set to a different string.
        null_sentinel = uuid.uuid4().hex
        return self.spark.read.format("csv").options(
            **self._DIALECT, multiLine=True, nullValue=null_sentinel, mode="FAILFAST"
        )
