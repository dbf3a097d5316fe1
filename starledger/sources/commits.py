"""A versioned commit log for publishing completed writes atomically."""

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from starledger.sources import files


@dataclass(frozen=True)
class Commit:
    """Snapshot metadata for one version of a stored table."""

    version: int = 0
    schema: dict = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    # Each pending merge has one folder of upserted rows and one of replaced or deleted keys.
    key_columns: list[str] = field(default_factory=list)
    merged_rows: list[str] = field(default_factory=list)
    merged_keys: list[str] = field(default_factory=list)
    # ID of the last committed micro-batch, if the table is a streaming sink.
    last_batch: int | None = None
    # Fingerprint of the sources used to build the base data, if the job records one.
    basis: str | None = None


class CommitLog:
    """A table's commit log, stored in its ``_commits`` folder."""

    def __init__(self, spark: SparkSession, table_path: str):
        self._spark = spark
        self._folder = f"{table_path}/_commits"
        self._seen: Commit | None = None

    def latest(self) -> Commit | None:
        """Return the latest commit, or None if the log is empty."""
        if self._seen is None or files.exists(
            self._spark, self._file(self._seen.version + 1)
        ):
            names = [
                n
                for n in files.list_names(self._spark, self._folder)
                if n.endswith(".json")
            ]
            if names:
                commit_json = files.read_text(
                    self._spark, f"{self._folder}/{names[-1]}"
                )
                self._seen = Commit(**json.loads(commit_json))
        return self._seen

    def add(self, commit: Commit) -> None:
        """Publish a commit, raising ``FileExistsError`` if its version already exists."""
        commit_json = json.dumps(asdict(commit), indent=1)
        files.publish_text(self._spark, self._file(commit.version), commit_json)
        self._seen = commit

    def _file(self, version: int) -> str:
        return f"{self._folder}/{version:012d}.json"
