"""Materialize intermediate results to shared storage so that they survive executor loss."""

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starledger.session import configured
from starledger.sources.files import resolve_path

Target = str | os.PathLike | None

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_paths_written_in_scope: ContextVar[list[str]] = ContextVar("written_in_scope")
_temporary_folders: dict[tuple[str, str], str] = {}


def _remove_at_exit(spark: SparkSession, temp_folder: str) -> None:
    fs, path = resolve_path(spark, temp_folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_folder = tempfile.mkdtemp(prefix="starledger-")
    _remove_at_exit(spark, temp_folder)
    sc.setCheckpointDir(temp_folder)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's folder in shared storage."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/starledger-{app_id}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, target: Target, prefix: str) -> str:
    """Return a job's output folder: ``target`` if given, otherwise a new scratch path."""
    return (
        new_scratch_path(spark, prefix)
        if target is None
        else os.fspath(target).rstrip("/")
    )


def new_temporary_path(spark: SparkSession) -> str:
    """Return a unique path in a scratch folder that is deleted on application exit."""
    cache_key = (spark.sparkContext.applicationId, get_shared_folder(spark))
    if cache_key not in _temporary_folders:
        _temporary_folders[cache_key] = new_scratch_path(spark, "temporary")
        _remove_at_exit(spark, _temporary_folders[cache_key])
    return f"{_temporary_folders[cache_key]}/{uuid.uuid4().hex}"


def _new_materialization_path(spark: SparkSession) -> str:
    path = new_temporary_path(spark)
    _paths_written_in_scope.get([]).append(path)
    return path


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back. Row order is not preserved.

    Besides truncating lineage, this gives Spark accurate size statistics for the lookup side of
    a join, so it is broadcast only if it is under the threshold. Otherwise both sides are plain
    shuffles, the only plan shape for which AQE splits skewed partitions.
    """
    return _write_and_read_back(df, _new_materialization_path(df.sparkSession))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the folders that :func:`materialize` created within the block.

    Results that depend on them must be written or consumed within the block.
    """
    created_folders: list[str] = []
    token = _paths_written_in_scope.set(created_folders)
    try:
        yield
    finally:
        _paths_written_in_scope.reset(token)
        for folder in created_folders:
            fs, path = resolve_path(spark, folder)
            fs.delete(path, True)


def materialize_steps(
    spark: SparkSession, build_result: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize ``build_result()`` and clean up its intermediate folders and shuffle files.

    Spark otherwise retains shuffle files until garbage collection, so they would accumulate on
    executor disks over the steps of a long job.
    """
    path = _new_materialization_path(spark)
    with scratch_scope(spark), configured(spark, _SHUFFLE_CLEANUP_SETTINGS):
        return _write_and_read_back(build_result(), path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint to shared storage to truncate lineage, preserving partitions and row order."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return df.checkpoint()
