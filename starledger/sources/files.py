"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, path = resolve_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    fs, path = resolve_path(spark, location)
    return fs.exists(path)


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the recursive size of a folder, in bytes."""
    fs, path = resolve_path(spark, location)
    return fs.getContentSummary(path).getLength()


def move(spark: SparkSession, location: str, destination: str) -> None:
    """Move a file or folder, failing if the destination already exists."""
    fs, source_path = resolve_path(spark, location)
    _, destination_path = resolve_path(spark, destination)
    fs.mkdirs(destination_path.getParent())
    if fs.exists(destination_path) or not fs.rename(source_path, destination_path):
        raise OSError(f"cannot move {location} to {destination}")


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = resolve_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_atomically(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a file atomically by writing a temporary file and renaming it."""
    fs, path = resolve_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"another writer has created {location}")


def publish_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small UTF-8 file atomically."""
    write_atomically(spark, location, text.encode())
