"""Checksums and fingerprints for detecting changes to source tables."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def checksum(*columns: str) -> Column:
    """Return an aggregate checksum that is sensitive to duplicates but independent of row order."""
    # xxhash64 skips nulls, so include null flags to distinguish which columns are null.
    row_hash = F.xxhash64(*columns, *(F.col(name).isNull() for name in columns))
    return F.sum(row_hash.cast("decimal(20,0)")).alias("checksum")


def _get_fingerprint_input(rows: DataFrame) -> DataFrame:
    try:
        metadata = rows.metadataColumn("_metadata")
    except AnalysisException:
        return rows
    fields = ("file_name", "file_size", "file_modification_time")
    return (
        rows.select(*(metadata[name].alias(name) for name in fields))
        .groupBy(*fields)
        .count()
    )


def fingerprint_tables(*tables: DataFrame) -> str:
    """Return a fingerprint that changes when any of the tables changes.

    File-backed tables are fingerprinted by file name, size, modification time and row count,
    without reading any data columns. Other tables are fingerprinted by content.
    """
    input_dfs = map(_get_fingerprint_input, tables)
    return "/".join(str(df.agg(checksum(*df.columns)).first()[0]) for df in input_dfs)
