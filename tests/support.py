"""Test helpers for building small warehouses and comparing results."""

import datetime
import os
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starledger import Warehouse
from starledger.jobs import Job, equivalent_sql
from starledger.sources import files as small_files
from starledger.sources.schema import SCHEMAS
from starledger.sources.warehouse import table_path

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def sample_folder(scale: str) -> Path:
    """Return the path to the generated sample warehouse for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"]) / scale


def make_line(
    invoice=1, customer=1, track=1, day=20100615, location=1, quantity=1, total="1"
) -> tuple:
    """Build a ``fact_sales`` row with defaults for unspecified columns."""
    amount = None if total is None else Decimal(total)
    return (invoice, customer, track, day, location, quantity, amount)


def to_date_key(day: datetime.date) -> int:
    return int(f"{day:%Y%m%d}")


def make_calendar(start_date: str, end_date: str) -> list[tuple]:
    start, end = (datetime.date.fromisoformat(day) for day in (start_date, end_date))
    days = (
        start + datetime.timedelta(offset) for offset in range((end - start).days + 1)
    )
    return [(to_date_key(day), day, day.year) for day in days]


def _make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``; ``schema`` is a warehouse table name or a DDL string."""
    struct_type = SCHEMAS[schema] if schema in SCHEMAS else StructType.fromDDL(schema)
    return spark.createDataFrame(_make_arrow_table(rows, struct_type), struct_type)


def make_warehouse(spark: SparkSession, **tables: Iterable[Sequence]) -> Warehouse:
    table_dfs = {name: make_df(spark, rows, name) for name, rows in tables.items()}
    return Warehouse.from_frames(**table_dfs)


def append_parquet_files(warehouse_dir: Path, **tables: Iterable[Sequence]) -> Path:
    """Append one Parquet file to each named table in the warehouse directory."""
    for name, rows in tables.items():
        table_dir = Path(table_path(warehouse_dir, name))
        table_dir.mkdir(parents=True, exist_ok=True)
        part_number = len(list(table_dir.iterdir()))
        # Write, then rename atomically so that a running stream never reads a partial file.
        pq.write_table(_make_arrow_table(rows, SCHEMAS[name]), table_dir / "_draft")
        (table_dir / "_draft").rename(table_dir / f"part-{part_number}.parquet")
    return warehouse_dir


def connect_duckdb(warehouse_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the directory."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(warehouse_dir, name))
        if path.exists():
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(name)
    return connection


def query_duckdb(warehouse_dir: Path, sql: str) -> list[tuple]:
    with connect_duckdb(warehouse_dir) as connection:
        return connection.execute(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _sort_key(row: Sequence) -> list:
    return [(value is not None, value) for value in row]


def assert_rows_equal(
    df: DataFrame, expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that rows match, ignoring order unless ``ordered``. Floats use a small tolerance."""
    actual_rows = collect_rows(df)
    expected_rows = [tuple(row) for row in expected]
    if not ordered:
        actual_rows.sort(key=_sort_key)
        expected_rows.sort(key=_sort_key)
    for actual_row, row in zip(actual_rows, expected_rows):
        if actual_row != row:
            approx_row = (
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row
            )
            assert actual_row == tuple(
                approx_row
            ), f"found {actual_row}, expected {row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(job: Job, df: DataFrame, warehouse_dir: Path) -> int:
    """Assert that schema, rows and any ORDER BY match the job's SQL; return the row count."""
    sql = equivalent_sql(job)
    with connect_duckdb(warehouse_dir) as connection:
        relation = connection.sql(sql)
        types = (str(data_type).lower() for data_type in relation.types)
        columns = list(
            zip(relation.columns, (_SPARK_TYPE_NAMES.get(name, name) for name in types))
        )
        expected = relation.fetchall()
    assert df.dtypes == columns, f"found {df.dtypes}, expected {columns}"
    assert_rows_equal(df, expected, ordered="\nORDER BY" in sql)
    return len(expected)


class SimulatedFailure(Exception):
    pass


@contextmanager
def stopped_after(commits: int):
    """Allow ``commits`` successful commits, then inject a failure just before the next one."""
    original_publish = small_files.publish_text
    remaining_commits = iter(range(commits))

    def publish_or_fail(*args):
        if next(remaining_commits, None) is None:
            raise SimulatedFailure
        original_publish(*args)

    expect_failure = pytest.raises((SimulatedFailure, StreamingQueryException))
    with mock.patch.object(
        small_files, "publish_text", publish_or_fail
    ), expect_failure:
        yield


def corrupt_files(paths: Iterable[Path]) -> None:
    """Overwrite files with invalid content to verify that a job does not read them."""
    paths = list(paths)
    assert paths
    for path in paths:
        path.write_text("deliberately corrupted for the test")
