"""Access to warehouse tables from any source, with schema validation on first use."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.periods import date_key_between
from starledger.sources.schema import (
    DIMENSION_KEYS,
    FACT_COLUMNS,
    SchemaError,
    conform_to_schema,
)

CATALOG_PREFIX = "catalog:"

_MISSING_TABLE_ERRORS = {
    "PATH_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
    "TABLE_OR_VIEW_NOT_FOUND",
}


def table_path(folder: str | os.PathLike, table: str) -> str:
    """Return the path of a warehouse table, which may be a Parquet file or a folder."""
    return f"{os.fspath(folder).rstrip('/')}/{table}.parquet"


class Warehouse:
    """Lazy access to the star schema and its input feeds. A job loads only the tables it uses."""

    def __init__(self, loader: Callable[[str], DataFrame], fact_has_year: bool = False):
        self._load = loader
        self._fact_has_year = fact_has_year
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str | os.PathLike) -> Warehouse:
        """Open a folder that stores each table as ``<table>.parquet``."""
        return cls(lambda table: spark.read.parquet(table_path(folder, table)))

    @classmethod
    def from_catalog(cls, spark: SparkSession, schema: str) -> Warehouse:
        """Open a catalog schema, reading each table as ``<schema>.<table>``."""
        return cls(lambda table: spark.table(f"{schema}.{table}"))

    @classmethod
    def from_frames(cls, **tables: DataFrame) -> Warehouse:
        """Create a warehouse from existing DataFrames, keyed by table name."""

        def load_table(table: str) -> DataFrame:
            if table not in tables:
                raise SchemaError(f"table {table} is missing")
            return tables[table]

        return cls(load_table)

    def table(self, name: str) -> DataFrame:
        """Return a table with exactly its declared columns."""
        df = self._open(name)
        return df.select(*FACT_COLUMNS) if name == "fact_sales" else df

    def require(self, *names: str) -> Warehouse:
        """Validate the named tables eagerly so that a job fails fast."""
        for name in names:
            self._open(name)
        return self

    @property
    def fact_sales(self) -> DataFrame:
        return self.table("fact_sales")

    @property
    def dim_customer(self) -> DataFrame:
        return self.table("dim_customer")

    @property
    def dim_track(self) -> DataFrame:
        return self.table("dim_track")

    @property
    def dim_date(self) -> DataFrame:
        return self.table("dim_date")

    @property
    def dim_billing_location(self) -> DataFrame:
        return self.table("dim_billing_location")

    def replace(self, **tables: DataFrame) -> Warehouse:
        """Return a copy of the warehouse with the given tables replaced."""
        return Warehouse(
            lambda name: tables[name] if name in tables else self._open(name),
            self._fact_has_year and "fact_sales" not in tables,
        )

    def with_fact_by_year(self, fact_df: DataFrame) -> Warehouse:
        """Return a copy using a fact table partitioned by ``dim_date.year``, to enable pruning."""
        return Warehouse(
            lambda name: fact_df if name == "fact_sales" else self._open(name), True
        )

    def between(
        self, first_key: int | None = None, last_key: int | None = None
    ) -> Warehouse:
        """Filter fact rows to an inclusive ``yyyymmdd`` range. Any bound drops null date keys."""
        fact_df = self._open("fact_sales").filter(date_key_between(first_key, last_key))
        if self._fact_has_year:
            return self.with_fact_by_year(fact_df)
        return self.replace(fact_sales=fact_df)

    def join(self, *dimensions: str) -> DataFrame:
        """Inner-join the fact table to dimensions, aliased for ``<table>.<column>`` references.

        Rows with null or unmatched join keys are dropped; duplicate dimension keys cause fan-out.
        """
        joined_df = self.fact_sales.alias("fact_sales")
        for name in dimensions:
            joined_df = joined_df.join(
                self.table(name).alias(name), DIMENSION_KEYS[name]
            )
        return joined_df

    def dated_lines(self, date_filter: Column | None = None) -> DataFrame:
        """Inner-join the fact table to ``dim_date``, adding ``date`` and ``year``.

        If given, ``date_filter`` is applied to ``dim_date``. The min and max matching keys are then
        collected and pushed down to the fact scan to prune row groups and year partitions.
        """
        fact_df = self._open("fact_sales")
        dates_df = self.dim_date
        join_keys = ["date_key", "year"] if self._fact_has_year else ["date_key"]
        if date_filter is not None:
            dates_df = dates_df.filter(date_filter)
            bounds = dates_df.select(
                [F.array(F.min(key), F.max(key)) for key in join_keys]
            ).first()
            for key, (lower_bound, upper_bound) in zip(join_keys, bounds, strict=True):
                fact_df = fact_df.filter(F.col(key).between(lower_bound, upper_bound))
        return fact_df.join(dates_df, join_keys).select(*FACT_COLUMNS, "date", "year")

    def _open(self, name: str) -> DataFrame:
        if name not in self._tables:
            extra_cols = (
                ("year",) if name == "fact_sales" and self._fact_has_year else ()
            )
            try:
                self._tables[name] = conform_to_schema(
                    name, self._load(name), extra_cols
                )
            except AnalysisException as error:
                if error.getCondition() not in _MISSING_TABLE_ERRORS:
                    raise
                raise SchemaError(f"table {name} is missing") from error
        return self._tables[name]


Source = Warehouse | str | os.PathLike


def parse_catalog_schema(source: Source) -> str | None:
    """Return the schema name from a ``catalog:<schema>`` source, or None for other sources."""
    if isinstance(source, str) and source.startswith(CATALOG_PREFIX):
        return source.removeprefix(CATALOG_PREFIX)
    return None


def open_warehouse(spark: SparkSession, source: Source) -> Warehouse:
    """Open a Parquet folder or ``catalog:<schema>``, or return an existing warehouse unchanged."""
    if isinstance(source, Warehouse):
        return source
    if schema := parse_catalog_schema(source):
        return Warehouse.from_catalog(spark, schema)
    return Warehouse.from_folder(spark, source)
