"""Dimension string normalization that emulates a case-insensitive collation in reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.text import case_insensitive_key
from starledger.plans.reports.all_time import sales_report_run
from starledger.sources.schema import DIMENSION_KEYS
from starledger.sources.scratch import materialize
from starledger.sources.warehouse import Source, Warehouse, open_warehouse


def _normalize_column_spelling(df: DataFrame, column: str) -> DataFrame:
    """Replace each value with its most frequent equivalent spelling, taking the lowest on ties."""
    most_frequent = F.min(F.struct(-F.col("count"), column))[column]
    canonical_spellings = materialize(
        df.groupBy(column)
        .count()
        .groupBy(case_insensitive_key(column).alias("_folded"))
        .agg(F.when(F.count("*") > 1, most_frequent).alias("_usual"))
        .dropna()
    )
    return (
        df.join(
            canonical_spellings,
            case_insensitive_key(column) == F.col("_folded"),
            "left",
        )
        .withColumn(column, F.coalesce("_usual", column))
        .select(*df.columns)
    )


def normalize_spellings(warehouse: Warehouse) -> Warehouse:
    """Return a warehouse whose dimension strings are normalized to a canonical spelling.

    Values that differ only in case or trailing spaces then group together in any job. Only the
    dimensions are rewritten, so the fact table is still aggregated on plain keys and strings.
    """

    def load_table(name: str) -> DataFrame:
        df = warehouse.table(name)
        for column, data_type in df.dtypes:
            if name in DIMENSION_KEYS and data_type == "string":
                df = _normalize_column_spelling(df, column)
        return df

    return Warehouse(load_table)


def sales_report_case_insensitive(spark: SparkSession, source: Source) -> DataFrame:
    """Run the four all-time reports, merging names that differ only in case or trailing spaces."""
    return sales_report_run(spark, normalize_spellings(open_warehouse(spark, source)))
