"""Column profiling for newly loaded tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from starledger.operators.joins import union_by_name
from starledger.sources.schema import SCHEMAS, STAR_TABLES
from starledger.sources.warehouse import Source, open_warehouse


def _profile_column(table: str, df: DataFrame, field: StructField) -> DataFrame:
    column = F.col(field.name)
    length = (
        F.length(column)
        if isinstance(field.dataType, StringType)
        else F.lit(None).cast("int")
    )
    return (
        df.groupBy(column)
        .agg(F.count("*").alias("copies"))
        .agg(
            F.lit(table).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.zeroifnull(F.sum("copies")).alias("row_count"),
            F.zeroifnull(F.sum(F.when(column.isNull(), F.col("copies")))).alias(
                "null_count"
            ),
            F.count(column).alias("distinct_count"),
            F.max(length).alias("max_length"),
        )
    )


def warehouse_load_check(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the star schema tables, then count rows, nulls and distinct values per column.

    Each column is profiled separately, so Parquet reads only that column and only its distinct
    values are shuffled. A single aggregation per table would expand every row once per column.
    """
    warehouse = open_warehouse(spark, source).require(*STAR_TABLES)
    return union_by_name(
        _profile_column(table, warehouse.table(table), field)
        for table in STAR_TABLES
        for field in SCHEMAS[table]
    )
