"""Extend the date dimension to cover the dates in the sales fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions import measures
from starledger.functions.periods import key_to_date, date_to_key
from starledger.operators.joins import union_by_name
from starledger.sources.scratch import Target, materialize, resolve_output_folder
from starledger.sources.tables import store_table
from starledger.sources.warehouse import Source, open_warehouse


def build_calendar(years_df: DataFrame) -> DataFrame:
    """Generate a date dimension row for every day of each ``year``."""
    dates = F.sequence(
        F.make_date("year", F.lit(1), F.lit(1)),
        F.make_date("year", F.lit(12), F.lit(31)),
    )
    return years_df.select(F.explode(dates).alias("date"), "year").select(
        date_to_key("date").alias("date_key"), "date", "year"
    )


def extend_calendar(
    spark: SparkSession,
    source: Source,
    first_year: int = 2000,
    last_year: int = 2099,
    target: Target = None,
) -> DataFrame:
    """Backfill missing dates for every year with sales so period reports do not drop those sales.

    Date keys that are invalid or outside the allowed years are ignored. Existing rows are unchanged.
    Writes ``dim_date`` under ``target``, with an ``added`` flag and each day's invoice line count.
    """
    warehouse = open_warehouse(spark, source)
    calendar_df = warehouse.dim_date
    daily_counts_df = materialize(
        warehouse.fact_sales.groupBy("date_key").agg(measures.count_lines())
    )
    years_df = (
        daily_counts_df.select(F.year(key_to_date(F.col("date_key"))).alias("year"))
        .filter(F.col("year").between(first_year, last_year))
        .distinct()
    )
    missing_dates_df = (
        build_calendar(years_df)
        .join(calendar_df, "date_key", "anti")
        .join(calendar_df, "date", "anti")
    )
    extended_df = union_by_name(
        [
            calendar_df.withColumn("added", F.lit(False)),
            missing_dates_df.withColumn("added", F.lit(True)),
        ]
    )
    return store_table(
        extended_df.join(daily_counts_df, "date_key", "left").fillna(0, "lines"),
        f"{resolve_output_folder(spark, target, 'calendar')}/dim_date",
    )
