"""Row-level extracts from the star schema, in full or filtered by period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions import measures
from starledger.functions.periods import (
    DEFAULT_FIRST_DAY,
    DEFAULT_LAST_DAY,
    DEFAULT_YEAR,
    Day,
    in_date_range,
    in_year,
)
from starledger.operators.joins import materialize_lookup
from starledger.operators.sizing import bounded_tasks
from starledger.plans.reports.definitions import BILLING_COUNTRY, CUSTOMER_COUNTRY
from starledger.sources.warehouse import Source, open_warehouse


def all_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return all invoice lines, validated against the declared schema."""
    return open_warehouse(spark, source).fact_sales


def all_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the customer dimension, validated against the declared schema."""
    return open_warehouse(spark, source).dim_customer


def all_tracks(spark: SparkSession, source: Source) -> DataFrame:
    """Return the track dimension, validated against the declared schema."""
    return open_warehouse(spark, source).dim_track


def all_billing_locations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the billing location dimension, validated against the declared schema."""
    return open_warehouse(spark, source).dim_billing_location


def all_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return the date dimension with the invoice line count for each day."""
    warehouse = open_warehouse(spark, source)
    daily_counts_df = warehouse.fact_sales.groupBy("date_key").agg(
        measures.count_lines()
    )
    return warehouse.dim_date.join(daily_counts_df, "date_key", "left").fillna(
        0, "lines"
    )


def sold_tracks(spark: SparkSession, source: Source) -> DataFrame:
    """Return the track dimension rows referenced by at least one invoice line."""
    warehouse = open_warehouse(spark, source)
    sold_keys_df = warehouse.fact_sales.select("track_key").distinct()
    return (
        warehouse.dim_track.alias("track")
        .join(sold_keys_df, "track_key")
        .select("track.*")
    )


def lines_in_year(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the invoice lines for a calendar year, with their dates."""
    return open_warehouse(spark, source).dated_lines(in_year(year))


def lines_in_range(
    spark: SparkSession,
    source: Source,
    first_day: Day = DEFAULT_FIRST_DAY,
    last_day: Day = DEFAULT_LAST_DAY,
) -> DataFrame:
    """Return the invoice lines in an inclusive date range, with their dates."""
    return open_warehouse(spark, source).dated_lines(in_date_range(first_day, last_day))


def lines_with_track(spark: SparkSession, source: Source) -> DataFrame:
    """Return the source lines of the all-time genre and artist reports, with track attributes."""
    return open_warehouse(spark, source).join("dim_track")


def dated_lines_with_track(spark: SparkSession, source: Source) -> DataFrame:
    """Return the source lines of the yearly genre and artist reports, with date and track data."""
    return open_warehouse(spark, source).join("dim_date", "dim_track")


def lines_with_countries(spark: SparkSession, source: Source) -> DataFrame:
    """Return each invoice line's amount with its customer country and billing country.

    Each line appears exactly once. A country is null unless the join key maps to a single country.
    """
    warehouse = open_warehouse(spark, source)
    sales_df = warehouse.fact_sales
    for report in (CUSTOMER_COUNTRY, BILLING_COUNTRY):
        grouped_by_key = report.members(warehouse).groupBy(report.key)
        with bounded_tasks(report.members(warehouse)):
            countries_df = materialize_lookup(
                grouped_by_key.agg(
                    measures.single_value_or_null("country").alias(report.name)
                )
            )
        sales_df = sales_df.join(countries_df, report.key, "left")
    amount = F.col("line_total").alias("amount")
    return sales_df.select(
        "invoice_id", CUSTOMER_COUNTRY.name, BILLING_COUNTRY.name, amount
    )
