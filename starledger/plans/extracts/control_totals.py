"""Fine-grained control totals for report reconciliation and downstream systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions import measures
from starledger.functions.periods import (
    DEFAULT_FIRST_DAY,
    DEFAULT_LAST_DAY,
    Day,
    in_date_range,
)
from starledger.operators.ranking import ranking_order
from starledger.plans.reports.definitions import CUSTOMER, GENRE
from starledger.sources.warehouse import Source, open_warehouse


def lines_per_genre(spark: SparkSession, source: Source) -> DataFrame:
    """Return the invoice line count for each row of the genre report."""
    warehouse = open_warehouse(spark, source)
    return GENRE.totals(warehouse, warehouse.fact_sales).select("genre_name", "lines")


def lines_per_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Return the invoice line count for each row of the customer report."""
    warehouse = open_warehouse(spark, source)
    return CUSTOMER.totals(warehouse, warehouse.fact_sales).select(
        *CUSTOMER.columns, "lines"
    )


def units_per_track(spark: SparkSession, source: Source) -> DataFrame:
    """Return units sold per track key, net of refunds."""
    return (
        open_warehouse(spark, source)
        .fact_sales.groupBy("track_key")
        .agg(measures.units())
    )


def amount_per_billing_location(spark: SparkSession, source: Source) -> DataFrame:
    """Return the unrounded sales amount per billing location key."""
    sales_df = open_warehouse(spark, source).fact_sales
    return sales_df.groupBy("billing_location_key").agg(measures.amount())


def invoices_per_day(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact invoice count and units sold per date key."""
    sales_df = open_warehouse(spark, source).fact_sales
    return sales_df.groupBy("date_key").agg(
        measures.count_distinct_invoices(), measures.units()
    )


def amount_per_day(
    spark: SparkSession,
    source: Source,
    first_day: Day = DEFAULT_FIRST_DAY,
    last_day: Day = DEFAULT_LAST_DAY,
) -> DataFrame:
    """Return the unrounded amount per day with sales in a date range. Bounds may be ISO strings."""
    sales_df = open_warehouse(spark, source).dated_lines(
        in_date_range(first_day, last_day)
    )
    return sales_df.groupBy("date").agg(measures.amount())


def payable_per_invoice(spark: SparkSession, source: Source) -> DataFrame:
    """Return each invoice's exact amount and its payable amount rounded to cents."""
    sales_df = open_warehouse(spark, source).fact_sales.filter(
        F.col("invoice_id").isNotNull()
    )
    totals_df = sales_df.groupBy("invoice_id").agg(measures.amount())
    return totals_df.withColumn("payable", measures.round_money("amount"))


def tracks_by_amount(spark: SparkSession, source: Source) -> DataFrame:
    """Return the unrounded sales amount per sold track key, in descending order."""
    totals_df = (
        open_warehouse(spark, source)
        .fact_sales.groupBy("track_key")
        .agg(measures.amount())
    )
    return totals_df.orderBy(ranking_order("amount", "track_key"))
