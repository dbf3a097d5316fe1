"""Customer spend within a date range, optionally joined to all-time totals."""

from pyspark.sql import DataFrame, SparkSession

from starledger.functions import measures
from starledger.functions.periods import (
    DEFAULT_FIRST_DAY,
    DEFAULT_LAST_DAY,
    Day,
    in_date_range,
)
from starledger.operators.ranking import ranking_order
from starledger.plans.reports.customer_ids import with_customer_key
from starledger.plans.reports.definitions import CUSTOMER
from starledger.sources.warehouse import Source, open_warehouse


def period_spend_per_customer(
    spark: SparkSession,
    source: Source,
    first_day: Day = DEFAULT_FIRST_DAY,
    last_day: Day = DEFAULT_LAST_DAY,
) -> DataFrame:
    """Return the unrounded spend in a date range for each customer key with sales in that range."""
    sales_df = open_warehouse(spark, source).dated_lines(
        in_date_range(first_day, last_day)
    )
    return sales_df.groupBy("customer_key").agg(
        measures.amount().alias("period_amount")
    )


def customer_report_with_period_spend(
    spark: SparkSession,
    source: Source,
    first_day: Day = DEFAULT_FIRST_DAY,
    last_day: Day = DEFAULT_LAST_DAY,
) -> DataFrame:
    """Return the all-time customer report for a period's buyers, with their spend in that period.

    Customers with a null or ambiguous ID cannot be joined to their sales and are excluded.
    """
    warehouse = open_warehouse(spark, source)
    report_df = CUSTOMER.run(warehouse)
    keyed_report_df = with_customer_key(
        report_df, warehouse.dim_customer, mark_ambiguous=True
    )
    spend_df = period_spend_per_customer(spark, warehouse, first_day, last_day)
    return keyed_report_df.join(spend_df, "customer_key").select(
        *report_df.columns, "period_amount"
    )


def customers_by_period_spend(
    spark: SparkSession,
    source: Source,
    first_day: Day = DEFAULT_FIRST_DAY,
    last_day: Day = DEFAULT_LAST_DAY,
) -> DataFrame:
    """Return a contact list of a period's buyers by descending spend, without exposing amounts."""
    warehouse = open_warehouse(spark, source)
    customers_df = warehouse.dim_customer.distinct()
    spend_df = period_spend_per_customer(spark, warehouse, first_day, last_day)
    return (
        customers_df.join(spend_df, "customer_key")
        .orderBy(ranking_order("period_amount", *customers_df.columns))
        .drop("period_amount")
    )
