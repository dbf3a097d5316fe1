"""Standard all-time sales reports."""

from pyspark.sql import DataFrame, SparkSession

from starledger.plans.reports.definitions import (
    ARTIST,
    BILLING_COUNTRY,
    CUSTOMER,
    CUSTOMER_COUNTRY,
    GENRE,
    run_with_shared_scans,
    union_reports,
)
from starledger.sources.scratch import Target
from starledger.sources.tables import store_table
from starledger.sources.warehouse import Source, open_warehouse


def sales_by_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Return the all-time invoice count, units and amount per customer.

    Customers are grouped by business id, names and country. Surrogate keys that match on all four
    columns are merged, and an invoice that they share is counted once.
    """
    return CUSTOMER.run(open_warehouse(spark, source))


def sales_by_genre(spark: SparkSession, source: Source) -> DataFrame:
    """Return all-time units and amount per genre."""
    return GENRE.run(open_warehouse(spark, source))


def sales_by_artist(spark: SparkSession, source: Source) -> DataFrame:
    """Return all-time units and amount per artist name."""
    return ARTIST.run(open_warehouse(spark, source))


def sales_by_customer_country(spark: SparkSession, source: Source) -> DataFrame:
    """Return all-time units and amount per customer home country."""
    return CUSTOMER_COUNTRY.run(open_warehouse(spark, source))


def sales_by_billing_country(spark: SparkSession, source: Source) -> DataFrame:
    """Return all-time units and amount per invoice billing country."""
    return BILLING_COUNTRY.run(open_warehouse(spark, source))


def run_reports(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    """Return the customer, genre, artist and customer-country reports as separate DataFrames.

    All three tables are validated first, so an invalid table cannot cause partial results.
    """
    warehouse = open_warehouse(spark, source).require(
        "fact_sales", "dim_customer", "dim_track"
    )
    return run_with_shared_scans(warehouse, (CUSTOMER, GENRE, ARTIST, CUSTOMER_COUNTRY))


def sales_report_run(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Return the union of the customer, genre, artist and customer-country reports.

    If ``target`` is given, each report is also written there as a table named after the report.
    """
    reports = run_reports(spark, source)
    if target is not None:
        reports = {
            name: store_table(df, f"{target}/{name}") for name, df in reports.items()
        }
    return union_reports(reports)
