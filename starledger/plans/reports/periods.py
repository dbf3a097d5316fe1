"""Reports filtered to a year or a date range."""

from pyspark.sql import Column, DataFrame, SparkSession

from starledger.functions.periods import (
    DEFAULT_FIRST_DAY,
    DEFAULT_FIRST_KEY,
    DEFAULT_LAST_DAY,
    DEFAULT_LAST_KEY,
    DEFAULT_YEAR,
    Day,
    in_date_range,
    in_year,
)
from starledger.operators.ranking import ranking_order
from starledger.plans.reports.definitions import (
    ARTIST,
    BILLING_COUNTRY,
    GENRE,
    REPORTS,
    Report,
    run_with_shared_scans,
    union_reports,
)
from starledger.sources.warehouse import Source, Warehouse, open_warehouse


def _compute_period_revenue(
    warehouse: Warehouse, report: Report, date_filter: Column
) -> DataFrame:
    totals = report.totals(warehouse, warehouse.dated_lines(date_filter))
    return totals.select(report.label, "amount").orderBy(
        ranking_order("amount", report.label)
    )


def genre_sales_in_year(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the unrounded amount per genre for a calendar year, highest first."""
    return _compute_period_revenue(open_warehouse(spark, source), GENRE, in_year(year))


def artist_sales_in_year(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the unrounded amount per artist for a calendar year, highest first."""
    return _compute_period_revenue(open_warehouse(spark, source), ARTIST, in_year(year))


def billing_country_sales_in_range(
    spark: SparkSession,
    source: Source,
    first_day: Day = DEFAULT_FIRST_DAY,
    last_day: Day = DEFAULT_LAST_DAY,
) -> DataFrame:
    """Return the unrounded amount per billing country for a date range, highest first."""
    return _compute_period_revenue(
        open_warehouse(spark, source),
        BILLING_COUNTRY,
        in_date_range(first_day, last_day),
    )


def sales_in_period(
    spark: SparkSession,
    source: Source,
    first_key: int | None = DEFAULT_FIRST_KEY,
    last_key: int | None = DEFAULT_LAST_KEY,
) -> DataFrame:
    """Return the union of the five reports, with every measure limited to a date key range.

    The ``yyyymmdd`` bounds filter the fact table's date key without joining the date dimension.
    None leaves that end unbounded, so passing None for both gives the all-time reports.
    """
    period_warehouse = open_warehouse(spark, source).between(first_key, last_key)
    return union_reports(run_with_shared_scans(period_warehouse, REPORTS.values()))


def sales_detail_in_range(
    spark: SparkSession,
    source: Source,
    first_day: Day = DEFAULT_FIRST_DAY,
    last_day: Day = DEFAULT_LAST_DAY,
) -> DataFrame:
    """Return invoice lines in a date range, enriched with customer, track and country attributes.

    Lines with an unmatched customer, track or billing location are kept, with those attributes
    null. Nothing can be pre-aggregated here, so adaptive query execution handles skewed keys.
    """
    warehouse = open_warehouse(spark, source)
    customers = warehouse.dim_customer.withColumnRenamed("country", "customer_country")
    billing_locations = warehouse.dim_billing_location.withColumnRenamed(
        "country", "billing_country"
    )
    return (
        warehouse.dated_lines(in_date_range(first_day, last_day))
        .join(billing_locations, "billing_location_key", "left")
        .join(warehouse.dim_track, "track_key", "left")
        .join(customers, "customer_key", "left")
        .select(
            "invoice_id",
            "date",
            *customers.columns,
            *warehouse.dim_track.columns,
            "billing_country",
            "quantity",
            "line_total",
        )
    )
