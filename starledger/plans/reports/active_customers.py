"""All-time totals for customers who were active in a period."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions import measures
from starledger.functions.periods import (
    DEFAULT_FIRST_DAY,
    DEFAULT_LAST_DAY,
    Day,
    in_date_range,
)
from starledger.operators.joins import with_match_count
from starledger.operators.ranking import ranking_order, with_position
from starledger.plans.reports.customer_ids import fail_on_ambiguous
from starledger.plans.reports.definitions import CUSTOMER
from starledger.sources.scratch import Target, materialize, resolve_output_folder
from starledger.sources.tables import store_table
from starledger.sources.warehouse import Source, Warehouse, open_warehouse


class ActiveCustomers(NamedTuple):
    """The customer ranking and the ambiguous ids with sales that were excluded from it."""

    ranking: DataFrame
    set_aside: DataFrame


def _aggregate_by_customer_key(
    warehouse: Warehouse, first_day: Day, last_day: Day
) -> DataFrame:
    """Compute all-time and in-period measures per customer key in a single fact table scan."""
    period_dates = warehouse.dim_date.filter(in_date_range(first_day, last_day))
    in_period = F.col("date").isNotNull()
    return (
        warehouse.fact_sales.join(period_dates, "date_key", "left")
        .groupBy("customer_key")
        .agg(
            measures.count_distinct_invoices(),
            measures.units(),
            measures.amount(),
            F.bool_or(in_period).alias("active"),
            measures.amount(where=in_period).alias("period_amount"),
        )
    )


def rank_active_customers(
    warehouse: Warehouse,
    first_day: Day,
    last_day: Day,
    set_aside_ambiguous: bool = False,
) -> ActiveCustomers:
    """Rank customers with an invoice line in the period by their spend in that period.

    The period only filters and orders the customers; the returned measures are all-time totals.
    An id with sales and multiple dimension rows raises ``AmbiguousCustomerError`` unless
    ``set_aside_ambiguous`` is true.
    """
    customers = with_match_count(
        warehouse.dim_customer, warehouse.dim_customer, "customer_id"
    )
    totals = _aggregate_by_customer_key(warehouse, first_day, last_day)
    customer_totals = materialize(customers.join(totals, "customer_key"))
    ambiguous_ids = (
        customer_totals.filter(F.col("matches") > 1)
        .select("customer_id", "matches")
        .distinct()
    )
    if not set_aside_ambiguous:
        fail_on_ambiguous(ambiguous_ids)
    active = customer_totals.filter(F.col("active") & (F.col("matches") == 1)).select(
        *CUSTOMER.columns, "invoices", "units", "amount", "period_amount"
    )
    ranking = with_position(
        CUSTOMER.present(active), ranking_order("period_amount", "customer_id")
    )
    return ActiveCustomers(ranking.drop("period_amount"), ambiguous_ids)


def customers_active_in_period(
    spark: SparkSession,
    source: Source,
    first_day: Day = DEFAULT_FIRST_DAY,
    last_day: Day = DEFAULT_LAST_DAY,
    set_aside_ambiguous: bool = False,
    target: Target = None,
) -> DataFrame:
    """Return all-time totals for customers active in a date range, ranked by spend in that range.

    An ambiguous customer id with sales raises an error. With ``set_aside_ambiguous``, such ids
    are excluded instead and written to the ``set_aside`` table under ``target``.
    """
    warehouse = open_warehouse(spark, source)
    result = rank_active_customers(warehouse, first_day, last_day, set_aside_ambiguous)
    store_table(
        result.set_aside,
        f"{resolve_output_folder(spark, target, 'active-customers')}/set_aside",
    )
    return result.ranking


def unambiguous_active_customers(
    spark: SparkSession,
    source: Source,
    first_day: Day = DEFAULT_FIRST_DAY,
    last_day: Day = DEFAULT_LAST_DAY,
    target: Target = None,
) -> DataFrame:
    """Return the customers active in a period, quarantining ambiguous ids under ``target``."""
    return customers_active_in_period(
        spark, source, first_day, last_day, set_aside_ambiguous=True, target=target
    )
