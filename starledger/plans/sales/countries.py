"""Sales analysis by customer and billing country."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions.measures import exact_sum, safe_divide
from starledger.operators.joins import as_of_join
from starledger.operators.quantiles import exact_quantiles
from starledger.operators.ranking import ranking_order, top_per_group
from starledger.operators.sizing import bounded_tasks
from starledger.operators.totals import roll_up, totals_by, weighted_join
from starledger.plans.reports.definitions import (
    ARTIST,
    BILLING_COUNTRY,
    CUSTOMER_COUNTRY,
)
from starledger.sources.scratch import materialize
from starledger.sources.warehouse import Source, open_warehouse

_INVOICE_QUANTILES = {
    "p50": Fraction(50, 100),
    "p90": Fraction(90, 100),
    "p99": Fraction(99, 100),
    "max_value": Fraction(1),
}


def cross_border_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales by customer and billing country, showing where those two reports differ.

    ``share`` is the country pair's fraction of the customer country's total spend.
    """
    warehouse = open_warehouse(spark, source)
    customer_country = F.col("customer_country")
    billing_country = F.col("billing_country")
    totals = totals_by(
        warehouse.fact_sales, "invoice_id", "customer_key", "billing_location_key"
    )
    for report in (CUSTOMER_COUNTRY, BILLING_COUNTRY):
        totals = report.attach(warehouse, totals).withColumnRenamed(
            "country", report.name
        )
    return roll_up(
        totals, customer_country, billing_country, count_invoices=True
    ).select(
        customer_country,
        billing_country,
        (customer_country != billing_country).alias("abroad"),
        "invoices",
        "units",
        "amount",
        safe_divide(
            "amount", F.sum("amount").over(Window.partitionBy(customer_country))
        ).alias("share"),
    )


def _get_daily_country_updates(updates: DataFrame) -> DataFrame:
    """Return the latest country update per customer and effective date.

    An update takes effect at the first midnight at or after ``changed_at``.
    """
    change_date = F.col("changed_at").cast("date")
    at_midnight = F.col("changed_at") == change_date.cast("timestamp_ntz")
    effective_date = F.when(at_midnight, change_date).otherwise(
        F.date_add(change_date, 1)
    )
    return updates.groupBy("customer_id", effective_date.alias("date")).agg(
        F.max(F.struct("changed_at", "update_id", "country")).alias("edit")
    )


def sales_by_country_at_sale_time(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate yearly sales by the customer's country as of the start of the sale date.

    Before a customer's first update, the registered country applies. ``moved_lines`` counts the
    lines that the customer-country report attributes to a different country.
    """
    warehouse = open_warehouse(spark, source)
    key_totals = totals_by(warehouse.dated_lines(), "customer_key", "date", "year")
    customers = warehouse.dim_customer.select("customer_key", "customer_id", "country")
    daily_totals = roll_up(
        weighted_join(key_totals, customers, "customer_key"),
        "customer_id",
        F.col("country").alias("registered"),
        "date",
        "year",
    )
    country_updates = _get_daily_country_updates(warehouse.table("customer_updates"))
    country = F.when(F.col("edit").isNull(), F.col("registered")).otherwise(
        F.col("edit.country")
    )
    is_registered_country = F.col("country").eqNullSafe(F.col("registered"))
    return (
        as_of_join(daily_totals, country_updates, ["customer_id"], "date")
        .withColumn("country", country)
        .groupBy("year", "country")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum(F.when(is_registered_country, 0).otherwise(F.col("lines"))).alias(
                "moved_lines"
            ),
            F.sum("units").alias("units"),
            exact_sum("amount").alias("amount"),
        )
    )


def top_artists_by_country_year(
    spark: SparkSession, source: Source, size: int = 10
) -> DataFrame:
    """Return the top artists by revenue per billing country and year, excluding null names."""
    warehouse = open_warehouse(spark, source)
    lines = BILLING_COUNTRY.attach(warehouse, warehouse.dated_lines())
    totals = ARTIST.fine_totals(warehouse, lines, "country", "year").dropna(
        subset="artist_name"
    )
    group_cols = ["country", "year"]
    order = ranking_order("amount", "artist_name")
    # A group's overall top N is a subset of its per-partition top N, so materialize only those.
    with_partition_id = totals.withColumn("task", F.spark_partition_id())
    with bounded_tasks(warehouse.fact_sales):
        candidates = materialize(
            top_per_group(with_partition_id, [*group_cols, "task"], order, size)
        )
    top_artists = top_per_group(candidates, group_cols, order, size)
    return top_artists.select(
        "country", "year", "position", "artist_name", "units", "amount"
    )


def invoice_value_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact mean, median and upper percentiles of invoice value per billing country.

    An invoice that spans two countries is counted in each, using only that country's lines.
    """
    warehouse = open_warehouse(spark, source)
    lines = warehouse.fact_sales.filter(
        F.col("invoice_id").isNotNull() & F.col("line_total").isNotNull()
    )
    invoice_values = BILLING_COUNTRY.totals(warehouse, lines, "invoice_id")
    return exact_quantiles(
        invoice_values, ["country"], "amount", _INVOICE_QUANTILES
    ).select(
        "country",
        F.col("value_count").alias("invoices"),
        safe_divide("value_sum", "value_count").alias("mean_value"),
        *_INVOICE_QUANTILES,
    )
