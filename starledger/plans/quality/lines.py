"""Data quality checks for invoice lines: duplicates, conflicts, outliers and unmatched refunds."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions import measures
from starledger.functions.measures import (
    EXACT_MONEY,
    has_multiple_values,
    single_value_or_null,
)
from starledger.operators.joins import as_of_join
from starledger.operators.quantiles import exact_quantiles
from starledger.operators.sizing import bounded_tasks
from starledger.sources.schema import FACT_COLUMNS
from starledger.sources.scratch import materialize
from starledger.sources.warehouse import Source, open_warehouse

_HEADER_COLUMNS = ("customer_key", "date_key", "billing_location_key")


def duplicate_fact_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate fact rows and the amount by which they may overstate sales.

    The fact table has no line id, so a duplicate can be a real sale. No rows are removed.
    """
    excess_amount = F.col("line_total") * (F.col("copies") - 1)
    lines = open_warehouse(spark, source).fact_sales
    line_counts = lines.groupBy(*FACT_COLUMNS).agg(F.count("*").alias("copies"))
    with bounded_tasks(lines):
        duplicates = materialize(line_counts.filter(F.col("copies") > 1))
    return duplicates.withColumn("excess_amount", excess_amount.cast(EXACT_MONEY))


def invoice_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild invoice headers and totals from their lines, flagging conflicting header values.

    The customer, date and billing location keys are each null unless the invoice's lines have
    exactly one distinct value for that key.
    """
    conflict_flags = F.array(*(has_multiple_values(name) for name in _HEADER_COLUMNS))
    lines_by_invoice = open_warehouse(spark, source).fact_sales.groupBy("invoice_id")
    headers = lines_by_invoice.agg(
        *(single_value_or_null(name).alias(name) for name in _HEADER_COLUMNS),
        F.array_contains(conflict_flags, True).alias("conflicting"),
        measures.count_lines(),
        measures.units(),
        measures.amount(),
    )
    # Count distinct tracks separately to avoid shuffling the other aggregates once per track.
    track_counts = lines_by_invoice.agg(F.count_distinct("track_key").alias("tracks"))
    return headers.join(track_counts, "invoice_id").select(
        "invoice_id",
        *_HEADER_COLUMNS,
        "conflicting",
        "lines",
        "tracks",
        "units",
        "amount",
    )


def unit_price_outliers(
    spark: SparkSession, source: Source, factor: float = 5
) -> DataFrame:
    """Find lines priced more than ``factor`` times above or below their track's median unit price.

    Uses the exact lower median over lines, not weighted by quantity.
    """
    quantity = F.col("quantity")
    line_total = F.col("line_total")
    # Most lines have a quantity of one and can skip the expensive decimal division.
    unit_price = F.when(
        quantity > 1, (line_total / quantity).cast("decimal(18,4)")
    ).otherwise(line_total)
    priced_lines = (
        open_warehouse(spark, source)
        .fact_sales.select("invoice_id", "track_key", "quantity", "line_total")
        .filter(F.col("track_key").isNotNull() & (quantity > 0) & (line_total > 0))
        .withColumn("unit_price", unit_price)
    )
    medians = exact_quantiles(
        priced_lines, ["track_key"], "unit_price", {"median_price": Fraction(1, 2)}
    )
    threshold = Fraction(str(factor))
    price_cols = ("unit_price", "median_price")
    return (
        priced_lines.join(
            materialize(medians.select("track_key", "median_price")), "track_key"
        )
        .filter(
            F.greatest(*price_cols) * threshold.denominator
            > F.least(*price_cols) * threshold.numerator
        )
        .select(*priced_lines.columns, "median_price")
    )


def match_refunds_to_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Match each refund to the customer's latest purchase of that track on or before its date.

    Same-day ties are broken by the highest invoice id. The match is null for a refund that has
    no date or no prior purchase.
    """
    warehouse = open_warehouse(spark, source)
    join_keys = ["customer_key", "track_key"]
    refunds = warehouse.fact_sales.filter(F.col("quantity") < 0).join(
        warehouse.dim_date, "date_key", "left"
    )
    refund_keys = materialize(refunds.select(*join_keys, "date").dropna().distinct())
    sales = (
        warehouse.dated_lines()
        .filter(F.col("quantity") > 0)
        .groupBy(*join_keys, "date")
        .agg(F.max("invoice_id").alias("sale_invoice_id"))
        .join(refund_keys, join_keys, "semi")
        .withColumn("sale_date", F.col("date"))
    )
    return refunds.join(
        as_of_join(refund_keys, sales, join_keys, "date"), [*join_keys, "date"], "left"
    ).select(
        "invoice_id",
        *join_keys,
        "quantity",
        "line_total",
        F.col("date").alias("refund_date"),
        "sale_invoice_id",
        "sale_date",
        F.datediff("date", "sale_date").alias("days_after"),
    )
