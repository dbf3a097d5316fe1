"""Audit orphan and duplicate keys and their impact on report totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions import measures
from starledger.functions.measures import EXACT_MONEY, zero_if_null
from starledger.operators.joins import null_safe_join, union_by_name
from starledger.operators.totals import roll_up, totals_by
from starledger.plans.reports.definitions import REPORTS, Report
from starledger.sources.schema import DIMENSION_KEYS
from starledger.sources.scratch import materialize
from starledger.sources.warehouse import Source, Warehouse, open_warehouse

# Maps each column that should uniquely identify a row to its dimension table.
_IDENTIFIER_DIMENSIONS = {
    "customer_key": "dim_customer",
    "customer_id": "dim_customer",
    "track_key": "dim_track",
    "billing_location_key": "dim_billing_location",
}


def _reconcile_totals(
    warehouse: Warehouse, report: Report, totals: DataFrame
) -> DataFrame:
    """Sum the per-key totals a report's join drops, and those it keeps, unrounded and rounded."""
    members = report.members(warehouse).withColumn("known", F.lit(True))
    joined = totals.join(members, report.key, "left")
    is_matched = F.col("known").isNotNull()
    amount = F.col("amount")
    return roll_up(joined, "known", *report.columns).agg(
        F.lit(report.name).alias("report"),
        zero_if_null(F.sum(F.when(~is_matched, amount))).alias("dropped_amount"),
        zero_if_null(F.sum(F.when(is_matched, amount))).alias("joined_amount"),
        zero_if_null(F.sum(F.when(is_matched, F.round(amount, 2)))).alias(
            "report_amount"
        ),
    )


def report_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile report totals to the fact table, itemizing dropped rows, fan-out and rounding."""
    warehouse = open_warehouse(spark, source)
    join_keys = {report.key for report in REPORTS.values()}
    totals = {
        key: materialize(totals_by(warehouse.fact_sales, key)) for key in join_keys
    }
    fact_amount = totals["track_key"].agg(zero_if_null(F.sum("amount"))).scalar()
    fan_out_amount = F.col("joined_amount") - (
        F.col("fact_amount") - F.col("dropped_amount")
    )
    rounding_amount = F.col("report_amount") - F.col("joined_amount")
    return (
        union_by_name(
            _reconcile_totals(warehouse, report, totals[report.key])
            for report in REPORTS.values()
        )
        .withColumn("fact_amount", fact_amount)
        .select(
            "report",
            "fact_amount",
            "dropped_amount",
            fan_out_amount.cast(EXACT_MONEY).alias("multiplied_amount"),
            rounding_amount.cast(EXACT_MONEY).alias("rounding_amount"),
            "report_amount",
        )
    )


def find_orphan_keys(warehouse: Warehouse, dimension: str) -> DataFrame:
    """Return fact keys missing from a dimension, deduplicating them before the anti join."""
    key = DIMENSION_KEYS[dimension]
    return (
        warehouse.fact_sales.select(key)
        .distinct()
        .join(warehouse.table(dimension), key, "anti")
    )


def orphan_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return fact keys with no matching dimension row, including nulls, and the affected sales.

    Orphan keys are materialized first so Spark can avoid a shuffle join when there are few of them.
    """
    warehouse = open_warehouse(spark, source)

    def get_orphan_lines(dimension: str, key: str) -> DataFrame:
        orphan_keys = materialize(find_orphan_keys(warehouse, dimension))
        return null_safe_join(warehouse.fact_sales, orphan_keys, [key], "semi").select(
            F.lit(dimension).alias("dimension"),
            F.col(key).alias("key_value"),
            "invoice_id",
            "quantity",
            "line_total",
        )

    orphan_lines = union_by_name(
        get_orphan_lines(dimension, key) for dimension, key in DIMENSION_KEYS.items()
    )
    return orphan_lines.groupBy("dimension", "key_value").agg(
        measures.count_lines(),
        measures.count_distinct_invoices(),
        measures.units(),
        measures.amount(),
    )


def _find_duplicate_keys(
    warehouse: Warehouse, column: str, dimension: str
) -> DataFrame:
    dim_table = warehouse.table(dimension)
    key = DIMENSION_KEYS[dimension]
    variants = (
        dim_table.filter(F.col(column).isNotNull()).groupBy(*dim_table.columns).count()
    )
    key_counts = variants.groupBy(F.col(column).alias("key_value"), key).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("variants")
    )
    return (
        key_counts.join(totals_by(warehouse.fact_sales, key), key, "left")
        .groupBy(F.lit(column).alias("key_column"), "key_value")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("variants").alias("variants"),
            F.zeroifnull(F.sum("lines")).alias("fact_lines"),
        )
        .filter(F.col("row_count") > 1)
    )


def dimension_key_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate dimension keys, which fan out sales, and duplicate IDs, which break lookups.

    ``variants`` is 1 for exact duplicates; ``fact_lines`` counts the lines that reference the rows.
    """
    warehouse = open_warehouse(spark, source)
    return union_by_name(
        _find_duplicate_keys(warehouse, column, dimension)
        for column, dimension in _IDENTIFIER_DIMENSIONS.items()
    )
