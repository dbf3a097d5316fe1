"""Approximate aggregations using sketches with bounded size and known error."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions import measures
from starledger.plans.reports.definitions import GENRE
from starledger.sources.scratch import Target, materialize, resolve_output_folder
from starledger.sources.tables import store_table
from starledger.sources.warehouse import Source, Warehouse, open_warehouse

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_BUYER_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Partition limit: each partition yields one sketch per year, and one task merges a year's sketches.
_MAX_QUANTILE_SKETCHES = 8192
_PERCENTILES = (10, 25, 50, 75, 90, 99)
# A frequent-items sketch of capacity m over N lines has a per-track count error below 3.5 N / m.
_CANDIDATES_PER_RESULT = 24
# Per-task sketches are first merged into this many groups so no single task receives them all.
_MERGE_GROUPS = 256


def build_monthly_buyer_sketches(warehouse: Warehouse) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of buyers per genre and ``month``."""
    return (
        warehouse.dated_lines()
        .filter(measures.is_purchase())
        .join(GENRE.members(warehouse).distinct(), "track_key")
        .groupBy("genre_name", F.trunc("date", "month").alias("month"))
        .agg(F.hll_sketch_agg("customer_key", _BUYER_SKETCH_BITS).alias("sketch"))
    )


def estimate_buyers_from_sketches(sketches_df: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct buyers per genre by month, year and all time."""
    period_starts = {
        "month": F.col("month"),
        "year": F.trunc("month", "year"),
        "all": F.lit(None).cast("date"),
    }
    rollup_levels = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches_df.select("genre_name", "sketch", F.inline(F.array(*rollup_levels)))
        .groupBy("genre_name", "grain", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"))
    )


def approx_buyers_rollup(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Estimate distinct buyers per genre by month, year and all time.

    Distinct counts are not additive, but sketches can be merged. Monthly sketches are written to
    ``buyer_sketches`` under ``target``, and all estimates are computed from that table.
    """
    sketches_df = build_monthly_buyer_sketches(open_warehouse(spark, source))
    output_folder = resolve_output_folder(spark, target, "buyers")
    return estimate_buyers_from_sketches(
        store_table(sketches_df, f"{output_folder}/buyer_sketches")
    )


def approx_invoice_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate six percentiles of invoice value per year, with a rank error of at most 0.05%.

    The sketch uses floating point, so estimates are joined back to recover exact invoice amounts.
    """
    invoice_totals_df = materialize(
        open_warehouse(spark, source)
        .dated_lines()
        .filter(F.col("invoice_id").isNotNull() & F.col("line_total").isNotNull())
        .groupBy("year", "invoice_id")
        .agg(measures.amount())
        .drop("invoice_id")
    ).withColumn("estimate", F.col("amount").cast("double"))
    probabilities = [percentile / 100 for percentile in _PERCENTILES]
    estimates_df = materialize(
        invoice_totals_df.coalesce(_MAX_QUANTILE_SKETCHES)
        .groupBy("year")
        .agg(
            F.count("*").alias("invoices"),
            F.percentile_approx("estimate", probabilities, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select(
            "year", "invoices", F.posexplode("estimates").alias("index", "estimate")
        )
        .withColumn("percentile", F.lit(list(_PERCENTILES))[F.col("index")])
    )
    return (
        invoice_totals_df.join(estimates_df, ["year", "estimate"])
        .groupBy("year", "percentile", "invoices")
        .agg(F.min("amount").alias("invoice_value"))
    )


def approx_best_selling_tracks(
    spark: SparkSession, source: Source, min_share: float = 0.001
) -> DataFrame:
    """Find tracks on at least ``min_share`` of all purchase lines in a single fact table scan.

    Only sketches are shuffled. Counts are never underestimated and their error is below a fifth of
    the threshold, so there are no false negatives, but tracks just below it may be included.
    """
    top_k = math.ceil(1 / min_share)
    capacity = F.lit(_CANDIDATES_PER_RESULT * top_k)
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("track_key"), capacity
    )
    merged_sketch = F.call_function("approx_top_k_combine", F.col("sketch"), capacity)
    top_tracks = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * top_k)
    )
    return (
        open_warehouse(spark, source)
        .fact_sales.filter(F.col("track_key").isNotNull() & (F.col("quantity") > 0))
        .select(
            "track_key", (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(partial_sketch.alias("sketch"), measures.count_lines())
        # Group by a constant so empty input yields no rows; combining zero sketches would fail.
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("lines").alias("total_lines"))
        .select(
            F.inline(top_tracks).alias("track_key", "estimated_lines"), "total_lines"
        )
        .filter(F.col("estimated_lines") * top_k >= F.col("total_lines"))
    )
