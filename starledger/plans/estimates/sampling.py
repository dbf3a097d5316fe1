"""Deterministic invoice-level sampling for low-cost exploratory queries."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions import measures
from starledger.operators.joins import union_by_name
from starledger.plans.reports.definitions import GENRE
from starledger.sources.scratch import Target, resolve_output_folder
from starledger.sources.tables import store_table
from starledger.sources.warehouse import Source, open_warehouse

_SAMPLE_HASH_BITS = 53


def sample_invoices(sales_df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each invoice with probability ``fraction``, keeping all of its lines.

    Sampling is based on a hash of the seed and invoice ID, so it requires no shuffle and is
    unaffected by row order or task retries.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction}")
    invoice_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "invoice_id"), 64 - _SAMPLE_HASH_BITS
    )
    return sales_df.filter(
        F.col("invoice_id").isNotNull()
        & (invoice_hash < int(fraction * 2**_SAMPLE_HASH_BITS))
    )


def sampled_genre_sales(
    spark: SparkSession,
    source: Source,
    fraction: float = 0.1,
    seed: int = 0,
    target: Target = None,
) -> DataFrame:
    """Estimate sales per genre from a sample of invoices.

    Writes the sample to ``sampled_sales`` under ``target`` and scales the totals by
    ``1 / fraction``. Genres missing from the sample are reported as zero.
    """
    warehouse = open_warehouse(spark, source).require("fact_sales", "dim_track")
    sample_df = store_table(
        sample_invoices(warehouse.fact_sales, fraction, seed),
        f"{resolve_output_folder(spark, target, 'sample')}/sampled_sales",
    )
    invoice_totals_df = GENRE.fine_totals(warehouse, sample_df, "invoice_id")
    all_genres_df = warehouse.dim_track.select("genre_name")
    estimated_amount = measures.exact_sum("amount") / F.lit(Decimal(str(fraction)))
    return (
        union_by_name([invoice_totals_df, all_genres_df])
        .groupBy("genre_name")
        .agg(
            F.count_distinct("invoice_id").alias("sampled_invoices"),
            measures.zero_if_null(estimated_amount).alias("estimated_amount"),
        )
    )
