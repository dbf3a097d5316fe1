"""Frequent itemset mining for genres that are purchased together."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.plans.reports.definitions import GENRE
from starledger.sources.scratch import materialize
from starledger.sources.warehouse import Source, open_warehouse


def frequent_genre_sets(
    spark: SparkSession, source: Source, min_support: float = 0.005
) -> DataFrame:
    """Find candidate bundles: genre sets that appear on at least ``min_support`` of all invoices.

    Baskets are deduplicated, so their size is bounded by the genre count even for large invoices.
    """
    warehouse = open_warehouse(spark, source)
    baskets_df = materialize(
        warehouse.fact_sales.filter(
            F.col("invoice_id").isNotNull() & (F.col("quantity") > 0)
        )
        .join(GENRE.members(warehouse).dropna().distinct(), "track_key")
        .groupBy("invoice_id")
        .agg(F.collect_set("genre_name").alias("items"))
        .select("items")
    )
    basket_count = baskets_df.count()
    if basket_count:
        # Subtract 0.5 from the minimum count so floating-point error cannot shift the threshold.
        min_count = max(math.ceil(Fraction(str(min_support)) * basket_count), 1)
        itemsets_df = (
            FPGrowth(minSupport=(min_count - 0.5) / basket_count)
            .fit(baskets_df)
            .freqItemsets
        )
    else:
        itemsets_df = baskets_df.withColumn("freq", F.lit(0).cast("long"))
    return itemsets_df.select(
        F.sort_array("items").alias("genres"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("baskets"),
        F.try_divide("freq", F.lit(basket_count)).alias("support"),
    )
