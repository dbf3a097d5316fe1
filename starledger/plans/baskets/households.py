"""Group customer accounts into households by shared billing address."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions import measures
from starledger.operators.components import connected_components, build_star_edges
from starledger.sources.scratch import materialize
from starledger.sources.warehouse import Source, open_warehouse


def billing_households(
    spark: SparkSession, source: Source, min_invoices: int = 2
) -> DataFrame:
    """Find households as connected components of customers who share billing addresses.

    A customer is linked to an address if they have at least ``min_invoices`` invoices there. The
    household key is the lowest customer key. Unlinked customers form single-member households.
    """
    address_usage_df = materialize(
        open_warehouse(spark, source)
        .fact_sales.filter(F.col("customer_key").isNotNull())
        .groupBy(F.col("customer_key").alias("node"), "billing_location_key")
        .agg(measures.count_distinct_invoices())
    )
    frequent_addresses_df = address_usage_df.filter(F.col("invoices") >= min_invoices)
    edges_df = build_star_edges(frequent_addresses_df, ["billing_location_key"], "node")
    households_df = connected_components(
        address_usage_df.select("node").distinct(), edges_df
    )
    return households_df.toDF("customer_key", "household_key", "household_size")
