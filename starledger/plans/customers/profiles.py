"""Customer purchase profiles: RFM scores and favorite genres."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions import measures
from starledger.functions.measures import (
    EXACT_MONEY,
    is_purchase,
    zero_if_null,
    safe_divide,
)
from starledger.operators.quantiles import exact_quantiles
from starledger.operators.sizing import bounded_tasks
from starledger.plans.reports.definitions import GENRE
from starledger.sources.scratch import materialize
from starledger.sources.warehouse import Source, open_warehouse

_QUINTILES = {f"cut_{k}": Fraction(k, 5) for k in range(1, 5)}


def _quintile_scores(df: DataFrame, **metrics: Column) -> list[Column]:
    """Score each metric from 1 to 5 by the fraction of rows with a strictly lower value.

    That fraction reaches k/5 exactly when the value exceeds the k-th quintile, so only four
    cutoffs per metric are collected to the driver and the rows do not need to be ranked.
    """
    metrics_df = df.select(
        [metric.cast(EXACT_MONEY).alias(name) for name, metric in metrics.items()]
    )
    quintiles_df = exact_quantiles(
        metrics_df.unpivot([], list(metrics), "score", "value"),
        ["score"],
        "value",
        _QUINTILES,
    )
    cutoffs = {
        name: values
        for name, *values in quintiles_df.select("score", *_QUINTILES).collect()
    }
    return [
        sum(
            ((metric > cutoff).cast("int") for cutoff in cutoffs.get(name, [])),
            F.lit(1),
        ).alias(name)
        for name, metric in metrics.items()
    ]


def customer_rfm(spark: SparkSession, source: Source) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores from 1 to 5 for each buyer.

    Recency is relative to the latest purchase across all customers. Refunds reduce the amount but
    do not count as purchases. Tied values always get the same score.
    """
    last_purchase = F.col("last_purchase")
    buyers_df = materialize(
        open_warehouse(spark, source)
        .dated_lines()
        .groupBy("customer_key")
        .agg(
            F.max(F.when(is_purchase(), F.col("date"))).alias("last_purchase"),
            F.count_distinct(F.when(is_purchase(), F.col("invoice_id"))).alias(
                "invoices"
            ),
            zero_if_null(measures.amount()).alias("amount"),
        )
        .filter(last_purchase.isNotNull())
    )
    score_cols = _quintile_scores(
        buyers_df,
        recency_score=F.unix_date(last_purchase),
        frequency_score=F.col("invoices"),
        monetary_score=F.col("amount"),
    )
    recency_days = F.datediff(
        buyers_df.agg(F.max(last_purchase)).scalar(), last_purchase
    )
    return buyers_df.select(
        "customer_key",
        recency_days.alias("recency_days"),
        "invoices",
        "amount",
        *score_cols,
    )


def customer_favorite_genre(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's top genre by units purchased, and its share of their units."""
    warehouse = open_warehouse(spark, source)
    purchases_df = warehouse.fact_sales.filter(is_purchase())
    top_genre_units = -F.col("best.descending")
    favorites_df = (
        GENRE.fine_totals(warehouse, purchases_df, "customer_key")
        .filter(F.col("genre_name").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.min(F.struct((-F.col("units")).alias("descending"), "genre_name")).alias(
                "best"
            ),
            F.count("*").alias("genres"),
            F.sum("units").alias("all_units"),
        )
        .select(
            "customer_key",
            "best.genre_name",
            top_genre_units.alias("units"),
            "genres",
            safe_divide(top_genre_units, "all_units").alias("share"),
        )
    )
    with bounded_tasks(warehouse.fact_sales):
        return materialize(favorites_df)
