"""Sales distribution across the catalogue: Pareto analysis and sell-through."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.measures import EXACT_MONEY, safe_divide
from starledger.functions.periods import DEFAULT_YEAR, in_year
from starledger.operators.windows import SlicedWindow, group_sum, running_sum
from starledger.plans.reports.definitions import ARTIST
from starledger.sources.warehouse import Source, open_warehouse


def artist_pareto(
    spark: SparkSession, source: Source, head_share: float = 0.8
) -> DataFrame:
    """Compute the cumulative sales share of artists with positive revenue, highest revenue first.

    ``in_head`` flags the top artists needed to reach ``head_share`` of the total.
    """
    warehouse = open_warehouse(spark, source)
    amount = F.col("amount")
    artist_totals = (
        ARTIST.totals(warehouse, warehouse.fact_sales)
        .filter(F.col("artist_name").isNotNull() & (amount > 0))
        .select("artist_name", amount, (-amount).alias("descending"))
    )
    window = SlicedWindow([], ["descending", "artist_name"])
    ranked = window.apply(
        window.slice(artist_totals),
        position=running_sum(F.lit(1)),
        running_amount=running_sum(amount),
        total=group_sum(amount),
    )
    running_amount = F.col("running_amount")
    threshold = Fraction(str(head_share))
    return ranked.select(
        "position",
        "artist_name",
        amount,
        running_amount.cast(EXACT_MONEY),
        safe_divide(running_amount, "total").alias("running_share"),
        (
            (running_amount - amount) * threshold.denominator
            < F.col("total") * threshold.numerator
        ).alias("in_head"),
    )


def catalogue_sell_through(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Count each artist's tracks that sold in the given year and those that never sold."""
    warehouse = open_warehouse(spark, source)
    sold_tracks = (
        warehouse.fact_sales.filter(F.col("quantity") > 0)
        .join(warehouse.dim_date.filter(in_year(year)), "date_key", "left")
        .groupBy("track_key")
        .agg(F.bool_or(F.col("year").isNotNull()).alias("in_year"))
    )
    return (
        warehouse.dim_track.select("artist_name", "track_key")
        .distinct()
        .join(sold_tracks, "track_key", "left")
        .groupBy("artist_name")
        .agg(
            F.count("*").alias("tracks"),
            F.count_if("in_year").alias("sold_in_year"),
            F.count_if(F.col("in_year").isNull()).alias("never_sold"),
        )
        .withColumn("sell_through", safe_divide("sold_in_year", "tracks"))
    )
