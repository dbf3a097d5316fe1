"""Audit spelling variants that split an artist's sales across multiple report rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.measures import round_money
from starledger.functions.text import case_insensitive_key, lower_and_trim
from starledger.operators.typos import find_single_edit_pairs
from starledger.plans.reports.definitions import ARTIST
from starledger.sources.warehouse import Source, open_warehouse


def sales_by_artist_case_insensitive(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales by artist, merging names that differ only in case or trailing spaces.

    ``artist_name`` is the first of the merged spellings in code point order.
    """
    warehouse = open_warehouse(spark, source)
    return (
        ARTIST.totals(warehouse, warehouse.fact_sales)
        .groupBy(case_insensitive_key("artist_name").alias("folded_name"))
        .agg(
            F.min("artist_name").alias("artist_name"),
            F.count("artist_name").alias("spellings"),
            F.sum("units").alias("units"),
            round_money(F.sum("amount")).alias("amount"),
        )
    )


def artist_name_near_matches(
    spark: SparkSession, source: Source, min_length: int = 5
) -> DataFrame:
    """Return pairs of lowercased, trimmed artist names at edit distance 1, with track counts.

    Names shorter than ``min_length`` code points are excluded to avoid false positives.
    """
    names = (
        open_warehouse(spark, source)
        .dim_track.groupBy(lower_and_trim("artist_name").alias("name"))
        .agg(F.count_distinct("track_key").alias("tracks"))
        .filter(F.length("name") >= min_length)
    )
    return find_single_edit_pairs(names, "name").select(
        "name_a", "name_b", "tracks_a", "tracks_b"
    )
