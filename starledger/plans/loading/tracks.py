"""Repair the track dimension so that it has exactly one row per track key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.measures import has_multiple_values, single_value_or_null
from starledger.sources.scratch import Target, resolve_output_folder
from starledger.sources.tables import store_table
from starledger.sources.warehouse import Source, open_warehouse


def build_track_dimension(tracks: DataFrame, lines: DataFrame) -> DataFrame:
    """Deduplicate tracks, null out conflicting values and add placeholders for orphan fact keys."""
    deduplicated = tracks.groupBy("track_key").agg(
        single_value_or_null("genre_name").alias("genre_name"),
        single_value_or_null("artist_name").alias("artist_name"),
        F.count("*").alias("source_rows"),
        (has_multiple_values("genre_name") | has_multiple_values("artist_name")).alias(
            "disagree"
        ),
    )
    status = (
        F.when(F.col("source_rows") == 0, "placeholder")
        .when(F.col("disagree"), "conflict")
        .when(F.col("source_rows") > 1, "merged")
        .otherwise("kept")
    )
    return (
        deduplicated.join(
            lines.select("track_key").dropna().distinct(), "track_key", "full"
        )
        .fillna(0, "source_rows")
        .withColumn("status", status)
        .drop("disagree")
    )


def repair_track_dimension(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Rebuild the track dimension so genre and artist reports neither duplicate nor drop sales.

    Writes it to ``dim_track`` under ``target``. The original rows of keys with conflicting
    attributes are written to ``conflicts`` for manual review.
    """
    warehouse = open_warehouse(spark, source)
    folder = resolve_output_folder(spark, target, "tracks")
    tracks = warehouse.dim_track
    repaired = store_table(
        build_track_dimension(tracks, warehouse.fact_sales), f"{folder}/dim_track"
    )
    conflicts = repaired.filter(F.col("status") == "conflict")
    store_table(tracks.join(conflicts, "track_key", "semi"), f"{folder}/conflicts")
    return repaired
