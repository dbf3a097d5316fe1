"""Predict a track's genre from other tracks by the same artist or bought by the same customers.

All counts are leave-one-out: a track's own label is subtracted before a count is used. Labelled
tracks are therefore predicted as if unlabelled, so evaluation needs no separate holdout set.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions.measures import is_purchase, safe_divide, single_value_or_null
from starledger.functions.text import lower_and_trim
from starledger.operators.joins import union_by_name
from starledger.operators.ranking import top_per_group
from starledger.plans.models.results import store_with_metrics
from starledger.sources.scratch import Target, materialize, resolve_output_folder
from starledger.sources.warehouse import Source, open_warehouse

# The artist contributes up to one vote, as do all buyers combined. The catalogue-wide vote is a
# fallback, so it has a lower weight.
_CATALOGUE_WEIGHT = 0.25


def _build_genre_profiles(tracks: DataFrame, group_key: str) -> DataFrame:
    """Build a ``taste`` struct per group with its labelled track count and top two genres.

    Two genres are enough, since leaving one label out can only promote the runner-up.
    """
    counts = (
        tracks.dropna(subset="known_genre").groupBy(group_key, "known_genre").count()
    )
    genre_entry = F.struct((-F.col("count")).alias("descending"), "known_genre")
    return (
        top_per_group(counts, [group_key], [F.desc("count"), "known_genre"], 2)
        .groupBy(group_key)
        .agg(F.collect_list(genre_entry).alias("leaders"))
        .join(
            counts.groupBy(group_key).agg(F.sum("count").alias("labelled")), group_key
        )
        .select(group_key, F.struct("labelled", "leaders").alias("taste"))
    )


def _compute_genre_votes(tracks: DataFrame, weight: float = 1.0) -> DataFrame:
    """Compute a weighted vote for the top genre in each track's ``taste``, excluding its own label.

    The vote is that genre's share, smoothed by adding 1 to the denominator to damp small samples.
    """
    own_label = F.col("known_genre")

    def exclude_own_label(entry: Column) -> Column:
        neg_count = entry["descending"] + own_label.eqNullSafe(
            entry["known_genre"]
        ).cast("int")
        return entry.withField("descending", neg_count)

    top_genre = F.array_min(F.transform("taste.leaders", exclude_own_label))
    share = -F.col("best.descending") / (
        F.col("taste.labelled") + own_label.isNull().cast("int")
    )
    return tracks.withColumn("best", top_genre).select(
        "track_key",
        F.col("best.known_genre").alias("genre"),
        (share * weight).alias("votes"),
    )


def _compute_artist_votes(tracks: DataFrame, labels: DataFrame) -> DataFrame:
    artist_tracks = (
        tracks.select("track_key", lower_and_trim("artist_name").alias("artist"))
        .filter(F.col("artist") != "")
        .distinct()
        .join(labels, "track_key")
    )
    return _compute_genre_votes(
        artist_tracks.join(
            materialize(_build_genre_profiles(artist_tracks, "artist")), "artist"
        )
    )


def _compute_buyer_votes(lines: DataFrame, labels: DataFrame) -> DataFrame:
    purchases = materialize(
        lines.filter(is_purchase())
        .select("customer_key", "track_key")
        .distinct()
        .join(labels, "track_key")
    )
    profiles = materialize(_build_genre_profiles(purchases, "customer_key"))
    total_buyers = F.sum("buyers").over(Window.partitionBy("track_key"))
    return (
        _compute_genre_votes(purchases.join(profiles, "customer_key"))
        .filter(F.col("votes") > 0)
        .groupBy("track_key", "genre")
        .agg(F.sum("votes").alias("votes"), F.count("*").alias("buyers"))
        .select("track_key", "genre", (F.col("votes") / total_buyers).alias("votes"))
    )


def _compute_accuracy(predictions: DataFrame) -> DataFrame:
    correct_count = F.count_if(F.col("predicted_genre") == F.col("known_genre"))
    return (
        predictions.dropna(subset="known_genre")
        .groupBy("known_genre")
        .agg(F.count("*").alias("tracks"), correct_count.alias("right"))
        .agg(
            F.zeroifnull(F.sum("tracks")).alias("labelled_tracks"),
            safe_divide(F.sum("right"), F.sum("tracks")).alias("accuracy"),
            safe_divide(F.max("tracks"), F.sum("tracks")).alias(
                "commonest_genre_share"
            ),
        )
    )


def infer_missing_genre(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Predict a genre for every track, so that fewer sales are reported under a null genre.

    ``confidence`` is the predicted genre's vote share, scaled down if the votes total less than 1.
    The ``quality`` table under ``target`` compares accuracy on labelled tracks with a
    majority-class baseline.
    """
    warehouse = open_warehouse(spark, source)
    tracks = warehouse.dim_track
    known_genre = single_value_or_null(F.nullif("genre_name", F.lit("")))
    labels = materialize(
        tracks.groupBy("track_key").agg(known_genre.alias("known_genre"))
    )
    artist_votes = _compute_artist_votes(tracks, labels)
    buyer_votes = _compute_buyer_votes(warehouse.fact_sales, labels)
    global_profile = materialize(
        _build_genre_profiles(labels.withColumn("store", F.lit(0)), "store").select(
            "taste"
        )
    )
    catalogue_votes = _compute_genre_votes(
        labels.withColumn("taste", global_profile.scalar()), _CATALOGUE_WEIGHT
    )
    predictions = (
        union_by_name([artist_votes, buyer_votes, catalogue_votes])
        .groupBy("track_key", "genre")
        # Round so that floating-point summation order cannot affect tie-breaking.
        .agg(F.round(F.sum("votes"), 9).alias("votes"))
        .groupBy("track_key")
        .agg(
            F.min(F.struct(-F.col("votes"), "genre"))["genre"].alias("predicted_genre"),
            (F.max("votes") / F.greatest(F.sum("votes"), F.lit(1.0))).alias(
                "confidence"
            ),
        )
    )
    return store_with_metrics(
        labels.join(predictions, "track_key", "left"),
        _compute_accuracy,
        resolve_output_folder(spark, target, "genres"),
    )
