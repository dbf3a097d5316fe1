"""Cluster customers by the genre distribution of their purchases.

Profiles are sparse, so the cost scales with the number of genres each customer has purchased
rather than the number in the catalogue.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starledger.functions.measures import is_purchase
from starledger.operators.ranking import with_position
from starledger.operators.sizing import bounded_tasks
from starledger.plans.reports.definitions import GENRE
from starledger.sources.scratch import Target, materialize, resolve_output_folder
from starledger.sources.tables import store_table
from starledger.sources.warehouse import Source, open_warehouse


def _build_genre_profiles(genre_counts: DataFrame) -> DataFrame:
    """Build each customer's sorted genre indices (``genres``) and corresponding ``shares``."""
    entries = F.sort_array(F.collect_list(F.struct("genre", "lines"))).alias("entries")
    shares = F.transform("entries.lines", lambda count: count / F.col("lines")).alias(
        "shares"
    )
    return (
        genre_counts.groupBy("customer_key")
        .agg(F.sum("lines").alias("lines"), entries)
        .select("customer_key", "lines", F.col("entries.genre").alias("genres"), shares)
    )


def _sparse_vector(size: int) -> Column:
    """Convert a profile to a sparse MLlib vector by parsing JSON, the only built-in way."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": "genres",
        "values": "shares",
    }
    vector = F.named_struct(
        *(arg for name, col in fields.items() for arg in (F.lit(name), col))
    )
    as_json = F.to_json(F.struct(vector.alias("vector")))
    return F.from_json(as_json, StructType().add("vector", VectorUDT()))["vector"]


def _cluster(
    profiles: DataFrame, num_genres: int, segments: int, starts: int, seed: int
) -> DataFrame:
    """Assign each profile a ``segment`` using the lowest-cost of ``starts`` k-means runs."""
    if not num_genres:
        return profiles.withColumn("segment", F.lit(0))
    vectors = materialize(profiles.withColumn("features", _sparse_vector(num_genres)))
    # The block solver fails when there are fewer distinct profiles than segments.
    k_means = KMeans(k=segments, predictionCol="segment", tol=1e-3, solver="row")
    models = (k_means.setSeed(seed + run).fit(vectors) for run in range(starts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return materialize(best_model.transform(vectors).drop("features"))


def _explode_profiles(assignments: DataFrame) -> DataFrame:
    entry = F.inline(F.arrays_zip("genres", "shares")).alias("genre", "share")
    return assignments.select("customer_key", "lines", "segment", entry)


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    """Compute each segment's customer count and the ``mean_share`` of each genre it purchased."""
    sizes = assignments.groupBy("segment").agg(F.count("*").alias("customers"))
    sums = (
        _explode_profiles(assignments)
        .groupBy("segment", "genre")
        .agg(F.sum("share").alias("total"))
    )
    mean = (F.col("total") / F.col("customers")).alias("mean_share")
    return materialize(
        sums.join(sizes, "segment").select("segment", "customers", "genre", mean)
    )


def _compute_squared_distances(
    assignments: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Compute the squared distance to the centroid as its squared norm plus a term per genre."""
    share, mean = F.col("share"), F.col("mean_share")
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(mean * mean).alias("from_empty")
    )
    distance = F.greatest(F.col("from_empty") + F.col("correction"), F.lit(0.0))
    return (
        _explode_profiles(assignments)
        .join(centroids, ["segment", "genre"])
        .groupBy("customer_key", "lines", "segment")
        .agg(F.sum(share * (share - 2 * mean)).alias("correction"))
        .join(F.broadcast(squared_norms), "segment")
        .select("customer_key", "lines", "segment", distance.alias("distance"))
    )


def _fill_empty_segments(
    assignments: DataFrame, segments: int
) -> tuple[DataFrame, DataFrame]:
    """Reseed each empty segment with the farthest profile; return assignments and centroids."""
    centroids = _compute_centroids(assignments)
    used_segments = {
        segment for (segment,) in centroids.select("segment").distinct().collect()
    }
    profile_hash = F.xxhash64("genres", "shares")
    for empty_segment in sorted(set(range(segments)) - used_segments):
        has_multiple_profiles = (F.min(profile_hash) < F.max(profile_hash)).alias(
            "is_mixed"
        )
        splittable = (
            assignments.groupBy("segment").agg(has_multiple_profiles).filter("is_mixed")
        )
        distances = _compute_squared_distances(assignments, centroids).join(
            splittable, "segment"
        )
        (farthest_hash,) = (
            distances.join(assignments, "customer_key")
            .agg(F.max_by(profile_hash, "distance"))
            .first()
        )
        if farthest_hash is None:
            break
        new_segment = F.when(profile_hash == farthest_hash, empty_segment).otherwise(
            F.col("segment")
        )
        assignments = assignments.withColumn("segment", new_segment)
        centroids = _compute_centroids(assignments)
    return assignments, centroids


def _summarize_segments(
    centroids: DataFrame, genres: DataFrame, segments: int
) -> DataFrame:
    """Return each segment's size and mean share of every genre sold, including zero shares."""
    segment_ids = F.explode(F.sequence(F.lit(0), F.lit(segments - 1)))
    return (
        genres.withColumn("segment", segment_ids)
        .join(
            F.broadcast(centroids.select("segment", "customers").distinct()), "segment"
        )
        .join(centroids.drop("customers"), ["segment", "genre"], "left")
        .select("segment", "customers", "genre_name", "mean_share")
        .fillna(0.0, "mean_share")
    )


def customer_taste_segments(
    spark: SparkSession,
    source: Source,
    segments: int = 8,
    starts: int = 2,
    seed: int = 0,
    target: Target = None,
) -> DataFrame:
    """Cluster customers into segments by each genre's share of their purchased lines.

    ``distance`` is the squared distance from the customer's shares to the segment's centroid. Each
    segment's size and mean share per genre are stored as ``segments`` under ``target``.
    """
    warehouse = open_warehouse(spark, source)
    totals = GENRE.fine_totals(
        warehouse, warehouse.fact_sales.filter(is_purchase()), "customer_key"
    )
    with bounded_tasks(warehouse.fact_sales):
        genre_counts = materialize(
            totals.select("customer_key", "genre_name", "lines").dropna()
        )
    genres = with_position(genre_counts.select("genre_name").distinct(), ["genre_name"])
    genres = genres.select(
        "genre_name", (F.col("position") - 1).cast("int").alias("genre")
    )
    profiles = _build_genre_profiles(genre_counts.join(genres, "genre_name"))
    clustered = _cluster(profiles, genres.count(), segments, starts, seed)
    assignments, centroids = _fill_empty_segments(clustered, segments)
    folder = resolve_output_folder(spark, target, "taste")
    store_table(_summarize_segments(centroids, genres, segments), f"{folder}/segments")
    return _compute_squared_distances(assignments, centroids)
