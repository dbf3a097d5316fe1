"""Recommend artists based on each customer's purchase history.

An artist's score is the sum of three signals: store-wide popularity, popularity within a genre the
customer buys, and co-occurrence with the customer's artists in other customers' first purchases.
For the first two, each artist appears in two popularity rankings, identified by ``shelf``: the
store-wide ranking and that of its main genre. A customer's best unpurchased artists are either near
the top of a ranking or related to a purchased artist, so the exact top N can be computed without
scoring every customer-artist pair.

Artists and genres are dictionary-encoded. Purchases and their related-artist lists are partitioned
by customer, so candidates are scored and pruned without another shuffle. Only the few heavy buyers,
with more than ``_PAGE_SIZE`` artists, have their candidate rows distributed across tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.measures import is_purchase
from starledger.functions.periods import Day, date_literal
from starledger.operators.joins import union_by_name
from starledger.operators.ranking import ranking_order, dictionary_encode, top_per_group
from starledger.operators.sizing import bounded_tasks
from starledger.operators.windows import SlicedWindow, group_sum, running_sum
from starledger.plans.models.results import store_with_metrics
from starledger.sources.scratch import Target, materialize, resolve_output_folder
from starledger.sources.warehouse import Source, Warehouse, open_warehouse

# Signal weights, relative to a genre weight of 1 per purchased artist in that genre.
_STORE_WEIGHT = 20
_RELATED_WEIGHT = 10
# Added to each artist's buyer count to down-weight artists with few buyers.
_BUYER_PSEUDOCOUNT = 10
# Votes and shares are fixed-point integers (millionths), so their sums do not depend on row order.
_SHARE_SCALE = 1_000_000

# Sentinel ``shelf`` values; genre IDs start at 1.
_STORE, _NO_GENRE = -1, 0
# Long rank ranges are split into pages to spread a heavy buyer's candidates across tasks.
_PAGE_SIZE = 1000
_RELATED_ENTRY_FIELDS = ("artist", "shelf", "buyers", "share")


def _get_first_purchases(
    warehouse: Warehouse, names: DataFrame, is_training: Column
) -> DataFrame:
    """Return the first ``date`` and training-period ``genres`` per customer and artist ``item``."""
    genres = dictionary_encode(
        warehouse.dim_track.dropna(subset="genre_name"), "genre_name", "genre"
    )
    tracks = warehouse.dim_track.join(genres, "genre_name", "left").join(
        names, "artist_name"
    )
    return (
        warehouse.dated_lines()
        .filter(is_purchase())
        .join(
            materialize(tracks.select("track_key", "item", "genre").distinct()),
            "track_key",
        )
        .groupBy("customer_key", "item")
        .agg(
            F.min("date").alias("date"),
            F.collect_set(F.when(is_training, F.col("genre"))).alias("genres"),
        )
    )


def _rank_artists(purchases: DataFrame) -> DataFrame:
    """Rank artists by buyer count, store-wide (``artist``) and in their main genre (``rank``)."""
    is_first_genre = F.zeroifnull("place") == 0
    ranking_ids = F.array(F.lit(_STORE), F.coalesce("genre", F.lit(_NO_GENRE)))
    entries = (
        purchases.select("item", F.posexplode_outer("genres").alias("place", "genre"))
        .groupBy("item", "genre")
        .agg(
            (-F.count("genre")).alias("descending"),
            F.count_if(is_first_genre).alias("buyers"),
        )
        .groupBy("item")
        .agg(
            F.min(F.struct("descending", "genre"))["genre"].alias("genre"),
            F.sum("buyers").alias("buyers"),
        )
        .select("item", "buyers", F.explode(ranking_ids).alias("shelf"))
        .withColumn("descending", -F.col("buyers"))
    )
    # Item IDs are assigned in name order, so ties are broken by artist name.
    window = SlicedWindow(["shelf"], ["descending", "item"])
    ranked = window.apply(
        window.slice(entries),
        rank=running_sum(F.lit(1)),
        shelf_buyers=group_sum("buyers"),
    )
    is_store_wide = F.col("shelf") == _STORE
    return ranked.groupBy("item", "buyers").agg(
        F.max(F.when(is_store_wide, F.col("rank"))).cast("int").alias("artist"),
        F.max(F.when(is_store_wide, F.col("shelf_buyers"))).alias("store_buyers"),
        F.max(F.when(~is_store_wide, F.col("shelf"))).alias("shelf"),
        F.max(F.when(~is_store_wide, F.col("rank"))).alias("rank"),
        F.max(F.when(~is_store_wide, F.col("shelf_buyers"))).alias("shelf_buyers"),
    )


def _popularity_score() -> Column:
    return _STORE_WEIGHT * (F.col("buyers") / F.col("store_buyers"))


def _popularity_and_genre_score() -> Column:
    """Return the store-wide plus genre score for a customer with ``owned`` artists in the genre."""
    return _popularity_score() + F.zeroifnull(
        F.col("owned") * (F.col("buyers") / F.col("shelf_buyers"))
    )


def _related_score(shares: Column) -> Column:
    return _RELATED_WEIGHT * (F.zeroifnull(shares) / _SHARE_SCALE)


def _candidate_ranks(artist_counts: DataFrame, rank: str, size: int) -> DataFrame:
    """Generate the top ``owned + size`` ranks, enough to include ``size`` unpurchased artists."""
    max_rank = F.col("owned") + size
    page_starts = F.sequence(F.lit(1 + _PAGE_SIZE), max_rank, F.lit(_PAGE_SIZE))
    later_pages = artist_counts.filter(max_rank > _PAGE_SIZE).withColumn(
        "page", F.explode(page_starts)
    )
    first_page = artist_counts.withColumn("page", F.lit(1))
    pages = union_by_name([first_page, later_pages.repartition("customer_key", "page")])
    ranks = F.sequence("page", F.least(F.col("page") + _PAGE_SIZE - 1, max_rank))
    return pages.withColumn(rank, F.explode(ranks))


def _find_related_artists(
    purchases: DataFrame, artists: DataFrame, min_share: float
) -> DataFrame:
    """Compute the co-occurrence ``share`` of each ``related`` artist for every artist ``item``.

    A basket holds the artists that a customer first purchased on the same day. Each artist has one
    vote per basket, split evenly among the others. A pair cannot reach ``min_share`` if it only
    co-occurs in baskets whose per-pair vote is below that threshold. These large baskets are
    therefore never expanded into pairs; their votes are only added to pairs from smaller baskets.
    """
    basket_keys = ["customer_key", "date"]
    threshold = round(min_share * _SHARE_SCALE)
    vote = F.expr(f"{_SHARE_SCALE} div nullif(count - 1, 0)").alias("vote")
    basket_votes = purchases.groupBy(basket_keys).count().select(*basket_keys, vote)
    large_baskets = materialize(basket_votes.filter(F.col("vote") < threshold))
    large_basket_items = materialize(
        purchases.select(*basket_keys, "item").join(large_baskets, basket_keys)
    )
    small_basket_items = (
        purchases.join(large_baskets, basket_keys, "anti")
        .groupBy(basket_keys)
        .agg(F.collect_list("item").alias("company"))
        .withColumn("count", F.size("company"))
        .filter(F.col("count") > 1)
        .select(F.explode("company").alias("item"), "company")
    )
    large_basket_totals = large_basket_items.groupBy("item").agg(
        F.sum("vote").alias("spare")
    )
    item_stats = materialize(
        artists.join(large_basket_totals, "item", "left").select(
            "item",
            (F.col("buyers") + _BUYER_PSEUDOCOUNT).alias("voters"),
            F.zeroifnull("spare").alias("spare"),
        )
    )
    # Fewer than 1 / min_share pairs per artist can reach the threshold, even with all large-basket
    # votes added. The join partitions baskets by artist, so pairing needs no further shuffle.
    candidate_pairs = materialize(
        small_basket_items.join(item_stats.hint("shuffle_hash"), "item")
        .withColumn("count", F.size("company"))
        .select("item", "voters", "spare", vote, F.explode("company").alias("related"))
        .filter("item != related")
        .groupBy("item", "related", "voters", "spare")
        .agg(F.sum("vote").alias("vote"))
        .filter(F.col("vote") + F.col("spare") >= threshold * F.col("voters"))
    )
    related_items = large_basket_items.select(
        *basket_keys, F.col("item").alias("related")
    )
    large_basket_pairs = (
        candidate_pairs.drop("vote")
        .join(large_basket_items, "item")
        .join(related_items, [*basket_keys, "related"])
    )
    return (
        union_by_name([candidate_pairs, large_basket_pairs])
        .groupBy("item", "related", "voters")
        .agg(F.sum("vote").alias("vote"))
        .select("item", "related", F.expr("vote div voters").cast("int").alias("share"))
        .filter(F.col("share") >= threshold)
    )


def _with_related_artists(artists: DataFrame, related: DataFrame) -> DataFrame:
    """Add each artist's ``related`` artists, as one array per field to minimize shuffle size."""
    attributes = artists.select(
        F.col("item").alias("related"), "artist", "shelf", "buyers"
    )
    fields = (F.col("entries")[name].alias(name) for name in _RELATED_ENTRY_FIELDS)
    related_lists = (
        related.join(attributes, "related")
        .groupBy("item")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("share", *_RELATED_ENTRY_FIELDS[:-1]))
            ).alias("entries")
        )
        .select("item", F.struct(*fields).alias("related"))
    )
    return artists.select("item", "artist", "shelf").join(related_lists, "item", "left")


def _related_entries() -> Column:
    return F.arrays_zip(
        *(F.col(f"related.{name}").alias(name) for name in _RELATED_ENTRY_FIELDS)
    )


def _get_top_candidates_single_shuffle(
    purchases: DataFrame, artists: DataFrame, size: int
) -> DataFrame:
    """Return top candidates in one shuffle, for customers with at most ``_PAGE_SIZE`` artists."""
    entry = F.struct(*_RELATED_ENTRY_FIELDS[:-1], F.lit(0).alias("share")).alias(
        "entry"
    )

    def build_first_pages(rank: str, *keys: str) -> DataFrame:
        page = F.sort_array(F.collect_list(F.struct(rank, entry)))["entry"].alias(
            "page"
        )
        return materialize(
            artists.filter(F.col(rank) <= _PAGE_SIZE + size).groupBy(*keys).agg(page)
        )

    def collect_flattened(array_col: Column | str) -> Column:
        return F.flatten(F.collect_list(array_col))

    related = collect_flattened(_related_entries())
    candidates = F.concat("entries", F.slice("page", 1, F.size("bought") + size))
    genre_entry = F.struct(
        "shelf", F.struct(F.size("bought").alias("owned"), "shelf_buyers")
    )
    genre_stats = F.try_element_at("tastes", F.col("shelf"))
    scored = (
        purchases.select("customer_key", "artist", "shelf", "related")
        .repartition("customer_key")
        .groupBy("customer_key", "shelf")
        .agg(F.collect_list("artist").alias("bought"), related.alias("entries"))
        .join(build_first_pages("rank", "shelf", "shelf_buyers"), "shelf")
        .select(
            "customer_key",
            "bought",
            candidates.alias("entries"),
            genre_entry.alias("taste"),
        )
        .groupBy("customer_key")
        .agg(
            *(collect_flattened(name).alias(name) for name in ("bought", "entries")),
            F.map_from_entries(F.collect_list("taste")).alias("tastes"),
        )
        .crossJoin(F.broadcast(build_first_pages("artist", "store_buyers")))
        .select(
            "customer_key", "bought", "tastes", "store_buyers", F.inline(candidates)
        )
        .filter(~F.array_contains("bought", F.col("artist")))
        .withColumns({name: genre_stats[name] for name in ("owned", "shelf_buyers")})
        .groupBy("customer_key", "artist")
        .agg(
            (
                F.max(_popularity_and_genre_score()) + _related_score(F.sum("share"))
            ).alias("score")
        )
    )
    return top_per_group(
        scored, ["customer_key"], ranking_order("score", "artist"), size
    )


def _get_best_seller_candidates(
    customers: DataFrame, artists: DataFrame, size: int
) -> DataFrame:
    """Return the top store-wide artists for each customer, scored by popularity alone."""
    top_artists = _candidate_ranks(customers, "artist", size).join(artists, "artist")
    return top_artists.select(
        "customer_key", "artist", _popularity_score().alias("score")
    )


def _get_unpurchased_best_sellers(
    customers: DataFrame, purchases: DataFrame, artists: DataFrame, size: int
) -> DataFrame:
    """Return unpurchased best sellers for customers with at most ``_PAGE_SIZE`` artists."""
    top_artists = materialize(
        artists.filter(F.col("artist") <= _PAGE_SIZE + size).select("item", "artist")
    )
    top_purchases = purchases.join(top_artists, "item")
    purchased = top_purchases.groupBy("customer_key").agg(
        F.collect_list("artist").alias("own")
    )
    top_ranks = F.sequence(F.lit(1), F.col("owned").cast("int") + size)
    unpurchased = F.slice(
        F.coalesce(F.array_except(top_ranks, "own"), top_ranks), 1, size
    )
    customer_purchases = customers.join(purchased, "customer_key", "left")
    return customer_purchases.select(
        "customer_key", F.explode(unpurchased).alias("artist")
    )


def _get_personalized_candidates(
    purchases: DataFrame, artists: DataFrame, size: int
) -> DataFrame:
    """Score the top artists in each customer's genres and artists related to their purchases."""
    genre_counts = materialize(
        purchases.groupBy("customer_key", "shelf").agg(F.count("*").alias("owned"))
    )
    genre_candidates = _candidate_ranks(genre_counts, "rank", size).join(
        artists, ["shelf", "rank"]
    )
    related_candidates = (
        purchases.select("customer_key", F.inline(_related_entries()))
        .groupBy("customer_key", "artist")
        .agg(F.sum("share").alias("shares"))
        .join(artists, "artist")
        .join(genre_counts, ["customer_key", "shelf"], "left")
    )
    score = _popularity_and_genre_score() + _related_score(F.col("shares"))
    return union_by_name([genre_candidates, related_candidates]).select(
        "customer_key", "artist", score.alias("score")
    )


def _get_top_unpurchased_candidates(
    candidates: DataFrame, purchases: DataFrame, size: int
) -> DataFrame:
    """Return each customer's top unpurchased candidates, deduplicated by highest score."""
    is_purchased = F.col("score").isNull()
    unpurchased = (
        union_by_name([candidates, purchases.select("customer_key", "artist")])
        .groupBy("customer_key", "artist")
        .agg(F.when(~F.bool_or(is_purchased), F.max("score")).alias("score"))
        .dropna(subset="score")
    )
    return top_per_group(
        unpurchased, ["customer_key"], ranking_order("score", "artist"), size
    )


def _compute_hit_rates(
    new_purchases: DataFrame, **recommendations: DataFrame
) -> DataFrame:
    """Compute, per recommendation set, the share of buyers who purchased a recommended artist."""
    join_keys = ["customer_key", "artist"]
    for name, recommended in recommendations.items():
        hits = recommended.select(*join_keys, F.lit(1.0).alias(name))
        new_purchases = new_purchases.join(hits, join_keys, "left").fillna(0.0, name)
    return (
        new_purchases.groupBy("customer_key")
        .agg(*(F.max(name).alias(name) for name in recommendations))
        .agg(
            F.count("*").alias("customers"),
            *(F.avg(name).alias(name) for name in recommendations),
        )
    )


def _recommend(
    warehouse: Warehouse,
    is_training: Column,
    size: int,
    min_related_share: float,
    folder: str,
) -> DataFrame:
    names = dictionary_encode(
        warehouse.dim_track.dropna(subset="artist_name"), "artist_name", "item"
    )
    first_purchases = materialize(_get_first_purchases(warehouse, names, is_training))
    purchases = first_purchases.filter(is_training)
    artists = materialize(_rank_artists(purchases))
    related = _find_related_artists(purchases, artists, min_related_share)
    catalogue = materialize(_with_related_artists(artists, related))

    customers = materialize(
        purchases.groupBy("customer_key").agg(F.count("*").alias("owned"))
    )
    is_heavy_buyer = F.col("owned") > _PAGE_SIZE
    heavy_buyers = materialize(customers.filter(is_heavy_buyer))
    # A sort-merge join keeps copies of each related-artist list adjacent, so they compress well.
    light_buyer_purchases = purchases.join(heavy_buyers, "customer_key", "anti").join(
        catalogue.hint("merge"), "item"
    )
    heavy_buyer_purchases = materialize(
        purchases.join(heavy_buyers, "customer_key", "semi")
    ).join(catalogue, "item")
    best_sellers = _get_best_seller_candidates(heavy_buyers, artists, size)
    candidates = union_by_name(
        [
            best_sellers,
            _get_personalized_candidates(heavy_buyer_purchases, artists, size),
        ]
    )
    recommendations = union_by_name(
        [
            _get_top_candidates_single_shuffle(light_buyer_purchases, artists, size),
            _get_top_unpurchased_candidates(candidates, heavy_buyer_purchases, size),
        ]
    )
    artist_lookup = materialize(
        artists.join(names, "item").select("item", "artist", "artist_name")
    )

    def compute_metrics(stored_predictions: DataFrame) -> DataFrame:
        baseline_parts = [
            _get_unpurchased_best_sellers(
                customers.filter(~is_heavy_buyer), purchases, artists, size
            ),
            _get_top_unpurchased_candidates(best_sellers, heavy_buyer_purchases, size),
        ]
        return _compute_hit_rates(
            first_purchases.filter(~is_training)
            .join(artist_lookup, "item")
            .join(customers, "customer_key", "semi"),
            model_hit_share=stored_predictions.join(artist_lookup, "artist_name"),
            popularity_hit_share=union_by_name(baseline_parts),
        )

    with_names = recommendations.join(artist_lookup, "artist")
    predictions = with_names.select("customer_key", "position", "artist_name", "score")
    return store_with_metrics(predictions, compute_metrics, folder)


def recommend_artists(
    spark: SparkSession,
    source: Source,
    cutoff: Day = "2012-01-01",
    size: int = 10,
    min_related_share: float = 0.01,
    target: Target = None,
) -> DataFrame:
    """Recommend unpurchased artists to each customer, training on purchases before ``cutoff``.

    An artist is related to another if it has at least ``min_related_share`` of the other's
    co-occurrence votes, across baskets of all sizes. Scores do not depend on how names are spelled.

    Later purchases are held out for evaluation: the ``quality`` table under ``target`` compares the
    model's hit rate with a best-seller baseline.
    """
    warehouse = open_warehouse(spark, source)
    is_training = F.col("date") < date_literal(cutoff)
    folder = resolve_output_folder(spark, target, "recommendations")
    with bounded_tasks(warehouse.fact_sales):
        return _recommend(warehouse, is_training, size, min_related_share, folder)
