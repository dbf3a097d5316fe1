"""Exact near-duplicate grouping using a size-aware set similarity join (Deng, Tao and Li, 2018).

With elements sorted by ascending frequency, two similar sets share an element in a short prefix,
and two elements if the prefix is extended by one. *Small* sets enumerate the two-element subsets of
that prefix and become candidates only if a subset matches. *Large* sets would have too many
subsets, so they scan the posting lists of single elements. A cost model picks the size boundary.

Each subset or element is a *signature*, and the sets that share it form its posting list. Posting
lists are never expanded into all pairs. Instead, sets are stored in shards of bounded weight, and a
set *probes* a shard by being compared exactly with every set in it. In the first pass, each set
probes the shard of the best candidate in each of its posting lists, which connects a group of
duplicates in linear time. In the second pass, sets outside a posting list's largest component probe
every shard where that list has a candidate they are not yet connected to. After that, every similar
pair is in the same connected component.

To count links as well, one representative of each class of equivalent sets probes every shard that
contains a candidate, producing one count per shard.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.corpus import (
    restore_document_columns,
    deduplicate_by_document_key,
    unique_column_name,
    with_document_key,
)
from starledger.llm.set_overlap import SET_WEIGHT, link_counts, spanning_links
from starledger.llm.shingles import ShingleSets, approx_document_frequency
from starledger.llm.tasks import Batches, map_batches, map_groups
from starledger.operators.components import connected_components
from starledger.sources.scratch import materialize, materialize_steps

_SHARD_WEIGHT = 1 << 18
# Target probe weight per task (lane); a shard that receives more is replicated across tasks.
_LANE_WEIGHT = 1 << 19
_SIZE_CLASSES_PER_DOUBLING = 4


def _min_overlap(percent: int) -> Column:
    """Return the minimum overlap a set needs with another to meet the similarity threshold."""
    return F.expr(f"(size * {percent} + 99) div 100")


def _prefix_length(percent: int) -> Column:
    """Return the length of the prefix of shared elements that any similar set must overlap."""
    return (F.col("shared") - _min_overlap(percent) + 1).cast("int")


def _assign_shards(sets: DataFrame, percent: int) -> DataFrame:
    """Drop sets that cannot match any other, and co-locate likely matches in the same ``shard``."""
    prefix_length = _prefix_length(percent)
    weight_limit = _SHARD_WEIGHT
    suffix = F.slice("elements", prefix_length, F.col("shared"))
    sorted_sets = (
        sets.withColumn("shared", F.size("elements"))
        .filter(prefix_length > 0)
        .withColumn(
            "family",
            F.array_min(F.transform(suffix, lambda element: F.xxhash64(element))),
        )
        .repartitionByRange("family", "key")
        .sortWithinPartitions("family", "key")
    )

    def assign_shard_ids(batches: Batches) -> Batches:
        shard, weight = None, weight_limit
        for batch in batches:
            shards = []
            for key, size in zip(batch["key"].to_pylist(), batch["size"].to_pylist()):
                if weight + size + SET_WEIGHT > weight_limit:
                    shard, weight = key, 0
                weight += size + SET_WEIGHT
                shards.append(shard)
            yield batch.append_column("shard", pa.array(shards, pa.int64()))

    sharded_sets = map_batches(
        sorted_sets,
        assign_shard_ids,
        sorted_sets.withColumn("shard", F.col("key")).schema,
    )
    return sharded_sets.withColumn("prefix", F.slice("elements", 1, prefix_length + 1))


def estimate_size_boundary(sets: DataFrame, percent: int) -> int:
    """Estimate the set size from which scanning posting lists is cheaper than enumerating subsets.

    A subset costs one row. An element costs one row plus a probe per entry in its posting list. A
    ``family`` (MinHash bucket) of likely matches counts as one entry because it is co-located.
    """
    prefix_length = _prefix_length(percent).cast("double")
    size_class = F.floor(_SIZE_CLASSES_PER_DOUBLING * F.log2("size")).alias("class")
    scan_cost = F.aggregate(
        "prefix",
        F.lit(0.0),
        lambda acc, element: acc + approx_document_frequency(element),
    )
    family_costs = sets.groupBy(size_class, "family").agg(
        F.max("size").alias("size"),
        (
            F.sum(prefix_length * (prefix_length + 1) / 2)
            - F.sum(prefix_length)
            - F.avg(scan_cost)
        ).alias("extra"),
    )
    class_costs = sorted(
        family_costs.groupBy("class").agg(F.max("size"), F.sum("extra")).collect()
    )
    extra_costs = np.cumsum([0.0, *(extra for _, _, extra in class_costs)])
    return [0, *(size + 1 for _, size, _ in class_costs)][extra_costs.argmin()]


def _build_postings(
    sets: DataFrame, boundary: int, percent: int, *carried: str
) -> DataFrame:
    """Build the inverted index, with one row per set and signature.

    ``reach`` is the maximum size of a similar set whose first common elements are this signature.
    """

    def max_match_size(max_overlap_sql: str) -> Column:
        return F.expr(
            f"({max_overlap_sql}) * {100 + percent}L div {percent} - size"
        ).alias("reach")

    base_columns = ["key", "size", "shard", *carried]
    is_small = F.col("size") < boundary
    exploded_prefix = F.posexplode("prefix").alias("place", "element")
    subset_postings = (
        sets.filter(is_small)
        .select(*base_columns, "shared", "prefix", exploded_prefix)
        .withColumn("earlier", F.explode(F.slice("prefix", 1, F.col("place"))))
        .select(
            *base_columns,
            F.xxhash64("earlier", "element"),
            max_match_size("shared - place + 1"),
        )
    )
    # Small sets also get element postings if they could match a large set or need an overlap of 1.
    element_postings = (
        sets.select(*base_columns, "shared", exploded_prefix)
        .filter(F.col("place") < _prefix_length(percent))
        .select(
            *base_columns,
            F.col("element").alias("signature"),
            max_match_size("shared - place"),
        )
        .filter(~is_small | (F.col("reach") >= boundary) | (_min_overlap(percent) < 2))
    )
    return element_postings.union(subset_postings)


def _size_bound_aggregates() -> list[Column]:
    return [F.min("size").alias("least_size"), F.max("reach").alias("most_reach")]


def _passes_size_filter() -> Column:
    """Return whether a posting is compatible with the bounds from ``_size_bound_aggregates``."""
    return (F.col("least_size") <= F.col("reach")) & (
        F.col("size") <= F.col("most_reach")
    )


def _route_initial_probes(postings: DataFrame) -> DataFrame:
    """Route each posting list's sets to the shard of the one tolerating the most differences."""
    priority = F.struct(F.col("reach") / F.col("size"), "key")
    signature_stats = postings.groupBy("signature").agg(
        F.count("*").alias("members"),
        F.max_by("shard", priority).alias("shard"),
        *_size_bound_aggregates(),
    )
    shared_signatures = materialize(signature_stats.filter(F.col("members") > 1))
    return (
        postings.drop("shard")
        .join(shared_signatures, "signature")
        .filter(_passes_size_filter())
    )


def _route_cross_component_probes(
    probe_postings: DataFrame, postings: DataFrame
) -> DataFrame:
    """Route each probe posting to shards where its signature occurs in another ``component``."""
    shard_stats = postings.groupBy("signature", "shard").agg(
        F.min("component").alias("lowest"),
        F.max("component").alias("highest"),
        *_size_bound_aggregates(),
    )
    component = F.col("component")
    has_other_component = (component != F.col("lowest")) | (
        component != F.col("highest")
    )
    probes = probe_postings.drop("shard").join(materialize(shard_stats), "signature")
    return probes.filter(has_other_component & _passes_size_filter())


def _route_remaining_probes(postings: DataFrame) -> DataFrame:
    """Route postings outside their list's largest component to shards with other components."""
    component_counts = postings.groupBy("signature", "component").count()
    signature_stats = component_counts.groupBy("signature").agg(
        F.count("*").alias("components"),
        F.max_by("component", F.struct("count", "component")).alias("largest"),
    )
    unresolved_postings = materialize(
        postings.join(
            materialize(signature_stats.filter("components > 1")), "signature"
        )
    )
    return _route_cross_component_probes(
        unresolved_postings.filter(F.col("component") != F.col("largest")),
        unresolved_postings,
    )


def _meet(
    sets: DataFrame,
    visits: DataFrame,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
    *carried: str,
) -> DataFrame:
    """Apply ``compare`` to each shard and its probes, salting hot shards to bound group size."""
    visits = materialize(visits.select("key", "size", "shard").distinct())
    n_lanes = F.ceil(F.sum(F.col("size") + SET_WEIGHT) / _LANE_WEIGHT)
    lane_counts = materialize(visits.groupBy("shard").agg(n_lanes.alias("lanes")))
    probe_side = (
        visits.join(lane_counts, "shard")
        .withColumns(
            {"lane": F.pmod(F.xxhash64("key"), "lanes"), "visits": F.lit(True)}
        )
        .join(sets.select("key", "elements", *carried), "key")
    )
    build_side = (
        sets.join(lane_counts, "shard")
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)))
        .withColumn("visits", F.lit(False))
    )
    columns = ["shard", "lane", "visits", "key", "size", "elements", *carried]
    combined = probe_side.select(columns).union(build_side.select(columns))
    return map_groups(combined, ["shard", "lane"], compare, schema)


def _find_spanning_edges(sets: DataFrame, visits: DataFrame, percent: int) -> DataFrame:
    return _meet(
        sets,
        visits,
        partial(spanning_links, percent=percent),
        "node_a long, node_b long",
    )


def _find_components(sets: DataFrame, percent: int, boundary: int) -> DataFrame:
    """Return the ``key`` and connected ``component`` of each sharded set."""
    spark = sets.sparkSession
    nodes = sets.select(F.col("key").alias("node"))

    def find_initial_components() -> DataFrame:
        edges = _find_spanning_edges(
            sets,
            _route_initial_probes(_build_postings(sets, boundary, percent)),
            percent,
        )
        return connected_components(nodes, edges).select(
            F.col("node").alias("key"), "component"
        )

    initial_components = materialize_steps(spark, find_initial_components)
    postings = _build_postings(
        sets.join(initial_components, "key"), boundary, percent, "component"
    )
    cross_component_edges = materialize(
        _find_spanning_edges(sets, _route_remaining_probes(postings), percent)
        .join(initial_components.toDF("node_a", "one"), "node_a")
        .join(initial_components.toDF("node_b", "other"), "node_b")
        .filter(F.col("one") != F.col("other"))
        .select(F.col("one").alias("node_a"), F.col("other").alias("node_b"))
    )
    if cross_component_edges.isEmpty():
        return initial_components
    return (
        connected_components(nodes, cross_component_edges.union(initial_components))
        .drop("size")
        .toDF(*initial_components.columns)
    )


def _count_links(sets: DataFrame, percent: int, boundary: int) -> DataFrame:
    """Return ``key`` and ``n_links`` for each sharded set that has a candidate match.

    Sets with the same size and shared elements form an equivalence class (``kind``). They have the
    same overlap with every other set, so only one representative per class is compared.
    """
    fingerprint = F.struct("size", F.xxhash64("elements"), F.hash("elements")).alias(
        "kind"
    )
    members = materialize(sets.select("key", fingerprint))
    equivalence_classes = materialize(
        members.groupBy("kind").agg(
            F.min("key").alias("key"), F.count("*").alias("copies")
        )
    )
    representatives = materialize(sets.join(equivalence_classes.drop("kind"), "key"))
    singleton_components = representatives.withColumn("component", F.col("key"))
    postings = _build_postings(singleton_components, boundary, percent, "component")
    self_probes = representatives.filter(F.col("copies") > 1).select(
        "key", "size", "shard"
    )
    probes = self_probes.union(
        _route_cross_component_probes(postings, postings).select(self_probes.columns)
    )
    count_shard_links = partial(link_counts, percent=percent)
    shard_counts = _meet(
        representatives, probes, count_shard_links, "key long, links long", "copies"
    )
    totals = (
        shard_counts.groupBy("key")
        .agg(F.sum("links").alias("n_links"))
        .join(equivalence_classes, "key")
    )
    return members.join(materialize(totals.select("kind", "n_links")), "kind").drop(
        "kind"
    )


def _key_and_deduplicate(documents: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Add a numeric document key, and return both all rows and the rows deduplicated by it."""
    keyed = with_document_key(documents, key)
    numeric_key = F.col(key)["order"].bitwiseXOR(F.col(key)["variant"])
    return keyed.withColumn(key, numeric_key), deduplicate_by_document_key(
        keyed, key
    ).withColumn(key, numeric_key)


def _build_duplicate_groups(
    texts: DataFrame,
    shingle_words: int,
    percent: int,
    boundary: int | None,
    group_size: int,
    count_links: bool = False,
) -> DataFrame:
    """Return each key's ``size``, its group's ``first`` id and key, and optionally ``n_links``."""
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle needs a word, and the similarity must be from 1 to 100 percent"
        )
    spark = texts.sparkSession

    def build_groups() -> DataFrame:
        shingles = ShingleSets(texts, shingle_words, group_size)

        def build_shards() -> DataFrame:
            shared_elements = materialize(shingles.shared_elements())
            return _assign_shards(
                shared_elements.join(shingles.sizes.select("key", "size"), "key"),
                percent,
            )

        sets = materialize_steps(spark, build_shards)
        size_boundary = (
            estimate_size_boundary(sets, percent) if boundary is None else boundary
        )
        components = _find_components(sets, percent, size_boundary)
        members = materialize(
            shingles.sizes.join(components, "key", "left").withColumn(
                "component", F.coalesce("component", "key")
            )
        )
        sort_key = F.struct(
            F.col("doc_id").isNull().alias("is_nameless"), "doc_id", "key"
        )
        representatives = materialize(
            members.groupBy("component").agg(F.min(sort_key).alias("first"))
        )
        groups = members.join(representatives, "component").select(
            "key", "size", "first"
        )
        if not count_links:
            return groups
        link_totals = _count_links(sets, percent, size_boundary)
        return groups.join(link_totals, "key", "left").fillna({"n_links": 0})

    return materialize_steps(spark, build_groups)


def _texts(keyed: DataFrame, key: str) -> DataFrame:
    return keyed.select(F.col(key).alias("key"), "doc_id", F.col("text").cast("string"))


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    boundary: int | None = None,
    group_size: int = 2_000_000,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row, dropping other columns.

    Each document is the set of distinct ``shingle_words``-word shingles in its full text, with
    ASCII letters lowercased; a shorter text is a single shingle. Two documents are linked if their
    Jaccard similarity is at least ``percent`` percent, and ``component_id`` is the lowest id in the
    connected component. Sets of size ``boundary`` or more count as large; by default a cost model
    picks the boundary. Each task counts about ``group_size`` shingles at a time. Neither setting
    affects the result.

    ``count_links`` adds ``n_links``, the exact number of other documents each one is linked to.
    Exact duplicates are compared once. Distinct near duplicates are compared pairwise in bounded
    blocks, so counting links, unlike finding the group, is quadratic in the size of the group.

    A text that is null or has no words has no shingles and no links. Duplicate input rows each
    produce an output row, and different texts with the same id are separate documents. Rows with a
    null id are included, and ``component_id`` is null only if every id in the group is null.
    """
    key = unique_column_name(documents, "key")
    keyed, deduplicated = _key_and_deduplicate(documents.select("doc_id", "text"), key)
    groups = _build_duplicate_groups(
        _texts(deduplicated, key),
        shingle_words,
        percent,
        boundary,
        group_size,
        count_links,
    )
    renamed_groups = groups.withColumn(
        "first", F.col("first.doc_id")
    ).withColumnsRenamed({"size": "n_shingles", "first": "component_id"})
    return _texts(keyed, key).join(renamed_groups, "key").drop("key", "text")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    group_size: int = 2_000_000,
) -> DataFrame:
    """Keep the full row with the lowest id in each group from :func:`find_near_duplicate_groups`.

    Documents with no words form singleton groups and are kept. Duplicate rows are reduced to one.
    """
    key = unique_column_name(documents, "key")
    _, deduplicated = _key_and_deduplicate(documents, key)
    groups = _build_duplicate_groups(
        _texts(deduplicated, key), shingle_words, percent, None, group_size
    )
    duplicate_keys = groups.filter(F.col("key") != F.col("first.key")).select(
        F.col("key").alias(key)
    )
    return restore_document_columns(
        deduplicated.join(materialize(duplicate_keys), key, "left_anti"), documents
    )
