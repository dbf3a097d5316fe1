"""Connected components using randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators.pairs import add_column_suffix
from starledger.sources.scratch import materialize


def build_star_edges(
    df: DataFrame, group_cols: Sequence[str], node_col: str
) -> DataFrame:
    """Connect each group's nodes with one edge per row to the group's minimum node."""
    hubs = materialize(
        df.groupBy(*group_cols)
        .agg(F.min(node_col).alias("node_a"), F.max(node_col).alias("highest"))
        .filter(F.col("node_a") < F.col("highest"))
    )
    return df.join(hubs, list(group_cols)).select(
        "node_a", F.col(node_col).alias("node_b")
    )


def _normalize_edges(edges: DataFrame, cols: Sequence[str]) -> DataFrame:
    undirected = edges.select(
        F.least(*cols).alias("node_a"), F.greatest(*cols).alias("node_b")
    )
    return materialize(undirected.filter(F.col("node_a") < F.col("node_b")).distinct())


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's parent from itself and its neighbours by minimum sort key.

    The first iteration sorts by node ID, which collapses each star onto its minimum node in one
    step. Later iterations use a seeded hash, because ID order converges slowly on a sorted chain.
    """
    nodes = F.array("node_a", "node_b")
    candidates = edges.withColumn("node", F.explode(nodes)).withColumn(
        "parent", F.explode(nodes)
    )
    sort_key = F.xxhash64(F.lit(seed), "parent") if seed else F.col("parent")
    return materialize(
        candidates.groupBy("node").agg(F.min_by("parent", sort_key).alias("parent"))
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each distinct ``node`` with its ``component`` (minimum node ID) and component ``size``.

    ``edges`` must have ``node_a`` and ``node_b`` columns. Each iteration merges nodes into a
    neighbour, shrinking the graph by a constant factor, so even a long chain takes O(log n)
    iterations. The loop runs until no edges remain, materializing each iteration to shared storage.
    """
    parent_maps = []
    edges = _normalize_edges(edges, ["node_a", "node_b"])
    while not parent_maps or not edges.isEmpty():
        parents = _choose_parents(edges, seed=len(parent_maps))
        parent_maps.append(parents)
        joined = edges.join(add_column_suffix(parents, "a"), "node_a").join(
            add_column_suffix(parents, "b"), "node_b"
        )
        edges = _normalize_edges(joined, ["parent_a", "parent_b"])

    roots = parent_maps.pop().toDF("node", "root")
    for parents in reversed(parent_maps):
        resolved = parents.join(
            roots.withColumnRenamed("node", "parent"), "parent", "left"
        )
        # Materialize at each step, because a giant component skews the parent join key.
        roots = materialize(
            resolved.select("node", F.coalesce("root", "parent").alias("root"))
        )

    components = materialize(
        roots.groupBy("root").agg(
            F.min("node").alias("component"), F.count("*").alias("size")
        )
    )
    return nodes.join(roots.join(components, "root"), "node", "left").select(
        "node",
        F.coalesce("component", "node").alias("component"),
        F.coalesce("size", F.lit(1)).alias("size"),
    )
