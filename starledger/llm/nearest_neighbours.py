"""Approximate maximum inner product search using randomly shifted Hilbert curves.

Each curve projects the vectors onto a few random directions, shifts them and sorts them by
Hilbert key (Liao, Lopez and Leutenegger, 2001). Nearby vectors tend to be close in at least one
of these orderings. A query is scored exactly against the window around its key on every curve,
and the top-k candidates from all windows are merged.

Vectors are partitioned by norm into *bands*, each with its own scale and its own segment of every
curve (Yan et al., 2018). With a single scale, one vector with a very large norm would collapse
all the others onto the same key.

The number of curves needed depends on the data. Recall is therefore measured against brute force
on a bounded sample of queries, and each round adds curves and widens the window until the target
recall is reached.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count as counter
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.arrays import (
    flatten_list_array,
    bounds_to_row_indices,
    concat_ranges,
    find_runs,
)
from starledger.llm.hilbert import hilbert_keys
from starledger.llm.tasks import Batches, map_batches, map_groups
from starledger.operators.ranking import top_per_group
from starledger.operators.windows import SlicedWindow, running_sum
from starledger.sources.scratch import materialize, materialize_steps

_log = logging.getLogger(__name__)

_CURVE_DIMENSIONS = 15
_CURVE_BITS = 4
# Measured in standard deviations of a projected coordinate.
_MAX_SHIFT = 0.3
# Consecutive curve points per task, and the approximate limit on queries per task.
_CELL_POINTS = 4096
_QUERY_BATCH_SIZE = 64
# Matrix product error bound, relative to the product of the norms. Top candidates are rescored.
_ROUNDING_TOLERANCE = 1e-12

_CANDIDATE_SCHEMA = "query long, point long, score double"


class SearchResult(NamedTuple):
    """The nearest neighbours, the measured recall and the number of curves used."""

    neighbours: DataFrame
    recall: float
    curves: int


@dataclass(frozen=True)
class _VectorSpace:
    """Parameters shared by all tasks: the vector dimension and each band's maximum norm."""

    dimensions: int
    ceilings: tuple[float, ...]

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        values, bounds = flatten_list_array(vectors)
        if len(values) == len(vectors) * self.dimensions:
            return values.reshape(-1, self.dimensions).astype(float)
        padded = np.zeros((len(vectors), self.dimensions))
        padded[bounds_to_row_indices(bounds), concat_ranges(0, np.diff(bounds))] = (
            values
        )
        return padded

    def bands(self, vectors: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ceilings[:-1], np.linalg.norm(vectors, axis=1))

    def on_sphere(self, vectors: np.ndarray, as_queries: bool) -> np.ndarray:
        """Map to unit vectors with one extra dimension, so nearest means largest inner product."""
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        max_norms = np.take(self.ceilings, self.bands(vectors))[:, None]
        scale = np.maximum(norms if as_queries else max_norms, np.finfo(float).tiny)
        extra_coord = np.sqrt(np.maximum(0, 1 - (norms / scale) ** 2))
        return np.nan_to_num(np.hstack([vectors / scale, extra_coord]))

    def keys(self, unit_vectors: np.ndarray, curve: int) -> np.ndarray:
        rng = np.random.default_rng(curve)
        dim = self.dimensions + 1
        directions = np.linalg.qr(rng.normal(size=(dim, _CURVE_DIMENSIONS)))[0]
        shifts = rng.uniform(-_MAX_SHIFT, _MAX_SHIFT, directions.shape[1])
        # Approximate the normal CDF so that points fill the grid uniformly.
        coords = (
            1 + np.tanh(0.85 * (unit_vectors @ directions * dim**0.5 + shifts))
        ) / 2
        grid_size = 2**_CURVE_BITS
        return hilbert_keys(np.minimum(coords * grid_size, grid_size - 1), _CURVE_BITS)


def _profile_vectors(points: DataFrame, window: int) -> tuple[int, _VectorSpace]:
    """Return the number of points and their vector space parameters.

    A band covers one doubling of the norm, or several if their points fit in one window.
    """
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    stats = points.select(
        F.size("vector").alias("length"), F.sqrt(squared_norm).alias("norm")
    )
    num_points, dim, max_norm = stats.agg(
        F.count("*"), F.max("length"), F.max("norm")
    ).first()
    norm_bucket = F.floor(F.log2(F.lit(max_norm or 1.0)) - F.log2("norm")).alias(
        "halvings"
    )
    bucket_stats = stats.groupBy(norm_bucket).agg(F.max("norm"), F.count("*")).dropna()
    band_limits, band_size = [], 0
    for _, norm, count in sorted(bucket_stats.collect()):
        band_size += count
        if not band_limits or band_size > window:
            band_limits = [norm * (1 + _ROUNDING_TOLERANCE), *band_limits]
            band_size = count
    return num_points, _VectorSpace(dim or 1, tuple(band_limits or [1.0]))


def _top_k_points(
    queries: np.ndarray,
    points: np.ndarray,
    ids: np.ndarray,
    keep: int,
    mask: np.ndarray | bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, point ids and exact scores of each query's top ``keep`` in ``mask``."""
    approx_scores = np.where(mask, queries @ points.T, -np.inf)
    kth = max(0, len(points) - keep)
    tolerance = (
        _ROUNDING_TOLERANCE
        * np.linalg.norm(queries, axis=1)
        * np.linalg.norm(points, axis=1).max()
    )
    thresholds = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
    rows, columns = np.nonzero((approx_scores >= thresholds[:, None]) & mask)
    # Sum in coordinate order so that a pair gets an identical score on every curve.
    scores = np.zeros(len(rows))
    for query_axis, point_axis in zip(queries.T, points.T):
        scores += query_axis[rows] * point_axis[columns]
    order = np.lexsort((ids[columns], -scores, rows))
    starts, ends = find_runs(rows)
    top_k = order[concat_ranges(starts, np.minimum(ends - starts, keep))]
    return rows[top_k], ids[columns[top_k]], scores[top_k]


def _merge_top_k(candidates: DataFrame, keep: int) -> DataFrame:
    top_k = top_per_group(candidates, ["query"], [F.desc("score"), "point"], keep)
    return top_k.drop("position")


def _brute_force_search(
    points: DataFrame, probes: pa.Table, space: _VectorSpace, keep: int
) -> DataFrame:
    """Compute the exact top-k for a small sample of queries in one pass over all points."""
    query_ids = probes["point"].to_numpy()
    queries = space.matrix(probes["vector"])

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _CELL_POINTS):
                chunk = batch.slice(start, _CELL_POINTS)
                vectors = space.matrix(chunk["vector"])
                ids = chunk["point"].to_numpy()
                rows, top_ids, scores = _top_k_points(queries, vectors, ids, keep, True)
                yield pa.record_batch(
                    {"query": query_ids[rows], "point": top_ids, "score": scores}
                )

    return _merge_top_k(
        map_batches(points.select("point", "vector"), score_batches, _CANDIDATE_SCHEMA),
        keep,
    )


def _compute_curve_positions(
    points: DataFrame, space: _VectorSpace, curves: Sequence[int]
) -> DataFrame:
    """Compute each point's and query's position per curve, as a running point count in key order.

    Each band's segment of a curve gets its own curve id. Queries are replicated to every band.
    """
    num_bands = len(space.ceilings)

    def compute_keys(batches: Batches) -> Batches:
        for batch in batches:
            for is_query, rows in (
                (False, batch),
                (True, batch.filter(batch["is_query"])),
            ):
                matrix = space.matrix(rows["vector"])
                unit_vectors = space.on_sphere(matrix, is_query)
                for curve, band in product(
                    curves, range(num_bands) if is_query else [space.bands(matrix)]
                ):
                    yield pa.record_batch(
                        {
                            "curve": np.full(
                                len(rows), curve * num_bands + band, np.int32
                            ),
                            "key": space.keys(unit_vectors, curve),
                            "point": rows["point"],
                            "asks": np.full(len(rows), is_query),
                        }
                    )

    vectors = points.select("point", "vector", "is_query")
    keys = map_batches(
        vectors, compute_keys, "curve int, key long, point long, asks boolean"
    )
    window = SlicedWindow(["curve"], ["key", "point", "asks"])
    return window.apply(
        window.slice(keys), position=running_sum((~F.col("asks")).cast("long"))
    )


def _search_cell(
    cell: pa.Table, space: _VectorSpace, window: int, keep: int
) -> pa.Table:
    """Score each query in a cell against the cell's points within its window."""
    cell = cell.sort_by("position")
    queries = cell.filter(pc.field("asks"))
    points = cell.filter(~pc.field("asks"))
    vectors = space.matrix(points["vector"])
    ids = points["point"].to_numpy()
    positions = points["position"].to_numpy()
    results = [(ids[:0], ids[:0], np.zeros(0))]
    for batch in queries.to_batches(_QUERY_BATCH_SIZE):
        centres = batch["position"].to_numpy()
        span = slice(
            *np.searchsorted(positions, [centres[0] - window, centres[-1] + window + 1])
        )
        in_window = abs(positions[span] - centres[:, None]) <= window
        if in_window.any():
            query_vectors = space.matrix(batch["vector"])
            rows, top_ids, scores = _top_k_points(
                query_vectors, vectors[span], ids[span], keep, in_window
            )
            results.append((batch["point"].to_numpy()[rows], top_ids, scores))
    return pa.table(
        [np.concatenate(chunks) for chunks in zip(*results)],
        ["query", "point", "score"],
    )


def _search_curves(
    points: DataFrame,
    space: _VectorSpace,
    curves: Sequence[int],
    window: int,
    keep: int,
) -> DataFrame:
    """Find each query's top candidates within ``window`` points on either side, on each curve."""
    radius = F.when(F.col("asks"), window).otherwise(0)
    position = F.col("position")
    first_cell, last_cell = (
        F.floor(bound / _CELL_POINTS)
        for bound in (F.greatest(position - radius, F.lit(0)), position + radius)
    )
    cell_assignments = materialize(
        _compute_curve_positions(points, space, curves).select(
            "point",
            "asks",
            "position",
            "curve",
            F.explode(F.sequence(first_cell, last_cell)).alias("cell"),
        )
    )
    # Salt skewed cells: hash each query to one salt ("lane") and replicate the points to all salts.
    query_counts = cell_assignments.filter("asks").groupBy("curve", "cell").count()
    skewed_cells = materialize(query_counts.filter(F.col("count") > _CELL_POINTS))
    num_salts = F.coalesce(F.ceil(F.col("count") / _CELL_POINTS), F.lit(1))
    query_salt = F.when(F.col("asks"), F.array(F.pmod(F.xxhash64("point"), num_salts)))
    salted = (
        cell_assignments.join(skewed_cells, ["curve", "cell"], "left")
        .withColumn(
            "lane", F.explode(query_salt.otherwise(F.sequence(F.lit(0), num_salts - 1)))
        )
        .drop("count")
        .join(points.select("point", "vector"), "point")
    )
    search = partial(_search_cell, space=space, window=window, keep=keep)
    return map_groups(salted, ["curve", "cell", "lane"], search, _CANDIDATE_SCHEMA)


def _deduplicate_vectors(
    embeddings: DataFrame, is_query: Column, keep: int
) -> tuple[DataFrame, DataFrame]:
    """Return one ``point`` per distinct vector, with its lowest ``ids``, and each query's point."""
    vector = F.col("vector")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    valid_rows = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").alias("vector"),
        is_query.eqNullSafe(True).alias("is_query"),
    ).filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    deduplicated = top_per_group(
        valid_rows, ["vec_id"], [F.desc("is_query"), "vector"], 1
    )
    digest = F.struct(F.xxhash64(vector).alias("wide"), F.hash(vector).alias("narrow"))
    vectors = materialize(deduplicated.drop("position").withColumn("digest", digest))

    canonical_ids = materialize(
        vectors.groupBy("digest").agg(
            F.min("vec_id").alias("point"), F.max("is_query").alias("is_query")
        )
    )
    lowest_ids = top_per_group(vectors, ["digest"], ["vec_id"], keep).groupBy("digest")
    points = lowest_ids.agg(
        F.first(vector).alias("vector"), F.collect_list("vec_id").alias("ids")
    )
    queries = vectors.filter("is_query").select(
        F.col("vec_id").alias("query_id"), "digest"
    )
    return (
        materialize(points.join(canonical_ids, "digest").drop("digest")),
        queries.join(canonical_ids, "digest").select(
            "query_id", F.col("point").alias("query")
        ),
    )


def _compute_recall(candidates: DataFrame, ground_truth: DataFrame) -> float:
    expected = ground_truth.filter(F.col("query") != F.col("point"))
    joined = expected.join(
        candidates.withColumn("hit", F.lit(1.0)), ["query", "point"], "left"
    )
    return joined.agg(
        F.coalesce(F.avg(F.coalesce("hit", F.lit(0.0))), F.lit(1.0))
    ).first()[0]


def find_nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    count: int = 20,
    curves_per_round: int = 16,
    window: int = 512,
    min_recall: float = 0.93,
    max_probes: int = 256,
) -> SearchResult:
    """Find the top ``count`` other rows by inner product for each row matching ``is_query``.

    ``embeddings`` must have ``vec_id`` and ``embedding``; other columns are ignored. The output
    columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact inner product
    in double precision. Ties are broken by ascending id. Each round adds ``curves_per_round``
    curves and doubles ``window``, until ``min_recall`` is reached on a hash-based sample of at
    most ``max_probes`` queries.

    A row is excluded if its id is null, or if its vector is null, empty, all zeros or has a null
    or non-finite component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping
    the vector that sorts first. The result is empty if there are no queries or no other rows.
    """
    if min(count, curves_per_round, window, max_probes) < 1 or min_recall > 1:
        raise ValueError("all sizes must be positive, and the recall cannot exceed 1")
    # Keep one extra candidate because a query can match its own row.
    spark, keep = embeddings.sparkSession, count + 1
    points, queries = _deduplicate_vectors(embeddings, is_query, keep)
    num_points, space = _profile_vectors(points, window)
    query_sample = (
        points.filter("is_query")
        .orderBy(F.xxhash64("point"), "point")
        .limit(max_probes)
    )
    probes = query_sample.select("point", "vector").toArrow()
    ground_truth = materialize(_brute_force_search(points, probes, space, keep))

    def run_search_round(previous_candidates: DataFrame, round_idx: int) -> DataFrame:
        new_curves = range(
            round_idx * curves_per_round, (round_idx + 1) * curves_per_round
        )
        new_candidates = _search_curves(
            points, space, new_curves, window << round_idx, keep
        )
        return _merge_top_k(
            new_candidates.union(previous_candidates).repartition("query").distinct(),
            keep,
        )

    candidates = ground_truth.limit(0)
    for round_idx in counter():
        candidates = materialize_steps(
            spark, partial(run_search_round, candidates, round_idx)
        )
        recall = _compute_recall(candidates, ground_truth)
        _log.info(
            "recall %.3f with %d curves", recall, (round_idx + 1) * curves_per_round
        )
        if recall >= min_recall or window << round_idx >= num_points:
            break

    by_score = [F.desc("score"), "vec_id"]
    expanded = candidates.join(
        points.select("point", F.explode("ids").alias("vec_id")), "point"
    )
    top_k = materialize(
        top_per_group(expanded, ["query"], by_score, keep).drop("position")
    )
    matches = (
        materialize(queries)
        .join(top_k, "query")
        .filter(F.col("vec_id") != F.col("query_id"))
    )
    neighbours = top_per_group(matches, ["query_id"], by_score, count).select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )
    return SearchResult(neighbours, recall, (round_idx + 1) * curves_per_round)
