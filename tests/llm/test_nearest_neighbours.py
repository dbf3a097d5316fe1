"""Tests for Hilbert-curve nearest neighbour search against a brute-force reference."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from starledger.llm import nearest_neighbours as search_module
from starledger.llm import queries
from starledger.llm.hilbert import hilbert_keys
from starledger.llm.nearest_neighbours import find_nearest_neighbours
from tests.llm.samples import read_sample_rows
from tests.support import assert_rows_equal, make_df, collect_rows, sample_folder

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k):
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        )


def recall(actual, expected):
    """Return the fraction of true neighbours retrieved with exactly matching scores."""
    actual, expected = (
        {(query_id, *rest) for query_id, _, *rest in rows}
        for rows in (actual, expected)
    )
    return len(actual & expected) / len(expected)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall_on_sample_embeddings(spark):
    vectors = np.array(
        [row["embedding"] for row in read_sample_rows("sf0.1", "embeddings")]
    )
    actual = collect_rows(queries.embedding_neighbours(spark, sample_folder("sf0.1")))
    assert len(actual) == len(vectors)
    assert (
        recall(actual, brute_force_neighbours(vectors, range(0, len(vectors), 20), 20))
        >= 0.95
    )


def test_search_adds_curves_to_reach_target_recall_with_unequal_norms(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 12))[rng.integers(30, size=3000)]
    vectors = (vectors + 0.3 * rng.normal(size=vectors.shape)) * rng.uniform(
        1, 2, (3000, 1)
    )
    embeddings = make_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    result = find_nearest_neighbours(
        embeddings, F.col("vec_id") % 10 == 0, 5, 6, 32, max_probes=150
    )
    assert result.curves > 6
    assert (
        recall(
            collect_rows(result.neighbours),
            brute_force_neighbours(vectors, range(0, 3000, 10), 5),
        )
        >= 0.9
    )


def test_finds_large_norm_outliers_without_extra_curves(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(60, 16))[rng.integers(60, size=3000)]
    vectors += 0.2 * rng.normal(size=vectors.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    def run_search():
        embeddings = make_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
        return find_nearest_neighbours(embeddings, F.col("vec_id") % 10 == 0, 10, 8, 64)

    baseline = run_search()
    vectors[[7, 10, 13, 20]] *= [[1e3], [1e6], [1e9], [1e-9]]
    with_outliers = run_search()
    assert with_outliers.curves <= baseline.curves
    assert (
        recall(
            collect_rows(with_outliers.neighbours),
            brute_force_neighbours(vectors, range(0, 3000, 10), 10),
        )
        >= 0.95
    )


def test_breaks_ties_by_smallest_id_across_cells_with_duplicate_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(search_module, "_CELL_POINTS", 8)
    vectors = np.random.default_rng(1).integers(1, 5, (600, 3)).astype(float)
    vectors[100::2] = [4, 4, 3]
    embeddings = make_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    result = find_nearest_neighbours(embeddings, F.col("vec_id") % 3 == 0, count=8)
    assert_rows_equal(
        result.neighbours, brute_force_neighbours(vectors, range(0, 600, 3), 8)
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (2, [-1.0, 0.0]),
        (2, [9.0, 9.0]),
    ]
    rows += [(None, [5.0, 5.0]), *enumerate(invalid_vectors, start=3)]
    embeddings = make_df(spark, rows, EMBEDDINGS_SCHEMA).withColumns(
        {"score": F.lit(1), "vector": F.lit(2)}
    )
    result = find_nearest_neighbours(embeddings, F.col("vec_id") % 3 == 0)
    assert_rows_equal(result.neighbours, [(0, 1, 1, 3.0), (0, 2, 2, -1.0)])
    assert find_nearest_neighbours(
        make_df(spark, [], EMBEDDINGS_SCHEMA), F.lit(True)
    ).neighbours.isEmpty()
