"""Tests comparing operators with brute force, forcing their hot-key code paths on small inputs."""

import itertools
import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from starledger.operators.components import connected_components
from starledger.operators.quantiles import exact_quantiles
from starledger.operators.ranking import ranking_order, with_position
from starledger.operators.typos import find_single_edit_pairs
from starledger.operators.windows import SlicedWindow, lead, group_sum, lag, running_sum
from tests.support import assert_rows_equal, make_df

MEMBERSHIP_SCHEMA = "group long, item long"


@pytest.fixture
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="module")
def memberships():
    """Return rows for many small groups, more large groups than the per-item limit, and an isolated item."""
    rng = random.Random(3)
    sizes = [rng.randint(1, 4) for _ in range(120)] + [50, 45, 30, 9, 8, 7, 6, 5]
    groups = [rng.sample(range(60), size) for size in sizes]
    groups += [[0, 1, *rng.sample(range(2, 90), 4)] for _ in range(20)] + [[99]]
    return [(group, item) for group, items in enumerate(groups) for item in items]


def get_groups_by_item(memberships):
    groups = defaultdict(set)
    for group, item in memberships:
        groups[item].add(group)
    return groups


def compute_pair_weights(memberships):
    groups_by_item = get_groups_by_item(memberships)
    return {
        item: {
            other: len(groups & groups_by_item[other])
            for other in groups_by_item
            if other != item
        }
        for item, groups in groups_by_item.items()
    }


def brute_force_pagerank(memberships, iterations):
    weights = {
        item: row
        for item, row in compute_pair_weights(memberships).items()
        if any(row.values())
    }
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(iterations):
        contributions = {
            item: 0.85 * scores[item] / sum(row.values())
            for item, row in weights.items()
        }
        scores = {
            item: 0.15 / len(weights)
            + sum(
                contributions[other] * weight for other, weight in row.items() if weight
            )
            for item, row in weights.items()
        }
    return scores


def test_positions_are_consecutive_across_partitions(spark, many_partitions):
    rows = [(key, None if key % 50 == 0 else key % 7) for key in range(500)]
    ranked_df = with_position(
        make_df(spark, rows, "key int, score int"), ranking_order("score", "key")
    )
    rows.sort(key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
    assert_rows_equal(
        ranked_df,
        [(index, *row) for index, row in enumerate(rows, start=1)],
        ordered=True,
    )


def test_sliced_window_splits_skewed_group_and_merges_results(spark, many_partitions):
    sizes = {None: 70, "cold": 1, "hot": 400, "mild": 30}
    rows = [
        (group, step) for group, size in sizes.items() for step in range(1, size + 1)
    ]
    window = SlicedWindow(["group"], ["step"])
    sliced_df = window.slice(make_df(spark, rows, "group string, step int"))
    assert sliced_df.filter("group = 'hot'").select("_slice").distinct().count() > 4
    result_df = window.apply(
        sliced_df,
        so_far=running_sum("step"),
        size=group_sum(F.lit(1)),
        before=lag("step"),
        after=lead("step"),
    )
    expected = [
        (
            group,
            n,
            n * (n + 1) // 2,
            size,
            n - 1 if n > 1 else None,
            n + 1 if n < size else None,
        )
        for group, size in sizes.items()
        for n in range(1, size + 1)
    ]
    assert_rows_equal(
        result_df.select("group", "step", "so_far", "size", "before", "after"), expected
    )


def test_exact_quantiles_across_slices(spark, many_partitions):
    rng = random.Random(1)
    sizes = {"hot": 700, "pair": 2, None: 10}
    values_by_key = {
        key: sorted(rng.choices(range(-90, 90), k=size)) for key, size in sizes.items()
    }
    rows = [
        (key, value) for key in values_by_key for value in [*values_by_key[key], None]
    ]
    quantiles = {"low": Fraction(7, 100), "median": Fraction(1, 2), "top": Fraction(1)}
    expected = [
        (
            key,
            len(values),
            sum(values),
            *(values[math.ceil(q * len(values)) - 1] for q in quantiles.values()),
        )
        for key, values in values_by_key.items()
    ]
    result_df = exact_quantiles(
        make_df(spark, rows, "key string, value int"), ["key"], "value", quantiles
    )
    assert_rows_equal(result_df, expected)


def test_single_edit_pairs_match_brute_force(spark):
    def is_one_edit_apart(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    words = sorted(
        "".join(w) for n in range(5) for w in itertools.product("a\n～🎸", repeat=n)
    )
    expected = [
        pair for pair in itertools.combinations(words, 2) if is_one_edit_apart(*pair)
    ]
    assert_rows_equal(
        find_single_edit_pairs(make_df(spark, zip(words), "word string"), "word"),
        expected,
    )


def test_connected_components_of_chain_star_and_isolated_nodes(spark):
    chain = random.Random(2).sample(range(100, 160), 60)
    edges = [
        *itertools.pairwise(chain),
        *((9, leaf) for leaf in range(-5, 9)),
        (50, 50),
        (1, 9),
    ]
    nodes = [*chain, *range(-5, 10), 50, 51]
    result_df = connected_components(
        make_df(spark, zip(nodes), "node long"),
        make_df(spark, edges, "node_a long, node_b long"),
    )
    expected = [(node, 100, 60) for node in chain] + [
        (node, -5, 15) for node in range(-5, 10)
    ]
    assert_rows_equal(result_df, [*expected, (50, 50, 1), (51, 51, 1)])
