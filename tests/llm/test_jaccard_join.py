"""Tests for the near-duplicate join against a brute-force all-pairs reference."""

import random
import re
from itertools import combinations

import pytest

from starledger.llm import jaccard_join, queries
from starledger.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    estimate_size_boundary,
)
from tests.llm.samples import (
    EDGE_CASE_SCHEMA,
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_edge_case_rows,
    make_documents_df,
    generate_words,
    split_words,
)
from tests.support import assert_rows_equal, make_df


def get_shingles(text, shingle_size=5):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return {tuple(words[start : start + shingle_size]) for start in starts}


def compute_reference_groups(texts, shingle_size, percent):
    """Return each text's ID, shingle count, connected component ID and link count."""
    shingle_sets = [get_shingles(text, shingle_size) for text in texts]
    components, link_counts = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= percent * len(left | right):
            min_id, max_id = sorted([components[i], components[j]])
            components = [
                min_id if component == max_id else component for component in components
            ]
            link_counts[i] += 1
            link_counts[j] += 1
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), components, link_counts)
    )


def generate_near_duplicates(rng, lengths, vocab_size):
    """Generate clusters of texts by replacing, inserting or deleting words in earlier variants."""
    texts = []
    for length in lengths:
        variants = [generate_words(rng, length, vocab_size)]
        for _ in range(14):
            words, position = list(rng.choice(variants)), rng.randrange(length)
            num_deleted = rng.randrange(3)
            num_inserted = rng.randrange(3)
            words[position : position + num_deleted] = generate_words(
                rng, num_inserted, vocab_size
            )
            variants.append(words)
        texts += [" ".join(words) for words in variants[1:]]
    rng.shuffle(texts)
    return texts


@pytest.fixture
def tiny_shards(monkeypatch):
    """Force one set per shard so that only pairs with a matching signature are compared."""
    monkeypatch.setattr(jaccard_join, "_SHARD_WEIGHT", 1)
    monkeypatch.setattr(jaccard_join, "_LANE_WEIGHT", 4000)


@pytest.mark.parametrize(
    ("boundary", "percent"), [(0, 80), (9, 60), (1000, 50), (None, 80)]
)
def test_components_are_exact_for_any_size_boundary(
    spark, tiny_shards, boundary, percent
):
    texts = generate_near_duplicates(
        random.Random(percent), [1, 2, 3, 4, 5, 7, 8, 9, 10, 12, 20], 60
    )
    result = find_near_duplicate_groups(
        make_documents_df(spark, texts), 1, percent, boundary
    )
    assert_rows_equal(
        result, [row[:3] for row in compute_reference_groups(texts, 1, percent)]
    )


def test_components_are_exact_with_heavy_duplication_and_boilerplate(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_SHARD_WEIGHT", 20_000)
    rng = random.Random(4)
    boilerplate = " ".join(generate_words(rng, 40))
    texts = generate_near_duplicates(rng, [4, 6, 30, 50, 60, 100, 300], 5000)
    texts += [texts[0]] * 150 + [texts[1].upper().replace(" ", "\n ")]
    texts += [
        f"{boilerplate} {' '.join(generate_words(rng, n % 40))}" for n in range(2, 150)
    ]
    result = find_near_duplicate_groups(
        make_documents_df(spark, texts), group_size=2000
    )
    assert_rows_equal(
        result, [row[:3] for row in compute_reference_groups(texts, 5, 80)]
    )


def test_large_near_duplicate_group_scales_linearly(spark, monkeypatch):
    original_meet = jaccard_join._meet
    shard_counts = []

    def meet_spy(shingle_sets, probes, *args):
        shard_counts.append(probes.select("key", "shard").distinct().count())
        return original_meet(shingle_sets, probes, *args)

    monkeypatch.setattr(jaccard_join, "_meet", meet_spy)
    monkeypatch.setattr(jaccard_join, "_SHARD_WEIGHT", 20_000)
    base_text = " ".join(generate_words(random.Random(5), 30))
    result = find_near_duplicate_groups(
        make_documents_df(spark, [f"{base_text} {n}" for n in range(5000)])
    )
    assert_rows_equal(
        result.groupBy("n_shingles", "component_id").count(), [(27, 0, 5000)]
    )
    assert shard_counts == [5000, 0]


def test_link_counts_are_exact_on_both_sides_of_size_boundary(spark, tiny_shards):
    texts = generate_near_duplicates(
        random.Random(7), [1, 2, 3, 5, 7, 8, 9, 10, 12, 20], 60
    )
    result = find_near_duplicate_groups(
        make_documents_df(spark, texts), 1, 60, 9, count_links=True
    )
    assert_rows_equal(result, compute_reference_groups(texts, 1, 60))


def test_link_counts_are_exact_with_heavy_duplication_and_edge_case_texts(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_SHARD_WEIGHT", 20_000)
    rng = random.Random(8)
    boilerplate = " ".join(generate_words(rng, 40))
    texts = generate_near_duplicates(rng, [4, 50, 100], 5000)
    texts += [texts[0]] * 150 + EDGE_CASE_TEXTS * 2
    texts += [
        f"{boilerplate} {' '.join(generate_words(rng, n % 12))}" for n in range(100)
    ]
    result = find_near_duplicate_groups(
        make_documents_df(spark, texts), group_size=2000, count_links=True
    )
    assert result.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert_rows_equal(result, compute_reference_groups(texts, 5, 80))


def test_size_boundary_increases_with_posting_list_length(spark):
    def estimate_boundary(rank):
        sizes = [5, 10, 40, 2000]
        rows = [(size, size, size, [rank << 56] * (size // 5 + 2)) for size in sizes]
        schema = "family long, size long, shared int, prefix array<long>"
        return estimate_size_boundary(make_df(spark, rows, schema), 80)

    assert (estimate_boundary(rank=3), estimate_boundary(rank=15)) == (11, 41)


def test_handles_edge_case_rows_and_conflicting_columns(spark, no_documents):
    duplicates = [
        (20, "TWO words", *CONFLICTING_COLUMNS),
        (None, "ONE", *CONFLICTING_COLUMNS),
    ]
    documents = make_df(spark, make_edge_case_rows() + duplicates, EDGE_CASE_SCHEMA)
    expected = [
        (doc_id, len(get_shingles(text)), doc_id)
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert_rows_equal(
        find_near_duplicate_groups(documents), [*expected, (20, 1, 4), (None, 1, 3)]
    )
    assert_rows_equal(drop_near_duplicates(documents), set(make_edge_case_rows()))
    assert find_near_duplicate_groups(no_documents, count_links=True).isEmpty()


def test_sample_corpus_matches_sql(spark):
    assert_matches_sql(spark, queries.near_duplicates)
