"""Test substring deduplication against a brute-force sliding-window reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from starledger.llm import queries
from starledger.llm.blocks import (
    BLOCK_SCHEMA,
    BlockShuffle,
    Records,
    make_structured_array,
)
from starledger.llm.substring_dedup import (
    deduplicate_passages,
    deduplicate_passages_with_stats,
)
from starledger.llm.suffix_groups import PrefixPlan, plan_prefixes
from starledger.llm.suffix_tree import repeated_spans
from tests.llm.samples import (
    EDGE_CASE_SCHEMA,
    CONFLICTING_COLUMNS,
    assert_matches_sql,
    make_edge_case_rows,
    make_documents_df,
    generate_words,
    split_words,
)
from tests.support import assert_rows_equal, make_df


def reference_substring_dedup(texts, window):
    seen = set()
    for text in texts:
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        yield removed


def generate_overlapping_texts(rng, count, vocab_size):
    """Generate texts from random slices of a shared source, mixed with a few random words."""
    source = generate_words(rng, 150, vocab_size)

    def sample_span():
        start = rng.randrange(150)
        return source[start : start + rng.randrange(45)] + generate_words(
            rng, 2, vocab_size
        )

    return [
        " ".join(sample_span() + sample_span() + sample_span()) for _ in range(count)
    ]


def make_record_batch(texts):
    return pa.record_batch(
        {"order": range(len(texts)), "variant": [0] * len(texts), "text": texts}
    )


@pytest.mark.parametrize("window", [1, 2, 7, 20, 50])
@pytest.mark.parametrize("vocabulary", [1, 2, 1000])
def test_suffix_tree_spans_match_reference(window, vocabulary):
    texts = generate_overlapping_texts(random.Random(window), 40, vocabulary) * 2
    empty = np.zeros(0, np.int64)
    plan = PrefixPlan(
        window, 1, empty, dict.fromkeys(["order", "variant", "start"], empty)
    )
    (records,) = plan.deal([make_record_batch(texts)])
    actual = [set() for _ in texts]
    for span in repeated_spans(records, window).to_pylist():
        actual[span["order"]].update(range(span["start"], span["end"]))
    assert actual == list(reference_substring_dedup(texts, window))


def test_skewed_prefixes_are_extended_and_result_matches_reference(spark):
    rng = random.Random(1)
    boilerplate = generate_words(rng, 12)
    duplicate = " ".join(generate_words(rng, 60))
    texts = [
        " ".join(generate_words(rng, 15) + boilerplate + generate_words(rng, 15))
        for _ in range(400)
    ]
    texts += (
        [duplicate] * 400 + generate_overlapping_texts(rng, 100, 1000) + ["la " * 5000]
    )
    rng.shuffle(texts)

    batch = make_record_batch(texts)
    plan = plan_prefixes(spark.createDataFrame(pa.table(batch)), 20, group_words=10_000)
    fields = np.concatenate([records.fields for records in plan.deal([batch])])
    words = np.bincount(
        fields["group"], (fields["windows"] + 19) * (fields["size"] > 0)
    )
    assert len(plan.crowded) > 40
    assert words.max() < 15_000

    result_df = deduplicate_passages_with_stats(
        make_documents_df(spark, texts), group_words=10_000
    )
    for row, removed in zip(
        result_df.orderBy("doc_id").collect(), reference_substring_dedup(texts, 20)
    ):
        words = split_words(texts[row.doc_id])
        assert [i for span in row.removed for i in range(*span)] == sorted(removed)
        assert all(
            prev.end < curr.start for prev, curr in zip(row.removed, row.removed[1:])
        )
        assert split_words(row.text) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert (row.n_words, row.n_removed) == (len(words), len(removed))


def test_preserves_remaining_whitespace_and_drops_fully_duplicated_documents(spark):
    texts = [
        "a b c",
        "x\n\na\tb  c y",
        " a b c\nz",
        "é w\na b c\n",
        "a b c",
        " ",
        None,
        "A b c",
    ]
    rows = [(doc_id, text, len(text or "")) for doc_id, text in enumerate(texts)]
    documents_df = make_df(spark, rows, "doc_id long, text string, n_chars long")
    deduplicated = [(1, "x\n\ny", 4), (2, "z", 1), (3, "é w", 3)]
    assert_rows_equal(
        deduplicate_passages(documents_df, window=3),
        [rows[0], *deduplicated, *rows[5:]],
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, no_documents):
    rows = [*make_edge_case_rows(), (None, "under that id", *CONFLICTING_COLUMNS)]
    result_df = deduplicate_passages_with_stats(
        make_df(spark, rows, EDGE_CASE_SCHEMA), window=2
    )
    n_removed = {7: 6, 10: 2999}
    expected = [
        (doc_id, len(split_words(text)), n_removed.get(doc_id, 0))
        for doc_id, text, *_ in rows[:-1]
    ]
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_removed", "spans", "identity"),
        [(*row, "spans", "identity") for row in [*expected, (None, 3, 3)]],
    )
    assert deduplicate_passages_with_stats(no_documents).isEmpty()


def test_multi_stage_shuffle_routes_records_to_their_group(spark):
    shuffle = BlockShuffle(
        np.dtype([("group", "i4"), ("size", "i4")]), groups=20, fan_out=3
    )
    groups = np.arange(500) % 20
    texts = pa.array([b"x" * group for group in groups], pa.large_binary())
    records = Records(
        make_structured_array(shuffle.dtype, group=groups, size=groups), texts
    )
    blocks_df = spark.createDataFrame(
        pa.Table.from_batches(shuffle.pack([records] * 2)), BLOCK_SCHEMA
    )
    assert blocks_df.count() == 3

    def summarise_group(group_records):
        return pa.table(
            {
                "count": [len(group_records.texts)],
                "text": group_records.texts.unique().cast("string"),
            }
        )

    result_df = shuffle.reduce(blocks_df, summarise_group, "count long, text string")
    assert_rows_equal(result_df, [(50, "x" * group) for group in range(20)])


def test_sample_corpus_matches_sql(spark):
    assert_matches_sql(spark, queries.repeated_passages)


def test_duplicates_with_very_long_words_do_not_skew_group_sizes(spark):
    rng = random.Random(7)
    long_word_text = " ".join(rng.randbytes(1000).hex() for _ in range(22))
    texts = [" ".join(generate_words(rng, 1000)) for _ in range(200)] + [
        long_word_text
    ] * 100
    table = pa.table({"order": range(300), "variant": [0] * 300, "text": texts})
    plan = plan_prefixes(spark.createDataFrame(table), 20, 100_000)
    fields = np.concatenate(
        [records.fields for records in plan.deal(table.to_batches())]
    )
    assert np.bincount(fields["group"], fields["size"]).max() < 1_200_000

    documents_df = spark.createDataFrame(table).withColumnRenamed("order", "doc_id")
    result_df = deduplicate_passages_with_stats(documents_df, 20, 100_000).select(
        "doc_id", "n_removed"
    )
    assert_rows_equal(
        result_df, [(doc_id, 22 * (doc_id > 200)) for doc_id in range(300)]
    )
