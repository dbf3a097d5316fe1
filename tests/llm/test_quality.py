"""Test text statistics against a Python reference and both quality models on held-out data."""

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starledger.llm import queries
from starledger.llm.additive_model import AdditiveModel, fit_additive_model
from starledger.llm.corpus import collect_training_examples
from starledger.llm.decision_list import fit_decision_list
from starledger.llm.quality_classifier import (
    drop_low_quality_documents,
    fit_quality_classifier,
    score_quality,
)
from starledger.llm.quality_rules import apply_quality_rules, fit_quality_rules
from starledger.llm.text_statistics import (
    COUNTS,
    compute_text_statistics,
    feature_matrix,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    read_sample_rows,
    read_sample_texts,
    split_words,
)
from tests.support import assert_rows_equal, make_df, collect_rows, sample_folder

LABELS_SCHEMA = "doc_id long, quality int"


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def is_held_out(doc_id):
    return crc32(str(doc_id).encode()) % 3 == 1


def held_out_labels(scale):
    labels = read_sample_rows(scale, "labels")
    return {
        row["doc_id"]: row["quality"] for row in labels if is_held_out(row["doc_id"])
    }


def test_text_statistics_match_reference_and_are_independent_per_text():
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c",
        "a b",
        "c a b",
        "a a a a",
        *read_sample_texts(),
    ]
    statistics = compute_text_statistics(pa.array(texts))
    assert list(zip(*(statistics[name] for name in COUNTS))) == list(
        map(plain_counts, texts)
    )
    unbatched = np.vstack(
        [feature_matrix(pa.array([text], pa.string())) for text in texts]
    )
    assert np.isfinite(unbatched).all()
    assert (feature_matrix(pa.array(texts)) == unbatched).all()


def test_learning_an_interaction_requires_pairwise_terms():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = (features[:, 1] > 0) != (features[:, 3] > 0)

    def accuracy(model):
        return ((model.probability(features[3000:]) >= 0.5) == labels[3000:]).mean()

    pairwise_model = fit_additive_model(features[:3000], labels[:3000], pairs=1)
    assert pairwise_model.terms[-1].features == (1, 3)
    assert accuracy(pairwise_model) > 0.95
    assert accuracy(fit_additive_model(features[:3000], labels[:3000], pairs=0)) < 0.6


def test_additive_model_recovers_probabilities():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 3))
    true_probs = 1 / (1 + np.exp(features[:, 0] ** 2 - 1 - 2 * np.sin(features[:, 1])))
    model = fit_additive_model(
        features[:15_000], (rng.random(20_000) < true_probs)[:15_000]
    )
    assert abs(model.probability(features) - true_probs)[15_000:].mean() < 0.03


def test_rules_recover_conjunctions_from_noisy_labels_and_run_in_spark(spark):
    rng = np.random.default_rng(2)
    a, b, c = rng.random((3, 4000))
    is_bad = (a > 0.8) | ((b > 0.5) & (c <= 0.2))
    noisy_is_bad = is_bad != (rng.random(4000) < 0.05)
    rules = fit_decision_list(
        {"a": a[:3000], "b": b[:3000], "c": c[:3000]}, ~noisy_is_bad[:3000]
    )
    assert len(rules.rules) <= 4
    test_df = spark.createDataFrame(
        pa.table({"a": a, "b": b, "c": c, "is_bad": is_bad})[3000:]
    )
    assert (
        test_df.filter(rules.first_match().isNotNull() == test_df.is_bad).count() > 980
    )


@pytest.mark.parametrize("share_of_good", [0, 0.8, 1])
def test_random_or_constant_labels_produce_no_rules(share_of_good):
    rng = np.random.default_rng(3)
    features = dict(zip("abc", rng.random((3, 2000))))
    assert not fit_decision_list(features, rng.random(2000) < share_of_good).rules


def test_classifier_is_accurate_on_held_out_documents(spark):
    labels = held_out_labels("sf0.01")
    rows = queries.quality_scores(spark, sample_folder("sf0.01")).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1 for row in rows
    )
    assert (
        np.mean([r.predicted == labels[r.doc_id] for r in rows if r.doc_id in labels])
        > 0.97
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    labels = read_sample_rows("sf0.001", "labels")
    flipped = [
        row | {"quality": row["quality"] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    for name, rows in (
        ("labels", flipped),
        ("documents", read_sample_rows("sf0.001", "documents")),
    ):
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    expected = collect_rows(queries.quality_scores(spark, sample_folder("sf0.001")))
    assert_rows_equal(queries.quality_scores(spark, tmp_path), expected)


def test_rules_are_accurate_on_held_out_documents(spark):
    labels = held_out_labels("sf0.01")
    rows = queries.quality_verdicts(spark, sample_folder("sf0.01")).collect()
    assert not any(row.kept and row.base_failed for row in rows)
    eval_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) > 0.97


def test_base_rules_at_threshold_boundaries(spark, no_documents):
    def make_text(n_unique, n_repeated=0):
        return " ".join([*map(str, range(n_unique)), *["again"] * n_repeated])

    rows = [
        (make_text(49), False),
        (make_text(50), True),
        (make_text(25, 25), True),
        (make_text(25, 26), False),
    ]
    empty_rules = fit_quality_rules(no_documents, make_df(spark, [], LABELS_SCHEMA))
    result_df = apply_quality_rules(
        make_df(spark, rows, "text string, wanted boolean"), empty_rules
    )
    assert_rows_equal(result_df.select("text", "kept"), rows)


def test_training_examples_respect_limit_and_use_min_of_duplicate_labels(
    spark, awkward
):
    labels_df = make_df(
        spark, [(0, 1), (0, 0), (1, None), (None, 1), (2, 1), (77, 0)], LABELS_SCHEMA
    )
    assert sorted(collect_training_examples(awkward, labels_df, "quality", 10)[1]) == [
        False,
        True,
    ]
    assert len(collect_training_examples(awkward, labels_df, "quality", 1)[1]) == 1


def test_column_names_are_case_insensitive(spark):
    documents_df = make_df(spark, [("some words", "old")], "Text string, SCORE string")
    scored_df = score_quality(documents_df, AdditiveModel(0.0, ()), output="Score")
    assert scored_df.columns == ["Text", "Score"]
    assert_rows_equal(scored_df, [("some words", 0.5)])


def test_handles_edge_case_rows_and_conflicting_columns(spark, awkward, no_documents):
    labels_df = make_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(12)], LABELS_SCHEMA
    )
    scored_rows = score_quality(
        awkward, fit_quality_classifier(awkward, labels_df)
    ).collect()
    assert len(scored_rows) == len(make_edge_case_rows())
    assert all(0 <= row.score <= 1 and row.key == "key" for row in scored_rows)
    assert len({row.score for row in scored_rows if not row.text}) == 1

    rules = fit_quality_rules(awkward, labels_df)
    expected = [
        (row[0], "size", *plain_counts(row[1]), False) for row in make_edge_case_rows()
    ]
    result_df = apply_quality_rules(awkward, rules)
    assert_rows_equal(result_df.select("doc_id", "size", *COUNTS, "kept"), expected)

    untrained_model = fit_quality_classifier(no_documents, labels_df)
    assert_rows_equal(
        drop_low_quality_documents(awkward, untrained_model), make_edge_case_rows()
    )
    assert score_quality(no_documents, untrained_model).isEmpty()
    assert apply_quality_rules(no_documents, rules).isEmpty()
