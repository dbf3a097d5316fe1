"""Tests that check packing plans against lower bounds and pieces against a reference tokenizer."""

import random
from collections import Counter, defaultdict
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starledger.llm import packing, queries
from starledger.llm.packing import (
    DEFAULT_TOKENIZER,
    ColumnTokenizer,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from starledger.llm.packing_plan import (
    best_fit_decreasing,
    find_best_patterns,
    plan_sequences,
    solve_relaxation,
)
from starledger.llm.pretokens import read_tokenizer_file
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    generate_adversarial_texts,
    read_sample_texts,
)
from tests.support import assert_rows_equal, make_df, sample_folder


def compute_reference_pieces(rows, capacity):
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(DEFAULT_TOKENIZER))
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range(len(ids), 0, -capacity)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


def count_gapless_sequences(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    tokenizer_json = read_tokenizer_file(name)
    texts = [*EDGE_CASE_TEXTS, *generate_adversarial_texts(random.Random(0), 3000)]
    ids, offsets = ColumnTokenizer(tokenizer_json).encode(pa.array(texts))
    reference_tokenizer = Tokenizer.from_buffer(tokenizer_json)
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@pytest.mark.parametrize("part_chars", [1, 7, 500])
@pytest.mark.parametrize("added", [[], ["a1", "b/"]])
def test_token_ids_of_unspaced_text_are_independent_of_chunk_size(
    monkeypatch, part_chars, added
):
    monkeypatch.setattr(packing, "_PART_CHARS", part_chars)
    reference_tokenizer = Tokenizer.from_buffer(read_tokenizer_file(DEFAULT_TOKENIZER))
    rng = random.Random(1)
    reference_tokenizer.add_tokens(added)
    fragments = [
        *"abZ019+,./:;='é字の、。，🎸\t",
        "'s",
        "'ll",
        "the",
        "2019",
        "<|endoftext|>",
    ]
    texts = [
        " " + "".join(rng.choices(fragments, k=size)) for size in [*range(200), 20_000]
    ]
    ids, offsets = ColumnTokenizer(reference_tokenizer.to_str().encode()).encode(
        pa.array(texts)
    )
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_knapsack_finds_highest_value_pattern():
    patterns, value = find_best_patterns(
        np.array([3, 4, 7]), np.array([0.31, 0.4, 0.7]), 10
    )
    assert value == pytest.approx(1.02)
    assert {(4, 3, 3), (7, 3)} <= set(patterns)


@pytest.mark.parametrize("seed", range(8))
def test_plan_assigns_each_piece_once_and_is_near_lower_bound(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 60, 200])
    histogram = {rng.randint(1, capacity): rng.randint(1, 30**seed) for _ in range(25)}
    plan = plan_sequences(histogram, capacity)
    assigned_counts = Counter()
    for pattern, count in plan.items():
        assert sum(pattern) <= capacity
        assigned_counts.update(
            {length: count * pattern.count(length) for length in pattern}
        )
    assert assigned_counts == histogram
    lower_bound = solve_relaxation(histogram, capacity).lower_bound
    assert lower_bound * (1 - 1e-9) <= plan.total() <= 1.01 * lower_bound + 2


def test_plan_is_optimal_on_best_fit_decreasing_worst_case():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12000}
    assert best_fit_decreasing(Counter(), histogram, 100).total() == 11000
    assert plan_sequences(histogram, 100).total() == 9000


def test_packs_sample_corpus_with_near_minimal_padding(spark):
    result = queries.packed_pieces(spark, sample_folder("sf0.001"))
    expected = [
        (*row, crc32(ids))
        for *row, ids in compute_reference_pieces(enumerate(read_sample_texts()), 1024)
    ]
    assert_rows_equal(result.drop("sequence_id", "offset"), expected)
    min_sequences = ceil(sum(row[3] for row in expected) / 1024)
    assert count_gapless_sequences(result.collect(), 1024) <= min_sequences + 1


def test_splits_packs_and_assembles_edge_case_rows(awkward):
    packed = pack_pieces(tokenize_and_split(awkward, capacity=11), 11)
    assert_rows_equal(
        packed.drop("sequence_id", "offset"),
        compute_reference_pieces(make_edge_case_rows(), 11),
    )
    pieces = packed.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert count_gapless_sequences(pieces, 11) == len(sequences)
    assert all(sequences[p.sequence_id].startswith(p.ids, 4 * p.offset) for p in pieces)


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark, no_documents):
    schema = "length long, own string, slot string, part string, offset string"
    packed = pack_pieces(make_df(spark, [(2, "a", "b", "c", "d")] * 2, schema), 4)
    assert_rows_equal(packed, [(2, "a", "b", "c", 0, 0), (2, "a", "b", "c", 2, 0)])
    with pytest.raises(ValueError, match="from 1 to 4"):
        pack_pieces(make_df(spark, [(5,), (None,)], "length long"), 4)
    assert pack_pieces(tokenize_and_split(no_documents)).isEmpty()
