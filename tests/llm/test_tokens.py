"""Test piece encoding and unigram token counts against the SentencePiece library."""

import random
import struct
from hashlib import sha256

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from starledger.llm import queries
from starledger.llm.piece_encoding import (
    DEFAULT_MODEL,
    codec_for,
    decode_pieces,
    encode_pieces,
)
from starledger.llm.piece_vocabulary import read_vocabulary
from starledger.llm.pretokens import PretokenCache, read_tokenizer_file
from starledger.llm.token_counts import (
    ForwardTrie,
    count_tokens,
    counter_for,
    unigram_scores,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    generate_adversarial_texts,
    read_sample_texts,
)
from tests.support import assert_rows_equal, make_df, sample_folder

# Protobuf overrides appended to a model file to select unigram mode or enable whitespace trimming.
AS_UNIGRAM = b"\x12\x02\x18\x01"
TRIMMING = b"\x1a\x02\x20\x01"


@pytest.fixture(scope="module")
def model():
    return read_tokenizer_file(DEFAULT_MODEL)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


def test_encoding_matches_sentencepiece(model, library):
    rng = random.Random(0)
    pieces = list(read_vocabulary(model).pieces.values())
    concatenated = ["".join(rng.choices(pieces, k=4)) for _ in range(3000)]
    runs = [f"a{char * length}b" for char in " =-.e\n" for length in range(70)]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_adversarial_texts(rng, 3000),
        *concatenated,
        *runs,
        *pieces,
    ]
    expected = library.encode([text or "" for text in texts], num_threads=1)
    encoded = codec_for(model).encode(pa.array(texts))
    assert encoded.to_pylist() == expected
    assert codec_for(model).decode(encoded).to_pylist() == list(
        map(library.decode, expected)
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(model, library):
    rng = random.Random(1)
    byte_ids = [3 + byte for byte in b" a\xc3\xa9\xe2\x96\x81\xf0\x9f\xff"]
    ids = [0, 1, 2, *byte_ids, *map(library.piece_to_id, ["▁", "▁▁", "▁the", "e"])]
    sequences = [rng.choices(ids, k=rng.randrange(7)) for _ in range(3000)]
    decoded = codec_for(model).decode(pa.array(sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == list(map(library.decode, sequences))


def test_rejects_model_with_normalisation(model):
    with pytest.raises(ValueError, match="must not normalise"):
        read_vocabulary(model + TRIMMING)


def test_cache_computes_each_pretoken_once_until_eviction():
    cache_misses = []

    def compute_lengths(pretokens):
        cache_misses.extend(pretokens)
        return pa.array(map(len, pretokens), pa.int64())

    cache = PretokenCache(compute_lengths, max_bytes=200)
    for _ in range(2):
        assert cache(pa.array(["a bb bb", None, "a\nccc"]))[0].to_pylist() == [
            1,
            3,
            3,
            1,
            4,
        ]
    assert cache_misses == ["a", " bb", "\nccc"]
    large_batch = pa.array([" ".join("x" * n for n in range(40))])
    assert (
        cache(large_batch)[0].to_pylist()
        == cache(large_batch)[0].to_pylist()
        == list(range(2, 41))
    )


def test_round_trip_digests(spark, library):
    def digest(text):
        return sha256(text.encode()).hexdigest()

    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))
        for doc_id, ids in enumerate(map(library.encode, read_sample_texts()))
    ]
    assert_rows_equal(
        queries.piece_round_trips(spark, sample_folder("sf0.001")), expected
    )


def reference_viterbi(text, scores):
    """Return the token count and score of the full text using the standard Viterbi recurrence."""
    unknown_score = min(scores.values()) - 10
    best = [(0.0, 0)]
    for end, char in enumerate(text, start=1):
        candidates = [
            (best[start][0] + scores[text[start:end]], best[start][1] + 1)
            for start in range(max(0, end - 16), end)
            if text[start:end] in scores
        ]
        if char not in scores:
            candidates.append(
                (best[-1][0] + unknown_score, best[-1][1] + len(char.encode()))
            )
        best.append(max(candidates, key=lambda candidate: candidate[0]))
    return best[-1][::-1]


def test_counts_match_reference_viterbi_on_full_texts(model):
    scores = unigram_scores(read_vocabulary(model))
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_adversarial_texts(random.Random(2), 100),
        *read_sample_texts()[:10],
    ]
    expected = [
        reference_viterbi(f" {text}".replace("▁", " ") if text else "", scores)
        for text in texts
    ]
    counts, total_scores = counter_for(model).count(pa.array(texts))
    assert counts.tolist() == [count for count, _ in expected]
    assert total_scores == pytest.approx([score for _, score in expected])


def test_counts_match_sentencepiece_unigram_with_small_trie(model):
    # SentencePiece sums scores in float32, where the lowest score (-1e9) would cause precision loss.
    model = model.replace(struct.pack("<f", -1e9), struct.pack("<f", -40_000.5))
    vocabulary = read_vocabulary(model)
    unigram = SentencePieceProcessor(model_proto=model + AS_UNIGRAM)
    trie = ForwardTrie(unigram_scores(vocabulary), max_nodes=500)
    words = [
        word
        for text in read_sample_texts()[:20]
        for word in text.split()
        if word.isascii()
    ]
    words = [word for word in words if word[0].isalpha()]
    assert [trie.insert(f" {word}")[0] for word in words] == list(
        map(len, unigram.encode(words))
    )


def test_shared_prefix_is_scored_once():
    trie = ForwardTrie({"a": -1.0, "b": -1.0, "ab": -1.5, "bb": -0.1})
    assert [trie.insert(text) for text in ("ab", "abb", "abé")] == [
        (1, -1.5),
        (2, -1.1),
        (3, -13),
    ]
    assert len(trie) == 5


def test_long_pretoken_is_fully_scored_with_bounded_trie_size():
    scores = {
        "a": -1.0,
        "b": -1.25,
        "ab": -1.5,
        "bb": -0.25,
        "abbab": -0.5,
        "a" * 70: -0.125,
    }
    trie = ForwardTrie(scores)
    text = "".join(random.Random(3).choices("aabbbé", k=5000))
    for length in (len(text), 63, 64, 65, 66, 200):
        assert trie.insert(text[:length]) == reference_viterbi(text[:length], scores)
    assert len(trie) == 65
    assert trie.insert("a" * 71) == (2, -1.125)


def test_unigram_counts_approximate_bpe_counts(spark, library):
    rows = queries.token_counts(spark, sample_folder("sf0.001")).collect()
    bpe_count = sum(map(len, library.encode(read_sample_texts())))
    assert sum(row.n_tokens for row in rows) == pytest.approx(bpe_count, rel=0.03)


def test_handles_edge_case_rows_and_conflicting_columns(
    spark, awkward, no_documents, library, model
):
    texts = [row[1] for row in make_edge_case_rows()]
    encoded = library.encode([text or "" for text in texts])
    expected = [("key", ids, library.decode(ids)) for ids in encoded]
    assert_rows_equal(
        decode_pieces(encode_pieces(awkward)).select("key", "ids", "decoded"), expected
    )
    counts, _ = counter_for(model).count(pa.array(texts))
    assert_rows_equal(
        count_tokens(awkward).select("text", "n_tokens"), zip(texts, counts)
    )
    assert_rows_equal(
        decode_pieces(make_df(spark, [(None,)], "ids array<int>")), [(None, "")]
    )
    assert count_tokens(encode_pieces(no_documents)).isEmpty()
