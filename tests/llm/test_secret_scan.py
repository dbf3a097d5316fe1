"""Test secret detection and redaction. All credentials in this file are fake."""

import random
import tracemalloc
from base64 import b64encode
from functools import cache
from hashlib import sha256
from math import log2

import pytest

from starledger.llm import queries
from starledger.llm.guess_cost import GuessModel
from starledger.llm.secret_scan import (
    collect_common_words,
    redact_secrets,
    scan_secrets,
    find_secrets,
)
from tests.llm.samples import make_edge_case_rows, make_documents_df
from tests.support import assert_rows_equal, make_df

MODEL = GuessModel(["house", "garden"])
HEX_SECRET = "0f3a9c1e5b7d2468ace013579bdf8642"
FAKE_ACCESS_KEY = "AKIA" + "MADEUP123456"


def scan_text(text):
    return [
        (secret.kind, text[secret.start : secret.end])
        for secret in find_secrets(text, MODEL)
    ]


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("", []),
        ("P@ssw0rd", ["word"]),
        ("Garden14.07.1989", ["word", "date"]),
        ("zxcvbnm,.housekq7", ["keyboard", "word", "brute force"]),
        ("k9Qk9Qk9Qk9Q2019", ["repeat", "date"]),
        ("x" * 50_000, ["repeat"]),
    ],
)
def test_segments_are_recognised(value, kinds):
    segments = MODEL.estimate(value).segments
    assert [segment.kind for segment in segments] == kinds
    assert "".join(value[segment.start : segment.end] for segment in segments) == value


def test_segmentation_minimises_guess_cost():
    rng = random.Random(0)
    for _ in range(200):
        value = (
            "q"
            + "".join(rng.choices(["house", "2019", "asdf", "aa", "7", "x"], k=5))
            + "3"
        )
        matches = MODEL.candidates(value)

        @cache
        def min_cost(start, value=value, matches=tuple(matches)):
            options = [
                (end, (end - start) * log2(36))
                for end in range(start + 1, len(value) + 1)
            ]
            options += [
                (match.end, match.bits) for match in matches if match.start == start
            ]
            return min((bits + 3 + min_cost(end) for end, bits in options), default=-3)

        assert MODEL.estimate(value).bits == pytest.approx(min_cost(0))


def test_candidates_are_sorted_by_end_offset():
    rng = random.Random(1)
    parts = ["house", "H0use", "İ", "12", "-", "2012", "asdf", "aa", "k9k9", "x"]
    for _ in range(300):
        ends = [
            match.end for match in MODEL.candidates("".join(rng.choices(parts, k=12)))
        ]
        assert ends == sorted(ends)


@pytest.mark.parametrize(
    "value",
    [b64encode(random.Random(2).randbytes(15_000)).decode(), "as" * 10_000],
    ids=["encoded file", "keyboard walk"],
)
def test_long_value_is_fully_scored_within_memory_limit(value):
    MODEL.estimate(value[:100])
    tracemalloc.start()
    segments = MODEL.estimate(value).segments
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sum(segment.end - segment.start for segment in segments) == len(value)
    assert peak_bytes < 64 * len(value)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f'🎸 ToKeN" = "{HEX_SECRET}"', [("assign", HEX_SECRET), ("hex", HEX_SECRET)]),
        (
            f"apikey:{FAKE_ACCESS_KEY}",
            [("assign", FAKE_ACCESS_KEY), ("access", FAKE_ACCESS_KEY)],
        ),
        (
            f"{HEX_SECRET[1:]} {HEX_SECRET.upper()} {FAKE_ACCESS_KEY[:-1]} password=1234567",
            [],
        ),
        ("password=changeme", [("assign", "changeme")]),
        ("token=secret: changeme", []),
        ("to\N{KELVIN SIGN}en=changeme", []),
        ("pwd = 'k#9 zQ!r7'", [("credential", "k#9 zQ!r7")]),
        ("The password is Zq8!vLx2.", [("credential", "Zq8!vLx2")]),
        ("db://ana:u7$Kp2wq@host", [("credential", "u7$Kp2wq")]),
        ("run --token jX4-pq9Zt now", [("credential", "jX4-pq9Zt")]),
        (
            "password=Zq8vLx2k!9#",
            [("assign", "Zq8vLx2k"), ("credential", "Zq8vLx2k!9#")],
        ),
        ("pwd=qwertyuiop pwd=********* pwd=${DB_PASSWORD} pwd=<your key>", []),
        ("The secret is garden. Zq8!vLx2 stands in no context.", []),
    ],
)
def test_detects_secrets_and_ignores_non_secrets(text, expected):
    assert scan_text(text) == expected


def test_report_lists_spans_in_code_points(spark, tmp_path):
    texts = [f"🎸é token={HEX_SECRET} pwd=Zq8!vLx2", None, "plain words"]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    base_spans = "assign:3:41,hex:9:41"
    empty_digest = sha256(b"").hexdigest()
    expected = [
        (
            0,
            1,
            0,
            1,
            sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},credential:46:54",
        )
    ]
    expected += [(doc_id, 0, 0, 0, empty_digest, "") for doc_id in (1, 2)]
    assert_rows_equal(queries.secret_spans(spark, tmp_path), expected)


def test_report_sorts_assignments_by_name_offset(spark, tmp_path):
    texts = [f"{FAKE_ACCESS_KEY}TOKEN' : '{HEX_SECRET}'"]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    base_spans = "access:0:21,assign:16:58,hex:26:58"
    expected = [(0, 1, 1, 1, sha256(base_spans.encode()).hexdigest(), base_spans)]
    assert_rows_equal(queries.secret_spans(spark, tmp_path), expected)


def test_redaction_merges_overlapping_spans_and_removes_all_secrets(spark):
    filler = "word " * 100_000
    text = f'{filler}token = "x{HEX_SECRET}", Bearer jX4pq9Zt0aB and {FAKE_ACCESS_KEY}'
    documents_df = make_df(
        spark, [(1, text, len(text))], "doc_id long, text string, n_chars long"
    )
    redacted = f'{filler}token = "<REDACTED>", Bearer <REDACTED> and <REDACTED>'
    assert_rows_equal(
        redact_secrets(documents_df, MODEL), [(1, redacted, len(redacted))]
    )
    assert not scan_text(redacted)


def test_common_words_are_ranked_by_corpus_frequency(spark):
    documents_df = make_documents_df(spark, ["b A a c", "a B 12 12 12", None])
    assert collect_common_words(documents_df, rarity=3) == ["a", "b"]


def test_handles_edge_case_rows_and_conflicting_columns(awkward, no_documents):
    model = GuessModel(
        collect_common_words(awkward) + collect_common_words(no_documents)
    )
    scanned_df = scan_secrets(awkward, model).select("doc_id", "spans", "secrets")
    assert_rows_equal(
        scanned_df, [(row[0], "spans", []) for row in make_edge_case_rows()]
    )
    assert_rows_equal(redact_secrets(awkward, model), make_edge_case_rows())
    assert scan_secrets(no_documents, model).isEmpty()
