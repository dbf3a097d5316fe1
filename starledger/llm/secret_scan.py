"""Detect and redact credentials in text.

Three patterns are always reported: a long value assigned to a credential name, a cloud access key,
and a long hexadecimal string. Any other value in a credential context is scored by
:mod:`starledger.llm.guess_cost`. Values that are hard to guess are reported as secrets; the rest
are treated as placeholders or ordinary words.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.corpus import restore_document_columns
from starledger.llm.guess_cost import GuessModel
from starledger.llm.tasks import (
    Batches,
    map_batches,
    slice_batches_by_bytes,
    with_text_columns,
)
from starledger.llm.words import Words
from starledger.sources.scratch import materialize

# This order breaks ties between spans with the same start.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "credential")

# About a million guesses, more than any single word, date or keyboard walk requires.
MIN_BITS = 20.0

_FLAGS = re.ASCII | re.IGNORECASE
_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    _FLAGS,
)
_MIN_ASSIGNED_VALUE_LENGTH = 8
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{32,}")

_CREDENTIAL_NAME_PATTERN = (
    r"(?:password|passwd|passphrase|passwort|kennwort|mot de passe|contraseña|pwd|secret|token"
    r"|credentials?|(?:api|access|auth|private|secret)[_-]?key)"
)
_CREDENTIAL_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;:)}\]]))"""
# Credential contexts: assignments and prose, command-line options, HTTP headers and URLs.
_CREDENTIAL_CONTEXT_PATTERNS = [
    re.compile(pattern, _FLAGS)
    for pattern in (
        rf"""{_CREDENTIAL_NAME_PATTERN}["']?(?:[ \t]*+(?:=>|:=|[:=])[ \t]*+| (?:is|ist|est|es):? ){_CREDENTIAL_VALUE_PATTERN}""",
        rf"--{_CREDENTIAL_NAME_PATTERN} {_CREDENTIAL_VALUE_PATTERN}",
        r"(?:bearer|authorization: basic) ([\w+/.~-]*[\w+/~-]=*)",
        r"://[^\s:/@]*+:([^\s/@]++)@",
    )
]
# References to a value defined elsewhere: $NAME, ${name}, {{ name }}, <name>, %NAME% or a call.
_PLACEHOLDER_PATTERN = re.compile(
    r"\$[A-Z_]+$|\$?\{|<[\w -]+>$|%\w+%$|[A-Za-z_.]+[(\[]\w*$"
)

# Every secret match requires one of these, and Arrow's regex engine rules texts out much faster.
_PREFILTER_PATTERN = (
    rf"(?i:{_CREDENTIAL_NAME_PATTERN}|bearer |authorization: )|://|AKIA|[0-9a-f]{{32}}"
)

_MAX_WORD_BYTES = 24


class Secret(NamedTuple):
    """A secret's span in code points (end exclusive), with a guess cost in credential contexts.

    For assignments, the span covers the value and the full assignment starts at ``name_start``.
    """

    kind: str
    start: int
    end: int
    guess_bits: float | None = None
    name_start: int | None = None


def collect_common_words(
    documents: DataFrame, rarity: int = 200_000, text: str = "text"
) -> list[str]:
    """Build a dictionary-attack wordlist of lowercased corpus words, most frequent first.

    Words need a relative frequency of at least ``1 / rarity``, so at most ``rarity`` are returned.
    """

    def count_words(batches: Batches) -> Batches:
        for batch in slice_batches_by_bytes(batches):
            words = Words(batch["text"], lower=True)
            vocabulary = words.vocabulary.cast(pa.string())
            is_eligible = pc.and_(
                pc.utf8_is_alpha(vocabulary),
                pc.less_equal(pc.binary_length(vocabulary), _MAX_WORD_BYTES),
            )
            columns = {
                "word": pc.utf8_lower(vocabulary),
                "count": np.bincount(words.ids),
            }
            yield pa.record_batch(columns).filter(is_eligible)

    texts = documents.select(F.col(text).cast("string").alias("text"))
    counts = map_batches(texts, count_words, "word string, count long")
    totals = materialize(counts.groupBy("word").agg(F.sum("count").alias("count")))
    common = totals.filter(
        F.col("count") >= totals.agg(F.sum("count")).scalar() / rarity
    )
    return (
        common.toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])[0]
        .to_pylist()
    )


def _find_base_secrets(text: str, model: GuessModel) -> Iterator[Secret]:
    for match in _ASSIGNMENT_PATTERN.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED_VALUE_LENGTH:
            yield Secret(
                "assign", *match.span(2), model.estimate(match[2]).bits, match.start()
            )
    for kind, pattern in (("access", _ACCESS_KEY_PATTERN), ("hex", _HEX_PATTERN)):
        yield from (Secret(kind, *match.span()) for match in pattern.finditer(text))


def find_secrets(
    text: str, model: GuessModel, min_bits: float = MIN_BITS
) -> list[Secret]:
    """Return a text's secrets, sorted by start then kind. Spans of different kinds may overlap."""
    secrets = list(_find_base_secrets(text, model))
    seen_spans = {(secret.start, secret.end) for secret in secrets}
    for pattern in _CREDENTIAL_CONTEXT_PATTERNS:
        for match in pattern.finditer(text):
            span = match.span(match.lastindex)
            value = match[match.lastindex]
            if span not in seen_spans and not _PLACEHOLDER_PATTERN.match(value):
                seen_spans.add(span)
                if (bits := model.estimate(value).bits) >= min_bits:
                    secrets.append(Secret("credential", *span, bits))
    return sorted(
        secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind), secret.end)
    )


def _may_contain_secrets(texts: pa.Array) -> pa.BooleanArray:
    return pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(False)


def scan_secrets(
    documents: DataFrame,
    model: GuessModel,
    min_bits: float = MIN_BITS,
    text: str = "text",
) -> DataFrame:
    """Add a ``secrets`` column with the :class:`Secret` spans of each full text, without a shuffle.

    For assignments, the span covers the value. Null or empty texts get an empty list. Rows are
    scanned independently, including duplicates. Input columns other than ``secrets`` are preserved.
    """

    def scan_batch(texts: pa.Array) -> list[list]:
        secrets_by_row = [[]] * len(texts)
        for row in pc.indices_nonzero(_may_contain_secrets(texts)).to_pylist():
            secrets_by_row[row] = find_secrets(texts[row].as_py(), model, min_bits)
        return [secrets_by_row]

    secret_schema = (
        "kind string, start long, end long, guess_bits double, name_start long"
    )
    return with_text_columns(
        documents, text, scan_batch, f"secrets array<struct<{secret_schema}>>"
    )


def _redact_text(text: str, secrets: list[Secret], marker: str) -> str:
    parts, position = [], 0
    for secret in secrets:
        if secret.start >= position:
            parts += [text[position : secret.start], marker]
        position = max(position, secret.end)
    return "".join([*parts, text[position:]])


def redact_secrets(
    documents: DataFrame,
    model: GuessModel,
    min_bits: float = MIN_BITS,
    marker: str = "<REDACTED>",
) -> DataFrame:
    """Replace each secret, or run of overlapping secrets, with ``marker``.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged.
    """

    def redact_batch(texts: pa.Array) -> list[pa.Array]:
        is_candidate = _may_contain_secrets(texts)
        redacted = [
            _redact_text(text, find_secrets(text, model, min_bits), marker)
            for text in texts.filter(is_candidate).to_pylist()
        ]
        return [
            pc.replace_with_mask(texts, is_candidate, pa.array(redacted, texts.type))
        ]

    return restore_document_columns(
        with_text_columns(documents, "text", redact_batch, "text string"), documents
    )
