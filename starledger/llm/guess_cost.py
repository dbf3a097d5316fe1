"""Estimate the guesses a pattern-aware attacker needs to crack a password (Wheeler, 2016).

The value is segmented into words, dates, repeats, keyboard walks and brute-force segments. Costs
are in bits, so they add up across segments, and dynamic programming finds the minimum-cost
segmentation in one pass. Pattern matches are streamed, so even a multi-megabyte value, such as an
encoded file, needs memory for only a few numbers per character.
"""

import re
from array import array
from collections.abc import Iterable, Iterator
from heapq import merge
from math import comb, log2
from operator import attrgetter
from typing import NamedTuple

import ahocorasick
import numpy as np

# Common passwords, plus placeholders used in documentation and sample configuration.
COMMON_WORDS = """
    password 123456 secret admin test example changeme qwerty token key api your my the here pass
    passwd default none null true false root user guest login welcome letmein dummy sample demo
    placeholder redacted hidden required optional string value undefined empty todo fixme foo bar
    baz change me insert replace enter new old access private master super hello monkey dragon
    iloveyou love sunshine princess football baseball shadow summer winter trustno1
""".split()

# US keyboard rows as (unshifted, shifted) pairs; a leading space represents the row's offset.
_KEYBOARD = (
    ("`1234567890-=", "~!@#$%^&*()_+"),
    (" qwertyuiop[]\\", " QWERTYUIOP{}|"),
    (" asdfghjkl;'", ' ASDFGHJKL:"'),
    (" zxcvbnm,./", " ZXCVBNM<>?"),
)
_KEY_POSITIONS = {
    key: (row, column, bool(shifted))
    for row, layers in enumerate(_KEYBOARD)
    for shifted, keys in enumerate(layers)
    for column, key in enumerate(keys)
    if key != " "
}
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

# Maps leetspeak digits and symbols back to letters.
_LEET_SUBSTITUTIONS = str.maketrans("4@3!10$57", "aaeiiosst")

_YEAR = r"(?:19|20)\d\d"
_MONTH = r"(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_DAY_AND_MONTH = rf"(?:{_DAY}[-/._]?{_MONTH}|{_MONTH}[-/._]?{_DAY})"
# (regex, number of possible dates) per date format. The lookahead allows overlapping matches.
_DATE_PATTERNS = [
    (re.compile(f"(?=({pattern}))", re.ASCII), cardinality)
    for pattern, cardinality in (
        (_YEAR, 200),
        (rf"{_DAY_AND_MONTH}[-/._]?\d\d", 2 * 366 * 100),
        (rf"{_DAY_AND_MONTH}[-/._]?{_YEAR}", 2 * 366 * 200),
        (rf"{_YEAR}[-/._]?{_MONTH}[-/._]?{_DAY}", 366 * 200),
    )
]

# Character classes and the number of characters each adds to the brute-force alphabet.
_ALPHABETS = [
    (re.compile(char_class), size)
    for char_class, size in (
        ("[a-z]", 26),
        ("[A-Z]", 26),
        ("[0-9]", 10),
        ("[^a-zA-Z0-9]", 33),
    )
]

# The attacker must also guess where each segment ends and what kind comes next.
_SEGMENT_PENALTY_BITS = 3.0
_MIN_WALK_LENGTH = 3
# Shorter matches that are not full repeats are cheaper to recompute than to cache.
_MIN_CACHED_LENGTH = 8


class Segment(NamedTuple):
    """A span ``[start, end)`` of a value and its guessing cost in bits."""

    kind: str
    start: int
    end: int
    bits: float


class GuessEstimate(NamedTuple):
    """The minimum-cost segmentation of a value and its total cost in bits."""

    bits: float
    segments: list[Segment]


def _variation_bits(n_changed: int, length: int) -> float:
    """Return the cost in bits of guessing which characters were changed, e.g. capitalized."""
    return 1 + log2(comb(length, n_changed)) if n_changed else 0.0


def _match_dates(
    value: str, pattern: re.Pattern, cardinality: int
) -> Iterator[Segment]:
    for match in pattern.finditer(value):
        yield Segment(
            "date", *match.span(1), log2(cardinality) + 2 * (not match[1].isdigit())
        )


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield runs of adjacent keys, adding a cost for each change of direction or shift state.

    For each end position, only the walks from the start of the run and its last turn are yielded.
    """
    start = last_turn = 0
    path_bits = 0.0
    direction = None
    previous_key = None
    for position, key in enumerate(map(_KEY_POSITIONS.get, value)):
        step = (
            key
            and previous_key
            and (key[0] - previous_key[0], key[1] - previous_key[1])
        )
        if step not in _ADJACENT_KEY_OFFSETS:
            start, path_bits, step = position, 0.0, None
        else:
            if step != direction or key[2] != previous_key[2]:
                last_turn = position - 1
                path_bits = path_bits + log2(2 * len(_ADJACENT_KEY_OFFSETS))
            for walk_start, bits in (
                (start, path_bits),
                (last_turn, log2(2 * len(_ADJACENT_KEY_OFFSETS))),
            ):
                if (length := position + 1 - walk_start) >= _MIN_WALK_LENGTH:
                    yield Segment(
                        "keyboard",
                        walk_start,
                        position + 1,
                        log2(len(_KEY_POSITIONS) * length) + bits,
                    )
        direction, previous_key = step, key


def _find_previous_occurrences(code_points: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the start of the previous occurrence of the n-gram at each position, or -1."""
    columns = [
        code_points[offset : len(code_points) - ngram_size + offset + 1]
        for offset in range(ngram_size)
    ]
    order = np.lexsort(columns)
    is_new = np.logical_or.reduce([np.diff(column[order]) != 0 for column in columns])
    previous_positions = np.full(len(order), -1)
    previous_positions[order[1:]] = np.where(is_new, -1, order[:-1])
    return previous_positions


def _find_repeated_units(value: str) -> Iterator[tuple[int, int, int]]:
    """Yield ``(end, start, period)`` for spans that consist of one substring repeated.

    Candidate periods are the distances between consecutive occurrences of a 1-, 2- or 4-gram.
    """
    code_points = np.fromiter(map(ord, value), np.int32, len(value))
    for ngram_size in (1, 2, 4):
        if len(value) <= ngram_size:
            return
        checked_until = {}
        for position, start in enumerate(
            memoryview(_find_previous_occurrences(code_points, ngram_size))
        ):
            if start < 0 or checked_until.get(period := position - start, 0) > position:
                continue
            end = position
            while end < len(value) and value[end] == value[end - period]:
                end += 1
            if end - position >= min(period, _MIN_CACHED_LENGTH):
                checked_until[period] = end
            if (count := (end - start) // period) > 1:
                yield start + period * count, start, period


class GuessModel:
    """A guess-cost model using ``COMMON_WORDS`` and ``words``, each ordered most frequent first."""

    def __init__(self, words: Iterable[str] = ()):
        self._dictionary = ahocorasick.Automaton()
        for word_list in (words, COMMON_WORDS):
            for rank, word in enumerate(word_list, 2):
                entry = (log2(rank), word)
                self._dictionary.add_word(
                    word, min(entry, self._dictionary.get(word, entry))
                )
        self._dictionary.make_automaton()

    def _words(self, value: str, lowercased: str, variant: str) -> Iterator[Segment]:
        for last_index, (bits, word) in self._dictionary.iter(variant):
            if len(word) == 1:
                continue
            start, end = last_index + 1 - len(word), last_index + 1
            token = value[start:end]
            uppercase_bits = _variation_bits(sum(map(str.isupper, token)), len(word))
            n_substitutions = sum(a != b for a, b in zip(word, lowercased[start:end]))
            bits += min(uppercase_bits, 1) if token.istitle() else uppercase_bits
            yield Segment(
                "word", start, end, bits + _variation_bits(n_substitutions, len(word))
            )

    def _repeats(self, value: str) -> Iterator[Segment]:
        unit_bits: dict[str, float] = {}
        for repeat in np.unique(np.fromiter(_find_repeated_units(value), "i4, i4, i4")):
            end, start, period = repeat.item()
            unit = value[start : start + period]
            if unit not in unit_bits:
                unit_bits[unit] = self.estimate(unit).bits
            yield Segment(
                "repeat", start, end, unit_bits[unit] + log2((end - start) // period)
            )

    def candidates(self, value: str) -> Iterator[Segment]:
        """Return an iterator over all pattern matches in ``value``, ordered by end position."""
        # Dotted capital I is the only letter that lowercases to two characters, shifting offsets.
        lowercased = value.replace("İ", "i").lower()
        variants = dict.fromkeys(
            [lowercased, lowercased.translate(_LEET_SUBSTITUTIONS)]
        )
        words = (self._words(value, lowercased, variant) for variant in variants)
        dates = (
            _match_dates(value, pattern, cardinality)
            for pattern, cardinality in _DATE_PATTERNS
        )
        streams = *words, *dates, self._repeats(value), _match_keyboard_walks(value)
        return merge(*streams, key=attrgetter("end"))

    def estimate(self, value: str) -> GuessEstimate:
        """Return the minimum-cost segmentation of ``value``. An empty value has no segments."""
        bits_per_char = log2(
            sum(size for char_class, size in _ALPHABETS if char_class.search(value))
            or 1
        )
        matches = self.candidates(value)
        match = next(matches, None)

        # cost[i] is the minimum cost of value[:i]; starts[i] and kinds[i] describe its last
        # segment. Only the best brute-force segment ending at one position can extend to the best
        # at the next, so tracking its start is sufficient.
        cost = array("d", [-_SEGMENT_PENALTY_BITS])
        starts = array("i", [0])
        kinds = [""]
        brute_start = 0
        for end in range(1, len(value) + 1):
            if (
                cost[end - 1]
                < cost[brute_start] + (end - 1 - brute_start) * bits_per_char
            ):
                brute_start = end - 1
            start, kind = brute_start, "brute force"
            min_cost = cost[start] + (end - start) * bits_per_char
            while match and match.end == end:
                if (total := cost[match.start] + match.bits) < min_cost:
                    min_cost = total
                    start = match.start
                    kind = match.kind
                match = next(matches, None)
            cost.append(min_cost + _SEGMENT_PENALTY_BITS)
            starts.append(start)
            kinds.append(kind)

        segments, end = [], len(value)
        while end:
            start = starts[end]
            segments.append(
                Segment(
                    kinds[end],
                    start,
                    end,
                    cost[end] - cost[start] - _SEGMENT_PENALTY_BITS,
                )
            )
            end = start
        return GuessEstimate(max(cost[-1], 0.0), segments[::-1])
