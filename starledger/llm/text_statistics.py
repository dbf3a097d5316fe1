"""Language-agnostic, document-level counts and ratios for text quality scoring."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starledger.llm.arrays import is_repeated, factorize_pairs, reduce_rows
from starledger.llm.tasks import with_text_columns
from starledger.llm.words import Words, extract_byte_ranges

SYMBOLS = b"#*$%&|<>"

COUNTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a three-word window that the text has more than once",
}

FEATURES = {
    "log_words": "logarithm of one more than the number of words",
    "word_length": "code points per word",
    "longest_word": "bytes of the longest word",
    "short_word_share": "words of up to three bytes",
    "variety": "logarithm of the distinct words over that of all words, which length hardly moves",
    "top_word_share": "occurrences of the most frequent word",
    "stutter_share": "words that equal the word before",
    "repeat_word_share": "words in a repeated three-word window",
    "words_per_line": "words per line that has any",
    "dup_line_share": "lines that equal an earlier one",
    "symbol_share": "characters among SYMBOLS",
    "upper_share": "characters from A to Z",
    "digit_share": "digits",
    "stops_per_word": "full stops",
    "commas_per_word": "commas and semicolons",
    "shouts_per_word": "exclamation and question marks",
}


def _count_per_row(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def _count_characters(words: Words, characters: bytes) -> np.ndarray:
    mask = np.logical_or.reduce([words.data == byte for byte in characters])
    return _count_per_row(mask, words.byte_bounds)


def _count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    newlines = np.flatnonzero(words.data == ord("\n"))
    starts = np.sort(np.concatenate([words.byte_bounds[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([newlines, words.byte_bounds[1:]]))
    first_words = np.searchsorted(words.starts, starts)
    has_words = first_words < np.searchsorted(words.starts, ends)
    rows = words.rows[first_words[has_words]]
    lines = extract_byte_ranges(
        words.data, starts[has_words], ends[has_words]
    ).dictionary_encode()
    _, first_indices = np.unique(
        factorize_pairs(rows, lines.indices.to_numpy()), return_index=True
    )
    n_rows = len(words.counts)
    return np.bincount(rows, minlength=n_rows), np.bincount(
        rows[first_indices], minlength=n_rows
    )


def _repeated_trigram_mask(
    words: Words, term_ids: np.ndarray, is_dup: np.ndarray
) -> np.ndarray:
    """Return a mask of words in repeated trigrams. ``term_ids`` must not be shared across texts."""
    in_same_text = words.rows[:-2] == words.rows[2:]
    starts = np.flatnonzero(is_dup[:-2] & is_dup[1:-1] & is_dup[2:] & in_same_text)
    ngram_ids = term_ids[starts]
    for offset in (1, 2):
        ngram_ids = factorize_pairs(ngram_ids, term_ids[starts + offset])
        repeated = is_repeated(ngram_ids)
        starts = starts[repeated]
        ngram_ids = ngram_ids[repeated]
    mask = np.zeros(len(words), bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute ``COUNTS`` and ``FEATURES`` for a text column. All are 0 for a text with no words."""
    words = Words(texts)
    data = words.data
    byte_bounds = words.byte_bounds
    bounds = words.bounds
    n_words = words.counts
    sizes = words.ends - words.starts
    term_ids = factorize_pairs(words.rows, words.ids)
    term_freqs = np.bincount(term_ids)[term_ids]
    is_new_term = np.diff(np.maximum.accumulate(term_ids), prepend=-1) > 0
    n_lines, n_distinct_lines = _count_lines(words)
    word_chars = reduce_rows(np.add, sizes, bounds) - _count_per_row(
        data >> 6 == 0b10, byte_bounds
    )
    n_symbols = _count_characters(words, SYMBOLS)
    n_repeat_words = _count_per_row(
        _repeated_trigram_mask(words, term_ids, term_freqs > 1), bounds
    )
    word_denom, char_denom, line_denom = (
        np.maximum(n, 1) for n in (n_words, word_chars, n_lines)
    )
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": n_repeat_words,
        "log_words": np.log1p(n_words),
        "word_length": word_chars / word_denom,
        "longest_word": reduce_rows(np.maximum, sizes, bounds).astype(float),
        "short_word_share": _count_per_row(sizes <= 3, bounds) / word_denom,
        "variety": np.log1p(_count_per_row(is_new_term, bounds)) / np.log1p(word_denom),
        "top_word_share": reduce_rows(np.maximum, term_freqs, bounds) / word_denom,
        "stutter_share": _count_per_row(np.diff(term_ids, prepend=-1) == 0, bounds)
        / word_denom,
        "repeat_word_share": n_repeat_words / word_denom,
        "words_per_line": n_words / line_denom,
        "dup_line_share": (n_lines - n_distinct_lines) / line_denom,
        "symbol_share": n_symbols / char_denom,
        "upper_share": _count_per_row(data - ord("A") < 26, byte_bounds) / char_denom,
        "digit_share": _count_per_row(data - ord("0") < 10, byte_bounds) / char_denom,
        "stops_per_word": _count_characters(words, b".") / word_denom,
        "commas_per_word": _count_characters(words, b",;") / word_denom,
        "shouts_per_word": _count_characters(words, b"!?") / word_denom,
    }


def feature_matrix(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one column per entry in ``FEATURES``."""
    statistics = compute_text_statistics(texts)
    return np.column_stack([statistics[name] for name in FEATURES])


def with_statistics(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a column for each of ``COUNTS`` and ``FEATURES``, replacing any of the same name."""
    fields = [f"{name} long" for name in COUNTS] + [
        f"{name} double" for name in FEATURES
    ]

    def compute_columns(texts: pa.Array) -> list[np.ndarray]:
        statistics = compute_text_statistics(texts)
        return [statistics[name] for name in COUNTS | FEATURES]

    return with_text_columns(documents, text_col, compute_columns, ", ".join(fields))
