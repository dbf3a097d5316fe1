"""Text normalization functions for name matching."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Map each precomposed letter, up to the end of the kana blocks, to its NFD base letter.
_BASE_LETTERS = {
    letter: parts[0]
    for letter in map(chr, range(0x3100))
    if letter.isalpha() and len(parts := unicodedata.normalize("NFD", letter)) > 1
}


def lower_case(name: Column | str) -> Column:
    """Lowercase using Unicode collation. Plain ``lower`` depends on each executor's JVM locale."""
    return F.collate(F.lower(F.collate(name, "UNICODE")), "UTF8_BINARY")


def case_insensitive_key(name: Column | str) -> Column:
    """Lowercase a name and trim trailing spaces to match case-insensitive database comparison."""
    return F.rtrim(lower_case(name))


def lower_and_trim(name: Column | str) -> Column:
    """Lowercase a name and trim surrounding spaces, preserving accents and Unicode form."""
    return F.trim(lower_case(name))


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name, strip precomposed and combining accents, and normalize whitespace."""
    folded = F.translate(
        lower_case(name), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    unaccented = F.regexp_replace(folded, r"[\u0300-\u036f\u3099\u309a]", "")
    return F.trim(F.regexp_replace(unaccented, r"\s+", " "))
