"""Fuzzy matching of strings at edit distance 1 without an all-pairs comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.operators.pairs import join_item_attributes, with_item_ids
from starledger.sources.scratch import materialize


def _hash_wildcard_patterns(items: DataFrame, text_col: str) -> DataFrame:
    """Hash each string with a wildcard ``inserted`` or a character ``replaced`` at each position.

    A pattern's hash is the XOR of its positional character hashes, indexed from the start before
    the wildcard and from the end after it. Moving the wildcard changes one term, so a running XOR
    yields all patterns in time linear in the string length.
    """
    padded_chars = F.array_append(
        F.filter(F.split(text_col, ""), lambda char: char != ""), ""
    )
    # Repartition before exploding so the window does not shuffle individual characters.
    characters = items.repartition("item").select(
        "item",
        F.length(text_col).alias("length"),
        F.posexplode(padded_chars).alias("at", "char"),
    )
    pos = F.col("at")
    in_text = F.col("at") < F.col("length")
    fwd_hash = F.xxhash64("char", pos)
    rev_hash = F.xxhash64("char", pos - F.col("length") - 1)
    item_window = Window.partitionBy("item").orderBy(pos)
    full_window = item_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = item_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_xor = F.zeroifnull(
        F.bit_xor(fwd_hash.bitwiseXOR(rev_hash)).over(preceding_window)
    )
    insertion_hash = F.bit_xor(rev_hash).over(full_window).bitwiseXOR(prefix_xor)
    return characters.withColumn("inserted", insertion_hash).select(
        "item",
        "inserted",
        F.when(in_text, F.col("inserted").bitwiseXOR(rev_hash)).alias("replaced"),
    )


def find_single_edit_pairs(df: DataFrame, text_col: str) -> DataFrame:
    """Find row pairs whose strings differ by one inserted, deleted or substituted code point.

    Each column appears twice, suffixed ``_a`` and ``_b``, with the lower string first. The join key
    is a wildcard pattern that both strings match, so the join emits only true matches and a common
    prefix such as "the " causes no skew. A final Levenshtein check guards against hash collisions.
    """
    items = with_item_ids(df)
    patterns = materialize(_hash_wildcard_patterns(items, text_col))
    left = patterns.select(
        F.col("item").alias("item_a"), F.col("replaced").alias("pattern")
    )
    right = patterns.select(
        F.col("item").alias("item_b"),
        F.explode(F.array("inserted", "replaced")).alias("pattern"),
    )
    matches = (
        left.join(right, "pattern")
        .filter(F.col("item_a") != F.col("item_b"))
        .select(
            F.least("item_a", "item_b").alias("item_a"),
            F.greatest("item_a", "item_b").alias("item_b"),
        )
        .distinct()
    )
    pairs = join_item_attributes(matches, items, text_col)
    return pairs.filter(F.levenshtein(f"{text_col}_a", f"{text_col}_b", 1) == 1)
