"""Helpers for shuffling row pairs as two integer IDs and joining their attributes back."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.sources.scratch import materialize


def with_item_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``item`` ID to each row, materialized so it is stable across task retries."""
    return materialize(df.withColumn("item", F.monotonically_increasing_id()))


def add_column_suffix(df: DataFrame, suffix: str, *keep: str) -> DataFrame:
    """Append ``suffix`` to all column names except ``keep``, e.g. ``item`` becomes ``item_a``."""
    return df.toDF(
        *(name if name in keep else f"{name}_{suffix}" for name in df.columns)
    )


def canonicalize_pairs(pairs: DataFrame, order_col: str) -> DataFrame:
    """Swap the ``*_a`` and ``*_b`` columns where needed to put the lower ``order_col`` first."""
    is_ordered = F.col(f"{order_col}_a") < F.col(f"{order_col}_b")
    base_names = [
        name.removesuffix("_a") for name in pairs.columns if name.endswith("_a")
    ]
    return pairs.withColumns(
        {
            name
            + suffix: F.when(is_ordered, F.col(name + suffix)).otherwise(
                F.col(name + other)
            )
            for name in base_names
            for suffix, other in (("_a", "_b"), ("_b", "_a"))
        }
    )


def join_item_attributes(
    pairs: DataFrame, items: DataFrame, order_col: str
) -> DataFrame:
    """Replace ``item_a`` and ``item_b`` with the items' columns, lower ``order_col`` first."""
    joined = pairs.join(add_column_suffix(items, "a"), "item_a").join(
        add_column_suffix(items, "b"), "item_b"
    )
    return canonicalize_pairs(joined.drop("item_a", "item_b"), order_col)
