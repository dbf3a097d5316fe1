"""Join and union helpers that the DataFrame API does not provide directly."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.sources.scratch import materialize

# A lookup table with more rows is too large to broadcast, however well it compresses.
_MAX_BROADCAST_ROWS = 500_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def materialize_distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Materialize the distinct keys of ``df`` for the right side of a semi or anti join.

    Spark can split a skewed key only on the left side, and only if the right side is materialized.
    """
    return materialize(df.select(*keys).distinct())


def with_lookup_hint(lookup_df: DataFrame) -> DataFrame:
    """Choose the join hint for a materialized lookup table joined to a much larger left side.

    Small tables are left for Spark to broadcast. Large ones use a shuffle hash join, so a task
    holds neither the full lookup table nor a sorted copy of its left-side rows.
    """
    return (
        lookup_df.hint("shuffle_hash")
        if lookup_df.count() > _MAX_BROADCAST_ROWS
        else lookup_df
    )


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize ``df``, which must have one row per key, and apply :func:`with_lookup_hint`."""
    return with_lookup_hint(materialize(df))


def key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a literal min/max predicate covering all keys in ``df``, for row group pruning."""
    min_key, max_key, has_null = df.agg(
        F.min(key), F.max(key), F.max(F.isnull(key))
    ).first()
    in_range = F.col(key).between(min_key, max_key)
    return in_range | F.isnull(key) if has_null else in_range


def with_match_count(df: DataFrame, source_df: DataFrame, id_col: str) -> DataFrame:
    """Add ``matches``, the number of ``source_df`` rows with the same ID, or 0 for a null ID.

    The rows of ``df`` must come from ``source_df``. Only the few duplicate IDs are joined back.
    They get a separate shuffle so that AQE sees their size and can either broadcast them or split
    a skewed key.
    """
    counts = source_df.groupBy(id_col).agg(F.count("*").alias("matches"))
    duplicates = counts.filter(F.col("matches") > 1).hint("rebalance")
    match_count = F.coalesce("matches", F.col(id_col).isNotNull().cast("long"))
    return df.join(duplicates, id_col, "left").withColumn("matches", match_count)


def as_of_join(
    left: DataFrame, events: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Join each left row to the latest event with the same key on or before its date.

    Both sides are unioned and forward-filled per key, so no row is compared with more than one
    event. Callers must first aggregate both sides by key and day (events to exactly one row), which
    bounds each window partition by the number of days regardless of skew. Events with a null key
    never match.
    """
    value_cols = [name for name in events.columns if name not in (*keys, date_col)]
    event_structs = events.dropna(subset=[*keys, date_col]).select(
        *keys, date_col, F.struct(*value_cols).alias("_event")
    )
    is_left_row = F.col("_event").isNull()
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, is_left_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_by_name([left, event_structs])
        .withColumn("_latest", F.last("_event", ignorenulls=True).over(running_window))
        .filter(is_left_row)
        .select(*left.columns, "_latest.*")
    )
