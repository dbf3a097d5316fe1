"""Pre-aggregation of the fact table before dimension joins.

Invoice lines are first aggregated by surrogate key. Map-side aggregation reduces even a key that
covers a third of the fact table to one row per task, so the subsequent join has no skew and reuses
the aggregation's partitioning. The joined subtotals are then rolled up by dimension attribute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions import measures
from starledger.operators.joins import with_match_count

# Multiplicity of a joined row. Defaults to 1 when the column is absent.
_WEIGHT_COL = "_weight"


def _get_weight(df: DataFrame) -> Column:
    return F.col(_WEIGHT_COL) if _WEIGHT_COL in df.columns else F.lit(1)


def _apply_weight(df: DataFrame, *cols: str) -> DataFrame:
    if _WEIGHT_COL not in df.columns:
        return df
    weight = F.col(_WEIGHT_COL)
    return df.withColumns(
        {
            name: F.when(weight == 1, F.col(name)).otherwise(F.col(name) * weight)
            for name in cols
        }
    )


def _sum_totals(
    totals: DataFrame, keys: Sequence[Column | str], *count_exprs: Column
) -> DataFrame:
    return (
        _apply_weight(totals, "lines", "units", "amount")
        .groupBy(*keys)
        .agg(
            *count_exprs,
            F.sum("lines").alias("lines"),
            F.sum("units").alias("units"),
            measures.exact_sum("amount").alias("amount"),
        )
    )


def _count_duplicates(dim_df: DataFrame) -> DataFrame:
    return dim_df.groupBy(*dim_df.columns).agg(F.count("*").alias("_copies"))


def _join_with_counts(
    df: DataFrame, dim_counts: DataFrame, key: str, how: str
) -> DataFrame:
    weight = _get_weight(df) * F.coalesce("_copies", F.lit(1))
    return df.join(dim_counts, key, how).withColumn(_WEIGHT_COL, weight).drop("_copies")


def weighted_join(
    df: DataFrame, dim_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join invoice lines or subtotals to a dimension for aggregation by this module's functions.

    Duplicate dimension rows multiply their sales. They are collapsed into a weight before the join,
    which avoids a row explosion when a key is skewed on both sides.
    """
    return _join_with_counts(df, _count_duplicates(dim_df), key, how)


def totals_by(
    lines: DataFrame, *keys: Column | str, also: Sequence[Column] = ()
) -> DataFrame:
    """Compute the ``also`` aggregates, ``lines``, ``units`` and unrounded ``amount`` per group."""
    return (
        _apply_weight(lines, "quantity", "line_total")
        .groupBy(*keys)
        .agg(
            *also,
            F.sum(_get_weight(lines)).alias("lines"),
            measures.units(),
            measures.amount(),
        )
    )


def roll_up(
    totals: DataFrame, *keys: Column | str, count_invoices: bool = False
) -> DataFrame:
    """Aggregate the result of :func:`totals_by` to a coarser grain.

    ``count_invoices`` requires subtotals that still include ``invoice_id``.
    """
    return _sum_totals(
        totals, keys, *([measures.count_distinct_invoices()] if count_invoices else [])
    )


def totals_with_invoices(
    lines: DataFrame,
    dim_df: DataFrame,
    key: str,
    id_col: str,
    group_cols: Sequence[str],
) -> DataFrame:
    """Compute totals and exact invoice counts, grouped by fact and dimension columns.

    ``group_cols`` must include ``id_col``, which is unique for most dimension rows. Those rows join
    to each of their invoices once, so a plain count is exact and aggregates right after the join.
    Only rows with a duplicate or null ID need a distinct count, which avoids two wide shuffles of
    all invoices.
    """
    invoice = F.col("invoice_id")
    may_repeat = F.col("matches") != 1
    invoice_count = F.count(F.when(~may_repeat, invoice)) + F.count_distinct(
        F.when(may_repeat, invoice)
    )
    fact_cols = [name for name in group_cols if name not in dim_df.columns]
    invoice_totals = totals_by(lines, key, invoice, *fact_cols)
    dim_counts = with_match_count(_count_duplicates(dim_df), dim_df, id_col)
    joined = _join_with_counts(invoice_totals, dim_counts, key, "inner")
    return _sum_totals(joined, group_cols, invoice_count.alias("invoices"))


def merge_subtotals(subtotals: DataFrame, *keys: str) -> DataFrame:
    """Merge partial aggregates by summing every column except ``keys``."""
    return subtotals.groupBy(*keys).agg(
        *(
            (measures.exact_sum(name) if name == "amount" else F.sum(name)).alias(name)
            for name in subtotals.columns
            if name not in keys
        )
    )
