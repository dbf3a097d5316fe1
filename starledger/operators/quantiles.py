"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.operators.windows import SlicedWindow, group_sum, running_sum


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute ``value_count``, ``value_sum`` and one column per named quantile for each group.

    The quantile ``q`` of ``n`` non-null values is the value at position ``ceil(q * n)`` in
    ascending order. Spark's exact percentile holds a group's distinct values in one task's memory;
    this instead counts each value's frequency and accumulates the counts in a sliced window.
    """
    frequencies = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("_copies"))
    )
    window = SlicedWindow(group_cols, [value_col])
    cumulative_counts = window.apply(
        window.slice(frequencies),
        _through=running_sum("_copies"),
        _all=group_sum("_copies"),
    )

    def build_quantile_expr(q: Fraction) -> Column:
        reaches_quantile = (
            F.col("_through") * q.denominator >= F.col("_all") * q.numerator
        )
        return F.min(F.when(reaches_quantile, F.col(value_col)))

    return cumulative_counts.groupBy(*group_cols).agg(
        F.sum("_copies").alias("value_count"),
        F.sum(F.col(value_col) * F.col("_copies")).alias("value_sum"),
        *(build_quantile_expr(q).alias(name) for name, q in quantiles.items()),
    )
