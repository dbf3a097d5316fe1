"""Window functions for skewed groups that may be too large for a single task.

A standard window shuffles an entire group to one task. This module range-partitions rows by the
group and order columns into equally sized slices, so a hot key spans many slices. The window is
evaluated per slice, then adjusted with a carry-over value from the group's other slices.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starledger.operators.joins import null_safe_join
from starledger.sources.scratch import materialize

_SLICE_COL = "_slice"
_GLOBAL_GROUP_COL = "_everything"


class SlicedFunction(NamedTuple):
    """A window function split into three steps so it can be evaluated per slice."""

    # Computes a group's partial aggregate within one slice, given the sort key.
    summarize: Callable[[Column], Column]
    # Computes a slice's carry-over from the partial aggregates, over a window of the group's slices.
    carry: Callable[[Column, WindowSpec], Column]
    # Combines the carry-over with a window over the group's rows within the slice.
    finish: Callable[[Column, WindowSpec], Column]


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def running_sum(value: Column | str) -> SlicedFunction:
    """Compute the cumulative sum of a non-null column, including the current row."""
    return SlicedFunction(
        lambda order: F.sum(value),
        lambda partial_agg, slice_window: F.sum(partial_agg).over(
            _cumulative_frame(slice_window, -1)
        ),
        lambda carry, row_window: F.sum(value).over(_cumulative_frame(row_window, 0))
        + F.coalesce(carry, F.lit(0)),
    )


def group_sum(value: Column | str) -> SlicedFunction:
    """Compute the sum of a non-null column over the entire group."""
    return SlicedFunction(
        lambda order: F.sum(value),
        lambda partial_agg, slice_window: F.sum(partial_agg).over(
            _unbounded_frame(slice_window)
        ),
        lambda carry, row_window: F.coalesce(
            carry, F.sum(value).over(_unbounded_frame(row_window))
        ),
    )


def lag(value: Column | str) -> SlicedFunction:
    """Get the previous row's value of a non-null column, or null for a group's first row."""
    return SlicedFunction(
        lambda order: F.max_by(value, order),
        lambda partial_agg, slice_window: F.lag(partial_agg).over(slice_window),
        lambda carry, row_window: F.coalesce(F.lag(value).over(row_window), carry),
    )


def lead(value: Column | str) -> SlicedFunction:
    """Get the next row's value of a non-null column, or null for a group's last row."""
    return SlicedFunction(
        lambda order: F.min_by(value, order),
        lambda partial_agg, slice_window: F.lead(partial_agg).over(slice_window),
        lambda carry, row_window: F.coalesce(F.lead(value).over(row_window), carry),
    )


class SlicedWindow:
    """A window partitioned by ``group`` and sorted by ``order``, ascending.

    ``order`` must be unique within a group. An empty ``group`` treats all rows as one group.
    Call :meth:`slice` once and :meth:`apply` as often as needed; rows may be filtered in between.
    """

    def __init__(self, group: Sequence[str], order: Sequence[str]):
        self._group = list(group) or [_GLOBAL_GROUP_COL]
        self._order = list(order)

    def slice(self, df: DataFrame) -> DataFrame:
        """Add helper columns that assign each row to a slice, and materialize the result."""
        partitioned_df = df.withColumn(_GLOBAL_GROUP_COL, F.lit(0)).repartitionByRange(
            *self._group, *self._order
        )
        return materialize(
            partitioned_df.withColumn(_SLICE_COL, F.spark_partition_id())
        )

    def apply(self, sliced_df: DataFrame, **functions: SlicedFunction) -> DataFrame:
        """Add one column per named window function to a sliced DataFrame."""
        slice_keys = [*self._group, _SLICE_COL]
        slice_window = Window.partitionBy(*self._group).orderBy(_SLICE_COL)
        row_window = Window.partitionBy(*slice_keys).orderBy(*self._order)
        sort_key = F.struct(*self._order)

        partial_aggs_df = sliced_df.groupBy(*slice_keys).agg(
            *(func.summarize(sort_key).alias(name) for name, func in functions.items())
        )
        carry_df = partial_aggs_df.select(
            *slice_keys,
            (F.count("*").over(_unbounded_frame(slice_window)) > 1).alias(
                "_spans_slices"
            ),
            *(
                func.carry(F.col(name), slice_window).alias(name)
                for name, func in functions.items()
            ),
        )
        # Broadcasts at most two rows per slice: only its first and last group can span slices.
        boundary_carry_df = F.broadcast(
            carry_df.filter("_spans_slices").drop("_spans_slices")
        )
        return null_safe_join(
            sliced_df, boundary_carry_df, slice_keys, "left"
        ).withColumns(
            {
                name: func.finish(F.col(name), row_window)
                for name, func in functions.items()
            }
        )
