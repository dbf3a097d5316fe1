"""Ranking and row numbering without a single-partition bottleneck."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.sources.scratch import checkpoint, materialize


def ranking_order(measure: str, *tiebreakers: str) -> list[Column]:
    """Return the standard ranking order: ``measure`` descending, nulls last, then tiebreakers."""
    return [
        F.desc_nulls_last(measure),
        *(F.asc_nulls_first(name) for name in tiebreakers),
    ]


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort all rows and prepend a 1-based row number column, ``position``.

    Each range partition numbers its own rows, offset by the row counts of the preceding partitions.
    Only one summary row per partition is collected to the driver. The checkpoint preserves the
    partitions and their order, so the result needs no second sort.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {
                "_part": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partitions = sorted(
        sorted_df.groupBy("_part").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (partitions[-1][0] + 1 if partitions else 1)
    next_position = 1
    for partition_id, first_row_id, row_count in partitions:
        offsets[partition_id] = next_position - first_row_id
        next_position += row_count
    position = F.col("_serial") + F.lit(offsets)[F.col("_part")]
    return sorted_df.select(position.alias("position"), *df.columns)


def dictionary_encode(df: DataFrame, value_col: str, id_col: str) -> DataFrame:
    """Materialize a mapping from each distinct ``value_col`` value to a 32-bit ID in ``id_col``."""
    values = with_position(df.select(value_col).distinct(), [value_col])
    return materialize(
        values.select(value_col, F.col("position").cast("int").alias(id_col))
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their row number in ``position``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit in
    each map task before the shuffle, so no task receives all rows of a skewed group.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)
