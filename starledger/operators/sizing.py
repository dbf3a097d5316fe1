"""Row-based partition sizing that keeps per-task memory constant as tables grow.

Spark sizes tasks by compressed bytes. Invoice lines take about ten bytes each in Parquet, so a
default split holds over ten million of them, and a sort or high-cardinality aggregation needs
gigabytes. Sizing tasks by row count leaves the query plan unchanged: skewed keys are still
aggregated map-side and split by AQE.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame

from starledger.session import configured

ROWS_PER_TASK = 750_000

# Approximate shuffle size of ROWS_PER_TASK narrow rows.
_PARTITION_SIZE_CONFIG = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "12m"}
_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@contextmanager
def bounded_tasks(*tables: DataFrame) -> Iterator[None]:
    """Size tasks executed within this context to about ``ROWS_PER_TASK`` rows of the largest table.

    The tables are counted, so they should be materialized. Parquet row groups are never split.
    """
    spark = tables[0].sparkSession
    n_tasks = ceil(max(table.count() for table in tables) / ROWS_PER_TASK)
    n_cores = spark.sparkContext.defaultParallelism
    defaults = {
        _SCAN_PARTITIONS_KEY: n_cores,
        _SHUFFLE_PARTITIONS_KEY: spark.conf.get("spark.sql.shuffle.partitions"),
    }
    partition_counts = {
        key: str(max(n_tasks, int(spark.conf.get(key, None) or default)))
        for key, default in defaults.items()
    }
    with configured(
        spark, partition_counts | (_PARTITION_SIZE_CONFIG if n_tasks > 1 else {})
    ):
        yield
