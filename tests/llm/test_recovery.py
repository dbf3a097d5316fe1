"""Test that operators recompute the same rows after losing shuffle outputs and cached blocks."""

import pytest

from starledger.llm import queries
from tests.support import assert_rows_equal, collect_rows, sample_folder


@pytest.mark.parametrize("job", [queries.packed_pieces, queries.repeated_passages])
def test_result_is_unchanged_after_shuffle_and_cache_loss(spark, configure, job):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = job(spark, sample_folder("sf0.001"))
    expected = collect_rows(result_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_rows_equal(result_df, expected)
