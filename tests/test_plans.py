"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from starledger import Warehouse
from starledger.plans import (
    baskets,
    customers,
    extracts,
    loading,
    quality,
    reports,
    sales,
)
from starledger.plans.quality.keys import find_orphan_keys
from tests.support import assert_matches_sql, make_calendar, make_df, make_line


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_run_by(spark, configure, monkeypatch, plan_of):
    """Return a runner that captures the final physical plans of a job's writes and result."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    dataframe_cls, plans = type(spark.range(0)), []
    get_writer = dataframe_cls.write.fget

    def record_plan(df):
        df.collect()
        plans.append(plan_of(df, "simple").split("\n+- == Initial Plan ==")[0])
        return df

    def run(job, source):
        monkeypatch.setattr(
            dataframe_cls, "write", property(lambda df: get_writer(record_plan(df)))
        )
        record_plan(job(spark, source))
        return "\n".join(plans)

    return run


@pytest.fixture(scope="module")
def hot_warehouse(spark, messy_folder):
    """Return a warehouse with a skewed fact table.

    A third of the rows, spread across all partitions, share the same customer, track,
    date and billing location keys.
    """
    skewed_key = F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id"))
    fact_df = spark.range(0, 30_000, numPartitions=8).select(
        F.col("id").alias("invoice_id"),
        *(
            skewed_key.alias(name)
            for name in ("customer_key", "track_key", "billing_location_key")
        ),
        (20100601 + skewed_key % 28).alias("date_key"),
        F.lit(1).alias("quantity"),
        F.col("id").cast("decimal(18,4)").alias("line_total"),
    )
    return Warehouse.from_folder(spark, messy_folder).replace(fact_sales=fact_df)


def test_period_scan_uses_predicate_pushdown_and_column_pruning(
    spark, messy_folder, plan_of
):
    plan = plan_of(reports.genre_sales_in_year(spark, messy_folder))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(date_key,2009\d+\).*track_key", plan
    )
    assert (
        "ReadSchema: struct<track_key:bigint,date_key:bigint,line_total:decimal(18,4)>"
        in plan
    )


def test_fact_is_aggregated_before_joining_large_dimension(
    spark, messy_folder, configure, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of(reports.sales_by_artist(spark, messy_folder), "simple")
    join_subtree = plan[plan.index("SortMergeJoin") :]
    assert "partial_sum(quantity" in join_subtree
    assert join_subtree.count("Exchange") == 2


def test_orphan_audit_deduplicates_keys_before_joining_large_dimension(
    spark, messy_folder, configure, plan_of
):
    audit_plan = plan_of(quality.orphan_key_audit(spark, messy_folder), "simple")
    assert audit_plan.count("BroadcastHashJoin") == 4
    assert "dim_track.parquet" not in audit_plan
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of(
        find_orphan_keys(Warehouse.from_folder(spark, messy_folder), "dim_track"),
        "simple",
    )
    assert re.search(
        r"MergeJoin.*HashAggregate.*Exchange.*HashAggregate.*Scan", plan, re.DOTALL
    )


@pytest.mark.parametrize(
    ("job", "hot_joins"),
    [
        (reports.sales_detail_in_range, 4),
        (reports.sales_by_customer, 1),
        (quality.unit_price_outliers, 1),
    ],
)
def test_skewed_partitions_are_split_when_broadcast_is_disabled(
    spark, hot_warehouse, configure, plan_of, job, hot_joins
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    result = job(spark, hot_warehouse)
    result.collect()
    final_plan = plan_of(result, "simple").split("== Initial Plan ==")[0]
    assert final_plan.count("Join(skew=true)") == hot_joins


@pytest.mark.parametrize(
    "job",
    [
        reports.sales_by_customer,
        sales.cross_border_sales,
        sales.sales_cube,
        sales.top_artists_by_country_year,
        customers.customer_favorite_genre,
    ],
)
def test_hot_key_in_fact_and_dimension_does_not_cause_join_explosion(spark, job):
    """Joining without pre-aggregation would produce 5 * 10^10 rows."""

    def replicate_row(row, table, count):
        row_numbers = F.explode(F.sequence(F.lit(1), F.lit(count)))
        return make_df(spark, [row], table).withColumn("n", row_numbers)

    warehouse = Warehouse.from_frames(
        fact_sales=replicate_row(make_line(), "fact_sales", 50_000).withColumn(
            "invoice_id", F.col("n")
        ),
        dim_customer=replicate_row(
            (1, 1, "Guest", None, "Spain"), "dim_customer", 1_000_000
        ),
        dim_track=replicate_row((1, "Rock", "Alfa"), "dim_track", 1_000_000),
        dim_billing_location=make_df(spark, [(1, "Spain")], "dim_billing_location"),
        dim_date=make_df(spark, make_calendar("2010-06-15", "2010-06-15"), "dim_date"),
    )
    assert {row.units for row in job(spark, warehouse).collect()} == {5 * 10**10}


@pytest.mark.parametrize(
    "job", [reports.customers_ranked, sales.artist_pareto, baskets.billing_households]
)
def test_result_survives_loss_of_shuffle_output_and_cached_blocks(
    spark, messy_folder, job
):
    result = job(spark, messy_folder)
    result.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_matches_sql(job, result, messy_folder)


def test_large_country_tables_are_joined_without_sort_or_broadcast(
    spark, messy_folder, monkeypatch, plan_of
):
    monkeypatch.setattr("starledger.operators.joins._MAX_BROADCAST_ROWS", 1)
    result = extracts.lines_with_countries(spark, messy_folder)
    assert not re.search("Sort|Broadcast", plan_of(result, "simple"))
    assert_matches_sql(extracts.lines_with_countries, result, messy_folder)


def test_artist_summary_shuffles_once_between_track_join_and_write(
    messy_folder, monkeypatch, plans_run_by
):
    monkeypatch.setattr("starledger.operators.joins._MAX_BROADCAST_ROWS", 1)
    plans = plans_run_by(loading.build_daily_summary, messy_folder)
    # Match the plan section between the final aggregate and the dim_track join.
    artist_plan_match = re.search(
        r"functions=\[max\(artist\).*?ShuffledHashJoin", plans, re.DOTALL
    )
    assert artist_plan_match and artist_plan_match[0].count(" Exchange ") == 1
    assert len(re.findall(r"FileScan parquet \[track_key#\w+,date_key", plans)) == 1
    assert not re.search(r"SortMergeJoin|BroadcastHashJoin \[\w+_key", plans)


def test_top_n_limit_is_applied_before_shuffle(spark, messy_folder, plan_of):
    plan = plan_of(sales.top_artists_by_country_year(spark, messy_folder), "simple")
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "job",
    [
        reports.customers_ranked,
        sales.artist_pareto,
        sales.sales_cube,
        sales.daily_sales_trend,
        sales.sales_by_country_at_sale_time,
        customers.cohort_retention,
    ],
)
def test_plan_has_no_single_partition_or_cross_join_or_python_udf(
    spark, messy_folder, plan_of, job
):
    plan = plan_of(job(spark, messy_folder))
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|InPandas", plan)
