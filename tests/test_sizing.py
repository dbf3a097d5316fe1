"""Tests for task sizing in jobs that sort the fact table or aggregate it at a fine grain.

As the table grows, the task count should increase while task size stays bounded.
"""

from functools import partial

import pytest

from starledger import open_warehouse
from starledger.operators.sizing import ROWS_PER_TASK, bounded_tasks
from starledger.plans import customers, loading, models, quality, sales
from starledger.plans.loading.daily_summary import SUMMARIZED_REPORTS
from starledger.plans.reports.definitions import union_reports
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    query_duckdb,
    collect_rows,
)

TASKS = 100


@pytest.fixture
def in_small_tasks(spark, messy_folder, configure, monkeypatch, request):
    """Yield a job runner that asserts some stage completed at least ``TASKS`` tasks.

    ``ROWS_PER_TASK`` is patched so that the fact table requires that many tasks.
    """
    row_count = open_warehouse(spark, messy_folder).fact_sales.count()
    monkeypatch.setattr("starledger.operators.sizing.ROWS_PER_TASK", row_count / TASKS)
    configure({"spark.sql.files.openCostInBytes": "1"})
    sc = spark.sparkContext
    job_group = request.node.name

    def run(job):
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        result = job(spark, messy_folder)
        tracker = sc.statusTracker()
        job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = (
            tracker.getStageInfo(stage_id)
            for info in job_infos
            if info
            for stage_id in info.stageIds
        )
        assert max(stage.numCompletedTasks for stage in stages if stage) >= TASKS
        assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
        return result

    yield run
    sc.setLocalProperty("spark.jobGroup.id", None)


def test_daily_summary_sizes_tasks_by_row_count(in_small_tasks, messy_folder):
    job = loading.build_daily_summary
    assert_matches_sql(job, in_small_tasks(job), messy_folder)


def test_taste_profiles_size_tasks_by_row_count(in_small_tasks, messy_folder):
    expected = query_duckdb(
        messy_folder,
        """
        SELECT customer_key, count(*) FROM fact_sales JOIN dim_track USING (track_key)
        WHERE quantity > 0 AND customer_key IS NOT NULL AND genre_name IS NOT NULL
        GROUP BY customer_key
        """,
    )
    result = in_small_tasks(models.customer_taste_segments)
    assert_rows_equal(result.select("customer_key", "lines"), expected)


def test_favorite_genre_sizes_tasks_by_row_count(in_small_tasks, messy_folder):
    job = customers.customer_favorite_genre
    assert_matches_sql(job, in_small_tasks(job), messy_folder)


def test_sales_cube_sizes_tasks_by_row_count(in_small_tasks, messy_folder):
    job = sales.sales_cube
    assert_matches_sql(job, in_small_tasks(job), messy_folder)


def test_duplicate_detection_sizes_tasks_by_row_count(in_small_tasks, messy_folder):
    job = quality.duplicate_fact_lines
    assert_matches_sql(job, in_small_tasks(job), messy_folder)


def test_top_artists_report_sizes_tasks_by_row_count(in_small_tasks, messy_folder):
    job = sales.top_artists_by_country_year
    assert_matches_sql(job, in_small_tasks(job), messy_folder)


def test_stored_summary_rollup_sizes_tasks_by_row_count(
    spark, in_small_tasks, messy_folder, tmp_path
):
    all_time_job = partial(
        loading.period_reports_from_summary, first_key=None, last_key=None
    )
    warehouse = open_warehouse(spark, messy_folder)
    loading.build_daily_summary(spark, warehouse, target=tmp_path)
    result = in_small_tasks(partial(all_time_job, target=tmp_path, as_stored=True))
    expected_df = union_reports(
        {report.name: report.run(warehouse) for report in SUMMARIZED_REPORTS}
    )
    assert_rows_equal(result, collect_rows(expected_df))


def test_single_day_rebuild_partitions_fact_as_finely_as_full_rebuild(
    spark, in_small_tasks, messy_folder, tmp_path
):
    job = loading.build_daily_summary
    job(spark, messy_folder, target=tmp_path)
    result = in_small_tasks(
        partial(job, first_key=20100615, last_key=20100615, target=tmp_path)
    )
    assert_matches_sql(job, result, messy_folder)


def test_largest_table_determines_partition_count(spark):
    with bounded_tasks(spark.range(1), spark.range(TASKS * ROWS_PER_TASK)):
        assert spark.conf.get("spark.sql.files.minPartitionNum") == str(TASKS)
