"""Tests that approximate results stay within their stated error bounds."""

import bisect
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starledger import Warehouse
from starledger.plans import estimates
from starledger.plans.estimates.sampling import sample_invoices
from starledger.sources.tables import StoredTable
from tests.support import (
    assert_rows_equal,
    make_calendar,
    make_df,
    make_line,
    query_duckdb,
    collect_rows,
    sample_folder,
    make_warehouse,
)


@pytest.fixture(params=["messy", "sample"])
def folder(request, messy_folder):
    return messy_folder if request.param == "messy" else sample_folder("sf0.01")


def test_approx_buyer_counts_are_within_error_bound(spark, folder):
    exact = query_duckdb(
        folder,
        """
        SELECT genre_name, grain, period_start, count(DISTINCT customer_key)
        FROM (
            SELECT genre_name, customer_key, unnest(['month', 'year', 'all']) AS grain,
                   unnest([date_trunc('month', date), date_trunc('year', date), NULL])::DATE
                       AS period_start
            FROM fact_sales JOIN dim_track USING (track_key) JOIN dim_date USING (date_key)
            WHERE customer_key IS NOT NULL AND quantity > 0
        )
        GROUP BY ALL
        """,
    )
    rows = collect_rows(estimates.approx_buyers_rollup(spark, folder))
    approx_counts = {row[:3]: row[3] for row in rows}
    assert len(rows) == len(exact)
    assert all(
        abs(approx_counts[row[:3]] - row[3]) <= max(1, 0.05 * row[3]) for row in exact
    )


def test_invoice_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    amounts_by_year = dict(
        query_duckdb(
            folder,
            """
            SELECT year, list(amount ORDER BY amount)
            FROM (
                SELECT year, invoice_id, sum(line_total) AS amount
                FROM fact_sales JOIN dim_date USING (date_key)
                WHERE invoice_id IS NOT NULL AND line_total IS NOT NULL
                GROUP BY ALL
            )
            GROUP BY ALL
            """,
        )
    )
    rows = collect_rows(estimates.approx_invoice_quantiles(spark, folder))
    assert len(rows) == 6 * len(amounts_by_year)
    for year, percentile, invoice_count, value in rows:
        min_rank = bisect.bisect_left(amounts_by_year[year], value) + 1
        max_rank = bisect.bisect_right(amounts_by_year[year], value)
        tolerance = 0.0005 * invoice_count + 1
        assert invoice_count == len(amounts_by_year[year])
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= invoice_count * percentile / 100
            <= max_rank + tolerance
        )


def test_invoice_quantiles_preserve_decimal_precision(spark):
    total = "98765432109876.5431"
    warehouse = make_warehouse(
        spark,
        fact_sales=[make_line(total=total)],
        dim_date=make_calendar("2010-06-15", "2010-06-15"),
    )
    quantiles_df = estimates.approx_invoice_quantiles(spark, warehouse)
    assert_rows_equal(quantiles_df.select("invoice_value"), [(Decimal(total),)] * 6)


def test_best_sellers_are_found_when_sketch_capacity_is_exceeded(spark):
    num_lines, row_id = 1_000_000, F.col("id")
    track_key = (
        F.when(row_id % 1000 == 0, -1)
        .when((row_id % 1000 == 1) & (row_id < 790_000), -2)
        .when(row_id % 1000 >= 700, -3)
        .otherwise(row_id)
    )
    lines_df = spark.range(num_lines).select(
        track_key.alias("track_key"), F.lit(1).alias("quantity")
    )
    excluded_df = make_df(
        spark,
        [make_line(quantity=0), make_line(quantity=None), make_line(track=None)],
        "fact_sales",
    )
    warehouse = Warehouse.from_frames(
        fact_sales=excluded_df.unionByName(lines_df, True)
    )
    rows = sorted(collect_rows(estimates.approx_best_selling_tracks(spark, warehouse)))
    assert [(key, total_lines) for key, _, total_lines in rows] == [
        (-3, num_lines),
        (-1, num_lines),
    ]
    for (_, estimate, _), exact in zip(rows, (300_000, 1000), strict=True):
        assert exact <= estimate <= exact + 0.0002 * num_lines


def test_best_sellers_are_empty_without_sales(spark):
    warehouse = make_warehouse(spark, fact_sales=[make_line(quantity=-1)])
    assert_rows_equal(estimates.approx_best_selling_tracks(spark, warehouse), [])


def test_sample_contains_complete_invoices_and_estimates_genre_sales(
    spark, folder, tmp_path
):
    estimates_df = estimates.sampled_genre_sales(spark, folder, target=tmp_path)
    sample_rows = collect_rows(StoredTable(spark, tmp_path / "sampled_sales").read())
    lines_df = Warehouse.from_folder(spark, folder).fact_sales
    assert_rows_equal(
        sample_invoices(lines_df.orderBy("track_key"), 0.1, 0), sample_rows
    )
    sampled_ids = {row[0] for row in sample_rows}
    line_counts = dict(
        query_duckdb(folder, "SELECT invoice_id, count(*) FROM fact_sales GROUP BY ALL")
    )
    assert None not in sampled_ids
    assert len(sample_rows) == sum(
        line_counts[invoice_id] for invoice_id in sampled_ids
    )
    assert abs(len(sampled_ids) - 0.1 * len(line_counts)) < 4 * math.sqrt(
        0.09 * len(line_counts)
    )

    genre_stats = query_duckdb(
        folder,
        """
        SELECT genre_name, coalesce(sum(amount), 0), coalesce(sqrt(9 * sum(amount ** 2)), 0)
        FROM (
            SELECT genre_name, invoice_id, sum(line_total) FILTER (invoice_id IS NOT NULL) AS amount
            FROM dim_track LEFT JOIN fact_sales USING (track_key)
            GROUP BY ALL
        )
        GROUP BY ALL
        """,
    )
    approx_sales = {genre: amount for genre, _, amount in collect_rows(estimates_df)}
    within_bounds = [
        abs(approx_sales[genre] - amount) <= 4 * std_error
        for genre, amount, std_error in genre_stats
    ]
    assert len(approx_sales) == len(genre_stats)
    assert sum(within_bounds) >= 0.9 * len(within_bounds)
