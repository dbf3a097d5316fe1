"""Boundary tests for values exactly at a job's threshold."""

import datetime
from decimal import Decimal

from starledger.plans import baskets, customers, quality, sales
from tests.support import assert_rows_equal, make_calendar, make_line, make_warehouse

TRACKS = [(1, "Jazz", "Alfa"), (2, "Pop", "Beta"), (3, "Rock", "Gamma")]


def test_pareto_head_excludes_artist_when_preceding_share_equals_threshold(spark):
    lines = [
        make_line(track=1, total="7"),
        make_line(track=2, total="2"),
        make_line(track=3, total="1"),
    ]
    warehouse = make_warehouse(spark, fact_sales=lines, dim_track=TRACKS)
    pareto = sales.artist_pareto(spark, warehouse, head_share=0.7)
    expected = [(1, 0.7, True), (2, 0.9, False), (3, 1.0, False)]
    assert_rows_equal(pareto.select("position", "running_share", "in_head"), expected)


def test_price_at_threshold_is_not_an_outlier(spark):
    totals = ["0.3999", "0.4", "1", "1.5", "2.5"]
    lines = [
        *(make_line(total=total) for total in totals),
        make_line(quantity=2, total="5.0001"),
    ]
    outliers = quality.unit_price_outliers(
        spark, make_warehouse(spark, fact_sales=lines), 2.5
    )
    expected = [(Decimal("0.3999"), 1), (Decimal("2.5001"), 1)]
    assert_rows_equal(outliers.select("unit_price", "median_price"), expected)


def test_daily_total_at_threshold_is_not_an_anomaly(spark):
    days = make_calendar("2010-01-01", "2010-04-30")
    totals = ["3"] * 7 + ["9", "1", "9.0001", None, "3"]
    lines = [
        make_line(day=days[7 * week][0], total=total)
        for week, total in enumerate(totals)
    ]
    warehouse = make_warehouse(spark, fact_sales=lines, dim_date=days)
    expected = [
        (days[63][1], Decimal("9.0001"), 3, "spike"),
        (days[70][1], 0, 3, "drop"),
    ]
    assert_rows_equal(quality.daily_sales_anomalies(spark, warehouse), expected)


def test_genre_set_at_min_support_is_frequent(spark):
    # In floating point, 0.07 * 100 is just above 7.
    basket_counts = {1: 100, 2: 7, 3: 6}
    lines = [
        make_line(invoice, track=key)
        for key, count in basket_counts.items()
        for invoice in range(count)
    ]
    warehouse = make_warehouse(spark, fact_sales=lines, dim_track=TRACKS)
    itemsets = baskets.frequent_genre_sets(spark, warehouse, 0.07).select(
        "genres", "baskets"
    )
    assert_rows_equal(itemsets, [(["Jazz"], 100), (["Pop"], 7), (["Jazz", "Pop"], 7)])


def test_country_change_applies_only_if_effective_by_start_of_day(spark):
    midnight = datetime.datetime(2010, 6, 15)
    one_microsecond = datetime.timedelta(microseconds=1)
    warehouse = make_warehouse(
        spark,
        fact_sales=[
            make_line(day=20100600 + day, quantity=day) for day in (14, 15, 16)
        ],
        dim_date=make_calendar("2010-06-14", "2010-06-16"),
        dim_customer=[(1, 101, None, None, "Spain")],
        customer_updates=[
            (1, 101, None, None, "Chile", midnight),
            (2, 101, None, None, "Peru", midnight),
            (0, 101, None, None, None, midnight + one_microsecond),
        ],
    )
    result = sales.sales_by_country_at_sale_time(spark, warehouse)
    expected = [("Spain", 0, 14), ("Peru", 1, 15), (None, 1, 16)]
    assert_rows_equal(result.select("country", "moved_lines", "units"), expected)


def test_tied_amounts_get_same_score_across_quintile_boundaries(spark):
    totals = ["1", "2", "2", "2", "3"]
    lines = [make_line(customer=key, total=total) for key, total in enumerate(totals)]
    warehouse = make_warehouse(
        spark, fact_sales=lines, dim_date=make_calendar("2010-06-15", "2010-06-15")
    )
    scores = customers.customer_rfm(spark, warehouse).select(
        "recency_score", "monetary_score"
    )
    assert_rows_equal(scores, [(1, 1), (1, 2), (1, 2), (1, 2), (1, 5)])
