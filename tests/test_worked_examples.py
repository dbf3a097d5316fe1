"""Test jobs on small inputs with hand-computed results, covering nulls, ties and boundaries.

The customers and feed records are synthetic test data.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from starledger.plans import customers, extracts, loading, quality, sales
from tests.support import assert_rows_equal, make_calendar, make_line, make_warehouse

ANA = (101, "Ana", "Pérez", "Spain")


@pytest.fixture
def run(spark):
    def run_job(job, **tables):
        date_rows = make_calendar("2008-01-01", "2013-12-31")
        return job(spark, make_warehouse(spark, dim_date=date_rows, **tables))

    return run_job


def test_history_skips_unchanged_updates_and_breaks_ties_by_highest_id(run):
    jan, feb, mar, apr = (datetime(2010, month, 1) for month in (1, 2, 3, 4))
    ana_null_country = (*ANA[:3], None)
    ana_peru = (*ANA[:3], "Peru")
    updates = [
        (9, *ana_null_country, jan),
        (2, *ana_null_country, feb),
        (3, *ANA, mar),
        (4, *ana_peru, mar),
    ]
    updates += [
        (1, *ana_null_country, apr),
        (1, *ana_null_country, apr),
        (7, None, *ANA[1:], jan),
    ]
    history = run(loading.customer_history, customer_updates=updates).drop(
        "first_name", "last_name"
    )
    versions = [(1, None, jan, mar), (2, "Peru", mar, apr), (3, None, apr, None)]
    assert_rows_equal(history, [(101, *version) for version in versions])


def test_reconciliation_separates_dropped_duplicated_and_rounded_revenue(run):
    lines = [
        make_line(total="1.005"),
        make_line(customer=None, track=2, total="-0.005"),
        make_line(total=None),
    ]
    result = run(
        quality.report_reconciliation,
        fact_sales=lines,
        dim_customer=[(1, *ANA)],
        dim_track=[(1, "Rock", "Alfa"), (1, "Jazz", "Alfa"), (2, None, "Alfa")],
        dim_billing_location=[],
    )
    expected = {
        "customer": "1 -0.005 0 0.005 1.01",
        "customer_country": "1 -0.005 0 0.005 1.01",
        "genre": "1 0 1.005 0.005 2.01",
        "artist": "1 0 1.005 0.005 2.01",
        "billing_country": "1 1 0 0 0",
    }
    assert_rows_equal(
        result, [(name, *map(Decimal, row.split())) for name, row in expected.items()]
    )


def test_orphan_audit_reports_missing_keys_per_dimension(run):
    orphan = make_line(invoice=5, customer=None, track=9, total="2")
    result = run(
        quality.orphan_key_audit,
        fact_sales=[
            make_line(),
            orphan,
            orphan,
            make_line(None, None, day=20100230, quantity=None, total=None),
        ],
        dim_customer=[(1, *ANA), (1, *ANA)],
        dim_track=[(1, "Rock", "Alfa")],
        dim_billing_location=[(1, None)],
    )
    expected = [
        ("dim_customer", None, 3, 1, 2, 4),
        ("dim_track", 9, 2, 1, 2, 4),
        ("dim_date", 20100230, 1, 0, None, None),
    ]
    assert_rows_equal(result, expected)


def test_key_conflicts_count_each_line_once_and_ignore_null_ids(run):
    result = run(
        quality.dimension_key_conflicts,
        fact_sales=[make_line(), make_line(), make_line(customer=2)],
        dim_customer=[
            (1, *ANA),
            (1, *ANA),
            (2, *ANA),
            (3, None, *ANA[1:]),
            (4, None, *ANA[1:]),
        ],
        dim_track=[(7, None, "Alfa"), (7, None, "Alfa"), (7, None, "alfa")],
        dim_billing_location=[(1, "Spain")],
    )
    customer_conflicts = [("customer_key", 1, 2, 1, 2), ("customer_id", 101, 3, 2, 3)]
    assert_rows_equal(result, [*customer_conflicts, ("track_key", 7, 3, 2, 0)])


def test_refund_matches_latest_sale_on_or_before_refund_date(run):
    purchases = [
        make_line(9, day=20100101),
        *(make_line(n, day=20100110) for n in (2, 3, None)),
    ]
    purchases += [
        make_line(4, day=20100112, quantity=0),
        make_line(5, customer=None, day=20100101),
    ]
    refund_dates = {20: 20091231, 21: 20100109, 22: 20100110, 23: 20100113, 24: None}
    refunds = [
        make_line(invoice, day=day, quantity=-1)
        for invoice, day in refund_dates.items()
    ]
    refunds += [refunds[1], make_line(25, customer=None, quantity=-1)]
    result = run(quality.match_refunds_to_sales, fact_sales=purchases + refunds)
    unmatched = [(invoice, None, None) for invoice in (20, 24, 25)]
    assert_rows_equal(
        result.select("invoice_id", "sale_invoice_id", "days_after"),
        [(21, 9, 8), (21, 9, 8), (22, 3, 0), (23, 3, 3), *unmatched],
    )


def test_cube_distinguishes_nulls_from_subtotals_and_counts_distinct_invoices(run):
    cube = run(
        sales.sales_cube,
        fact_sales=[
            make_line(1),
            make_line(1, track=None, day=None, total="2"),
            make_line(None, total=None),
        ],
        dim_track=[(1, "Rock", None), (1, "Jazz", None)],
        dim_billing_location=[],
    )
    expected = [
        (False, False, 2010, "Rock", 1, 2, 1),
        (False, False, 2010, "Jazz", 1, 2, 1),
        (False, False, None, None, 1, 1, 2),
        (False, True, 2010, None, 1, 4, 2),
        (False, True, None, None, 1, 1, 2),
        (True, False, None, "Rock", 1, 2, 1),
        (True, False, None, "Jazz", 1, 2, 1),
        (True, False, None, None, 1, 1, 2),
        (True, True, None, None, 1, 5, 4),
    ]
    assert_rows_equal(cube.drop("all_countries", "country"), expected * 2)


def test_trend_fills_date_gaps_and_respects_window_boundaries(run):
    lines = [
        make_line(day=20091231, total="5"),
        make_line(day=20100101),
        make_line(day=20100128, total=None),
    ]
    trend = run(
        sales.daily_sales_trend, fact_sales=lines, dim_billing_location=[(1, None)]
    )
    expected = [
        (date(2009, 12, 31), 5, 5, 5, 5),
        (date(2010, 1, 1), 1, 6, 6, 1),
        *((date(2010, 1, day), 0, 6, 6, 1) for day in range(2, 7)),
        (date(2010, 1, 7), 0, 1, 6, 1),
        *((date(2010, 1, day), 0, 0, 6, 1) for day in range(8, 28)),
        (date(2010, 1, 28), 0, 0, 1, 1),
    ]
    assert_rows_equal(trend, [(None, *row) for row in expected])


def test_chart_breaks_ties_by_key_and_keeps_track_history_on_reentry(run):
    first_week = [make_line(track=2, day=20091228), make_line(track=1, day=20100103)]
    refunded = [make_line(track=1, day=20100104, quantity=n) for n in (1, -1)]
    later_weeks = [
        make_line(track=2, day=20100110),
        make_line(track=None, day=20100111, quantity=9),
    ]
    later_weeks += [
        make_line(track=1, day=20100111),
        make_line(track=2, day=20100111, quantity=2),
    ]
    expected = [
        (date(2009, 12, 28), 1, 1, 1, None, 1, 1),
        (date(2009, 12, 28), 2, 2, 1, None, 1, 2),
        (date(2010, 1, 4), 1, 2, 1, 2, 2, 1),
        (date(2010, 1, 11), 1, 2, 2, 1, 3, 1),
        (date(2010, 1, 11), 2, 1, 1, None, 2, 1),
    ]
    assert_rows_equal(
        run(sales.weekly_track_chart, fact_sales=first_week + refunded + later_weeks),
        expected,
    )


def test_cohort_starts_with_first_valid_purchase(run):
    lines = [
        make_line(day=20100101, total=None),
        make_line(day=20091231),
        make_line(customer=2, day=20091201),
    ]
    lines += [
        make_line(day=20080101, quantity=-1),
        make_line(customer=None),
        make_line(customer=3, day=None),
    ]
    expected = [
        (date(2009, 12, 1), 0, 2, 2, 1.0, 2),
        (date(2009, 12, 1), 1, 2, 1, 0.5, None),
    ]
    assert_rows_equal(run(customers.cohort_retention, fact_sales=lines), expected)


def test_revenue_bridge_classifies_all_movements_and_stops_at_final_year(run):
    spend_by_customer = {
        1: {2009: 2, 2010: 2, 2011: 3},
        2: {2009: None, 2011: 1},
        3: {2009: 5, 2010: 4},
    }
    lines = [
        make_line(customer=key, day=year * 10000 + 101, total=total)
        for key, spend_by_year in spend_by_customer.items()
        for year, total in spend_by_year.items()
    ]
    expected = [
        (2009, "new", 3, 0, 7),
        (2010, "flat", 1, 2, 2),
        (2010, "lapsed", 1, 0, 0),
        (2010, "shrunk", 1, 5, 4),
        (2011, "grown", 1, 2, 3),
        (2011, "returned", 1, 0, 1),
        (2011, "lapsed", 1, 4, 0),
    ]
    assert_rows_equal(
        run(customers.customer_revenue_bridge, fact_sales=lines), expected
    )


def test_rolling_active_customers_count_once_per_window_and_expire_at_boundary(run):
    lines = [
        make_line(day=20100101),
        make_line(day=20100102),
        make_line(customer=2, day=20100101),
    ]
    lines += [
        make_line(customer=3, day=20100131),
        make_line(customer=4, day=20100205, quantity=0),
    ]
    counts = {1: (2, 2, 2), 2: (1, 2, 2), 8: (0, 1, 2), 31: (1, 1, 2)}
    counts |= dict.fromkeys(range(3, 8), (0, 2, 2)) | dict.fromkeys(
        range(9, 31), (0, 0, 2)
    )
    assert_rows_equal(
        run(customers.rolling_active_customers, fact_sales=lines),
        [(date(2010, 1, day), *row) for day, row in counts.items()],
    )


def test_revision_impact_counts_redated_invoice_in_both_years(run):
    revised_at = datetime(2013, 1, 1)
    revisions = [
        (1, 1, 1, revised_at, False, *make_line(total="99")[1:]),
        (1, 2, 1, revised_at, False, *make_line(day=20110101, total="3")[1:]),
        (2, 1, 1, revised_at, True, *[None] * 6),
    ]
    result = run(
        loading.revision_impact_by_year,
        fact_sales=[make_line(1, total="5"), make_line(2, day=None), make_line(3)],
        invoice_revisions=revisions * 2,
    )
    assert_rows_equal(
        result, [(2010, 1, 5, 0, -5), (2011, 1, 0, 3, 3), (None, 1, 1, 0, -1)]
    )


def test_feed_audit_deduplicates_redelivered_records(run):
    late_record = (1, "a.csv", datetime(2013, 1, 2), "1,1,1,20130101,1,1,2.5")
    on_time_record = (2, "a.csv", datetime(2013, 1, 2, 23, 59), "1,1,1,20130102,1,1,1")
    feed = [
        late_record,
        late_record,
        on_time_record,
        (3, "b.csv", datetime(2013, 1, 2), None),
    ]
    expected = [("a.csv", 2, 1, 0, 1, 1, 3.5), ("b.csv", 1, 0, 1, 0, None, None)]
    assert_rows_equal(run(quality.feed_file_audit, sales_feed=feed), expected)


def test_case_insensitive_report_normalizes_only_case_and_trailing_spaces(run):
    genres = ["Rock", "Rock", "ROCK  ", " Rock", None]
    report = run(
        quality.sales_report_case_insensitive,
        fact_sales=[make_line(track=key) for key in range(5)],
        dim_track=[(key, genre, "Alfa") for key, genre in enumerate(genres)],
        dim_customer=[],
    )
    by_genre = report.filter("report = 'genre'").select("label", "units")
    assert_rows_equal(by_genre, [("Rock", 3), (" Rock", 1), (None, 1)])


def test_country_enrichment_returns_exactly_one_row_per_line(run):
    result = run(
        extracts.lines_with_countries,
        fact_sales=[
            make_line(1),
            make_line(2, None, location=2),
            make_line(3, 9, location=None),
        ],
        dim_customer=[(1, *ANA), (1, *ANA)],
        dim_billing_location=[(1, "Peru"), (2, "Peru"), (2, "Chile")],
    )
    assert_rows_equal(
        result, [(1, "Spain", "Peru", 1), (2, None, None, 1), (3, None, None, 1)]
    )
