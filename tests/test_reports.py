"""Tests for the standard reports, using ten sales lines and hand-calculated expected results.

All customer data is synthetic.
"""

import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from starledger.plans import reports
from starledger.plans.reports.active_customers import rank_active_customers
from starledger.plans.reports.all_time import run_reports
from starledger.plans.reports.customer_ids import (
    AmbiguousCustomerError,
    with_customer_key,
)
from starledger.plans.reports.views import publish_catalog_views, publish_views
from starledger.sources.schema import STAR_TABLES
from starledger.sources.tables import StoredTable
from tests.support import (
    assert_rows_equal,
    make_calendar,
    make_df,
    make_line,
    collect_rows,
    make_warehouse,
)

LINES = [
    make_line(1, 1, 10, 20081231, 1, 5, "50"),
    make_line(2, 1, 10, 20090101, 3, 1, "1.005"),
    make_line(2, 1, 10, 20090101, 3, 1, "1.005"),
    make_line(3, 2, 11, 20100615, 2, 2, "8"),
    make_line(3, 2, 12, 20100615, 2, 1, "2.025"),
    make_line(4, 4, 13, 20101231, 4, 1, None),
    make_line(5, 3, 12, 20110101, 4, 3, "20"),
    make_line(None, 2, 11, 20101231, 2, -1, "-4"),
    make_line(6, 99, 10, 20100615, 1, 1, "7"),
    make_line(7, 3, None, None, None, None, "3"),
]
ANA = (101, "Ana", "Pérez", "Spain")
LUIS = (102, "Luis", "Gómez", "Mexico")
NAMESAKE = (103, "Ana", "Pérez", "Spain")
KIM = (104, "Kim", "Lee", None)
CUSTOMERS = [
    (1, *ANA),
    (2, *LUIS),
    (3, *NAMESAKE),
    (4, *KIM),
    (5, 105, "Sam", "Roe", "Chile"),
]
CUSTOMERS_WITH_DUPLICATE_ID = [(1, *ANA), (2, *LUIS), (3, *ANA), (4, *KIM)]
TRACKS = [
    (10, "Rock", "Alfa"),
    (11, "Jazz", "Alfa"),
    (12, "Rock", "Beta"),
    (13, None, None),
    (14, "Pop", "Gamma"),
]

BY_CUSTOMER = [
    (*ANA, 2, 7, Decimal("52.01")),
    (*NAMESAKE, 2, 3, Decimal("23.00")),
    (*LUIS, 1, 2, Decimal("6.03")),
    (*KIM, 1, 1, None),
]
BY_GENRE = [
    ("Rock", 12, Decimal("81.04")),
    ("Jazz", 1, Decimal("4.00")),
    (None, 1, None),
]
BY_ARTIST = [
    ("Alfa", 9, Decimal("63.01")),
    ("Beta", 4, Decimal("22.03")),
    (None, 1, None),
]
BY_CUSTOMER_COUNTRY = [
    ("Spain", 10, Decimal("75.01")),
    ("Mexico", 2, Decimal("6.03")),
    (None, 1, None),
]
BY_BILLING_COUNTRY = [
    ("Spain", 10, Decimal("77.00")),
    ("Mexico", 2, Decimal("6.03")),
    ("France", 2, Decimal("2.01")),
]


def make_warehouse_with_overrides(spark, **overrides):
    tables = {
        "fact_sales": LINES,
        "dim_customer": CUSTOMERS,
        "dim_track": TRACKS,
        "dim_date": make_calendar("2008-12-31", "2011-01-01"),
        "dim_billing_location": [
            (1, "Spain"),
            (2, "Mexico"),
            (3, "France"),
            (4, "Spain"),
        ],
    }
    return make_warehouse(spark, **{**tables, **overrides})


@pytest.fixture(scope="module")
def shop(spark):
    return make_warehouse_with_overrides(spark)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (reports.customers_ranked, BY_CUSTOMER),
        (reports.genres_ranked, BY_GENRE),
        (reports.artists_ranked, BY_ARTIST),
        (reports.customer_countries_ranked, BY_CUSTOMER_COUNTRY),
        (reports.billing_countries_ranked, BY_BILLING_COUNTRY),
    ],
)
def test_rankings(spark, shop, job, expected):
    ranked_rows = [(position, *row) for position, row in enumerate(expected, start=1)]
    assert_rows_equal(job(spark, shop), ranked_rows, ordered=True)


def test_report_run_writes_each_report_with_its_own_schema(spark, shop, tmp_path):
    reports.sales_report_run(spark, shop, tmp_path)
    expected = {
        "customer": BY_CUSTOMER,
        "genre": BY_GENRE,
        "artist": BY_ARTIST,
        "customer_country": BY_CUSTOMER_COUNTRY,
    }
    for name, rows in expected.items():
        assert_rows_equal(StoredTable(spark, tmp_path / name).read(), rows)


def test_yearly_amounts_are_not_rounded(spark, shop):
    expected = [("Rock", Decimal("9.025")), ("Jazz", Decimal(4)), (None, None)]
    assert_rows_equal(
        reports.genre_sales_in_year(spark, shop, 2010), expected, ordered=True
    )
    assert_rows_equal(
        reports.artist_sales_in_year(spark, shop, 2008), [("Alfa", Decimal(50))]
    )


def test_date_range_is_inclusive_and_accepts_dates_or_strings(spark, shop):
    start_date = datetime.date(2009, 1, 1)
    end_date = "2010-12-31"
    expected = [
        ("Spain", Decimal(7)),
        ("Mexico", Decimal("6.025")),
        ("France", Decimal("2.01")),
    ]
    assert_rows_equal(
        reports.billing_country_sales_in_range(spark, shop, start_date, end_date),
        expected,
        True,
    )
    assert reports.billing_country_sales_in_range(
        spark, shop, end_date, start_date
    ).isEmpty()
    with pytest.raises(ValueError):
        reports.billing_country_sales_in_range(spark, shop, "2010-02-30", end_date)


@pytest.mark.parametrize(
    ("bounds", "invoices"),
    [
        ((None, None), {1, 2, 3, 4, 5, 6, 7, None}),
        ((20101231, None), {4, 5, None}),
        ((None, 20090101), {1, 2}),
    ],
)
def test_any_period_bound_excludes_null_date_keys(shop, bounds, invoices):
    assert {
        row[0] for row in collect_rows(shop.between(*bounds).fact_sales)
    } == invoices


def test_unbounded_period_matches_all_time_regardless_of_partitioning(spark, shop):
    repartitioned_warehouse = shop.replace(fact_sales=shop.fact_sales.repartition(5))
    result = reports.sales_in_period(spark, repartitioned_warehouse, None, None)
    expected_by_report = {
        "genre": BY_GENRE,
        "artist": BY_ARTIST,
        "customer_country": BY_CUSTOMER_COUNTRY,
        "billing_country": BY_BILLING_COUNTRY,
    }
    expected = [("customer", *row) for row in BY_CUSTOMER] + [
        (report, None, None, None, label, None, *totals)
        for report, rows in expected_by_report.items()
        for label, *totals in rows
    ]
    assert_rows_equal(result, expected)


def test_active_customers_show_all_time_totals_ranked_by_period_sales(spark, shop):
    expected = [(1, *BY_CUSTOMER[2]), (2, *BY_CUSTOMER[0]), (3, *BY_CUSTOMER[3])]
    assert_rows_equal(
        rank_active_customers(shop, "2009-01-01", "2010-12-31").ranking, expected, True
    )


def test_ambiguous_id_with_sales_raises_unless_quarantined(spark, tmp_path):
    customers_without_sales = [(5, 105, "Sam", "Roe", "Chile")] * 2
    warehouse = make_warehouse_with_overrides(
        spark, dim_customer=CUSTOMERS_WITH_DUPLICATE_ID + customers_without_sales
    )
    with pytest.raises(AmbiguousCustomerError, match="1 customer id.*101"):
        reports.customers_active_in_period(spark, warehouse)
    ranking = reports.unambiguous_active_customers(spark, warehouse, target=tmp_path)
    assert [row.customer_id for row in ranking.collect()] == [102, 104]
    assert_rows_equal(StoredTable(spark, tmp_path / "set_aside").read(), [(101, 2)])


def test_key_lookup_raises_only_when_requested_id_is_ambiguous(spark):
    customers_df = make_df(spark, CUSTOMERS_WITH_DUPLICATE_ID, "dim_customer")
    unambiguous_ids_df = make_df(spark, [(102,), (999,), (None,)], "customer_id long")
    expected = [
        (102, 1, "found", 2),
        (999, 0, "missing", None),
        (None, 0, "missing", None),
    ]
    assert_rows_equal(with_customer_key(unambiguous_ids_df, customers_df), expected)
    with pytest.raises(AmbiguousCustomerError):
        with_customer_key(make_df(spark, [(101,)], "customer_id long"), customers_df)


def test_key_lookup_job_raises_on_ambiguous_id_by_default(spark):
    customer_update = (1, *ANA, datetime.datetime(2013, 1, 1))
    warehouse = make_warehouse(
        spark,
        dim_customer=CUSTOMERS_WITH_DUPLICATE_ID,
        customer_updates=[customer_update],
    )
    with pytest.raises(AmbiguousCustomerError):
        reports.lookup_customer_key(spark, warehouse)
    assert_rows_equal(
        reports.customer_key_matches(spark, warehouse), [(1, 101, 2, "ambiguous", None)]
    )


def test_customer_report_merges_surrogate_keys_and_counts_distinct_invoices(spark):
    warehouse = make_warehouse_with_overrides(
        spark,
        dim_customer=CUSTOMERS_WITH_DUPLICATE_ID,
        fact_sales=[*LINES, make_line(1, 3)],
    )
    assert (*ANA, 4, 11, Decimal("76.01")) in collect_rows(
        reports.sales_by_customer(spark, warehouse)
    )


def test_duplicate_dimension_key_fans_out_and_grouping_is_case_sensitive(spark):
    tracks = [TRACKS[0], TRACKS[1], TRACKS[1], (12, "rock", "Beta")]
    expected = [
        ("Rock", 8, Decimal("59.01")),
        ("rock", 4, Decimal("22.03")),
        ("Jazz", 2, 8),
    ]
    assert_rows_equal(
        reports.sales_by_genre(
            spark, make_warehouse_with_overrides(spark, dim_track=tracks)
        ),
        expected,
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_overflow_raises_regardless_of_ansi_mode(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    warehouse = make_warehouse_with_overrides(
        spark, fact_sales=[make_line(track=10, total="999999999999.995")]
    )
    with pytest.raises(PySparkException, match="amount overflows"):
        reports.sales_by_genre(spark, warehouse).collect()


def test_overflow_raises_in_catalog_view_without_ansi_mode(spark, configure):
    configure({"spark.sql.ansi.enabled": "false"})
    warehouse = make_warehouse_with_overrides(
        spark, fact_sales=[make_line(track=10, total="999999999999.995")]
    )
    spark.sql("CREATE SCHEMA overflowing")
    for table in STAR_TABLES:
        warehouse.table(table).write.saveAsTable(f"overflowing.{table}")
    publish_catalog_views(spark, "overflowing")
    with pytest.raises(PySparkException, match="amount overflows"):
        spark.table("overflowing.vw_sales_by_genre").collect()


def test_empty_fact_table_produces_empty_reports(spark):
    warehouse = make_warehouse_with_overrides(spark, fact_sales=[])
    assert all(report.isEmpty() for report in run_reports(spark, warehouse).values())
    assert reports.customers_ranked(spark, warehouse).isEmpty()
    views = collect_rows(reports.publish_report_views(spark, warehouse))
    assert [row[1:] for row in views] == [(0, None, None)] * 5


def test_views_can_be_joined_and_are_replaced_on_republish(spark, shop):
    publish_views(make_warehouse_with_overrides(spark, fact_sales=LINES[:1]))
    publish_views(shop)
    joined_df = spark.sql("""
        SELECT country, billed.amount - home.amount
        FROM vw_sales_by_customer_country home
        JOIN vw_sales_by_billing_country billed USING (country)
        ORDER BY home.amount DESC
        """)
    assert_rows_equal(
        joined_df, [("Spain", Decimal("1.99")), ("Mexico", 0)], ordered=True
    )
