"""Tests for load jobs: idempotency, recovery from interruptions and incremental loads.

All customers and malformed records are synthetic.
"""

import datetime

import pytest

from starledger.plans import loading
from starledger.plans.loading import daily_summary
from starledger.plans.loading.customer_edits import KeyConflictError
from starledger.plans.reports.definitions import CUSTOMER
from starledger.sources.tables import KeyedTable, StoredTable
from tests.support import (
    assert_rows_equal,
    make_calendar,
    corrupt_files,
    append_parquet_files,
    make_df,
    make_line,
    collect_rows,
    stopped_after,
    make_warehouse,
)

NOON = datetime.datetime(2013, 1, 1, 12)
ANA = (101, "Ana", "Pérez", "Spain")
LUIS = (102, "Luis", "Gómez", "Mexico")
KIM = (None, "Kim", None, None)


def make_revision(invoice_id, revision, line_no=1, **line_kwargs):
    return (invoice_id, revision, line_no, NOON, False, *make_line(**line_kwargs)[1:])


def make_cancellation(invoice_id, revision):
    return (invoice_id, revision, 1, NOON, True, *(None,) * 6)


def test_feed_ingestion_resumes_and_writes_each_record_exactly_once(spark, tmp_path):
    first_batch = [
        (1, "a.csv", NOON, "1,1,1,20100615,1,1,1"),
        (2, "a.csv", NOON, "oops"),
    ]
    second_batch = [*first_batch, (3, "b.csv", NOON, "1,1,1,20100615,1,1,1")]
    with stopped_after(1):
        loading.ingest_sales_feed(
            spark, make_warehouse(spark, sales_feed=first_batch), tmp_path
        )
    for _ in range(2):
        loading.ingest_sales_feed(
            spark, make_warehouse(spark, sales_feed=second_batch * 2), tmp_path
        )
    assert_rows_equal(
        StoredTable(spark, tmp_path / "sales").read(),
        [(1, *make_line()), (3, *make_line())],
    )
    quarantine_df = StoredTable(spark, tmp_path / "quarantine").read()
    assert_rows_equal(quarantine_df, [(2, "a.csv", "oops", "field_count")])


def test_extend_calendar_is_idempotent(spark):
    sales = [
        make_line(day=key)
        for key in (20120229, 20110229, 19991231, 21000101, 120120229, None)
    ]
    warehouse = make_warehouse(
        spark, fact_sales=sales, dim_date=make_calendar("2012-01-01", "2012-01-10")
    )
    extended_df = loading.extend_calendar(spark, warehouse)
    assert_rows_equal(
        extended_df.groupBy("year", "added").count(),
        [(2012, False, 10), (2012, True, 356)],
    )
    rerun_df = loading.extend_calendar(spark, warehouse.replace(dim_date=extended_df))
    assert_rows_equal(rerun_df.groupBy("added").count(), [(False, 366)])


def test_reloading_year_overwrites_only_its_partition(spark, tmp_path):
    sales = [make_line(day=20091231), make_line(day=20100101), make_line(day=None)]
    warehouse = make_warehouse(
        spark, fact_sales=sales, dim_date=make_calendar("2009-12-31", "2010-01-01")
    )
    with stopped_after(1):
        loading.store_fact_by_year(spark, warehouse, target=tmp_path)
    table_path = tmp_path / "fact_sales"
    original_files = set(table_path.rglob("*.parquet"))

    doubled_warehouse = warehouse.replace(
        fact_sales=make_df(spark, sales * 2, "fact_sales")
    )
    totals_df = loading.store_fact_by_year(spark, doubled_warehouse, 2010, tmp_path)
    assert_rows_equal(
        totals_df.select("year", "lines"), [(2009, 1), (2010, 2), (None, 1)]
    )
    assert {
        file.parent.name for file in original_files ^ set(table_path.rglob("*.parquet"))
    } == {"year=2010"}
    assert list(table_path.rglob("year=2010")) == [table_path / "year=2010"]
    parquet_df = spark.read.parquet(str(table_path))
    assert_rows_equal(
        parquet_df.groupBy("year").count(), [(2009, 1), (2010, 2), (None, 1)]
    )


def test_handles_duplicate_late_and_partial_revisions(spark, tmp_path):
    def apply_revisions(*revisions):
        sales = [make_line(1), make_line(1), make_line(2), make_line(None)]
        warehouse = make_warehouse(spark, fact_sales=sales, invoice_revisions=revisions)
        fact_df = loading.apply_invoice_revisions(spark, warehouse, tmp_path)
        return fact_df.select("invoice_id", "revision", "line_total")

    first_batch = [make_revision(1, 2, total="5"), make_cancellation(2, 2)]
    with stopped_after(1):
        apply_revisions(*first_batch)
    assert (
        KeyedTable(spark, tmp_path / "fact_sales", ["invoice_id"]).read().count() == 4
    )
    assert_rows_equal(apply_revisions(*first_batch), [(1, 2, 5), (None, None, 1)])
    late_batch = [
        first_batch[0],
        make_revision(1, 2, 2, total="5"),
        make_revision(1, 1),
        make_revision(2, 1),
        make_revision(3, 1),
    ]
    assert_rows_equal(
        apply_revisions(*late_batch), [(1, 2, 5), (1, 2, 5), (3, 1, 1), (None, None, 1)]
    )


def test_refresh_writes_only_affected_customers(spark, tmp_path):
    warehouse = make_warehouse(
        spark,
        fact_sales=[make_line(1, 1), make_line(2, 2), make_line(3, 3), make_line(4, 4)],
        dim_customer=[(1, *ANA), (2, *LUIS), (3, *KIM), (4, *LUIS)],
        invoice_revisions=[make_revision(3, 1, customer=2)],
    )
    for _ in range(2):
        report_df = loading.refresh_customer_report(spark, warehouse, tmp_path)
        assert_rows_equal(report_df, [(*ANA, 1, 1, 1), (*LUIS, 3, 3, 3)])
    table = KeyedTable(spark, tmp_path / "customer_report", CUSTOMER.columns)
    base_path, first_merge_path, *_ = table.live_folders()
    assert spark.read.parquet(base_path).count() == 3
    assert_rows_equal(
        spark.read.parquet(first_merge_path).select("customer_id"), [(102,)]
    )


def test_upsert_preserves_surrogate_keys_and_ignores_stale_updates(spark, tmp_path):
    def upsert(*updates):
        warehouse = make_warehouse(
            spark,
            dim_customer=[(1, *ANA)],
            fact_sales=[make_line(customer=7), make_line(customer=2**63 - 1)],
            customer_updates=updates,
        )
        return loading.upsert_customers(spark, warehouse, tmp_path)

    updated_ana = (101, "Ana", "Pérez", None)
    sam = (100, "Sam", "Roe", "Chile")
    first_batch = [(1, *LUIS, NOON), (2, *updated_ana, NOON), (3, *KIM, NOON)]
    expected = [(1, *updated_ana, "updated"), (8, *LUIS, "inserted")]
    assert_rows_equal(upsert(*first_batch), expected)
    stale_update = (4, *ANA, NOON - datetime.timedelta(days=1))
    second_batch = [first_batch[0], stale_update, (5, *sam, NOON), (6, *KIM, NOON)]
    assert_rows_equal(upsert(*second_batch), [*expected, (9, *sam, "inserted")])
    quarantine_df = StoredTable(spark, tmp_path / "quarantine").read()
    assert_rows_equal(quarantine_df, [(3, *KIM, NOON), (6, *KIM, NOON)])


def test_track_conflicts_are_reported_with_original_rows(spark, tmp_path):
    conflicting_rows = [(1, "Rock", "Alfa"), (1, "Jazz", "Alfa"), (1, "Jazz", "Alfa")]
    tracks = [*conflicting_rows, (2, "Pop", None), (2, None, "Beta")]
    warehouse = make_warehouse(spark, dim_track=tracks, fact_sales=[])
    loading.repair_track_dimension(spark, warehouse, tmp_path)
    assert_rows_equal(
        StoredTable(spark, tmp_path / "conflicts").read(), conflicting_rows
    )


def test_summary_rebuild_preserves_dates_outside_range(spark, tmp_path):
    warehouse = make_warehouse(
        spark,
        fact_sales=[make_line(day=key) for key in (None, 20100101, 20100102, 20100103)],
        dim_track=[(1, "Rock", "Alfa")],
        dim_customer=[],
        dim_billing_location=[],
    )
    loading.build_daily_summary(spark, warehouse, 20100103, 20100103, tmp_path)
    corrected_sales = [
        make_line(day=20100101, total="9"),
        make_line(day=20100102, total="9"),
    ]
    warehouse = warehouse.replace(
        fact_sales=make_df(spark, corrected_sales, "fact_sales")
    )
    summary_df = loading.build_daily_summary(
        spark, warehouse, 20100102, 20100103, tmp_path
    )
    daily_genre_df = summary_df.filter("report = 'genre'").select("date_key", "amount")
    assert_rows_equal(daily_genre_df, [(None, 1), (20100101, 1), (20100102, 9)])

    empty_warehouse = make_warehouse(spark)
    reports_df = loading.period_reports_from_summary(
        spark, empty_warehouse, 20100101, None, tmp_path, as_stored=True
    )
    assert_rows_equal(reports_df, [("genre", "Rock", 2, 10), ("artist", "Alfa", 2, 10)])


@pytest.mark.parametrize("lines_per_writer", [4, 1000])
def test_summary_has_one_row_per_artist_and_day_with_skewed_or_invalid_keys(
    spark, tmp_path, monkeypatch, lines_per_writer
):
    monkeypatch.setattr(daily_summary, "_LINES_PER_WRITER", lines_per_writer)
    lines = [make_line(), make_line(track=2, day=None, total=None)] * 5 + [
        make_line(track=None),
        make_line(track=9),
    ]
    lines += [make_line(track=3, day=key) for key in (20100616, 20100615, 20100615, -1)]
    tracks = [
        (1, "Rock", "Alfa"),
        (1, "Jazz", "Alfa"),
        (2, None, None),
        (3, "Rock", "alfa"),
    ]
    warehouse = make_warehouse(
        spark,
        fact_sales=lines,
        dim_track=tracks,
        dim_customer=[],
        dim_billing_location=[],
    )
    expected = [
        ("artist", "Alfa", 20100615, 10, 10, 10),
        ("artist", None, None, 5, 5, None),
        ("artist", "alfa", -1, 1, 1, 1),
        ("artist", "alfa", 20100615, 2, 2, 2),
        ("artist", "alfa", 20100616, 1, 1, 1),
        ("genre", "Jazz", 20100615, 5, 5, 5),
        ("genre", None, None, 5, 5, None),
        ("genre", "Rock", -1, 1, 1, 1),
        ("genre", "Rock", 20100615, 7, 7, 7),
        ("genre", "Rock", 20100616, 1, 1, 1),
    ]
    assert_rows_equal(
        loading.build_daily_summary(spark, warehouse, target=tmp_path), expected
    )
    skewed_tracks_df, _ = daily_summary._split_tracks_by_artist_skew(
        warehouse, busiest_day=8
    )
    assert {row.track_key for row in skewed_tracks_df.collect()} == (
        {1, 2} if lines_per_writer == 4 else set()
    )


def test_summary_is_empty_for_empty_input(spark):
    tables = dict(fact_sales=[], dim_track=[], dim_customer=[], dim_billing_location=[])
    assert_rows_equal(
        loading.build_daily_summary(spark, make_warehouse(spark, **tables)), []
    )


def test_export_marks_success_only_on_completion_and_overwrites_previous_output(
    spark, tmp_path
):
    def export(*sales):
        warehouse = make_warehouse(
            spark,
            fact_sales=sales,
            dim_customer=[(1, *ANA)],
            dim_date=make_calendar("2009-12-31", "2010-01-01"),
        )
        return loading.export_customer_report(spark, warehouse, tmp_path)

    export_path = tmp_path / "customer_report_csv"
    with stopped_after(0):
        export(make_line(day=20091231))
    assert not (export_path / "_SUCCESS").exists()
    export(make_line(day=20091231), make_line(day=20100101))
    assert sorted(export_path.rglob("year=*")) == [
        export_path / "year=2009",
        export_path / "year=2010",
    ]
    assert collect_rows(export(make_line(day=20100101, total="2"))) == [
        (2010, *ANA, 1, 1, 2)
    ]
    assert list(export_path.rglob("year=*")) == [export_path / "year=2010"]
    assert (export_path / "_SUCCESS").exists()
    assert_rows_equal(
        spark.read.csv(str(export_path), header=True).select("year", "amount"),
        [(2010, "2.00")],
    )


def test_summary_read_and_rebuild_prune_partitions_outside_period(spark, tmp_path):
    date_keys = (None, -1, 20091231, 20100101, 20100115, 20100201, 99991231)
    warehouse_path = append_parquet_files(
        tmp_path / "star",
        fact_sales=[make_line(day=key) for key in date_keys],
        dim_track=[(1, "Rock", "Alfa")],
        dim_customer=[],
        dim_billing_location=[],
    )
    loading.build_daily_summary(spark, warehouse_path, target=tmp_path)
    files = list((tmp_path / "daily_summary").rglob("*.parquet"))
    other_partition_files = [file for file in files if "month=201001" not in file.parts]
    corrupt_files(other_partition_files)

    def get_january_report():
        reports_df = loading.period_reports_from_summary(
            spark, warehouse_path, 20100101, 20100131, tmp_path
        )
        return reports_df.filter("report = 'genre'")

    assert_rows_equal(get_january_report(), [("genre", "Rock", 2, 2)])
    assert all(file.exists() for file in files)
    append_parquet_files(
        warehouse_path, fact_sales=[make_line(day=20100115, total="5")]
    )
    assert_rows_equal(get_january_report(), [("genre", "Rock", 3, 7)])
    assert all("corrupted" in file.read_text() for file in other_partition_files)


@pytest.mark.parametrize(
    "job",
    [
        loading.apply_invoice_revisions,
        loading.refresh_customer_report,
        loading.upsert_customers,
        loading.period_reports_from_summary,
        loading.sales_report_after_deliveries,
    ],
)
def test_rerun_after_source_append_matches_full_rebuild(spark, tmp_path, job):
    updated_ana = (101, "Ana", "Pérez", "Peru")
    sam = (100, "Sam", "Roe", "Chile")
    warehouse_path = append_parquet_files(
        tmp_path / "star",
        fact_sales=[make_line(1, 1), make_line(2, 2), make_line(3, 9)],
        dim_customer=[(1, *ANA), (2, *LUIS)],
        dim_track=[(1, "Rock", "Alfa")],
        dim_billing_location=[(1, "Spain")],
        dim_date=make_calendar("2010-06-15", "2010-06-15"),
        sales_feed=[(1, "a.csv", NOON, "8,1,1,20100615,1,1,1")],
        invoice_revisions=[make_revision(1, 1, total="5")],
        customer_updates=[(1, *updated_ana, NOON), (2, *sam, NOON)],
    )
    initial_rows = collect_rows(job(spark, warehouse_path, target=tmp_path / "kept"))
    new_lines = [
        make_line(invoice_id, key, total="100")
        for invoice_id, key in ((1, 1), (5, 2), (6, 3))
    ]
    append_parquet_files(
        warehouse_path, fact_sales=new_lines, dim_customer=[(3, *KIM), (4, *ANA)]
    )
    rebuilt_rows = collect_rows(job(spark, warehouse_path))
    assert set(rebuilt_rows) != set(initial_rows)
    assert_rows_equal(
        job(spark, warehouse_path, target=tmp_path / "kept"), rebuilt_rows
    )


def test_upsert_raises_when_source_key_conflicts_with_assigned_key(spark, tmp_path):
    def upsert(*customers):
        warehouse = make_warehouse(
            spark,
            dim_customer=customers,
            fact_sales=[],
            customer_updates=[(1, *LUIS, NOON)],
        )
        return loading.upsert_customers(spark, warehouse, tmp_path)

    assert_rows_equal(
        upsert((1, *ANA)), [(1, *ANA, "unchanged"), (2, *LUIS, "inserted")]
    )
    with pytest.raises(KeyConflictError, match="now uses the key 2"):
        upsert((1, *ANA), (2, *KIM))


def test_new_surrogate_keys_do_not_collide_with_extreme_existing_keys(spark):
    existing_keys = [-(2**63), 1, 2**62 - 1, 2**62, 2**63 - 1]
    warehouse = make_warehouse(
        spark,
        dim_customer=[],
        fact_sales=[make_line(customer=key) for key in existing_keys],
        customer_updates=[(1, *ANA, NOON), (2, *LUIS, NOON)],
    )
    assigned_keys = {
        row.customer_key for row in loading.upsert_customers(spark, warehouse).collect()
    }
    assert len(assigned_keys - {None, *existing_keys}) == 2
