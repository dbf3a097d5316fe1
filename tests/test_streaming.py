"""Tests that streaming jobs match batch results despite out-of-order input and restarts."""

import datetime
from pathlib import Path

import pytest

from starledger import SchemaError, Warehouse, streaming
from starledger.sources.tables import StoredTable
from starledger.streaming.live_table import read_stream
from starledger.streaming.sales import ArtistLeaderboard
from tests.support import (
    assert_rows_equal,
    corrupt_files,
    append_parquet_files,
    make_df,
    make_line,
    stopped_after,
)

STREAMED_TABLES = {
    "stream_artist_leaderboard": "fact_sales",
    "stream_sales_by_customer": "fact_sales",
    "stream_daily_billing_country_sales": "fact_sales",
    "stream_sales_feed": "sales_feed",
    "stream_invoice_revisions": "invoice_revisions",
}


def test_refund_promotes_next_artist_on_running_leaderboard(spark, configure, tmp_path):
    configure({"spark.sql.shuffle.partitions": "2"})
    sales = [make_line(track=1, total="5"), make_line(track=2, total="3")]
    tracks = [(1, "Rock", "Alfa"), (2, "Rock", "Beta")]
    folder = append_parquet_files(tmp_path / "star", fact_sales=sales, dim_track=tracks)
    sales_stream = read_stream(spark, folder, "fact_sales")
    leaderboard = ArtistLeaderboard(
        sales_stream, Warehouse.from_folder(spark, folder), tmp_path / "live", 1
    )
    query = leaderboard.start()
    try:
        query.processAllAvailable()
        assert_rows_equal(leaderboard.read(), [(1, "Alfa", 1, 5)])
        append_parquet_files(
            folder, fact_sales=[make_line(track=1, quantity=-1, total="-4")]
        )
        query.processAllAvailable()
        assert_rows_equal(leaderboard.read(), [(1, "Beta", 1, 3)])
    finally:
        query.stop()


def test_customer_report_recovers_from_failure_before_commit(
    spark, configure, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "2"})
    # Synthetic customer data.
    customer = (101, "Ana", None, "Spain")
    target = tmp_path / "live"
    hot_key_lines = [make_line(1, 1)] * 20_000
    folder = append_parquet_files(
        tmp_path / "star",
        fact_sales=hot_key_lines,
        dim_customer=[(1, *customer), (2, *customer)],
    )
    with stopped_after(0):
        streaming.stream_sales_by_customer(spark, folder, target)
    streaming.stream_sales_by_customer(spark, folder, target)
    append_parquet_files(
        folder, fact_sales=[make_line(1, 2), make_line(None, 1), make_line(2, 1)]
    )
    report = streaming.stream_sales_by_customer(spark, folder, target)
    assert_rows_equal(report, [(*customer, 2, 20_003, 20_003)])
    assert any(target.rglob("*.changelog")), "state should be kept in RocksDB"


def test_leaderboard_recovers_from_failure_between_commits(spark, tmp_path):
    tracks = [(1, "Rock", "Alfa"), (2, "Rock", "Beta"), (3, "Rock", "Gamma")]
    folder = append_parquet_files(tmp_path / "star", fact_sales=[], dim_track=tracks)
    sales_stream = read_stream(spark, folder, "fact_sales")
    leaderboard = ArtistLeaderboard(
        sales_stream, Warehouse.from_folder(spark, folder), tmp_path / "live", 2
    )
    leaderboard.apply_batch(
        make_df(spark, [make_line(track=n, total=n) for n in (1, 2, 3)], "fact_sales"),
        0,
    )
    second_batch_df = make_df(spark, [make_line(track=1, total="1.5")], "fact_sales")
    with stopped_after(1):
        leaderboard.apply_batch(second_batch_df, 1)
    leaderboard.apply_batch(second_batch_df, 1)
    assert_rows_equal(leaderboard.read(), [(1, "Gamma", 1, 3), (2, "Alfa", 2, 2.5)])


@pytest.mark.parametrize(
    "name", ["stream_sales_by_customer", "stream_invoice_revisions"]
)
def test_single_row_batch_does_not_read_or_rewrite_target_table(
    spark, configure, tmp_path, name
):
    def make_source_rows(invoice_ids, line_no):
        timestamp = datetime.datetime(2013, 1, 1)
        return {
            "fact_sales": [make_line(n, n) for n in invoice_ids],
            "invoice_revisions": [
                (n, 1, line_no, timestamp, False, *make_line()[1:]) for n in invoice_ids
            ],
        }

    configure({"spark.sql.shuffle.partitions": "2"})
    job = getattr(streaming, name)
    target = tmp_path / "live"
    customers = [(key, key, None, None, None) for key in range(500)]
    folder = append_parquet_files(
        tmp_path / "star", dim_customer=customers, **make_source_rows(range(500), 1)
    )
    job(spark, folder, target)
    corrupt_files(target.rglob("*.parquet"))
    job(spark, append_parquet_files(folder, **make_source_rows([7], 2)), target)
    _, upserts_path, _ = StoredTable(spark, target / "table").live_folders()
    assert_rows_equal(
        spark.read.parquet(upserts_path).select("units", "amount"), [(2, 2)]
    )


def test_single_row_batch_skips_unrelated_track_row_groups(spark, tmp_path):
    folder = tmp_path / "star"
    target = tmp_path / "live"
    for start in (0, 1000):
        append_parquet_files(
            folder,
            dim_track=[(n, "Rock", f"Artist {n}") for n in range(start, start + 1000)],
        )
    append_parquet_files(
        folder, fact_sales=[make_line(track=n, total=n) for n in range(2000)]
    )
    streaming.stream_artist_leaderboard(spark, folder, 2, target)

    # Deliberately zero out the second file's row data, leaving its footer statistics intact.
    second_file = Path(folder, "dim_track.parquet", "part-1.parquet")
    content = second_file.read_bytes()
    footer_size = int.from_bytes(content[-8:-4], "little") + 8
    second_file.write_bytes(
        content[:4].ljust(len(content) - footer_size, b"\0") + content[-footer_size:]
    )
    append_parquet_files(folder, fact_sales=[make_line(track=5, total="3000")])
    leaderboard_df = streaming.stream_artist_leaderboard(spark, folder, 2, target)
    assert_rows_equal(
        leaderboard_df, [(1, "Artist 5", 2, 3005), (2, "Artist 1999", 1, 1999)]
    )
    _, upserts_path, _ = StoredTable(spark, target / "table").live_folders()
    assert spark.read.parquet(upserts_path).count() == 1


def test_stream_reads_database_style_columns(spark, tmp_path):
    keys_ddl = "InvoiceId int, CustomerKey int, TrackKey int, DateKey int, BillingLocationKey int"
    fact_df = make_df(
        spark,
        [make_line(total="2.5")],
        f"{keys_ddl}, Quantity smallint, LineTotal decimal(9,2)",
    )
    fact_df.write.parquet(str(tmp_path / "fact_sales.parquet"))
    append_parquet_files(tmp_path, dim_track=[(1, "Rock", "Alfa")])
    assert_rows_equal(
        streaming.stream_artist_leaderboard(spark, tmp_path), [(1, "Alfa", 1, 2.5)]
    )


def test_stream_fails_fast_on_missing_table(spark, tmp_path):
    with pytest.raises(SchemaError, match="table sales_feed is missing"):
        streaming.stream_sales_feed(spark, tmp_path)
