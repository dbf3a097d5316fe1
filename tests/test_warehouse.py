"""Tests for opening a warehouse from a folder or catalog and validating its schema."""

from decimal import Decimal

import pytest

from starledger import SchemaError, Warehouse
from starledger.plans import quality, reports
from starledger.sources.schema import STAR_TABLES
from starledger.sources.warehouse import table_path
from tests.support import (
    assert_rows_equal,
    append_parquet_files,
    make_df,
    make_line,
    make_warehouse,
)


@pytest.fixture(scope="module")
def catalog_schema(spark, messy_folder):
    spark.sql("CREATE DATABASE dw")
    for table in STAR_TABLES:
        spark.catalog.createTable(f"dw.{table}", table_path(messy_folder, table))
    return "dw"


def test_missing_table_raises_before_any_report_is_written(spark, tmp_path):
    folder = append_parquet_files(
        tmp_path / "star", fact_sales=[make_line()], dim_customer=[]
    )
    with pytest.raises(SchemaError, match="table dim_track is missing"):
        reports.sales_report_run(spark, folder, tmp_path / "reports")
    assert not (tmp_path / "reports").exists()


def test_schema_error_lists_all_missing_or_mistyped_columns(spark):
    warehouse = Warehouse.from_frames(
        dim_track=make_df(spark, [], "track_key string, x int")
    )
    error_pattern = "dim_track: column track_key is string, expected bigint; .* genre_name is missing"
    with pytest.raises(SchemaError, match=error_pattern):
        warehouse.require("dim_track")


def test_key_types_are_widened_and_extra_columns_dropped(spark):
    df = make_df(
        spark,
        [("note", "Peru", 1)],
        "x string, country string, billing_location_key int",
    )
    locations_df = Warehouse.from_frames(dim_billing_location=df).dim_billing_location
    assert locations_df.dtypes == [
        ("billing_location_key", "bigint"),
        ("country", "string"),
    ]


def test_database_style_columns_are_accepted_unless_cast_is_lossy(spark):
    def load_fact(decimal_type):
        keys_ddl = "InvoiceId int, CustomerKey int, TrackKey int, DateKey int, BillingLocationKey int"
        df = make_df(
            spark,
            [make_line()],
            f"{keys_ddl}, Quantity smallint, LineTotal {decimal_type}",
        )
        return Warehouse.from_frames(fact_sales=df).fact_sales

    assert load_fact("decimal(10,2)").dtypes == make_df(spark, [], "fact_sales").dtypes
    assert_rows_equal(load_fact("decimal(10,2)"), [make_line()])
    for incompatible_type in ("decimal(18,2)", "decimal(12,6)"):
        with pytest.raises(SchemaError, match="column line_total"):
            load_fact(incompatible_type)


def test_load_check_profiles_empty_tables(spark):
    warehouse = make_warehouse(spark, **{table: [] for table in STAR_TABLES})
    profile = quality.warehouse_load_check(spark, warehouse).drop(
        "table_name", "column_name"
    )
    assert_rows_equal(profile, [(0, 0, 0, None)] * 20)


def test_amounts_are_exact_at_every_magnitude(spark):
    amounts_by_invoice = [
        ["9.9999", "10", "10.0001", "-10", "-9.9999", "-0.0001", "-1234.5678"],
        ["99999999999999.9999"] * 200,
        ["-99999999999999.9999", "0.0001", None],
    ]
    lines = [
        make_line(key, total=amount)
        for key, amounts in enumerate(amounts_by_invoice)
        for amount in amounts
    ]
    expected = [
        (key, sum(map(Decimal, filter(None, amounts))))
        for key, amounts in enumerate(amounts_by_invoice)
    ]
    warehouse = make_warehouse(spark, fact_sales=[*lines, make_line(9, total=None)])
    totals_df = quality.invoice_totals(spark, warehouse).select("invoice_id", "amount")
    assert_rows_equal(totals_df, [*expected, (9, None)])
