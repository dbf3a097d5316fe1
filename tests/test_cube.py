"""Test that the sales cube counts invoices correctly while shuffling only narrow rows."""

from starledger.plans.sales import cube, sales_cube
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_calendar,
    make_line,
    make_warehouse,
)


def test_invoice_rows_are_shuffled_without_strings_or_measures(
    spark, messy_folder, monkeypatch
):
    original_totals_by = cube.totals_by
    shuffled_dfs = []

    def totals_by_spy(*args):
        shuffled_dfs.append(original_totals_by(*args))
        return shuffled_dfs[-1]

    monkeypatch.setattr(cube, "totals_by", totals_by_spy)
    assert_matches_sql(sales_cube, sales_cube(spark, messy_folder), messy_folder)
    (cells_df,) = shuffled_dfs
    assert "string" not in dict(cells_df.dtypes).values()
    measures_df = (
        cells_df.dropna(subset="invoice_id").select("units", "amount").distinct()
    )
    assert_rows_equal(measures_df, [(None, None)])


def test_label_variants_stay_distinct_and_nulls_form_one_group(spark):
    lines = [make_line(track=key) for key in (1, 1, 2, 3, 4, 9, None)]
    lines += [
        make_line(None, track=3, quantity=None),
        make_line(2, track=2, location=2, total=None),
    ]
    genres = [(1, "Rock"), (1, "Rock"), (2, "rock "), (3, ""), (4, None)]
    warehouse = make_warehouse(
        spark,
        fact_sales=lines,
        dim_date=make_calendar("2010-06-15", "2010-06-15"),
        dim_track=[(*row, None) for row in genres],
        dim_billing_location=[(1, "Spain"), (2, None)],
    )
    cells_df = sales_cube(spark, warehouse).filter(
        "NOT (all_years OR all_genres OR all_countries)"
    )
    expected = [
        ("Rock", "Spain", 1, 4, 4),
        ("rock ", "Spain", 1, 1, 1),
        ("rock ", None, 1, 1, None),
        ("", "Spain", 1, 1, 2),
        (None, "Spain", 1, 3, 3),
    ]
    assert_rows_equal(
        cells_df.select("genre_name", "country", "invoices", "units", "amount"),
        expected,
    )


def test_empty_input_produces_empty_cube(spark):
    tables = dict(fact_sales=[], dim_date=[], dim_track=[], dim_billing_location=[])
    assert_rows_equal(sales_cube(spark, make_warehouse(spark, **tables)), [])
