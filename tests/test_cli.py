"""Test the command-line interface."""

import pytest

from starledger.cli import main
from starledger.jobs import JOBS
from tests.support import (
    assert_rows_equal,
    make_calendar,
    append_parquet_files,
    make_line,
)


@pytest.fixture
def folder(spark, tmp_path):
    return append_parquet_files(
        tmp_path / "star",
        fact_sales=[
            make_line(day=20101231, total="2"),
            make_line(day=20110101, total="3"),
        ],
        dim_track=[(1, "Rock", "Alfa")],
        dim_date=make_calendar("2010-12-31", "2011-01-01"),
    )


def test_runs_job_with_options_and_writes_output(spark, folder, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        ["genre_sales_in_year", str(folder), "--year", "2011", "--output", output_path]
    )
    assert_rows_equal(spark.read.parquet(output_path), [("Rock", 3)])


def test_prints_result_when_output_is_omitted(folder, capsys):
    main(["sales_by_genre", str(folder)])
    assert "5.00" in capsys.readouterr().out


def test_missing_table_exits_with_error(folder, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["sales_by_customer", str(folder)])
    assert "table dim_customer is missing" in capsys.readouterr().err


def test_ambiguous_id_exits_with_error_unless_excluded(folder, capsys):
    # These customers are synthetic test data.
    append_parquet_files(
        folder, dim_customer=[(1, 101, "Ana", None, None), (2, 101, "Ana", None, None)]
    )
    with pytest.raises(SystemExit, match="1"):
        main(["customers_active_in_period", str(folder)])
    assert "held by several rows" in capsys.readouterr().err
    main(["customers_active_in_period", str(folder), "--set-aside-ambiguous"])
    assert "position" in capsys.readouterr().out


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
