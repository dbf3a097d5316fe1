"""Edge-case tests for column expressions. All names and records are synthetic."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starledger.functions.feed import parse_records
from starledger.functions.measures import round_money
from starledger.functions.periods import key_to_date
from starledger.functions.text import (
    case_insensitive_key,
    normalize_name,
    lower_and_trim,
)
from tests.support import assert_rows_equal, make_df


@pytest.fixture
def turkish_machine(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    yield
    locale.setDefault(original_locale)


def test_name_normalization_is_locale_independent(spark, turkish_machine):
    expected = [
        (" IÑIGO  RUIZ ", " iñigo  ruiz", "iñigo  ruiz", "inigo ruiz"),
        ("IÑIGO\t", "iñigo\t", "iñigo\t", "inigo"),
        (None, None, None, None),
    ]
    names_df = make_df(spark, [row[:1] for row in expected], "name string")
    result_df = names_df.select(
        "name",
        case_insensitive_key("name"),
        lower_and_trim("name"),
        normalize_name("name"),
    )
    assert_rows_equal(result_df, expected)


def test_round_money_rounds_half_away_from_zero(spark):
    cases = [
        ("2.0250", "2.03"),
        ("-2.0250", "-2.03"),
        ("0.0049", "0"),
        ("-0.0050", "-0.01"),
    ]
    expected = [tuple(map(Decimal, case)) for case in cases] + [(None, None)]
    totals_df = make_df(spark, [row[:1] for row in expected], "total decimal(28,4)")
    assert_rows_equal(totals_df.select("total", round_money("total")), expected)


def test_key_to_date_parses_only_valid_dates(spark):
    invalid_keys = [
        None,
        0,
        -20100615,
        20100230,
        21000229,
        20091301,
        20100600,
        2010061,
        201006150,
    ]
    expected = [
        (20000229, datetime.date(2000, 2, 29)),
        *((key, None) for key in invalid_keys),
    ]
    keys_df = make_df(spark, [row[:1] for row in expected], "key long")
    assert_rows_equal(keys_df.select("key", key_to_date(F.col("key"))), expected)


def test_parse_records_assigns_first_matching_status(spark):
    expected = [
        (" 007 ,,,,,-2,-1.5", "accepted", 7, Decimal("-1.5")),
        (",,,,,,", "accepted", None, None),
        (None, "empty", None, None),
        ("  ", "empty", None, None),
        ("\t", "field_count", None, None),
        ("x,2,3,4,5,6,7,", "field_count", None, None),
        ("1,2,3,4,5,6,7\n", "bad_value", None, None),
        ("1,2,3,4,5,6.0,7", "bad_value", None, None),
    ]
    parsed_df = parse_records(
        make_df(spark, [row[:1] for row in expected], "body string")
    )
    assert_rows_equal(
        parsed_df.select("body", "status", "invoice_id", "line_total"), expected
    )
