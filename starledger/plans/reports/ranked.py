"""Full report views ranked by descending amount, with a consecutive ``position`` column."""

from pyspark.sql import DataFrame, SparkSession

from starledger.operators.ranking import ranking_order, with_position
from starledger.plans.reports.definitions import (
    ARTIST,
    BILLING_COUNTRY,
    CUSTOMER,
    CUSTOMER_COUNTRY,
    GENRE,
    Report,
)
from starledger.plans.reports.views import read_report_view
from starledger.sources.warehouse import Source


def _rank_report(spark: SparkSession, source: Source, report: Report) -> DataFrame:
    df = read_report_view(spark, source, report.name)
    return with_position(df, ranking_order("amount", *report.columns))


def customers_ranked(spark: SparkSession, source: Source) -> DataFrame:
    """Rank customers by all-time amount, highest first."""
    return _rank_report(spark, source, CUSTOMER)


def genres_ranked(spark: SparkSession, source: Source) -> DataFrame:
    """Rank genres by all-time amount, highest first."""
    return _rank_report(spark, source, GENRE)


def artists_ranked(spark: SparkSession, source: Source) -> DataFrame:
    """Rank artists by all-time amount, highest first."""
    return _rank_report(spark, source, ARTIST)


def customer_countries_ranked(spark: SparkSession, source: Source) -> DataFrame:
    """Rank customer home countries by all-time amount, highest first."""
    return _rank_report(spark, source, CUSTOMER_COUNTRY)


def billing_countries_ranked(spark: SparkSession, source: Source) -> DataFrame:
    """Rank billing countries by all-time amount, highest first."""
    return _rank_report(spark, source, BILLING_COUNTRY)
