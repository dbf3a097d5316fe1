"""Streaming jobs that monitor raw input feeds containing duplicate and out-of-order records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions import measures
from starledger.functions.feed import ACCEPTED, parse_records
from starledger.operators.totals import merge_subtotals
from starledger.sources.scratch import Target, resolve_output_folder
from starledger.streaming.live_table import (
    Folder,
    LiveTable,
    deduplicate_stream,
    read_stream,
)


class HourlyFeedTotals(LiveTable):
    """Sales feed record counts, rejection counts, units and amount per ``sent_at`` hour."""

    def __init__(self, feed_df: DataFrame, folder: Folder):
        # Build the hour from its components, because date_trunc would use the session time zone.
        parts = (
            extract("sent_at") for extract in (F.year, F.month, F.dayofmonth, F.hour)
        )
        parsed_df = parse_records(feed_df).select(
            "record_id",
            F.make_timestamp_ntz(*parts, F.lit(0), F.lit(0)).alias("hour_start"),
            (F.col("status") != ACCEPTED).alias("rejected"),
            "quantity",
            "line_total",
        )
        super().__init__(deduplicate_stream(parsed_df), folder, ["hour_start"])

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        hourly_df = batch_df.groupBy("hour_start").agg(
            F.count("*").alias("records"),
            F.count_if("rejected").alias("rejected"),
            measures.units(),
            measures.amount(),
        )
        self._accumulate(
            hourly_df, lambda df: merge_subtotals(df, "hour_start"), batch_id
        )


class RevisedInvoices(LiveTable):
    """Totals for each revised invoice at the highest revision received so far."""

    def __init__(self, revisions_df: DataFrame, folder: Folder):
        revision_lines_df = revisions_df.select(
            "invoice_id", "revision", "line_no", "voided", "quantity", "line_total"
        )
        is_active = ~F.col("voided")
        # A revision's totals are re-emitted as more rows arrive, so break ties by row count.
        latest = F.max(F.struct("revision", "rows", "lines", "units", "amount")).alias(
            "newest"
        )
        is_cancelled = (F.col("lines") == 0).alias("cancelled")
        invoices_df = (
            deduplicate_stream(revision_lines_df)
            .groupBy("invoice_id", "revision")
            .agg(
                F.count("*").alias("rows"),
                F.count_if(is_active).alias("lines"),
                F.sum(F.when(is_active, F.col("quantity"))).alias("units"),
                measures.amount(where=is_active),
            )
            .groupBy("invoice_id")
            .agg(latest)
            .select("invoice_id", "newest.*")
            .select("invoice_id", "revision", is_cancelled, "lines", "units", "amount")
        )
        super().__init__(invoices_df, folder, ["invoice_id"])


def stream_sales_feed(
    spark: SparkSession, source: Folder, target: Target = None
) -> DataFrame:
    """Incrementally update the hourly sales feed totals, deduplicating redelivered records."""
    feed_df = read_stream(spark, source, "sales_feed")
    return HourlyFeedTotals(
        feed_df, resolve_output_folder(spark, target, "feed-hours")
    ).catch_up()


def stream_invoice_revisions(
    spark: SparkSession, source: Folder, target: Target = None
) -> DataFrame:
    """Incrementally update the stored invoice totals with newly arrived revisions.

    A revision may span multiple micro-batches. A lower revision never replaces a higher one, and
    a higher revision can reinstate a cancelled invoice.
    """
    revisions_df = read_stream(spark, source, "invoice_revisions")
    return RevisedInvoices(
        revisions_df, resolve_output_folder(spark, target, "live-invoices")
    ).catch_up()
