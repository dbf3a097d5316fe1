"""Apply all pending deliveries to bring the star schema up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.feed import ACCEPTED
from starledger.operators.joins import materialize_distinct_keys, union_by_name
from starledger.plans.loading.calendar import extend_calendar
from starledger.plans.loading.customer_edits import upsert_customers
from starledger.plans.loading.feed import ingest_sales_feed
from starledger.plans.loading.revisions import apply_invoice_revisions
from starledger.plans.loading.tracks import repair_track_dimension
from starledger.plans.reports.all_time import sales_report_run
from starledger.sources.schema import SCHEMAS
from starledger.sources.scratch import Target, resolve_output_folder
from starledger.sources.warehouse import Source, Warehouse, open_warehouse


def load_deliveries(
    spark: SparkSession, source: Source, target: Target = None
) -> Warehouse:
    """Apply the feed, revisions and customer updates, then backfill the track and date dimensions.

    Each step is idempotent and writes to its own folder under ``target``, so a failed load can
    simply be rerun. The returned warehouse can be used as the source for any job.
    The source's ``invoice_revisions`` must hold the full history, not just the latest delivery.
    """
    warehouse = open_warehouse(spark, source).require(*SCHEMAS)
    folder = resolve_output_folder(spark, target, "deliveries")
    feed_lines = (
        ingest_sales_feed(spark, warehouse, f"{folder}/feed")
        .filter(F.col("status") == ACCEPTED)
        .join(
            materialize_distinct_keys(
                warehouse.table("invoice_revisions"), "invoice_id"
            ),
            "invoice_id",
            "anti",
        )
    )
    revised_fact = apply_invoice_revisions(spark, warehouse, f"{folder}/revisions")
    # Update the dimensions last so that they account for the keys on the new lines.
    updated_warehouse = warehouse.replace(
        fact_sales=union_by_name([revised_fact, feed_lines])
    )
    return updated_warehouse.replace(
        dim_customer=upsert_customers(spark, updated_warehouse, f"{folder}/customers"),
        dim_track=repair_track_dimension(spark, updated_warehouse, f"{folder}/tracks"),
        dim_date=extend_calendar(spark, updated_warehouse, target=f"{folder}/calendar"),
    )


def sales_report_after_deliveries(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Load every pending delivery, then run the four all-time reports on the result."""
    return sales_report_run(spark, load_deliveries(spark, source, target))
