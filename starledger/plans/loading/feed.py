"""Ingest the text feed of new invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.feed import ACCEPTED, parse_records
from starledger.operators.joins import union_by_name
from starledger.sources.schema import FACT_COLUMNS
from starledger.sources.scratch import Target, materialize, resolve_output_folder
from starledger.sources.tables import StoredTable
from starledger.sources.warehouse import Source, open_warehouse


def load_records(
    records: DataFrame, sales: StoredTable, quarantine: StoredTable
) -> None:
    """Append new records to ``sales`` if they are valid, or to ``quarantine`` otherwise.

    Records already in either table are skipped, so if a run fails between the two appends, the
    next run completes the load.
    """
    new_records = records.select("record_id", "file_name", "body").distinct()
    loaded_ids = [
        table.read().select("record_id")
        for table in (sales, quarantine)
        if table.exists()
    ]
    if loaded_ids:
        new_records = new_records.join(union_by_name(loaded_ids), "record_id", "anti")
    parsed = materialize(parse_records(new_records))
    is_accepted = F.col("status") == ACCEPTED
    sales.append(parsed.filter(is_accepted).select("record_id", *FACT_COLUMNS))
    quarantine.append(
        parsed.filter(~is_accepted).select(
            "record_id", "file_name", "body", F.col("status").alias("reason")
        )
    )


def ingest_sales_feed(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Load each feed record exactly once, and quarantine those that fail to parse.

    Appends to ``sales`` and ``quarantine`` under ``target`` and returns every stored record with
    its status and, if it was accepted, its values.
    """
    folder = resolve_output_folder(spark, target, "sales-feed")
    sales = StoredTable(spark, f"{folder}/sales")
    quarantine = StoredTable(spark, f"{folder}/quarantine")
    load_records(open_warehouse(spark, source).table("sales_feed"), sales, quarantine)
    return union_by_name(
        [
            sales.read().select(
                "record_id", F.lit(ACCEPTED).alias("status"), *FACT_COLUMNS
            ),
            quarantine.read().select("record_id", F.col("reason").alias("status")),
        ]
    )
