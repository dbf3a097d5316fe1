"""Sales reports published as SQL views."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.measures import round_money_sql
from starledger.operators.joins import union_by_name
from starledger.plans.reports.definitions import REPORTS, Report
from starledger.sources.warehouse import (
    Source,
    Warehouse,
    parse_catalog_schema,
    open_warehouse,
)


def publish_views(
    warehouse: Warehouse, reports: Iterable[Report] = REPORTS.values()
) -> list[str]:
    """Create or replace a temporary view for each report and return the view names.

    The views are not materialized. Every table is validated before the first view is replaced.
    """
    definitions = {report.view: report.run(warehouse) for report in reports}
    for view, df in definitions.items():
        df.createOrReplaceTempView(view)
    return list(definitions)


def publish_catalog_views(spark: SparkSession, schema: str) -> list[str]:
    """Create persistent views for the five reports in the catalog schema that holds the tables.

    Unlike temporary views, these are available to all catalog users and reflect newly loaded
    data. Returns the qualified view names.
    """
    dimensions = (report.dimension for report in REPORTS.values())
    Warehouse.from_catalog(spark, schema).require("fact_sales", *dimensions)
    for report in REPORTS.values():
        spark.sql(
            f"CREATE OR REPLACE VIEW {schema}.{report.view} AS {_build_view_sql(report, schema)}"
        )
    return [f"{schema}.{report.view}" for report in REPORTS.values()]


def _build_view_sql(report: Report, schema: str) -> str:
    group_cols = ", ".join(report.columns)
    grain = f"{report.key}, invoice_id" if report.counts_invoices else report.key
    invoice_count_sql = (
        "count(DISTINCT invoice_id) AS invoices," if report.counts_invoices else ""
    )
    return f"""
        SELECT {group_cols}, {invoice_count_sql}
               sum(totals.units) AS units, {round_money_sql("sum(totals.amount)")} AS amount
        FROM (
            SELECT {grain}, sum(quantity) AS units, sum(line_total) AS amount
            FROM {schema}.fact_sales
            GROUP BY {grain}
        ) AS totals
        JOIN {schema}.{report.dimension} USING ({report.key})
        GROUP BY {group_cols}
    """


def read_report_view(
    spark: SparkSession, source: Source, report: str = "artist"
) -> DataFrame:
    """Publish one report as a temporary view over this warehouse and read it back."""
    (view,) = publish_views(open_warehouse(spark, source), [REPORTS[report]])
    return spark.table(view)


def publish_report_views(
    spark: SparkSession, source: Source, persistent: bool = False
) -> DataFrame:
    """Publish the five reports as views and return each view's row count and grand totals.

    The views are temporary unless ``persistent`` is true, which requires a catalog source.
    """
    if not persistent:
        views = publish_views(open_warehouse(spark, source))
    elif schema := parse_catalog_schema(source):
        views = publish_catalog_views(spark, schema)
    else:
        raise ValueError("lasting views need a source of the form catalog:<schema>")
    return union_by_name(
        spark.table(view).agg(
            F.lit(view).alias("view_name"),
            F.count("*").alias("row_count"),
            F.sum("units").alias("units"),
            F.sum("amount").alias("amount"),
        )
        for view in views
    )
