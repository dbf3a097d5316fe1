"""Apply restated, cancelled and late-arriving invoices to the fact table and customer report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.measures import zero_if_null
from starledger.operators.joins import (
    materialize_distinct_keys,
    null_safe_join,
    union_by_name,
)
from starledger.operators.totals import totals_by
from starledger.plans.reports.definitions import CUSTOMER
from starledger.sources.schema import FACT_COLUMNS
from starledger.sources.scratch import Target, materialize, resolve_output_folder
from starledger.sources.stamps import checksum, fingerprint_tables
from starledger.sources.tables import KeyedTable
from starledger.sources.warehouse import Source, Warehouse, open_warehouse

# A cancelled invoice keeps its voided row as a tombstone, so an older revision cannot restore it.
_STORED_COLUMNS = (*FACT_COLUMNS, "revision", "line_no", "voided")


def _get_latest_revision_numbers(revisions: DataFrame) -> DataFrame:
    return materialize(
        revisions.groupBy("invoice_id").agg(F.max("revision").alias("revision"))
    )


def _select_revision_rows(revisions: DataFrame, revision_keys: DataFrame) -> DataFrame:
    rows = revisions.join(revision_keys, ["invoice_id", "revision"], "semi")
    return rows.select(*_STORED_COLUMNS).distinct()


def merge_revisions(fact: KeyedTable, revisions: DataFrame) -> None:
    """Upsert the latest revision of each incoming invoice into the fact table in one commit.

    Incoming revisions are compared with stored ones, so deliveries may be duplicated, arrive out
    of order or each contain only part of a revision.
    """
    incoming_ids = materialize_distinct_keys(revisions, "invoice_id")
    stored_revisions = (
        fact.read()
        .filter(F.col("revision").isNotNull())
        .join(incoming_ids, "invoice_id", "semi")
    )
    all_revisions = union_by_name(
        [revisions.select(*_STORED_COLUMNS), stored_revisions]
    )
    fact.merge(
        _select_revision_rows(
            all_revisions, _get_latest_revision_numbers(all_revisions)
        )
    )


def _copy_fact(fact: KeyedTable, lines: DataFrame, fingerprint: str) -> None:
    """Overwrite the table with ``lines``, preserving invoices that have a stored revision."""
    null_int = F.lit(None).cast("int")
    rows = lines.withColumns(
        {"revision": null_int, "line_no": null_int, "voided": F.lit(False)}
    )
    if fact.exists():
        revised_rows = materialize(fact.read().filter(F.col("revision").isNotNull()))
        rows = union_by_name(
            [
                rows.join(
                    materialize_distinct_keys(revised_rows, "invoice_id"),
                    "invoice_id",
                    "anti",
                ),
                revised_rows,
            ]
        )
    fact.write(rows, basis=fingerprint)


def apply_invoice_revisions(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Merge restated, cancelled and late-arriving invoices into a fact table copy and return it.

    The first run copies the fact table to ``fact_sales`` under ``target``; a merge writes only the
    revised invoices. If the source fact table has changed, it is copied again and previously
    merged revisions are preserved. ``revision`` is null on lines that were never revised.
    """
    warehouse = open_warehouse(spark, source).require("fact_sales", "invoice_revisions")
    folder = resolve_output_folder(spark, target, "revised-fact")
    fact = KeyedTable(spark, f"{folder}/fact_sales", ["invoice_id"])
    if not fact.is_based_on(fingerprint := fingerprint_tables(warehouse.fact_sales)):
        _copy_fact(fact, warehouse.fact_sales, fingerprint)
    merge_revisions(fact, warehouse.table("invoice_revisions"))
    return fact.read().filter(~F.col("voided")).select(*FACT_COLUMNS, "revision")


def _apply_revisions(warehouse: Warehouse) -> Warehouse:
    """Return a view of the warehouse with all revisions applied."""
    revisions = warehouse.table("invoice_revisions")
    latest_revisions = _get_latest_revision_numbers(revisions)
    unrevised_lines = warehouse.fact_sales.join(latest_revisions, "invoice_id", "anti")
    restated_lines = (
        _select_revision_rows(revisions, latest_revisions)
        .filter(~F.col("voided"))
        .select(*FACT_COLUMNS)
    )
    return warehouse.replace(
        fact_sales=union_by_name([unrevised_lines, restated_lines])
    )


def _compute_customer_checksums(warehouse: Warehouse) -> DataFrame:
    """Compute a ``checksum`` of the source lines for each row of the customer report.

    The checksum is additive, so it is much cheaper than the report's distinct invoice counts.
    """
    return (
        warehouse.fact_sales.groupBy("customer_key")
        .agg(checksum("invoice_id", "quantity", "line_total"))
        .join(warehouse.dim_customer, "customer_key")
        .groupBy(*CUSTOMER.columns)
        .agg(F.sum("checksum").alias("checksum"))
    )


def refresh_changed_customers(report: KeyedTable, warehouse: Warehouse) -> None:
    """Recompute the stored report rows whose source lines have changed.

    Distinct invoice counts cannot be updated from deltas, so each changed row is rebuilt from all
    lines of all its customer keys. Unchanged rows are neither recomputed nor rewritten.
    """
    checksums = materialize(_compute_customer_checksums(warehouse))
    checksum_counts = (
        union_by_name([checksums, report.read().select(checksums.columns)])
        .groupBy(checksums.columns)
        .count()
    )
    changed_keys = materialize_distinct_keys(
        checksum_counts.filter(F.col("count") == 1), *CUSTOMER.columns
    )
    changed_customers = materialize(
        null_safe_join(warehouse.dim_customer, changed_keys, CUSTOMER.columns, "semi")
    )
    lines = warehouse.fact_sales.join(changed_customers, "customer_key", "semi")
    rows = CUSTOMER.run(
        warehouse.replace(fact_sales=lines, dim_customer=changed_customers)
    )
    report.merge(null_safe_join(rows, checksums, CUSTOMER.columns), delete=changed_keys)


def refresh_customer_report(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Incrementally refresh the stored customer report with all invoice revisions and return it.

    The first run stores the unrevised report as ``customer_report`` under ``target``. Every run
    then rewrites the customers whose lines have changed through a revision or an update to the
    fact or dimension table. Customers with no remaining lines are deleted.
    """
    warehouse = open_warehouse(spark, source)
    warehouse.require("fact_sales", "dim_customer", "invoice_revisions")
    folder = resolve_output_folder(spark, target, "customer-report")
    report = KeyedTable(spark, f"{folder}/customer_report", CUSTOMER.columns)
    if not report.exists():
        initial_report = CUSTOMER.run(warehouse)
        report.write(
            null_safe_join(
                initial_report, _compute_customer_checksums(warehouse), CUSTOMER.columns
            )
        )
    refresh_changed_customers(report, _apply_revisions(warehouse))
    return report.read().drop("checksum")


def revision_impact_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Compute how pending revisions would change each year's amount, without merging them.

    A restatement can affect a year whose figures are already published. Undated lines are grouped
    under a null year, and an invoice that moves between years counts in both.
    """
    warehouse = open_warehouse(spark, source)
    revisions = warehouse.table("invoice_revisions")
    latest_revisions = _get_latest_revision_numbers(revisions)
    removed = warehouse.fact_sales.join(latest_revisions, "invoice_id", "semi")
    added = _select_revision_rows(revisions, latest_revisions).filter(~F.col("voided"))
    lines = union_by_name([removed, added]).join(warehouse.dim_date, "date_key", "left")
    is_new = F.col("revision").isNotNull()
    return (
        totals_by(lines, "year", "invoice_id", "revision")
        .groupBy("year")
        .agg(
            F.count_distinct("invoice_id").alias("invoices"),
            zero_if_null(F.sum(F.when(~is_new, F.col("amount")))).alias(
                "removed_amount"
            ),
            zero_if_null(F.sum(F.when(is_new, F.col("amount")))).alias("added_amount"),
        )
        .withColumn(
            "change", zero_if_null(F.col("added_amount") - F.col("removed_amount"))
        )
    )
