"""Export reports to downstream systems."""

from pyspark.sql import DataFrame, SparkSession

from starledger.plans.reports.definitions import CUSTOMER
from starledger.sources.folders import CsvFolder
from starledger.sources.scratch import Target, resolve_output_folder
from starledger.sources.warehouse import Source, open_warehouse


def export_customer_report(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Export the yearly customer report as CSV, and return it as read back from the files.

    Writes standard CSV files to ``customer_report_csv`` under ``target``, partitioned by year.
    A rerun overwrites all partitions. A ``_SUCCESS`` marker indicates a complete export.
    """
    warehouse = open_warehouse(spark, source)
    folder = resolve_output_folder(spark, target, "export")
    export = CsvFolder(spark, f"{folder}/customer_report_csv", ["year"])
    export.write(
        CUSTOMER.present(CUSTOMER.unrounded(warehouse, warehouse.dated_lines(), "year"))
    )
    return export.read()
