"""Store the fact table partitioned by calendar year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions import measures
from starledger.functions.periods import DEFAULT_YEAR, in_year
from starledger.sources.folders import PartitionedFolder
from starledger.sources.schema import FACT_COLUMNS
from starledger.sources.scratch import Target, resolve_output_folder
from starledger.sources.warehouse import Source, Warehouse, open_warehouse


def _sort_for_write(lines: DataFrame) -> DataFrame:
    """Sort each file by day so that date filters can also skip row groups within a year."""
    return lines.select(*FACT_COLUMNS, "year").sortWithinPartitions("year", "date_key")


def lines_with_year(warehouse: Warehouse) -> DataFrame:
    """Return every line with its calendar year, which is null for a null or unknown date key."""
    return warehouse.fact_sales.join(warehouse.dim_date, "date_key", "left")


def reload_year(
    warehouse: Warehouse, table: PartitionedFolder, year: int | None
) -> None:
    """Overwrite one year partition from the warehouse. ``None`` reloads the undated lines."""
    lines = (
        lines_with_year(warehouse)
        if year is None
        else warehouse.dated_lines(in_year(year))
    )
    year_lines = lines.filter(F.col("year").eqNullSafe(year))
    table.write(
        _sort_for_write(year_lines), replaces=lambda stored_year: stored_year == year
    )


def store_fact_by_year(
    spark: SparkSession,
    source: Source,
    year: int | None = DEFAULT_YEAR,
    target: Target = None,
) -> DataFrame:
    """Write the fact table partitioned by year, reload one year and return totals per year.

    The first run fully loads ``fact_sales`` under ``target`` as plain Parquet; later runs only
    reload ``year``. The write needs no shuffle, since each task writes its own file for each year
    in its input. Pass the table to ``Warehouse.with_fact_by_year`` to enable partition pruning in
    period reports.
    """
    warehouse = open_warehouse(spark, source)
    folder = resolve_output_folder(spark, target, "yearly-fact")
    table = PartitionedFolder(spark, f"{folder}/fact_sales", ["year"]).resume()
    if not table.exists():
        table.write(_sort_for_write(lines_with_year(warehouse)))
    reload_year(warehouse, table, year)
    return (
        table.read()
        .groupBy("year")
        .agg(
            measures.count_lines(),
            measures.count_distinct_invoices(),
            measures.units(),
            measures.amount(),
        )
    )
