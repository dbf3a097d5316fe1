"""Sales cube by year, genre and billing country, with all subtotals."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions.measures import exact_sum
from starledger.operators.joins import materialize_lookup
from starledger.operators.pairs import with_item_ids
from starledger.operators.sizing import bounded_tasks
from starledger.operators.totals import totals_by
from starledger.plans.reports.definitions import BILLING_COUNTRY, GENRE, Report
from starledger.session import configured
from starledger.sources.scratch import materialize
from starledger.sources.warehouse import Source, Warehouse, open_warehouse

# Maps each cube dimension to the flag column that marks rows aggregated over it.
_CUBE_DIMENSIONS = {
    "year": "all_years",
    "genre_name": "all_genres",
    "country": "all_countries",
}
# Spark coalesces partitions by byte size, which would give a task too many narrow rows to sort.
_NARROW_ROW_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "5m"}


@dataclass(frozen=True, kw_only=True)
class _NumberedReport(Report):
    """A report with labels encoded as their ``item`` id in ``numbers``. Nulls are preserved."""

    numbers: DataFrame

    def members(self, warehouse: Warehouse) -> DataFrame:
        encoded = super().members(warehouse).join(self.numbers, self.label, "left")
        return materialize_lookup(
            encoded.select(self.key, F.col("item").alias(self.label))
        )


def _split_measures_and_invoices(lines: DataFrame) -> DataFrame:
    """Explode each line into a measure row (null invoice id) and an invoice row (null measures)."""
    is_measure_row = F.col("is_summed")
    return lines.withColumn("is_summed", F.explode(F.lit([True, False]))).withColumns(
        {
            "invoice_id": F.when(~is_measure_row, F.col("invoice_id")),
            "quantity": F.when(is_measure_row, F.col("quantity")),
            "line_total": F.when(is_measure_row, F.col("line_total")),
        }
    )


def _first_cell_flags() -> dict[int, Column]:
    """Build a flag per ``grouping_id`` that marks an invoice's first cell in each group.

    Every subset of the three dimensions is a prefix of one of their rotations, so three sorts
    cover all grouping sets.
    """
    dimensions, flags = list(_CUBE_DIMENSIONS), {}
    for start in range(len(dimensions)):
        sort_cols = dimensions[start:] + dimensions[:start]
        window = Window.partitionBy("invoice_id", "lane").orderBy(*sort_cols)
        grouping_id = 2 ** len(dimensions) - 1
        is_first = F.row_number().over(window) == 1
        flags.setdefault(grouping_id, is_first)
        for dimension in sort_cols:
            grouping_id -= 2 ** (len(dimensions) - 1 - dimensions.index(dimension))
            is_first = is_first | ~F.lag(dimension).over(window).eqNullSafe(
                F.col(dimension)
            )
            flags.setdefault(grouping_id, is_first)
    return dict(sorted(flags.items()))


def sales_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build a sales cube over year, genre and billing country, with exact invoice counts.

    Lines with an unmatched key are kept with that attribute null; the ``all_*`` flags distinguish
    these nulls from subtotals. A distinct count under ``cube`` would shuffle every line eight
    times. Instead, each invoice is counted in only one of its cells per group, which makes the
    counts additive, and only the small table of cell totals is cubed.

    Selecting that cell needs only the invoice id and the cube dimensions, so genres and countries
    are encoded as numeric ids and the measures are pre-aggregated per cell before the invoices
    are shuffled.
    """
    warehouse = open_warehouse(spark, source)
    lines = warehouse.fact_sales.join(warehouse.dim_date, "date_key", "left")
    # Low-cardinality columns compress better when adjacent.
    lines = lines.select(
        "track_key",
        "billing_location_key",
        "invoice_id",
        "year",
        "quantity",
        "line_total",
    )
    invoice_indicators = {
        f"invoices_{grouping_id}": (is_first & F.col("invoice_id").isNotNull()).cast(
            "long"
        )
        for grouping_id, is_first in _first_cell_flags().items()
    }
    agg_exprs = [F.sum(name).alias(name) for name in (*invoice_indicators, "units")]
    agg_exprs.append(exact_sum("amount").alias("amount"))
    label_lookups = {}
    with bounded_tasks(warehouse.fact_sales), configured(spark, _NARROW_ROW_SETTINGS):
        # Join the billing location last: an invoice's lines share it, so they end up in the same
        # partition and are combined by partial aggregation.
        for report in (GENRE, BILLING_COUNTRY):
            label_ids = with_item_ids(
                report.members(warehouse).select(report.label).distinct()
            )
            encoded_report = _NumberedReport(**asdict(report), numbers=label_ids)
            lines = encoded_report.attach(warehouse, lines, "left")
            label_lookups[report.label] = label_ids
        cells = totals_by(
            _split_measures_and_invoices(lines),
            "invoice_id",
            "year",
            "country",
            "genre_name",
        )
        # Rows with a null invoice id do not affect invoice counts, so salt them to avoid skew.
        cells = cells.withColumn(
            "lane", F.when(F.isnull("invoice_id"), F.hash(*_CUBE_DIMENSIONS))
        )
        cells = materialize(
            cells.withColumns(invoice_indicators)
            .groupBy(*_CUBE_DIMENSIONS)
            .agg(*agg_exprs)
        )
    for dimension, label_ids in label_lookups.items():
        cells = (
            cells.withColumnRenamed(dimension, "item")
            .join(label_ids, "item", "left")
            .drop("item")
        )
    subtotals = cells.cube(*_CUBE_DIMENSIONS).agg(
        *agg_exprs,
        *(
            (F.grouping(dimension) == 1).alias(flag)
            for dimension, flag in _CUBE_DIMENSIONS.items()
        ),
        F.grouping_id().cast("int").alias("level"),
    )
    invoice_count = F.array(*invoice_indicators)[F.col("level")].alias("invoices")
    return subtotals.select(
        *_CUBE_DIMENSIONS.values(), *_CUBE_DIMENSIONS, invoice_count, "units", "amount"
    )
