"""Definitions and aggregation logic for the five standard sales reports."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.measures import round_money
from starledger.operators.joins import union_by_name
from starledger.operators.totals import (
    roll_up,
    totals_by,
    totals_with_invoices,
    weighted_join,
)
from starledger.sources.schema import DIMENSION_KEYS, PROFILE_COLUMNS
from starledger.sources.scratch import materialize
from starledger.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Report:
    """A sales report grouped by attributes of one dimension.

    A report joins no other dimension, so a line with an unknown customer still counts by genre.
    Lines with a null or unmatched key are dropped, and duplicate dimension keys cause fan-out.
    Strings are compared exactly, and nulls form their own group.
    """

    name: str
    dimension: str
    columns: tuple[str, ...]
    # The business id column in ``columns``. Set only for reports that count invoices.
    identifier: str | None = None

    @property
    def key(self) -> str:
        """The surrogate key that joins the fact table to the report's dimension."""
        return DIMENSION_KEYS[self.dimension]

    @property
    def counts_invoices(self) -> bool:
        """Whether the report includes an invoice count."""
        return self.identifier is not None

    @property
    def label(self) -> str:
        """The name of the genre, artist or country column."""
        return self.columns[-1]

    @property
    def view(self) -> str:
        """The name of the report's SQL view."""
        return f"vw_sales_by_{self.name}"

    def members(self, warehouse: Warehouse) -> DataFrame:
        """Select the key and the report's grouping columns from the dimension table."""
        return warehouse.table(self.dimension).select(self.key, *self.columns)

    def attach(
        self, warehouse: Warehouse, df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join the report's columns onto lines or subtotals, for ``totals_by`` or ``roll_up``."""
        return weighted_join(df, self.members(warehouse), self.key, how)

    def totals(
        self, warehouse: Warehouse, lines: DataFrame, *extra_group_cols: str
    ) -> DataFrame:
        """Compute unrounded totals of ``lines`` by the report columns and ``extra_group_cols``."""
        key_totals = totals_by(lines, self.key, *extra_group_cols)
        if extra_group_cols:
            return roll_up(
                self.attach(warehouse, key_totals), *extra_group_cols, *self.columns
            )
        # With one row per key, a plain join returns no more rows than the dimension has.
        return roll_up(
            key_totals.join(self.members(warehouse), self.key), *self.columns
        )

    def fine_totals(
        self, warehouse: Warehouse, lines: DataFrame, *extra_group_cols: str
    ) -> DataFrame:
        """Like :meth:`totals`, for fine-grained groupings in which keys rarely repeat.

        Pre-aggregating would only add a shuffle, so the lines are joined directly and adaptive
        query execution handles skewed keys.
        """
        return totals_by(
            self.attach(warehouse, lines), *extra_group_cols, *self.columns
        )

    def unrounded(
        self, warehouse: Warehouse, lines: DataFrame, *extra_group_cols: str
    ) -> DataFrame:
        """Like :meth:`totals`, with an exact invoice count if the report includes one."""
        if not self.counts_invoices:
            return self.totals(warehouse, lines, *extra_group_cols)
        members = self.members(warehouse)
        group_cols = [*extra_group_cols, *self.columns]
        return totals_with_invoices(
            lines, members, self.key, self.identifier, group_cols
        )

    def present(self, totals: DataFrame) -> DataFrame:
        """Format unrounded totals as report rows, rounding each amount once."""
        return totals.drop("lines").withColumn("amount", round_money("amount"))

    def run(self, warehouse: Warehouse) -> DataFrame:
        """Run the report over the whole fact table. The result is unordered."""
        return self.present(self.unrounded(warehouse, warehouse.fact_sales))


CUSTOMER = Report(
    "customer", "dim_customer", ("customer_id", *PROFILE_COLUMNS), "customer_id"
)
GENRE = Report("genre", "dim_track", ("genre_name",))
ARTIST = Report("artist", "dim_track", ("artist_name",))
CUSTOMER_COUNTRY = Report("customer_country", "dim_customer", ("country",))
BILLING_COUNTRY = Report("billing_country", "dim_billing_location", ("country",))

REPORTS = {
    report.name: report
    for report in (CUSTOMER, GENRE, ARTIST, CUSTOMER_COUNTRY, BILLING_COUNTRY)
}

# The finest grain for each dimension, from which all of its reports can be rolled up.
_FINEST_GRAIN_REPORTS = {
    "dim_customer": CUSTOMER,
    "dim_track": Report("genre_and_artist", "dim_track", ("genre_name", "artist_name")),
    "dim_billing_location": BILLING_COUNTRY,
}


def run_with_shared_scans(
    warehouse: Warehouse, reports: Collection[Report]
) -> dict[str, DataFrame]:
    """Return reports by name, scanning the fact table once per dimension instead of per report."""
    dimensions = sorted({report.dimension for report in reports})
    totals = {
        name: _FINEST_GRAIN_REPORTS[name].unrounded(warehouse, warehouse.fact_sales)
        for name in dimensions
    }
    materialized_totals = materialize(
        union_by_name(
            df.withColumn("dimension", F.lit(name)) for name, df in totals.items()
        )
    )

    def derive_report(report: Report) -> DataFrame:
        name = report.dimension
        df = materialized_totals.filter(F.col("dimension") == name).select(
            totals[name].columns
        )
        return report.present(
            df
            if report == _FINEST_GRAIN_REPORTS[name]
            else roll_up(df, *report.columns)
        )

    return {report.name: derive_report(report) for report in reports}


def union_reports(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union named reports into one DataFrame, with the genre, artist or country in ``label``."""
    return union_by_name(
        df.withColumnRenamed(REPORTS[name].label, "label").select(
            F.lit(name).alias("report"), "*"
        )
        for name, df in results.items()
    )
