"""Streaming sales reports, updated incrementally as invoice lines arrive."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.operators.joins import union_by_name, key_range_filter
from starledger.operators.ranking import ranking_order
from starledger.operators.totals import (
    merge_subtotals,
    roll_up,
    totals_by,
    weighted_join,
)
from starledger.plans.reports.definitions import ARTIST, BILLING_COUNTRY, CUSTOMER
from starledger.sources.scratch import Target, materialize, resolve_output_folder
from starledger.sources.tables import StoredTable
from starledger.sources.warehouse import Warehouse
from starledger.streaming.live_table import (
    Folder,
    LiveTable,
    deduplicate_stream,
    read_stream,
)

# Stateful streams have no adaptive query execution, so customer keys with at least this share of
# the sampled rows are salted manually. The choice of hot keys does not affect the results.
_HOT_KEY_SHARE = 0.01
_SKEW_SAMPLE_ROWS = 1_000_000
_SALT_BUCKETS = 256


class ArtistLeaderboard(LiveTable):
    """Top artists by sales amount, excluding null artist names.

    ``table`` holds every artist's totals, since a refund can move any artist into the top N. Each
    batch updates the affected artists and ranks them against the current leaders. All artists are
    re-ranked only if a leader's amount decreases.
    """

    def __init__(
        self, lines: DataFrame, warehouse: Warehouse, folder: Folder, size: int = 100
    ):
        super().__init__(lines, folder, ["artist_name"])
        self._leaders = StoredTable(lines.sparkSession, f"{self.folder}/leaders")
        self._tracks = ARTIST.members(warehouse).dropna(subset="artist_name")
        self._size = size

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The leaders table is committed last, so any batch recorded there is fully applied.
        if self._leaders.has_batch(batch_id):
            return
        track_totals = materialize(totals_by(batch_df, "track_key"))
        tracks = self._tracks.filter(key_range_filter(track_totals, "track_key"))
        deltas = materialize(
            roll_up(track_totals.join(tracks, "track_key"), "artist_name")
        )
        self._accumulate(deltas, self._sorted_totals, batch_id)

        order = ranking_order("amount", "artist_name")
        leaders = (
            ARTIST.present(self._contenders(deltas)).orderBy(*order).limit(self._size)
        )
        # An unpartitioned window is safe here because it covers only the top N rows.
        position = F.row_number().over(Window.orderBy(*order)).alias("position")
        self._leaders.write(leaders.select(position, "*"), batch_id)

    def read(self) -> DataFrame:
        return self._leaders.read()

    @staticmethod
    def _sorted_totals(df: DataFrame) -> DataFrame:
        return merge_subtotals(df, "artist_name").sortWithinPartitions("artist_name")

    def _contenders(self, deltas: DataFrame) -> DataFrame:
        if not self._leaders.exists():
            return self.table.read()
        leaders = self._leaders.read().drop("position")
        if (
            not deltas.filter(F.col("amount") < 0)
            .join(leaders, "artist_name", "semi")
            .isEmpty()
        ):
            return self.table.read()
        return union_by_name(
            [self._stored_under(deltas), leaders.join(deltas, "artist_name", "anti")]
        )


class DailyBillingCountrySales(LiveTable):
    """Sales totals by sale date and billing country."""

    def __init__(self, lines: DataFrame, warehouse: Warehouse, folder: Folder):
        super().__init__(lines, folder, ["date", "country"])
        self._warehouse = warehouse.require("dim_billing_location", "dim_date")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_warehouse = self._warehouse.replace(fact_sales=batch_df)
        totals = BILLING_COUNTRY.totals(
            batch_warehouse, batch_warehouse.dated_lines(), "date"
        )
        self._accumulate(
            totals, lambda df: merge_subtotals(df, *self.table.keys), batch_id
        )


def _with_customers(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Join a stream to the customer dimension, salting hot keys to reduce skew."""
    sampled_keys = (
        warehouse.fact_sales.select("customer_key").dropna().limit(_SKEW_SAMPLE_ROWS)
    )
    hot_keys = (
        sampled_keys.groupBy("customer_key")
        .count()
        .filter(f"count >= {_HOT_KEY_SHARE * _SKEW_SAMPLE_ROWS}")
    )
    is_hot = F.col("customer_key").isin([key for key, _ in hot_keys.collect()])
    num_salts = F.when(is_hot, _SALT_BUCKETS).otherwise(1)

    def salt_join_key(df: DataFrame, salt: Column) -> DataFrame:
        salted_key = F.struct("customer_key", "salt")
        return (
            df.withColumn("salt", salt)
            .withColumn("customer_key", salted_key)
            .drop("salt")
        )

    return weighted_join(
        salt_join_key(
            lines.dropna(subset="customer_key"),
            F.pmod(F.hash(*lines.columns), num_salts),
        ),
        salt_join_key(
            CUSTOMER.members(warehouse), F.explode(F.sequence(F.lit(0), num_salts - 1))
        ),
        "customer_key",
    )


class CustomerSales(LiveTable):
    """Sales totals by customer, with exact distinct invoice counts.

    The state store has one entry per customer and invoice, so late lines of a counted invoice
    update only the sums. A customer's invoices are never collected into a single state value.
    """

    def __init__(self, lines: DataFrame, warehouse: Warehouse, folder: Folder):
        joined = _with_customers(lines, warehouse)
        invoices = joined.select(*CUSTOMER.columns, "invoice_id").dropna(
            subset="invoice_id"
        )
        events = union_by_name(
            [joined.drop("invoice_id"), deduplicate_stream(invoices)]
        )
        invoice_count = F.count("invoice_id").alias("invoices")
        totals = totals_by(events, *CUSTOMER.columns, also=[invoice_count])
        super().__init__(totals.drop("lines"), folder, CUSTOMER.columns)

    def read(self) -> DataFrame:
        return CUSTOMER.present(super().read())


def stream_artist_leaderboard(
    spark: SparkSession, source: Folder, size: int = 100, target: Target = None
) -> DataFrame:
    """Incrementally update and return the top artists by sales amount."""
    lines = read_stream(spark, source, "fact_sales")
    warehouse = Warehouse.from_folder(spark, source)
    folder = resolve_output_folder(spark, target, "leaderboard")
    return ArtistLeaderboard(lines, warehouse, folder, size).catch_up()


def stream_daily_billing_country_sales(
    spark: SparkSession, source: Folder, target: Target = None
) -> DataFrame:
    """Incrementally update daily sales by billing country, applying late data to past dates."""
    lines = read_stream(spark, source, "fact_sales")
    warehouse = Warehouse.from_folder(spark, source)
    folder = resolve_output_folder(spark, target, "daily-countries")
    return DailyBillingCountrySales(lines, warehouse, folder).catch_up()


def stream_sales_by_customer(
    spark: SparkSession, source: Folder, target: Target = None
) -> DataFrame:
    """Incrementally update and return the customer sales report."""
    lines = read_stream(spark, source, "fact_sales")
    warehouse = Warehouse.from_folder(spark, source)
    return CustomerSales(
        lines, warehouse, resolve_output_folder(spark, target, "live-report")
    ).catch_up()
