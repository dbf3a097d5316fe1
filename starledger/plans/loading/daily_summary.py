"""Daily aggregates that serve the genre, artist and country reports without a fact table scan."""

from math import ceil, inf

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions.periods import (
    DEFAULT_FIRST_KEY,
    DEFAULT_LAST_KEY,
    date_key_between,
)
from starledger.operators.joins import with_lookup_hint, null_safe_join, union_by_name
from starledger.operators.sizing import ROWS_PER_TASK, bounded_tasks
from starledger.operators.totals import roll_up, totals_by, weighted_join
from starledger.plans.reports.definitions import (
    ARTIST,
    BILLING_COUNTRY,
    CUSTOMER_COUNTRY,
    GENRE,
    Report,
    union_reports,
)
from starledger.sources.folders import PartitionedFolder
from starledger.sources.scratch import Target, materialize, resolve_output_folder
from starledger.sources.stamps import fingerprint_tables
from starledger.sources.warehouse import Source, Warehouse, open_warehouse

# The customer report is excluded because its invoice counts are not additive across days.
SUMMARIZED_REPORTS = (GENRE, ARTIST, CUSTOMER_COUNTRY, BILLING_COUNTRY)

_COUNTRY_REPORTS = (CUSTOMER_COUNTRY, BILLING_COUNTRY)
_SOURCE_TABLES = ("fact_sales", "dim_track", "dim_customer", "dim_billing_location")
# Out-of-range keys are clamped to the first or last month to limit partitions from bad data.
_FIRST_KEY, _LAST_KEY = 19000000, 22000000
# Artist aggregation tasks also sort and write their output, so they get fewer input rows.
_LINES_PER_WRITER = ROWS_PER_TASK // 3


def compute_daily_totals(
    warehouse: Warehouse, artists: DataFrame | None = None
) -> DataFrame:
    """Compute unrounded totals per report, label and date key, including invalid date keys.

    ``artists`` restricts the artist report to a subset of its members.
    """
    # Spark estimates size from compressed bytes and would broadcast a multi-million-row dimension.
    dimensions = {
        report.dimension: with_lookup_hint(warehouse.table(report.dimension))
        for report in _COUNTRY_REPORTS
    }
    warehouse = warehouse.replace(**dimensions)
    lines = warehouse.fact_sales
    artists = ARTIST.members(warehouse) if artists is None else artists
    labels = union_reports({GENRE.name: GENRE.members(warehouse), ARTIST.name: artists})
    # An invoice's lines share customer, address and day, but not track. Pre-aggregating by track
    # and day would not reduce the data, so join the lines directly to the track dimension.
    labelled_lines = weighted_join(lines, with_lookup_hint(labels), "track_key")
    country_totals = {
        report.name: report.totals(warehouse, lines, "date_key")
        for report in _COUNTRY_REPORTS
    }
    return union_by_name(
        [
            totals_by(labelled_lines, "report", "label", "date_key"),
            union_reports(country_totals),
        ]
    )


def _date_key_to_month(key: int) -> int:
    return min(max(key, _FIRST_KEY), _LAST_KEY) // 100


def _month_column() -> Column:
    key = F.col("date_key")
    clamped_key = (
        F.when(key < _FIRST_KEY, _FIRST_KEY)
        .when(key > _LAST_KEY, _LAST_KEY)
        .otherwise(key)
    )
    return (clamped_key / 100).cast("int")


def _count_lines_by_month(lines: DataFrame) -> DataFrame:
    """Count the lines in each ``month``, in all ``earlier`` months and on its busiest day."""
    daily_counts = lines.groupBy("date_key").count()
    monthly_counts = daily_counts.groupBy(_month_column().alias("month")).agg(
        F.sum("count").alias("size"), F.max("count").alias("busiest_day")
    )
    running_total = F.sum("size").over(Window.orderBy("month"))
    return materialize(
        monthly_counts.withColumn("earlier", running_total - F.col("size"))
    )


def _split_tracks_by_artist_skew(
    warehouse: Warehouse, busiest_day: int
) -> tuple[DataFrame, DataFrame]:
    """Split tracks into those of artists whose daily lines could overload a task, and the rest."""
    tracks = ARTIST.members(warehouse)
    if busiest_day <= _LINES_PER_WRITER:
        return tracks.limit(0), tracks
    warehouse = warehouse.replace(dim_track=with_lookup_hint(warehouse.dim_track))
    totals = ARTIST.totals(warehouse, warehouse.fact_sales)
    skewed_artists = materialize(
        totals.filter(F.col("lines") > _LINES_PER_WRITER).select(ARTIST.label)
    )
    skewed_tracks, other_tracks = (
        null_safe_join(tracks, skewed_artists, [ARTIST.label], how)
        for how in ("semi", "anti")
    )
    return skewed_tracks, other_tracks


def _aggregate_artists_by_write_partition(
    lines: DataFrame, tracks: DataFrame, monthly_counts: DataFrame, total_lines: int
) -> DataFrame:
    """Aggregate daily artist totals for ``tracks`` within their write partitions.

    Months occupy consecutive offset ranges, which are split into partitions of equal line count.
    Each artist and day hashes to one offset in its month, so its lines share a partition.
    """
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(ceil(total_lines / _LINES_PER_WRITER), parallelism)
    offset = F.col("earlier") + F.pmod(F.xxhash64("date_key", "label"), F.col("size"))
    partition_id = F.floor(offset / (total_lines // num_partitions + 1)).cast("int")
    labels = with_lookup_hint(tracks.withColumnRenamed(ARTIST.label, "label"))
    # Safe to broadcast: _FIRST_KEY and _LAST_KEY bound the number of months.
    joined = null_safe_join(
        weighted_join(lines, labels, "track_key").withColumn("month", _month_column()),
        F.broadcast(monthly_counts),
        ["month"],
    )
    repartitioned = joined.withColumn("writer", partition_id).repartitionById(
        num_partitions, "writer"
    )
    # A string aggregate makes Spark sort once instead of building two hash tables.
    report = F.max(F.lit(ARTIST.name)).alias("report")
    return totals_by(repartitioned, "date_key", "label", "writer", also=[report]).drop(
        "writer"
    )


def _build_summary_rows(warehouse: Warehouse, *retained_rows: DataFrame) -> DataFrame:
    """Union daily totals with ``retained_rows``, adding ``month`` and keeping few months per task.

    Most artists have one or two lines a day, so aggregation barely reduces them and their lines
    are shuffled once, directly to the write partitions. Genres, countries and skewed artists
    reduce well and are pre-aggregated. Both branches reuse the same shuffle of lines by track.
    """
    lines = warehouse.fact_sales
    monthly_counts = _count_lines_by_month(lines)
    total_lines, busiest_day = (
        monthly_counts.agg(F.sum("size"), F.max("busiest_day")).fillna(0).first()
    )
    skewed_tracks, other_tracks = _split_tracks_by_artist_skew(warehouse, busiest_day)
    preaggregated = union_by_name(
        [compute_daily_totals(warehouse, skewed_tracks), *retained_rows]
    ).withColumn("month", _month_column())
    artist_totals = _aggregate_artists_by_write_partition(
        lines, other_tracks, monthly_counts, total_lines
    ).withColumn("month", _month_column())
    return union_by_name(
        [preaggregated.hint("rebalance", "month", "report"), artist_totals]
    )


def _resolve_key_bounds(
    first_key: int | None, last_key: int | None
) -> tuple[float, float]:
    return -inf if first_key is None else first_key, (
        inf if last_key is None else last_key
    )


class DailySummary:
    """Stored daily totals, partitioned by month and report and sorted by day within each file."""

    def __init__(self, spark: SparkSession, target: Target):
        path = f"{resolve_output_folder(spark, target, 'daily-summary')}/daily_summary"
        self._folder = PartitionedFolder(spark, path, ["month", "report"])

    def _months(self, first_key: int | None, last_key: int | None) -> DataFrame:
        """Read the month partitions that overlap the period, pruning all others."""
        rows = self._folder.read()
        if (first_key, last_key) != (None, None):
            rows = rows.filter(
                F.col("month").between(
                    *map(_date_key_to_month, _resolve_key_bounds(first_key, last_key))
                )
            )
        return rows.drop("month")

    def read(
        self, first_key: int | None = None, last_key: int | None = None
    ) -> DataFrame:
        """Read the rows in a period, or all rows by default."""
        return self._months(first_key, last_key).filter(
            date_key_between(first_key, last_key)
        )

    def _periods_built_from(self, basis: str) -> list[list[int | None]]:
        metadata = self._folder.notes() if self._folder.exists() else {}
        return metadata["periods"] if metadata.get("basis") == basis else []

    def is_current(
        self, basis: str, first_key: int | None, last_key: int | None
    ) -> bool:
        """Return whether the period was built from sources with the fingerprint ``basis``."""
        first, last = _resolve_key_bounds(first_key, last_key)
        built_ranges = (
            _resolve_key_bounds(*period) for period in self._periods_built_from(basis)
        )
        return any(low <= first and last <= high for low, high in built_ranges)

    def rebuild(
        self,
        warehouse: Warehouse,
        basis: str,
        first_key: int | None,
        last_key: int | None,
    ) -> None:
        """Recompute a period, or run a full rebuild if no complete summary exists yet."""
        if not self._folder.resume().exists():
            first_key = last_key = None
        is_full_rebuild = (first_key, last_key) == (None, None)
        retained_rows = []
        if not is_full_rebuild:
            retained_rows.append(
                self._months(first_key, last_key).filter(
                    ~date_key_between(first_key, last_key)
                )
            )
        first_month, last_month = map(
            _date_key_to_month, _resolve_key_bounds(first_key, last_key)
        )
        periods = [*self._periods_built_from(basis), [first_key, last_key]]
        # A period's lines may be clustered in the files, so size tasks from the full fact table.
        with bounded_tasks(*map(warehouse.table, _SOURCE_TABLES)):
            rows = _build_summary_rows(
                warehouse.between(first_key, last_key), *retained_rows
            )
            self._folder.write(
                rows.sortWithinPartitions("month", "report", "date_key"),
                replaces=lambda month: is_full_rebuild
                or month in range(first_month, last_month + 1),
                notes={"basis": basis, "periods": periods},
            )


def _fingerprint_sources(warehouse: Warehouse) -> str:
    return fingerprint_tables(*map(warehouse.table, _SOURCE_TABLES))


def build_daily_summary(
    spark: SparkSession,
    source: Source,
    first_key: int | None = None,
    last_key: int | None = None,
    target: Target = None,
) -> DataFrame:
    """Write daily totals per genre, artist and country, and return the full stored summary.

    With ``yyyymmdd`` bounds, only those days of ``daily_summary`` under ``target`` are rebuilt,
    and only their month partitions are overwritten; days with no remaining lines are removed. The
    first run always builds every day.
    """
    warehouse = open_warehouse(spark, source)
    summary = DailySummary(spark, target)
    summary.rebuild(warehouse, _fingerprint_sources(warehouse), first_key, last_key)
    return summary.read()


def report_from_summary(days: DataFrame, report: Report) -> DataFrame:
    """Roll up summary rows into a report equal to one computed from those days' fact rows."""
    if report not in SUMMARIZED_REPORTS:
        raise ValueError(f"the daily summary cannot answer the {report.name} report")
    report_rows = days.filter(F.col("report") == report.name)
    return report.present(roll_up(report_rows, F.col("label").alias(report.label)))


def period_reports_from_summary(
    spark: SparkSession,
    source: Source,
    first_key: int | None = DEFAULT_FIRST_KEY,
    last_key: int | None = DEFAULT_LAST_KEY,
    target: Target = None,
    as_stored: bool = False,
) -> DataFrame:
    """Return the union of a period's genre, artist and country reports from the daily summary.

    The fact table is scanned only if ``daily_summary`` under ``target`` is missing, or if the
    warehouse has changed since the period was built. With ``as_stored``, the freshness check is
    skipped and the warehouse is never opened.
    """
    summary = DailySummary(spark, target)
    if not as_stored:
        warehouse = open_warehouse(spark, source)
        if not summary.is_current(
            fingerprint := _fingerprint_sources(warehouse), first_key, last_key
        ):
            summary.rebuild(warehouse, fingerprint, first_key, last_key)
    daily_totals = summary.read(first_key, last_key)
    reports = {
        report.name: report_from_summary(daily_totals, report)
        for report in SUMMARIZED_REPORTS
    }
    with bounded_tasks(daily_totals):
        return materialize(union_reports(reports))
