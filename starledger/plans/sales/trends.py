"""Sales trends. All windows run over aggregates, so the calendar bounds their partition sizes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions import measures
from starledger.functions.measures import zero_if_null, safe_divide
from starledger.operators.ranking import ranking_order, top_per_group
from starledger.plans.reports.definitions import BILLING_COUNTRY, GENRE
from starledger.sources.warehouse import Source, open_warehouse


def genre_year_over_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return annual sales per genre, with year-over-year growth and share of the annual total."""
    warehouse = open_warehouse(spark, source)
    amount = F.col("amount")
    previous = F.col("previous_amount")
    previous_year_window = (
        Window.partitionBy("genre_name").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        GENRE.totals(warehouse, warehouse.dated_lines(), "year")
        .withColumn("previous_amount", F.max(amount).over(previous_year_window))
        .select(
            "genre_name",
            "year",
            "units",
            amount,
            previous,
            F.when(previous > 0, safe_divide(amount - previous, previous)).alias(
                "growth"
            ),
            safe_divide(amount, F.sum(amount).over(Window.partitionBy("year"))).alias(
                "share"
            ),
        )
    )


def daily_sales_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily sales per billing country, with rolling 7-day, 28-day and year-to-date totals.

    Missing dates between a country's first and last sale are filled with a zero amount.
    """
    warehouse = open_warehouse(spark, source)
    daily_sales_df = BILLING_COUNTRY.totals(warehouse, warehouse.dated_lines(), "date")
    next_sale_date = F.lead("date").over(Window.partitionBy("country").orderBy("date"))
    ranges_df = daily_sales_df.select(
        "country",
        "amount",
        F.sequence("date", F.coalesce(F.date_sub(next_sale_date, 1), "date")).alias(
            "days"
        ),
    )
    year_lookup_df = warehouse.dim_date.groupBy("date").agg(F.min("year").alias("year"))
    gap_filled_df = (
        ranges_df.select(
            "country", "amount", F.posexplode("days").alias("quiet_days", "date")
        )
        .withColumn(
            "amount", zero_if_null(F.when(F.col("quiet_days") == 0, F.col("amount")))
        )
        .join(year_lookup_df, "date")
        .withColumn("day", F.unix_date("date"))
    )
    country_window = Window.partitionBy("country").orderBy("day")
    windows = {
        "amount_7d": country_window.rangeBetween(-6, 0),
        "amount_28d": country_window.rangeBetween(-27, 0),
        "amount_ytd": Window.partitionBy("country", "year").orderBy("day"),
    }
    totals = [
        zero_if_null(F.sum("amount").over(spec)).alias(name)
        for name, spec in windows.items()
    ]
    return gap_filled_df.select("country", "date", "amount", *totals)


def weekly_track_chart(
    spark: SparkSession, source: Source, size: int = 40
) -> DataFrame:
    """Return weekly top tracks by net units, with last week's position, peak and weeks on chart.

    Weeks start on Monday. Peak position and weeks on chart are cumulative up to each week.
    """
    weekly_df = (
        open_warehouse(spark, source)
        .dated_lines()
        .filter(F.col("track_key").isNotNull())
        .groupBy(F.trunc("date", "week").alias("week_start"), "track_key")
        .agg(measures.units())
        .filter(F.col("units") > 0)
    )
    chart_df = top_per_group(
        weekly_df, ["week_start"], ranking_order("units", "track_key"), size
    )
    track_window = Window.partitionBy("track_key").orderBy("week_start")
    charted_last_week = F.lag("week_start").over(track_window) == F.date_sub(
        "week_start", 7
    )
    return chart_df.select(
        "week_start",
        "position",
        "track_key",
        "units",
        F.when(charted_last_week, F.lag("position").over(track_window)).alias(
            "previous_position"
        ),
        F.row_number().over(track_window).alias("weeks_on_chart"),
        F.min("position").over(track_window).alias("peak_position"),
    )
