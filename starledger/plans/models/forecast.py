"""Forecast monthly units per genre from trend and seasonality.

Seasonality is estimated from store-wide sales to minimize noise. A genre's level is the mean of
two estimates: its own linear trend, and its recent share of the store-wide trend.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions.periods import month_number
from starledger.plans.models.results import store_with_metrics
from starledger.plans.reports.definitions import GENRE
from starledger.sources.scratch import Target, materialize, resolve_output_folder
from starledger.sources.warehouse import Source, open_warehouse

# Cap outlier days (promotions, duplicate loads) at this multiple of the month's daily median.
_OUTLIER_DAY_FACTOR = 3


def _aggregate_monthly_units(daily: DataFrame) -> DataFrame:
    """Sum raw ``units`` and outlier-capped ``usual_units`` per genre and month."""
    daily_cap = _OUTLIER_DAY_FACTOR * F.median("units").over(
        Window.partitionBy("month")
    )
    weight = F.when(
        (daily_cap > 0) & (F.col("units") > daily_cap), daily_cap / F.col("units")
    )
    weights = (
        daily.groupBy("month", "date")
        .agg(F.sum("units").alias("units"))
        .select("date", weight.otherwise(1.0).alias("weight"))
    )
    return (
        daily.join(weights, "date")
        .groupBy("genre_name", "month")
        .agg(
            F.sum("units").alias("units"),
            F.sum(F.col("units") * F.col("weight")).alias("usual_units"),
        )
    )


def _build_genre_month_grid(
    genres: DataFrame, first_month: Column, last_month: int
) -> DataFrame:
    grid = genres.withColumn("first", first_month).select(
        *genres.columns,
        F.explode(F.sequence("first", F.lit(last_month))).alias("month")
    )
    return grid.withColumn("month_of_year", F.pmod("month", F.lit(12)))


def _compute_seasonal_indices(history: DataFrame) -> DataFrame:
    """Compute the ratio of store-wide units to trend for each month of the year.

    The slope is fitted by comparing each month with the same month of other years, so that a
    seasonal peak such as December is not mistaken for growth.
    """
    monthly_stats = materialize(
        history.groupBy("month", "month_of_year")
        .agg(F.sum("units").alias("units"))
        .groupBy("month_of_year")
        .agg(
            F.regr_sxy("units", "month").alias("co_spread"),
            F.regr_sxx("units", "month").alias("spread"),
            F.avg("units").alias("units"),
            F.avg("month").alias("month"),
        )
    )
    slope = F.zeroifnull(F.try_divide(F.sum("co_spread"), F.sum("spread")))
    intercept = F.avg("units") - slope * F.avg("month")
    trend = monthly_stats.agg(intercept).scalar() + monthly_stats.agg(
        slope
    ).scalar() * F.col("month")
    seasonal_index = F.when(
        (F.col("trend") > 0) & (F.col("units") > 0), F.col("units") / F.col("trend")
    )
    return monthly_stats.withColumn("trend", trend).select(
        "month_of_year", seasonal_index.alias("season")
    )


def _fit_trends(history: DataFrame, seasonal_indices: DataFrame) -> DataFrame:
    """Fit the intercept (``start``) and monthly ``slope`` of each genre's forecast-year level."""
    level = F.col("units") / F.coalesce("season", F.lit(1.0))
    genre_trends = materialize(
        history.join(seasonal_indices, "month_of_year", "left")
        .groupBy("genre_name")
        .agg(
            F.coalesce(F.regr_intercept(level, "month"), F.avg(level)).alias("start"),
            F.zeroifnull(F.regr_slope(level, "month")).alias("slope"),
            F.sum(F.when(F.col("month") >= -12, F.col("units"))).alias("recent_units"),
        )
    )
    share = F.zeroifnull(
        F.try_divide("recent_units", genre_trends.agg(F.sum("recent_units")).scalar())
    )
    blended_coefs = [
        ((F.col(coef) + share * genre_trends.agg(F.sum(coef)).scalar()) / 2).alias(coef)
        for coef in ("start", "slope")
    ]
    return genre_trends.select("genre_name", *blended_coefs)


def _evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    actual = F.col("actual_units")
    return forecasts.agg(
        F.sum(actual).alias("actual_units"),
        F.sum(F.abs(F.col("forecast_units") - actual)).alias("forecast_error"),
        F.sum(F.abs(F.col("last_year_units") - actual)).alias("last_year_error"),
    )


def genre_sales_forecast(
    spark: SparkSession, source: Source, year: int = 2012, target: Target = None
) -> DataFrame:
    """Forecast each genre's monthly units in ``year`` from earlier sales.

    Each row also includes the actual and prior-year units. ``quality`` under ``target`` holds the
    total absolute error of the forecast and of a seasonal naive baseline that repeats last year.
    """
    warehouse = open_warehouse(spark, source)
    # Month 0 is January of the forecast year, so historical months are negative.
    lines = warehouse.dated_lines().withColumn(
        "month", month_number("date") - year * 12
    )
    daily = GENRE.fine_totals(warehouse, lines, "month", "date").dropna(
        subset="genre_name"
    )
    monthly = materialize(
        _aggregate_monthly_units(materialize(daily.drop("lines", "amount")))
    )
    join_keys = ["genre_name", "month"]
    past_sales = monthly.filter(F.col("month") < 0).select(
        *join_keys, F.col("usual_units").alias("units")
    )
    history = materialize(
        _build_genre_month_grid(
            past_sales.select("genre_name").distinct(),
            past_sales.agg(F.min("month")).scalar(),
            -1,
        )
        .join(past_sales, join_keys, "left")
        .fillna(0, "units")
    )
    seasonal_indices = _compute_seasonal_indices(history)
    prior_year_sales = monthly.select(
        "genre_name",
        (F.col("month") + 12).alias("month"),
        F.col("units").alias("earlier_units"),
    )
    level = F.greatest(F.col("start") + F.col("slope") * F.col("month"), F.lit(0.0))
    forecasts = (
        _build_genre_month_grid(_fit_trends(history, seasonal_indices), F.lit(0), 11)
        .join(seasonal_indices, "month_of_year", "left")
        .join(monthly, join_keys, "left")
        .join(prior_year_sales, join_keys, "left")
        .select(
            "genre_name",
            F.make_date(F.lit(year), F.col("month") + 1, F.lit(1)).alias("month_start"),
            F.zeroifnull("units").alias("actual_units"),
            F.zeroifnull("earlier_units").alias("last_year_units"),
            (level * F.coalesce("season", F.lit(1.0))).alias("forecast_units"),
        )
    )
    return store_with_metrics(
        forecasts, _evaluate_forecasts, resolve_output_folder(spark, target, "forecast")
    )
