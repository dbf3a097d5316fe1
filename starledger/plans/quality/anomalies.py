"""Detect daily sales anomalies that may indicate a promotion, an outage or a failed load."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions import measures
from starledger.functions.measures import zero_if_null
from starledger.sources.scratch import materialize
from starledger.sources.warehouse import Source, open_warehouse

_BASELINE_WEEKS = 7


def _compute_weekday_baselines(daily_sales: DataFrame) -> DataFrame:
    """Compute each date's trailing median for the same weekday, treating missing days as 0."""
    later_dates = F.array(
        *(F.date_add("date", 7 * (week + 1)) for week in range(_BASELINE_WEEKS))
    )
    amounts = F.collect_list("amount")
    zero_padding = F.array_repeat(
        zero_if_null(F.lit(None)), _BASELINE_WEEKS - F.size(amounts)
    )
    median = F.sort_array(F.concat(amounts, zero_padding))[_BASELINE_WEEKS // 2]
    return (
        daily_sales.select(F.explode(later_dates).alias("date"), "amount")
        .groupBy("date")
        .agg(median.alias("baseline"))
    )


def daily_sales_anomalies(
    spark: SparkSession, source: Source, factor: float = 3
) -> DataFrame:
    """Return days whose sales are more than ``factor`` times above or below the baseline.

    The baseline is the median for the same weekday over the previous seven weeks. Every calendar
    day up to the last sale is checked, including days with no sales.
    """
    warehouse = open_warehouse(spark, source)
    daily_sales = materialize(
        warehouse.dated_lines()
        .groupBy("date")
        .agg(zero_if_null(measures.amount()).alias("amount"))
    )
    amount = F.col("amount")
    baseline = F.col("baseline")
    threshold = Fraction(str(factor))
    is_spike = amount * threshold.denominator > baseline * threshold.numerator
    is_drop = baseline * threshold.denominator > amount * threshold.numerator
    return (
        _compute_weekday_baselines(daily_sales)
        .filter(
            (baseline > 0) & (F.col("date") <= daily_sales.agg(F.max("date")).scalar())
        )
        .join(warehouse.dim_date, "date", "semi")
        .join(daily_sales, "date", "left")
        .select("date", zero_if_null(amount).alias("amount"), baseline)
        .filter(is_spike | is_drop)
        .withColumn("kind", F.when(is_spike, "spike").otherwise("drop"))
    )
