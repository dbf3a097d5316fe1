"""Customer retention, churn and activity metrics.

Each job first aggregates to one row per customer and day, month or year. This bounds per-customer
windows by the number of periods, even for a hot key such as an account with a third of all sales.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions import measures
from starledger.functions.measures import (
    exact_sum,
    is_purchase,
    zero_if_null,
    safe_divide,
)
from starledger.functions.periods import month_number
from starledger.sources.scratch import materialize
from starledger.sources.warehouse import Source, open_warehouse

_ACTIVE_WINDOW_DAYS = {"buyers_1d": 1, "buyers_7d": 7, "buyers_30d": 30}


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention and spend for cohorts defined by first purchase month."""
    first_month = F.min("month").over(Window.partitionBy("customer_key"))
    months_since = month_number("month") - month_number("cohort_month")
    # Every cohort member is active in month 0, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        open_warehouse(spark, source)
        .dated_lines()
        .filter(is_purchase())
        .groupBy("customer_key", F.trunc("date", "month").alias("month"))
        .agg(measures.amount())
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"), exact_sum("amount").alias("amount")
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            safe_divide("active_customers", cohort_size).alias("retention"),
            "amount",
        )
    )


def _movement_struct(
    year: Column, movement: Column, prev_amount: Column, amount: Column
) -> Column:
    return F.struct(
        year.alias("year"),
        movement.alias("movement"),
        zero_if_null(prev_amount).alias("previous_amount"),
        zero_if_null(amount).alias("amount"),
    )


def customer_revenue_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Break down the year-over-year revenue change by customer movement.

    Customers are classified as ``new``, ``returned`` (reactivated) or ``lapsed`` (churned). Retained
    customers are ``grown``, ``flat`` or ``shrunk`` relative to their previous year's spend.
    """
    year = F.col("year")
    spend = F.col("spend")
    null_amount = F.lit(None)
    customer_window = Window.partitionBy("customer_key").orderBy(year)
    prev_active_year = F.lag(year).over(customer_window)
    prev_spend = F.lag(spend).over(customer_window)
    is_retained = prev_active_year == year - 1
    movement_type = (
        F.when(prev_active_year.isNull(), "new")
        .when(~is_retained, "returned")
        .when(spend > prev_spend, "grown")
        .when(spend < prev_spend, "shrunk")
        .otherwise("flat")
    )
    current_entry = _movement_struct(
        year, movement_type, F.when(is_retained, prev_spend), spend
    )
    lapsed_entry = _movement_struct(year + 1, F.lit("lapsed"), spend, null_amount)
    is_active_next_year = F.lead(year).over(customer_window) == year + 1
    bridge_df = materialize(
        open_warehouse(spark, source)
        .dated_lines()
        .filter(F.col("customer_key").isNotNull())
        .groupBy("customer_key", year)
        .agg(zero_if_null(measures.amount()).alias("spend"))
        .select(
            F.when(is_active_next_year, F.array(current_entry))
            .otherwise(F.array(current_entry, lapsed_entry))
            .alias("all")
        )
        .select(F.inline("all"))
        .groupBy(year, "movement")
        .agg(
            F.count("*").alias("customers"),
            exact_sum("previous_amount").alias("previous_amount"),
            exact_sum("amount").alias("amount"),
        )
    )
    # Exclude the year after the last sale, which would show every customer as lapsed.
    return bridge_df.filter(year < bridge_df.agg(F.max(year)).scalar())


def rolling_active_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact distinct buyer counts per day and over trailing 7-day and 30-day windows.

    Each purchase date covers the days until the customer's next purchase, so only their latest
    one is counted. This makes the counts additive: purchases are pre-aggregated before being
    exploded into the days they cover, which avoids a distinct count per window.
    """
    warehouse = open_warehouse(spark, source)
    next_purchase = F.lead("date").over(
        Window.partitionBy("customer_key").orderBy("date")
    )
    days_covered = F.least(
        F.datediff(next_purchase, "date"), F.lit(max(_ACTIVE_WINDOW_DAYS.values()))
    )
    activity_df = materialize(
        warehouse.dated_lines()
        .filter(is_purchase())
        .select("customer_key", "date")
        .distinct()
        .withColumn("days_covered", days_covered)
        .groupBy("date", "days_covered")
        .agg(F.count("*").alias("buyers"))
    )
    rolling_counts_df = (
        activity_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("days_covered") - 1))
        )
        .groupBy(F.date_add("date", "age").alias("date"))
        .agg(
            *(
                F.sum(F.when(F.col("age") < window_days, F.col("buyers"))).alias(name)
                for name, window_days in _ACTIVE_WINDOW_DAYS.items()
            )
        )
    )
    in_sales_period = F.col("date").between(
        activity_df.agg(F.min("date")).scalar(), activity_df.agg(F.max("date")).scalar()
    )
    dates_df = warehouse.dim_date.select("date").filter(in_sales_period).distinct()
    return dates_df.join(rolling_counts_df, "date", "left").fillna(
        0, list(_ACTIVE_WINDOW_DAYS)
    )
