"""Data quality metrics for sales feed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions import measures
from starledger.functions.feed import ACCEPTED, parse_records
from starledger.functions.periods import key_to_date
from starledger.sources.warehouse import Source, open_warehouse


def feed_file_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the distinct, redelivered, rejected and late-arriving records in each feed file.

    A line is late if its sent date is after its sale date.
    """
    feed = open_warehouse(spark, source).table("sales_feed")
    records = parse_records(
        feed.groupBy(*feed.columns).agg(F.count("*").alias("deliveries"))
    )
    days_late = F.datediff(
        F.col("sent_at").cast("date"), key_to_date(F.col("date_key"))
    )
    return (
        records.withColumn("days_late", days_late)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("deliveries") > 1).alias("redelivered"),
            F.count_if(F.col("status") != ACCEPTED).alias("rejected"),
            F.count_if(F.col("days_late") > 0).alias("late_lines"),
            F.max("days_late").alias("max_days_late"),
            measures.amount(),
        )
    )
