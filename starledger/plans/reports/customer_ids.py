"""Surrogate key lookup by customer business id, with ambiguity checks and no join fan-out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.sources.scratch import materialize
from starledger.sources.warehouse import Source, open_warehouse


class AmbiguousCustomerError(LookupError):
    """A customer id that is needed is held by several rows of the customer dimension."""


def _build_customer_id_lookup(customers: DataFrame) -> DataFrame:
    """Return each customer id's row count (``matches``) and, if the id is unique, its key."""
    match_count = F.count("*")
    return (
        customers.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            match_count.alias("matches"),
            F.when(match_count == 1, F.min("customer_key")).alias("customer_key"),
        )
    )


def fail_on_ambiguous(ambiguous_ids: DataFrame) -> None:
    """Raise :class:`AmbiguousCustomerError` if ``ambiguous_ids`` contains any ``customer_id``."""
    count, example_id = ambiguous_ids.agg(
        F.count_distinct("customer_id"), F.min("customer_id")
    ).first()
    if count:
        raise AmbiguousCustomerError(
            f"{count} customer id(s), such as {example_id}, are held by several rows of dim_customer"
        )


def with_customer_key(
    df: DataFrame, customers: DataFrame, mark_ambiguous: bool = False
) -> DataFrame:
    """Add ``matches``, ``status`` and ``customer_key`` by looking up each row's ``customer_id``.

    The status is ``found`` or ``missing``. An id with multiple dimension rows raises
    :class:`AmbiguousCustomerError`, or gets the status ``ambiguous`` and a null key if
    ``mark_ambiguous`` is true.
    """
    id_lookup = materialize(_build_customer_id_lookup(customers))
    if not mark_ambiguous:
        ambiguous_ids = id_lookup.filter(F.col("matches") > 1)
        fail_on_ambiguous(df.join(ambiguous_ids, "customer_id", "semi"))
    match_count = F.coalesce("matches", F.lit(0))
    status = (
        F.when(match_count == 0, "missing")
        .when(match_count == 1, "found")
        .otherwise("ambiguous")
    )
    return df.join(id_lookup, "customer_id", "left").select(
        *df.columns,
        match_count.alias("matches"),
        status.alias("status"),
        "customer_key",
    )


def lookup_customer_key(
    spark: SparkSession, source: Source, mark_ambiguous: bool = False
) -> DataFrame:
    """Look up the surrogate key for each customer update.

    An ambiguous id raises an error unless ``mark_ambiguous`` is true.
    """
    warehouse = open_warehouse(spark, source)
    updates = (
        warehouse.table("customer_updates")
        .select("update_id", "customer_id")
        .distinct()
    )
    return with_customer_key(updates, warehouse.dim_customer, mark_ambiguous)


def customer_key_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer update's status (found, missing or ambiguous) and its key if found."""
    return lookup_customer_key(spark, source, mark_ambiguous=True)
