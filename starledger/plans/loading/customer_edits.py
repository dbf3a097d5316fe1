"""Apply customer edits as dimension upserts (SCD Type 1) or version history (SCD Type 2)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators.joins import materialize_distinct_keys, union_by_name
from starledger.operators.ranking import with_position
from starledger.operators.windows import SlicedWindow, lead, lag, running_sum
from starledger.sources.schema import PROFILE_COLUMNS
from starledger.sources.scratch import Target, materialize, resolve_output_folder
from starledger.sources.stamps import fingerprint_tables
from starledger.sources.tables import KeyedTable, StoredTable, store_table
from starledger.sources.warehouse import Source, open_warehouse

# Shifting keys right by this many bits gives 4096 buckets; unused keys are found between buckets.
_KEY_RANGE_BITS = 51
_KEY_END = 2**63


class KeyConflictError(ValueError):
    """Raised when the source and stored dimension assign the same key to different customers."""


def _get_latest_edits(updates_df: DataFrame, *keys: str) -> DataFrame:
    """Return the latest ``profile`` and its ``edit`` version per group; highest ID breaks ties."""
    edit_version = F.struct("changed_at", "update_id").alias("edit")
    latest_edit = F.max(
        F.struct(edit_version, F.struct(*PROFILE_COLUMNS).alias("profile"))
    )
    return (
        updates_df.filter(F.col("customer_id").isNotNull())
        .groupBy(*keys)
        .agg(latest_edit.alias("winner"))
        .select(*keys, "winner.*")
    )


def _assign_surrogate_keys(
    new_customers_df: DataFrame, *existing_dfs: DataFrame
) -> DataFrame:
    """Assign surrogate keys in customer ID order from the largest gap in existing positive keys."""
    key = F.col("customer_key")
    used_keys_df = union_by_name(df.select(key) for df in existing_dfs).filter(key > 0)
    key_ranges = (
        used_keys_df.groupBy(F.shiftright(key, _KEY_RANGE_BITS))
        .agg(F.min(key), F.max(key))
        .collect()
    )
    bounds = [
        0,
        *(bound for _, *min_max in sorted(key_ranges) for bound in min_max),
        _KEY_END,
    ]
    lower_bound, upper_bound = max(
        zip(bounds[::2], bounds[1::2]), key=lambda gap: gap[1] - gap[0]
    )
    position = F.col("position")
    new_key = F.when(position <= upper_bound - lower_bound - 1, position + lower_bound)
    validated_key = new_key.otherwise(F.raise_error("no customer key left"))
    numbered_df = with_position(new_customers_df, ["customer_id"])
    return numbered_df.withColumn("customer_key", validated_key).drop("position")


def _merge_action() -> Column:
    """Label a row ``updated`` or ``unchanged`` by comparing it with the incoming ``profile``."""
    has_changed = ~F.col("profile").eqNullSafe(F.struct(*PROFILE_COLUMNS))
    return F.when(has_changed, "updated").otherwise("unchanged").alias("action")


def _quarantine_null_id_updates(updates_df: DataFrame, quarantine: StoredTable) -> None:
    null_id_df = updates_df.filter(F.col("customer_id").isNull()).distinct()
    if quarantine.exists():
        null_id_df = null_id_df.join(quarantine.read(), "update_id", "anti")
    quarantine.append(null_id_df)


def merge_edits(
    dimension: KeyedTable, updates_df: DataFrame, sales_df: DataFrame
) -> None:
    """Upsert each customer's latest edit into the stored dimension in a single commit.

    Each row records its last applied edit, so duplicate or stale edits are no-ops. New surrogate
    keys also avoid the keys in ``sales_df``, so orphaned sales never join to a new customer.
    """
    stored_df = dimension.read()
    latest_edits_df = materialize(_get_latest_edits(updates_df, "customer_id"))
    updated_df = (
        stored_df.join(latest_edits_df, "customer_id")
        .filter(
            F.col("applied_edit").isNull() | (F.col("edit") > F.col("applied_edit"))
        )
        .withColumn("action", _merge_action())
    )
    new_customers_df = latest_edits_df.join(
        stored_df.select("customer_id").distinct(), "customer_id", "anti"
    )
    inserted_df = _assign_surrogate_keys(
        new_customers_df, stored_df, sales_df
    ).withColumns({"action": F.lit("inserted"), "has_assigned_key": F.lit(True)})
    applied_edit = F.col("edit").alias("applied_edit")
    output_cols = [
        "customer_key",
        "customer_id",
        "profile.*",
        "action",
        applied_edit,
        "has_assigned_key",
    ]
    dimension.merge(
        union_by_name(df.select(output_cols) for df in (updated_df, inserted_df))
    )


def _reapply_stored_edits(customers_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Reapply stored edits to the source rows and retain previously inserted customers."""
    edited_rows_df = materialize(stored_df.dropna(subset="applied_edit"))
    profile = F.struct(*PROFILE_COLUMNS).alias("profile")
    edits_df = materialize(
        edited_rows_df.select("customer_id", profile, "applied_edit").distinct()
    )
    source_ids_df = materialize_distinct_keys(customers_df, "customer_id")
    inserted_df = edited_rows_df.filter("has_assigned_key").join(
        source_ids_df, "customer_id", "anti"
    )
    (conflicting_key,) = (
        inserted_df.join(customers_df, "customer_key", "semi")
        .agg(F.min("customer_key"))
        .first()
    )
    if conflicting_key is not None:
        raise KeyConflictError(
            f"dim_customer now uses the key {conflicting_key}, which an earlier run gave to a new customer; "
            "load the stored dimension back into the warehouse, or start a new target"
        )
    merged_df = (
        customers_df.join(edits_df, "customer_id", "left")
        .withColumn("profile", F.coalesce("profile", profile))
        .select(
            "customer_key", "customer_id", "profile.*", _merge_action(), "applied_edit"
        )
    )
    return union_by_name(
        [merged_df.withColumn("has_assigned_key", F.lit(False)), inserted_df]
    )


def _copy_dimension(
    dimension: KeyedTable, customers_df: DataFrame, fingerprint: str
) -> None:
    if dimension.exists():
        output_df = _reapply_stored_edits(customers_df, dimension.read())
    else:
        null_edit = F.lit(None).cast(
            "struct<changed_at: timestamp_ntz, update_id: bigint>"
        )
        default_cols = {"action": F.lit("unchanged"), "applied_edit": null_edit}
        output_df = customers_df.withColumns(
            default_cols | {"has_assigned_key": F.lit(False)}
        )
    dimension.write(output_df, basis=fingerprint)


def upsert_customers(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Update customers with their latest edit and insert new ones with unused surrogate keys.

    Maintains and returns ``dim_customer`` under ``target``; ``action`` records the effect of each
    row's latest edit. Edits with a null customer ID are written to ``quarantine``. If the source
    dimension has changed, the table is rebuilt from it, preserving earlier edits and assigned keys.
    Raises :class:`KeyConflictError` if the source now uses one of those keys for another customer.
    """
    warehouse = open_warehouse(spark, source)
    warehouse.require("dim_customer", "customer_updates", "fact_sales")
    updates_df = warehouse.table("customer_updates")
    output_folder = resolve_output_folder(spark, target, "customers")
    dimension = KeyedTable(spark, f"{output_folder}/dim_customer", ["customer_id"])
    if not dimension.is_based_on(
        fingerprint := fingerprint_tables(warehouse.dim_customer)
    ):
        _copy_dimension(dimension, warehouse.dim_customer, fingerprint)
    _quarantine_null_id_updates(
        updates_df, StoredTable(spark, f"{output_folder}/quarantine")
    )
    merge_edits(dimension, updates_df, warehouse.fact_sales)
    return dimension.read().drop("applied_edit", "has_assigned_key")


def build_customer_history(updates_df: DataFrame) -> DataFrame:
    """Return one row per customer profile change, valid until the next change.

    A shared account can have an unbounded number of edits, so a sliced window handles the skew.
    """
    customer_window = SlicedWindow(["customer_id"], ["changed_at"])
    edits_df = customer_window.slice(
        _get_latest_edits(updates_df, "customer_id", "changed_at").drop("edit")
    )
    changes_df = (
        customer_window.apply(edits_df, before=lag("profile"))
        .filter(~F.col("profile").eqNullSafe(F.col("before")))
        .drop("before")
    )
    versions_df = customer_window.apply(
        materialize(changes_df),
        version=running_sum(F.lit(1)),
        valid_to=lead("changed_at"),
    )
    return versions_df.select(
        "customer_id",
        F.col("version").cast("int"),
        "profile.*",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )


def customer_history(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Build a gap-free SCD Type 2 customer history, handling late-arriving and duplicate edits.

    Writes ``customer_history`` under ``target``. ``valid_to`` is exclusive, and is null for a
    customer's current version.
    """
    versions_df = build_customer_history(
        open_warehouse(spark, source).table("customer_updates")
    )
    return store_table(
        versions_df,
        f"{resolve_output_folder(spark, target, 'history')}/customer_history",
    )
