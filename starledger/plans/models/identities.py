"""Entity resolution for customer records.

An account is the set of keys sharing a customer id. Two accounts match if they share a location
(home country or billing address), their names are at most one edit apart, and the match is unlikely
to be a coincidence. Every customer update counts as an observation, so accounts still match after
a change of location or name.

``chance`` is the expected number of unrelated people with a given name at a location: the
location's population times the relative frequencies of the first and last name. It is low for any
name at a private address, but at country level only for names that are rare in the data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions import measures
from starledger.functions.text import normalize_name
from starledger.operators.components import connected_components, build_star_edges
from starledger.operators.joins import union_by_name
from starledger.operators.pairs import add_column_suffix
from starledger.operators.totals import totals_with_invoices
from starledger.operators.typos import find_single_edit_pairs
from starledger.plans.reports.definitions import CUSTOMER
from starledger.sources.scratch import Target, materialize, resolve_output_folder
from starledger.sources.tables import store_table
from starledger.sources.warehouse import Source, Warehouse, open_warehouse

# Smooths name frequencies so that a small sample cannot make a name look rare.
_GLOBAL_PSEUDOCOUNT = 100
# Prevents a country with few customers from being treated like a private address.
_COUNTRY_PSEUDOCOUNT = 1000
_COUNTRY_PREFIX = "country:"


def _full_name() -> Column:
    """Concatenate first and last name with a tab, which never occurs in a normalized name."""
    first, last = (
        F.nullif(normalize_name(part), F.lit(""))
        for part in ("first_name", "last_name")
    )
    return F.concat(first, F.lit("\t"), last).alias("name")


def _get_name_locations(warehouse: Warehouse) -> DataFrame:
    """Return distinct ``(node, name, place)`` rows, where ``node`` is the account's lowest key."""
    customers = warehouse.dim_customer
    accounts = materialize(
        customers.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(F.min("customer_key").alias("node"))
    )
    customer_nodes = customers.join(accounts, "customer_id", "left").withColumn(
        "node", F.coalesce("node", "customer_key")
    )
    updates = warehouse.table("customer_updates").join(accounts, "customer_id")
    addresses = warehouse.fact_sales.select(
        "customer_key", "billing_location_key"
    ).distinct()
    country = F.concat(
        F.lit(_COUNTRY_PREFIX), F.nullif(normalize_name("country"), F.lit(""))
    ).alias("place")
    address = F.concat(F.lit("address:"), F.col("billing_location_key").cast("string"))
    names_with_country = materialize(
        customer_nodes.select("customer_key", "node", _full_name(), country).distinct()
    )
    names_with_address = (
        names_with_country.drop("place").distinct().join(addresses, "customer_key")
    )
    return (
        union_by_name(
            [
                names_with_country.drop("customer_key"),
                updates.select("node", _full_name(), country),
                names_with_address.select("node", "name", address.alias("place")),
            ]
        )
        .distinct()
        .dropna()
    )


def _estimate_name_collision_probabilities(name_locations: DataFrame) -> DataFrame:
    """Return the lowest ``node`` and the name collision ``chance`` per ``name`` and ``place``."""
    is_country = F.col("place").startswith(_COUNTRY_PREFIX)
    person_count = F.col("people")
    # Accounts sharing a name count as one person at an address, but separately within a country.
    blocks = materialize(
        name_locations.groupBy("name", "place").agg(
            F.min("node").alias("node"),
            F.when(is_country, F.count("*")).otherwise(1).alias("people"),
        )
    )
    name_parts = blocks.select(
        "*", F.posexplode(F.split("name", "\t")).alias("part", "spelling")
    )
    name_counts = name_parts.withColumn(
        "anywhere", blocks.agg(F.sum(person_count)).scalar()
    )
    for count_col, df, keys in (
        ("here", blocks, ["place"]),
        ("bearers_here", name_parts, ["place", "part", "spelling"]),
        ("bearers_anywhere", name_parts, ["part", "spelling"]),
    ):
        name_counts = name_counts.join(
            materialize(df.groupBy(keys).agg(F.sum(person_count).alias(count_col))),
            keys,
        )

    def count_excluding_pair(col_name: str) -> Column:
        """Subtract the candidate pair from a count so that it does not bias the estimate."""
        return F.col(col_name) - F.least(person_count, F.lit(2))

    frequencies = (
        (count_excluding_pair(f"bearers_{scope}") + 1)
        / (count_excluding_pair(scope) + _GLOBAL_PSEUDOCOUNT)
        for scope in ("here", "anywhere")
    )
    population = count_excluding_pair("here") + F.when(
        is_country, _COUNTRY_PSEUDOCOUNT
    ).otherwise(1)
    return name_counts.groupBy("name", "place", "node").agg(
        (F.max(population) * F.product(F.greatest(*frequencies))).alias("chance")
    )


def build_identity_links(warehouse: Warehouse, max_chance: float) -> DataFrame:
    """Return matched keys ``node_a`` and ``node_b`` with ``reason``, ``place`` and ``chance``."""
    name_locations = materialize(_get_name_locations(warehouse))
    distinctive_names = materialize(
        _estimate_name_collision_probabilities(name_locations).filter(
            F.col("chance") <= max_chance
        )
    )
    exact_matches = add_column_suffix(name_locations, "a", "name", "place").join(
        add_column_suffix(distinctive_names, "b", "name", "place"), ["name", "place"]
    )
    fuzzy_matches = (
        find_single_edit_pairs(distinctive_names.select("name").distinct(), "name")
        .join(add_column_suffix(distinctive_names, "a", "place"), "name_a")
        .join(add_column_suffix(distinctive_names, "b", "place"), ["name_b", "place"])
    )
    id_matches = build_star_edges(
        warehouse.dim_customer, ["customer_id"], "customer_key"
    )
    links_by_reason = {
        "same_id": id_matches,
        "same_name": exact_matches,
        "misspelled": fuzzy_matches,
    }
    return (
        union_by_name(
            links.withColumn("reason", F.lit(reason))
            for reason, links in links_by_reason.items()
        )
        .filter(F.col("node_a") != F.col("node_b"))
        .withColumn("chance", F.greatest("chance_a", "chance_b"))
        .select("node_a", "node_b", "reason", "place", "chance")
    )


def resolve_customer_identities(
    spark: SparkSession, source: Source, max_chance: float = 0.05, target: Target = None
) -> DataFrame:
    """Return sales per person, merging records across new ids, misspellings and location changes.

    The record with the lowest key is a person's canonical record. Each line counts once, even with
    duplicate customer keys, and people without sales are included. An id that appears only in
    customer updates has no key or sales, and is excluded until it is loaded into the dimension.

    Under ``target``, ``people`` maps each customer key to its person and ``links`` gives the reason
    for each match, with the chance that it is a coincidence (at most ``max_chance``).
    """
    warehouse = open_warehouse(spark, source)
    folder = resolve_output_folder(spark, target, "identities")
    links = store_table(build_identity_links(warehouse, max_chance), f"{folder}/links")
    nodes = warehouse.dim_customer.select(
        F.col("customer_key").alias("node")
    ).distinct()
    components = connected_components(nodes, links).drop("size")
    person_mapping = store_table(
        components.toDF("customer_key", "person_key"), f"{folder}/people"
    )
    canonical_records = (
        warehouse.dim_customer.distinct()
        .join(person_mapping, "customer_key")
        .groupBy("person_key")
        .agg(
            F.min(F.struct("customer_key", *CUSTOMER.columns)).alias("first_record"),
            F.count_distinct("customer_key").alias("customer_keys"),
        )
    )
    lines = warehouse.fact_sales
    sales = totals_with_invoices(
        lines, person_mapping, "customer_key", "person_key", ["person_key"]
    )
    return canonical_records.join(sales, "person_key", "left").select(
        "person_key",
        *(f"first_record.{name}" for name in CUSTOMER.columns),
        "customer_keys",
        F.zeroifnull("invoices").alias("invoices"),
        "units",
        measures.round_money("amount").alias("amount"),
    )
