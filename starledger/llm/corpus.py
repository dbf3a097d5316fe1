"""Utilities for reading a corpus, assigning document keys and sampling training examples."""

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.text_statistics import FEATURES, with_statistics
from starledger.operators.joins import null_safe_join
from starledger.sources.scratch import materialize
from starledger.sources.warehouse import table_path

# Default limit on the number of labelled documents used for training.
MAX_EXAMPLES = 50_000

_MAX_DOC_ID = 2**63 - 1


def read_table(
    spark: SparkSession, corpus_dir: str | os.PathLike, table_name: str
) -> DataFrame:
    """Read ``<table_name>.parquet`` from a corpus directory."""
    return spark.read.parquet(table_path(corpus_dir, table_name))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def restore_document_columns(edited: DataFrame, documents: DataFrame) -> DataFrame:
    """Select the columns of ``documents`` from ``edited``, recomputing ``n_chars`` if present."""
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        edited = edited.withColumn("n_chars", F.coalesce(length, "n_chars"))
    return edited.select(
        *(f"`{name.replace('`', '``')}`" for name in documents.columns)
    )


def with_document_key(documents: DataFrame, key_column: str) -> DataFrame:
    """Add a struct of ``order`` and ``variant`` that identifies and orders the documents.

    ``order`` is the ``doc_id``, with nulls last. ``variant`` is a hash of the text if the id is
    duplicated or null, and 0 otherwise. Rows with the same id and text therefore share a key, while
    rows with the same id but different text do not.
    """
    id_counts = documents.groupBy("doc_id").agg(F.count("*").alias(key_column))
    ambiguous_ids = materialize(
        id_counts.filter((F.col(key_column) > 1) | F.col("doc_id").isNull())
    )
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    variant = F.lit(0).cast("long")
    if not ambiguous_ids.isEmpty():
        documents = null_safe_join(documents, ambiguous_ids, ["doc_id"], "left")
        content_hash = F.xxhash64(F.col("text").cast("string"), order)
        variant = F.when(F.col(key_column).isNull(), variant).otherwise(content_hash)
    return documents.withColumn(
        key_column, F.struct(order.alias("order"), variant.alias("variant"))
    )


def deduplicate_by_document_key(documents: DataFrame, key_column: str) -> DataFrame:
    """Keep one row per document key. Only rows with a duplicated or null id are shuffled."""
    is_unique = F.col(key_column)["variant"] == 0
    return documents.filter(is_unique).union(
        documents.filter(~is_unique).dropDuplicates([key_column])
    )


def is_held_out() -> Column:
    """Return a predicate for the holdout set, the third of documents excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def read_training_labels(
    spark: SparkSession, corpus_dir: str | os.PathLike
) -> DataFrame:
    """Read the labels table, excluding the holdout set."""
    return read_table(spark, corpus_dir, "labels").filter(~is_held_out())


def collect_training_examples(
    documents: DataFrame, labels: DataFrame, label_column: str, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect features and boolean labels for up to ``max_examples`` documents, sampled by id hash.

    Null labels are ignored. If an id has several labels, the minimum is used.
    """
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    valid_labels = labels.select(
        "doc_id", F.col(label_column).cast("int").alias("label")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.min("label").alias("label"))
    doc_labels = doc_labels.join(documents.select("doc_id").distinct(), "doc_id")
    # Filter out hashes far above the sample cutoff early, to avoid collecting them from every task.
    sample_fraction = (2 * max_examples + 100) / max(doc_labels.count(), 1)
    candidates = doc_labels.filter(
        F.xxhash64("doc_id") / 2.0**64 + 0.5 <= sample_fraction
    )
    sampled_labels = F.broadcast(candidates.orderBy(*sample_order).limit(max_examples))
    examples = with_statistics(
        documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    )
    training_data = (
        examples.orderBy(*sample_order, *FEATURES)
        .select("label", *FEATURES)
        .limit(max_examples)
    )
    label_values, *features = (
        column.to_numpy() for column in training_data.toArrow().columns
    )
    return np.column_stack(features), label_values > 0
