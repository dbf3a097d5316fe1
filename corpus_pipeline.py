"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. All stages
except the last preserve the schema of ``docs``, so each can be run independently or skipped.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger import build_session
from starledger.llm.corpus import read_table, read_training_labels
from starledger.llm.guess_cost import GuessModel
from starledger.llm.jaccard_join import drop_near_duplicates
from starledger.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from starledger.llm.quality_classifier import (
    drop_low_quality_documents,
    fit_quality_classifier,
)
from starledger.llm.secret_scan import collect_common_words, redact_secrets
from starledger.llm.substring_dedup import deduplicate_passages
from starledger.sources.scratch import materialize_steps


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier fit on the corpus labels. No-op without labels."""
    return drop_low_quality_documents(
        docs, fit_quality_classifier(docs, read_training_labels(spark, sf_dir))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the first document in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first occurrence."""
    return deduplicate_passages(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials with a placeholder. No documents are dropped."""
    return redact_secrets(docs, GuessModel(collect_common_words(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs, checksum and packed position."""
    return pack_pieces(tokenize_and_split(docs).withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scans", hide_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    Each stage's output is materialized as Parquet in the shared directory. Only the final output
    is retained.
    """
    *cleaning_stages, packing_stage = (stage for _, stage in STAGES)

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for stage in cleaning_stages:
            docs = materialize_steps(spark, partial(stage, spark, docs, sf_dir))
        return packing_stage(spark, docs, sf_dir)

    return materialize_steps(spark, run_stages)


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    pieces = run(build_session("corpus pipeline"), args.corpus)
    assemble_sequences(pieces).write.parquet(args.output)


if __name__ == "__main__":
    main()
