"""Queries that run each operator on a corpus folder, reporting texts and token lists as hashes.

The folder contains ``documents``, ``labels`` and ``embeddings``, each as ``<table>.parquet``. The
results are small enough to store with every corpus release and to compare between releases.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.corpus import is_held_out, read_table, read_training_labels
from starledger.llm.guess_cost import GuessModel
from starledger.llm.jaccard_join import find_near_duplicate_groups
from starledger.llm.nearest_neighbours import find_nearest_neighbours
from starledger.llm.packing import tokenize_and_split, pack_pieces
from starledger.llm.piece_encoding import encode_pieces
from starledger.llm.quality_classifier import (
    QUALITY_THRESHOLD,
    fit_quality_classifier,
    score_quality,
)
from starledger.llm.quality_rules import apply_quality_rules, fit_quality_rules
from starledger.llm.secret_scan import (
    BASE_KINDS,
    KINDS,
    collect_common_words,
    scan_secrets,
)
from starledger.llm.substring_dedup import deduplicate_passages_with_stats
from starledger.llm.text_statistics import COUNTS
from starledger.llm.token_counts import count_tokens


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    documents = _texts(spark, folder)
    model = fit_quality_classifier(documents, read_training_labels(spark, folder))
    return score_quality(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and whether it passes the fixed and learned rules."""
    documents = _texts(spark, folder)
    rules = fit_quality_rules(documents, read_training_labels(spark, folder))
    results = apply_quality_rules(documents, rules)
    return results.select("doc_id", *COUNTS, "base_failed", "kept", "rejected_by")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts of the three base kinds.

    Assignments are reported in full, from the start of the name to the end of the value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def to_report_span(secret: Column) -> Column:
        start = F.coalesce(secret.name_start, secret.start).alias("start")
        kind_rank = F.array_position(F.lit(list(KINDS)), secret.kind).alias("place")
        return F.struct(
            start, kind_rank, secret.end.alias("end"), secret.kind.alias("kind")
        )

    def format_spans(secrets: Column | str) -> Column:
        sorted_spans = F.sort_array(F.transform(secrets, to_report_span))
        spans = F.transform(
            sorted_spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)
        )
        return F.array_join(spans, ",")

    documents = _texts(spark, folder)
    return scan_secrets(documents, GuessModel(collect_common_words(documents))).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def piece_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return hashes of each document's SentencePiece ids and of the text decoded from them."""
    return encode_pieces(_texts(spark, folder), round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's unigram token count, language and source."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "lang", "source", "text"
    )
    return count_tokens(documents).drop("text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words in duplicate passages and a hash of the text left."""
    text = F.coalesce("text", F.lit(""))
    single_spaced = F.trim(F.regexp_replace(text, r"[\t-\r][ \t-\r]*| [ \t-\r]+", " "))
    return deduplicate_passages_with_stats(_texts(spark, folder)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shingle count and the lowest id in its near-duplicate group."""
    return find_near_duplicate_groups(_texts(spark, folder))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's checksum and position in the packed training sequences."""
    pieces = tokenize_and_split(_texts(spark, folder))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the 20 nearest to each vector whose id is divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        embeddings, F.col("vec_id") % 20 == 0, count=20
    ).neighbours
