"""Corpus queries over the ``documents``, ``labels`` and ``conversations`` tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from mealmill.llm import (
    chat_format,
    chat_layouts,
    fingerprints,
    licenses,
    mixing,
    packing,
    records,
)
from mealmill.llm.corpus import read_corpus
from mealmill.llm.jaccard_join import SimilarityConfig, jaccard_components
from mealmill.llm.line_dedup import drop_common_lines
from mealmill.llm.quality_classifier import fit_attention_model, score_quality
from mealmill.llm.quality_rules import (
    METRIC_COLUMNS,
    apply_quality_rules,
    fit_ngram_model,
)
from mealmill.llm.tokens import ID_BYTES
from mealmill.sources.scratch import output_folder


def license_scan(
    spark: SparkSession, data_dir: str, license_dir: str | None = None
) -> DataFrame:
    """Detect the licence each document matches as a whole, and any it references in a standalone line or paragraph.

    Text files in ``license_dir``, each named after its licence, are matched in addition to the built-in licence texts.
    """
    known_licenses = licenses.built_in_licenses(spark)
    if license_dir:
        known_licenses = known_licenses.union(
            licenses.read_licenses(spark, license_dir)
        )
    return licenses.scan_licenses(read_corpus(spark, data_dir), known_licenses)


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a single training text, with a loss mask over the assistant turns."""
    conversations = read_corpus(spark, data_dir, "conversations")
    return chat_format.format_chats(
        chat_layouts.extract_typed_turns(conversations, position="turn")
    )


def line_dedup(
    spark: SparkSession, data_dir: str, min_documents: int = 5, min_chars: int = 40
) -> DataFrame:
    """Drop common boilerplate lines and return each document's line counts and the SHA-256 of its remaining text."""
    cleaned = drop_common_lines(
        read_corpus(spark, data_dir).select("doc_id", "text"), min_documents, min_chars
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sketch of each document's shingles so that documents can be compared without their text."""
    sketches = fingerprints.fingerprint_documents(read_corpus(spark, data_dir))
    return sketches.select("doc_id", "sketch", "estimated_shingles")


def quality_scores(
    spark: SparkSession, data_dir: str, min_score: float = 0.7
) -> DataFrame:
    """Score each document's quality with an attention model, holding out 25% of the labels from training."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    scored = score_quality(
        docs, fit_attention_model(docs, labels.where(~_is_holdout()))
    )
    predicted = (col("score") >= min_score).cast("int")
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag documents as ``kept`` if they pass both the base rules and the n-gram model."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    evaluated = apply_quality_rules(docs, fit_ngram_model(docs, labels))
    return evaluated.select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "probability"
    )


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
    budget: int | None = None,
) -> DataFrame:
    """Resample documents toward uniform source weights, with upsampling capped at ``max_epochs``."""
    return mixing.mix_sources(
        read_corpus(spark, data_dir), target_entropy, max_epochs, budget
    )


def token_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    vocabulary: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Write the documents' token ids to a new ``tokens`` directory, then read back and summarise each record."""
    folder = f"{output_folder(spark, out_dir)}/tokens"
    records.write_records(read_corpus(spark, data_dir), folder, end_id, vocabulary)
    records_df = records.read_records(records.read_index(spark, folder), folder)
    return records_df.selectExpr(
        "doc_id",
        "start",
        f"length(ids) DIV {ID_BYTES} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 2048,
    vocabulary: str | None = None,
    separate_sources: bool = True,
) -> DataFrame:
    """Pack all documents into training sequences, separating near-duplicates and, by default, same-source documents."""
    return packing.pack_documents(
        read_corpus(spark, data_dir),
        capacity,
        vocabulary,
        separate_sources,
        SimilarityConfig(),
    )


def similar_documents(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Cluster near-duplicate documents into connected components, each identified by its smallest document id."""
    return jaccard_components(
        read_corpus(spark, data_dir), SimilarityConfig(shingle_words, threshold)
    )


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
