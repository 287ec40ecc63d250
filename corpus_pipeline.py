"""Build packed training sequences from raw documents: filter, strip boilerplate, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, reads the five ``documents`` columns and ignores any others. All stages
except the last return the same five columns. Handling of nulls, duplicate rows and ties is defined by each stage's
operator. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from mealmill.llm.corpus import select_document_columns, read_corpus
from mealmill.llm.jaccard_join import drop_near_duplicates
from mealmill.llm.line_dedup import drop_common_lines
from mealmill.llm.mixing import mix_sources
from mealmill.llm.packing import pack_documents
from mealmill.llm.quality_rules import apply_quality_rules, fit_ngram_model
from mealmill.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, using a model trained on the labelled documents in ``sf_dir``."""
    model = fit_ngram_model(
        read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "labels")
    )
    return select_document_columns(
        apply_quality_rules(select_document_columns(docs), model).where("kept")
    )


def strip_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many documents and recompute ``n_chars``. No documents are dropped."""
    return select_document_columns(
        drop_common_lines(select_document_columns(docs)).withColumn(
            "n_chars", length("text").cast("bigint")
        )
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(select_document_columns(docs))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total token count."""
    return select_document_columns(mix_sources(select_document_columns(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences, assigning copies of a document to different sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_common_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("source_mixing", balance_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
