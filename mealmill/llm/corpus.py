"""Corpus table schemas and helpers shared across operators."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64
from pyspark.sql.types import StructType

from mealmill.session import SHUFFLE_PARTITIONS
from mealmill.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# ASCII whitespace characters that delimit words.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def select_document_columns(df: DataFrame) -> DataFrame:
    """Select only the columns in the ``documents`` schema."""
    return df.select(StructType.fromDDL(SCHEMAS["documents"]).names)


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def row_key() -> Column:
    """Build a join key that handles null or duplicate IDs. Only rows with the same ID and text share a key."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash")).alias("key")


def pack_keyed_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``row`` struct alongside its ``key`` to avoid column name collisions in joins."""
    return docs.select(row_key(), struct("*").alias("row"))


def unpack_rows(df: DataFrame, **results: Column) -> DataFrame:
    """Expand the ``row`` struct into columns. ``results`` overwrite columns of the same name or are appended."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            columns | {name: value.alias(name) for name, value in results.items()}
        ).values()
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size value with its class definition, so executors don't need this package installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
