"""Remove boilerplate lines shared by many documents, such as menus, footers and disclaimers."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    unhex,
)

from mealmill.functions.expressions import let
from mealmill.functions.text import or_default
from mealmill.llm.corpus import ASCII_WHITESPACE, pack_keyed_rows, row_key, unpack_rows
from mealmill.operators.skew import skew_join, materialize_with_join_hint
from mealmill.sources.scratch import materialize


def drop_common_lines(
    docs: DataFrame, min_documents: int = 5, min_chars: int = 40
) -> DataFrame:
    """Remove common lines from ``text`` and add ``n_lines`` (the original line count) and ``n_dropped``.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace and lowercasing A-Z. A normalized line is
    common if it has at least ``min_chars`` characters and occurs in at least ``min_documents`` documents. Of those
    documents, only the one with the largest ID retains the line, including any repeats.

    No rows are dropped. A null or empty text counts as one empty line, and a text with all lines removed becomes empty.
    Rows with the same ``doc_id`` count as one document, as do all rows with a null ID, which sorts lowest.

    Lines are shuffled as 128-bit hashes, so the full texts are shuffled only once, to join with the positions to drop.
    """
    line_hashes = materialize(_hash_lines(docs, min_chars))
    line_doc_pairs = line_hashes.select("line", "key.doc_id").distinct()
    doc_counts = line_doc_pairs.groupBy("line").agg(
        count("*").alias("documents"), F.max("doc_id").alias("keeper")
    )
    common_lines = materialize_with_join_hint(
        doc_counts.where(col("documents") >= min_documents).drop("documents")
    )
    duplicate_lines = skew_join(line_hashes, common_lines, "line", "inner").where(
        "NOT key.doc_id <=> keeper"
    )
    drop_positions = (
        duplicate_lines.groupBy("key")
        .agg(collect_set("position").alias("dropped"))
        .hint("merge")
    )

    joined = skew_join(pack_keyed_rows(docs), drop_positions, "key").select(
        "row",
        _split_lines("row.text").alias("lines"),
        coalesce("dropped", array()).alias("dropped"),
    )
    return unpack_rows(
        joined,
        text=let(col("lines"), lambda lines: _remove_lines(lines, col("dropped"))),
        n_lines=size("lines").cast("bigint"),
        n_dropped=size("dropped").cast("bigint"),
    )


def _split_lines(text_column: str) -> Column:
    return split(or_default(text_column, ""), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the ``key``, ``position`` and hash (``line``) of each normalized line of at least ``min_chars`` characters."""
    lines = docs.select(row_key(), "text").select(
        "key", posexplode(_split_lines("text")).alias("position", "line")
    )
    stripped = btrim("line", lit(ASCII_WHITESPACE))
    digest = unhex(md5(translate(stripped, ascii_uppercase, ascii_lowercase)))
    return lines.where(length(stripped) >= min_chars).select(
        "key", "position", digest.alias("line")
    )


def _remove_lines(lines: Column, drop_positions: Column) -> Column:
    keep_positions = array_except(sequence(lit(0), size(lines) - 1), drop_positions)
    return array_join(transform(keep_positions, lambda position: lines[position]), "\n")
