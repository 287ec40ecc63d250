"""Detect licenses by matching digests of normalized text."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    concat,
    expr,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    transform,
)

from mealmill.functions.expressions import let
from mealmill.functions.text import or_default
from mealmill.llm.corpus import row_key
from mealmill.llm.known_licenses import get_license_variants
from mealmill.operators.skew import skew_join, materialize_with_join_hint

# Maps equivalent spellings in license text to their canonical form.
SPELLING_VARIANTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https:": "http:",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_DECORATION = r"[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT_PREFIX = r"(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)[ \t]*+\d{4})"
_COPYRIGHT_LINE = rf"\n{_DECORATION}{_COPYRIGHT_PREFIX}[^\n]*+(?:\n{_DECORATION}all rights reserved{_DECORATION}(?=\n|\z))?"
_LIST_MARKER = rf"\n{_DECORATION}(?:\d{{1,2}}[.)]|\(?[a-z]\)|\(\d{{1,2}}\))[ \t]"


def built_in_licenses(spark: SparkSession) -> DataFrame:
    """Return the ``license_id`` and ``text`` of common short licenses, file headers and one-line notices."""
    return spark.createDataFrame(
        pa.table(list(zip(*get_license_variants())), names=["license_id", "text"])
    )


def read_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``license_id`` and ``text`` from a folder of files named ``<license_id>`` or ``<license_id>.txt``."""
    license_id = regexp_replace("_metadata.file_name", r"\.txt\z", "")
    return spark.read.text(folder, wholetext=True).select(
        license_id.alias("license_id"), col("value").alias("text")
    )


def scan_licenses(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """Match each document against the ``licenses`` catalog of ``license_id`` and ``text`` rows.

    Two texts match if their letters and digits are identical, ignoring case, ``SPELLING_VARIANTS``, list numbering and
    copyright lines. Any other difference, even a single word, prevents a match.

    The result has ``doc_id``, the ``digest`` of the full text, and its matching ``license_id`` (the first in sort order,
    or null). Each paragraph and line is matched in the same way, and the ``licenses`` column lists all matches. Rows
    are deduplicated by ID and text. A text that is empty after normalization matches nothing, and licenses with a null
    ID are ignored.
    """
    normalized = licenses.select(
        "license_id", _remove_line_breaks(_normalize_lines("text")).alias("wording")
    )
    valid = normalized.where("license_id IS NOT NULL AND wording != ''")
    catalog = materialize_with_join_hint(
        valid.select("license_id", sha2("wording", 256).alias("digest")).distinct()
    )

    match_units = posexplode(let(_normalize_lines("text"), _split_match_units)).alias(
        "unit", "wording"
    )
    exploded = docs.select(row_key(), "text").select("key", match_units)
    digests = exploded.select(
        "key", expr("unit = 0 AS is_entire"), sha2("wording", 256).alias("digest")
    )
    joined = skew_join(digests, catalog, "digest").where(
        "is_entire OR license_id IS NOT NULL"
    )
    aggregated = joined.groupBy("key").agg(
        expr("min(digest) FILTER (WHERE is_entire) AS digest"),
        expr("min(license_id) FILTER (WHERE is_entire) AS license_id"),
        sort_array(collect_set("license_id")).alias("licenses"),
    )
    return aggregated.select("key.doc_id", "digest", "license_id", "licenses")


def _normalize_lines(text_column: str) -> Column:
    """Normalize text for license matching, preserving line breaks."""
    normalized = concat(lit("\n"), lower(or_default(text_column, "")))
    normalized = regexp_replace(normalized, f"{_COPYRIGHT_LINE}|{_LIST_MARKER}", "\n")
    for variant, canonical in SPELLING_VARIANTS.items():
        normalized = replace(normalized, lit(variant), lit(canonical))
    # Most removed characters are spaces, and a literal replace strips them much faster than a regex.
    return regexp_replace(replace(normalized, lit(" ")), r"[^a-z\n\p{L}\p{N}]++", "")


def _remove_line_breaks(lines: Column) -> Column:
    return replace(lines, lit("\n"))


def _split_match_units(lines: Column) -> Column:
    """Return a deduplicated array of the full text followed by its paragraphs and lines."""
    paragraphs = transform(
        split(lines, "\n\n"), lambda paragraph: _remove_line_breaks(paragraph)
    )
    return array_distinct(
        concat(array(_remove_line_breaks(lines)), paragraphs, split(lines, "\n"))
    )
