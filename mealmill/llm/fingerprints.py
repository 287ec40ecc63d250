"""Document fingerprints: bottom-k sketches of word shingles.

A sketch is a sorted ``array<bigint>`` of the ``k`` smallest 63-bit hashes of a text's distinct shingles. It is a uniform
sample that is consistent across texts (Broder, "On the resemblance and containment of documents", 1997). Estimates are
exact for texts with fewer than ``k`` shingles and otherwise have an error of about ``1 / sqrt(k)``. Sketches must be
compared and merged using the same ``k`` they were built with.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from mealmill.functions.expressions import let
from mealmill.llm.words import Runs, apply_text_udf, shingle_sets
from mealmill.operators.skew import top_k_per_group

SKETCH_SIZE = 128

_MAX_HASH = 2**63 - 1


def sketch(text: Column | str, k: int = SKETCH_SIZE, shingle_size: int = 5) -> Column:
    """Compute the bottom-k sketch of the full text, ignoring differences in ASCII case and whitespace.

    Text that is null or has no words yields an empty sketch. Text shorter than one shingle yields a single hash.
    """

    def compute_bottom_k(texts: pa.Array) -> pa.Array:
        shingles = shingle_sets(texts, shingle_size)
        return (
            Runs(shingles.values >> 1, shingles.offsets)
            .where(shingles.positions < k)
            .to_arrow()
        )

    return apply_text_udf(compute_bottom_k, "array<bigint>", text)


def fingerprint_documents(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_size: int = 5
) -> DataFrame:
    """Add ``sketch`` and ``estimated_shingles`` columns to every row, including duplicates."""
    docs_with_sketch = docs.withColumn("sketch", sketch("text", k, shingle_size))
    return docs_with_sketch.withColumn(
        "estimated_shingles", estimate_distinct_shingles(col("sketch"), k)
    )


def merge_sketches(sketches: DataFrame, by: str, k: int = SKETCH_SIZE) -> DataFrame:
    """Return the ``sketch`` of the union of shingles for each value of ``by``, including null.

    Input sketches may represent a source's documents, or chunks of one text that overlap by ``shingle_size - 1`` words.
    Duplicates and input order do not affect the result. At most ``k`` hashes per group are shuffled between any two tasks.
    """
    hashes = sketches.select(
        col(by).alias("group"), explode_outer("sketch").alias("hash")
    ).distinct()
    bottom_k = top_k_per_group(hashes, ["group"], [asc_nulls_last("hash")], k)
    return bottom_k.groupBy(col("group").alias(by)).agg(
        sort_array(collect_list("hash")).alias("sketch")
    )


def estimate_distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from a sketch."""
    return when(size(hashes) < k, size(hashes)).otherwise(
        (k - 1) / (_sketch_threshold(hashes, k) / _MAX_HASH)
    )


def resemblance(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches. Return 1 if both sketches are empty."""
    intersection_size = size(array_intersect(left, right))
    union_size = (
        _count_comparable_hashes(left, right, k)
        + _count_comparable_hashes(right, left, k)
        - intersection_size
    )
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def containment(query: Column, reference: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of shingles in ``query`` that also appear in ``reference``.

    Return 1 if ``query`` is empty, or null if the reference text is so much larger that no query hashes are comparable.
    """
    ratio = try_divide(
        size(array_intersect(query, reference)),
        _count_comparable_hashes(query, reference, k),
    )
    return when(size(query) == 0, 1.0).otherwise(ratio)


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a hex string with 16 digits per hash."""
    return lower(
        array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def _sketch_threshold(hashes: Column, k: int) -> Column:
    """Return the threshold at or below which the sketch retains all of its text's hashes."""
    return coalesce(get(hashes, k - 1), lit(_MAX_HASH))


def _count_comparable_hashes(hashes: Column, other: Column, k: int) -> Column:
    """Count hashes at or below the other sketch's threshold, where membership in its text can be determined."""
    return let(
        _sketch_threshold(other, k),
        lambda threshold: size(F.filter(hashes, lambda value: value <= threshold)),
    )
