"""Tests that compare bottom-k sketch estimates with exact shingle sets."""

import random

import pytest
from pyspark.sql.functions import col

from mealmill.llm import fingerprints
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    make_numbered_documents,
    random_words,
    build_shingles,
    with_conflicting_columns,
)
from tests.support import index_by_key, records, values


def compare_fingerprints(spark, pairs):
    first_sketch = fingerprints.sketch("first")
    second_sketch = fingerprints.sketch("second")
    sketches_df = make_df(spark, "first string, second string", pairs).withColumns(
        {"a": first_sketch, "b": second_sketch}
    )
    a, b = col("a"), col("b")
    estimates = {
        "resemblance": fingerprints.resemblance(a, b),
        "containment": fingerprints.containment(a, b),
        "distinct": fingerprints.estimate_distinct_shingles(a),
        "is_same": fingerprints.sketch_to_hex(a) == fingerprints.sketch_to_hex(b),
    }
    for row in records(sketches_df.withColumns(estimates)):
        yield row, build_shingles(row["first"], 5), build_shingles(row["second"], 5)


def test_estimates_are_exact_for_short_and_edge_case_texts(spark):
    words = random_words(random.Random(3), 120)
    texts = [*EDGE_CASE_TEXTS, " ".join(words), " ".join(words[40:]).upper()]
    for row, first, second in compare_fingerprints(
        spark, [(left, right) for left in texts for right in texts]
    ):
        assert row["distinct"] == len(first)
        assert row["resemblance"] == (
            len(first & second) / len(first | second) if first | second else 1
        )
        assert row["containment"] == (len(first & second) / len(first) if first else 1)
        assert row["is_same"] == (first == second)


def test_long_text_estimates_are_within_tolerance_at_any_overlap(spark):
    rng, pairs = random.Random(4), []
    for prefix_length in range(0, 20_001, 2000):
        words = random_words(rng, 20_000)
        pairs.append(
            (" ".join(words), " ".join(words[:prefix_length] + random_words(rng, 5000)))
        )
    for row, first, second in compare_fingerprints(spark, pairs):
        assert len(row["a"]) == fingerprints.SKETCH_SIZE
        assert row["distinct"] == pytest.approx(len(first), rel=0.3)
        assert row["resemblance"] == pytest.approx(
            len(first & second) / len(first | second), abs=0.13
        )
        assert row["containment"] == pytest.approx(
            len(first & second) / len(first), abs=0.13
        )


def test_merged_chunk_sketches_match_full_document_sketch(spark, as_on_cluster):
    words = random_words(random.Random(5), 3000)
    chunks = [
        (1, " ".join(words[start : start + 104])) for start in range(0, 3000, 100)
    ]
    docs = with_conflicting_columns(
        documents(spark, [*chunks, *chunks[:3], (2, " ".join(words)), (None, None)])
    )

    merged = index_by_key(
        fingerprints.merge_sketches(
            fingerprints.fingerprint_documents(docs), by="doc_id"
        ),
        "doc_id",
    )

    assert merged[1]["sketch"] == merged[2]["sketch"] != merged[None]["sketch"] == []


def test_empty_input_returns_no_sketches(spark):
    assert (
        values(
            fingerprints.fingerprint_documents(make_numbered_documents(spark, [])),
            "sketch",
        )
        == []
    )
