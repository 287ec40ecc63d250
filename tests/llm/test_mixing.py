"""Tests for temperature-based source mixing."""

import math
import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from mealmill.llm.mixing import mix_sources, temperature_weights
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, records, values

SIZES = [900_000, 90_000, 9_000, 1_000]


def entropy(weights):
    return -sum(weight * math.log2(weight) for weight in weights)


@pytest.fixture
def weigh(spark):
    sources_df = make_df(spark, "tokens bigint", [(size,) for size in SIZES])
    return lambda **kwargs: records(temperature_weights(sources_df, **kwargs))


def test_exponent_achieves_target_entropy(weigh):
    rows = weigh(target_entropy=1.5, max_epochs=1000)
    assert entropy(values(rows, "weight")) == pytest.approx(1.5, abs=1e-6)
    normalizer = sum(size ** rows[0]["exponent"] for size in SIZES)
    assert all(
        row["weight"] == pytest.approx(row["tokens"] ** row["exponent"] / normalizer)
        for row in rows
    )


def test_max_epochs_takes_precedence_over_target_entropy(weigh):
    rows = weigh(target_entropy=2, max_epochs=4, budget=500_000)
    assert max(row["quota"] / row["tokens"] for row in rows) == 4
    assert sum(values(rows, "quota")) == pytest.approx(500_000, abs=2)


def test_unreachable_entropy_falls_back_to_uniform_or_proportional_weights(weigh):
    assert values(weigh(target_entropy=9, max_epochs=1000), "weight") == [0.25] * 4
    assert values(weigh(target_entropy=0), "quota") == sorted(SIZES)
    with pytest.raises(ValueError, match="cannot fill"):
        weigh(budget=5_000_000)


def test_sampling_fills_quotas_evenly_regardless_of_row_order(spark, as_on_cluster):
    rng = random.Random(10)
    sources = ["hot"] * 2400 + ["mid"] * 500 + [None] * 100
    rows = [
        (doc_id, "word " * rng.randrange(20), source)
        for doc_id, source in enumerate(sources)
    ]

    def mix():
        return records(mix_sources(documents(spark, rows), block_tokens=100))

    mixed = mix()
    sample_counts = Counter(values(mixed, "doc_id"))
    total_tokens = sum(len(words_of(text)) + 1 for _, text, _ in rows)
    assert (
        len(set(values(mixed, "doc_id", "epoch"))) == len(mixed)
        and max(sample_counts.values()) == 4
    )
    sorted_rows = sorted(mixed, key=lambda row: (row["progress"], str(row["source"])))
    for source in set(sources):
        source_rows = [row for row in mixed if row["source"] == source]
        assert (
            -0.5
            <= source_rows[0]["weight"] * total_tokens
            - sum(len(words_of(row["text"])) + 1 for row in source_rows)
            <= 20.5
        )
        counts = [
            sample_counts[doc_id]
            for doc_id, _, doc_source in rows
            if doc_source == source
        ]
        assert max(counts) - min(counts) <= 1
        first_half_count = sum(
            row["source"] == source for row in sorted_rows[: len(mixed) // 2]
        )
        assert first_half_count / len(source_rows) == pytest.approx(0.5, abs=0.2)
    blocks = [
        block
        for block, _ in groupby(
            sorted_rows, lambda row: (row["source"], row["epoch"], row["block"])
        )
    ]
    assert len(blocks) == len(set(blocks))

    rng.shuffle(rows)
    assert_same_rows(mix(), mixed)


def test_single_source_with_edge_case_rows_is_repeated_in_full(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), (4, "one"), (4, "other")]
    docs = with_conflicting_columns(documents(spark, rows))
    mixed = records(mix_sources(docs, tokens=col("n_chars"), budget=2 * len(rows)))
    assert Counter(values(mixed, "doc_id", "text")) == Counter(rows * 2)
    assert set(values(mixed, "epoch", "origin")) == {(0, "extra"), (1, "extra")}


def test_empty_input_returns_empty_mixture(spark):
    assert mix_sources(documents(spark, [])).isEmpty()
