"""Tests for the quality rules and the attention classifier. The low-quality texts are synthetic."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mealmill.llm import queries
from mealmill.llm.corpus import SCHEMAS
from mealmill.llm.labelled import SampleBounds, sample_labelled_documents
from mealmill.llm.quality_classifier import (
    fit_attention_model,
    extract_passage_features,
    score_quality,
    train_attention_model,
)
from mealmill.llm.quality_rules import (
    METRIC_COLUMNS,
    apply_quality_rules,
    fit_ngram_model,
    train_ngram_model,
)
from mealmill.llm.words import hash_strings, split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    make_numbered_documents,
    random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import index_by_key, records, sample_dir, read_sample_rows, values


def reference_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def labelled():
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows("sf0.01", "documents")
    }
    return [
        (row["doc_id"], texts[row["doc_id"]], row["quality"])
        for row in read_sample_rows("sf0.01", "labels")
    ]


def test_metrics_match_reference_and_only_base_rules_apply_without_labels(spark):
    rng = random.Random(6)
    fragments = [
        "a",
        "A",
        "b",
        "é",
        "#",
        "<|>",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\u00a0",
    ]
    words = random_words(rng, 52)
    boundary_cases = [
        words[:49],
        words[:50],
        words[:39] + words[:13],
        words[:38] + words[:13],
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)
    ]
    rows = (
        list(enumerate(texts + list(map(" ".join, boundary_cases))))
        + [(None, "a b")] * 2
    )
    docs = with_conflicting_columns(documents(spark, rows))

    results = records(
        apply_quality_rules(
            docs, fit_ngram_model(docs, make_df(spark, SCHEMAS["labels"], []))
        )
    )

    assert len(results) == len(rows)
    for row in results:
        assert tuple(
            row[name] for name in (*METRIC_COLUMNS, "base_failed")
        ) == reference_metrics(row["text"])
        assert row["kept"] is not row["base_failed"] and row["probability"] == 0.5


def test_rules_generalize_to_held_out_documents(spark, labelled):
    train_rows = [row for row in labelled if row[0] % 2]
    docs = documents(spark, [row[:2] for row in labelled])
    labels = [(row[0], row[2]) for row in train_rows]

    results = index_by_key(
        apply_quality_rules(
            docs, fit_ngram_model(docs, make_df(spark, SCHEMAS["labels"], labels))
        ),
        "doc_id",
    )

    held_out = [
        (label, results[doc_id]) for doc_id, _, label in labelled if not doc_id % 2
    ]
    predictions = [
        (label, row["kept"]) for label, row in held_out if not row["base_failed"]
    ]
    assert np.mean([is_kept for label, is_kept in predictions if label]) > 0.98
    assert np.mean([is_kept for label, is_kept in predictions if not label]) < 0.1
    assert not any(row["kept"] and row["base_failed"] for row in results.values())


def test_probabilities_are_calibrated_on_noisy_labels():
    rng = random.Random(7)

    def make_texts(suffix, count):
        return [
            " ".join(word + suffix for word in random_words(rng, 60))
            for _ in range(count)
        ]

    labels = [
        rng.random() < positive_rate for positive_rate in (0.9, 0.3) for _ in range(600)
    ]
    model = train_ngram_model(
        pa.array(make_texts("", 600) + make_texts("$$", 600)), np.array(labels, int)
    )
    for suffix, positive_rate in ("", 0.9), ("$$", 0.3):
        held_out = pa.array(make_texts(suffix, 200))
        assert model.probabilities(
            held_out, hash_strings(split_words(held_out))
        ).mean() == pytest.approx(positive_rate, abs=0.05)


def test_scores_are_independent_of_batch_composition(labelled):
    texts = pa.array([row[1] for row in labelled[:150]])
    labels = np.array([row[2] for row in labelled[:150]])
    ngram_model = train_ngram_model(texts, labels)
    attention_model = train_attention_model(texts, labels)

    def score_batch(batch):
        batch = pa.array(batch)
        word_hashes = hash_strings(split_words(batch))
        features = extract_passage_features(batch)
        return [
            ngram_model.probabilities(batch, word_hashes),
            attention_model.forward(features).scores,
        ]

    batch = [*EDGE_CASE_TEXTS[1:], labelled[0][1], "#"]
    assert np.allclose(
        score_batch(batch),
        np.hstack([score_batch([text]) for text in batch]),
        rtol=0,
        atol=1e-12,
    )


def test_sampling_respects_bounds_and_returns_untruncated_texts_with_valid_labels(
    spark,
):
    docs = documents(
        spark,
        [
            *[(i, str(i) * 5) for i in range(10, 60)],
            (10, "z"),
            (1, "long" * 9),
            (None, "none"),
        ],
    )
    edge_cases = [(10, 1), (1, 1), (11, None), (12, 7), (None, 1), (999, 1)]
    labels_df = make_df(
        spark, SCHEMAS["labels"], [(i, i % 2) for i in range(10, 60)] + edge_cases
    )

    for bounds, expected_size in (
        (SampleBounds(99, 999, 30), 50),
        (SampleBounds(99, 205, 30), 20),
        (SampleBounds(7, 999, 99), 7),
    ):
        texts, labels = sample_labelled_documents(
            with_conflicting_columns(docs), with_conflicting_columns(labels_df), bounds
        )
        valid_pairs = {("long" * 9, 1), *[(str(i) * 5, i % 2) for i in range(10, 60)]}
        assert (
            len(texts)
            == expected_size
            == len(set(zip(texts.to_pylist(), labels)) & valid_pairs)
        )


def test_classifier_is_accurate_on_held_out_documents_without_label_leakage(
    spark, labelled, tmp_path
):
    flipped_labels = [
        {"doc_id": doc_id, "quality": label ^ is_held_out(doc_id)}
        for doc_id, _, label in labelled
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(read_sample_rows("sf0.01", "documents")),
        tmp_path / "documents.parquet",
    )

    scored = index_by_key(queries.quality_scores(spark, sample_dir("sf0.01")), "doc_id")

    assert scored == index_by_key(
        queries.quality_scores(spark, str(tmp_path)), "doc_id"
    )
    assert all(
        row["held_out"] == is_held_out(doc_id) and 0 <= row["score"] <= 1
        for doc_id, row in scored.items()
    )
    for target_label in 0, 1:
        is_correct = [
            scored[doc_id]["predicted"] == label
            for doc_id, _, label in labelled
            if is_held_out(doc_id) and label == target_label
        ]
        assert np.mean(is_correct) > 0.9


def test_attention_identifies_single_low_quality_passage_in_long_document(spark):
    rng = random.Random(8)

    def make_text(n_passages, bad_index=None):
        return " ".join(
            word + "$$" * (i == bad_index)
            for i in range(n_passages)
            for word in random_words(rng, 64)
        )

    model = train_attention_model(
        pa.array([make_text(8, None if i % 2 else i % 8) for i in range(200)]),
        np.arange(200) % 2,
    )
    scored = index_by_key(
        score_quality(
            make_numbered_documents(
                spark, [make_text(30), make_text(30, bad_index=29)]
            ),
            model,
        ),
        "doc_id",
    )

    assert scored[0]["score"] > 0.7 and scored[1]["score"] < 0.3
    assert np.argmax(scored[1]["attention"]) == 29 and sum(
        scored[1]["attention"]
    ) == pytest.approx(1)


def test_gradient_matches_finite_differences(labelled):
    texts = pa.array([row[1] for row in labelled[:6]])
    labels = np.arange(6) % 2
    features = extract_passage_features(texts)
    rng = np.random.default_rng(9)
    untrained = train_attention_model(texts[:0], labels[:0])
    model = untrained._make(
        rng.normal(scale=0.4, size=weights.shape) for weights in untrained
    )

    def compute_loss(name, delta):
        scores = (
            model._replace(**{name: getattr(model, name) + delta})
            .forward(features)
            .scores
        )
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    for name, gradient in model.gradient(features, labels)._asdict().items():
        delta = 1e-5 * rng.normal(size=gradient.shape)
        assert compute_loss(name, delta) - compute_loss(name, -delta) == pytest.approx(
            2 * np.sum(gradient * delta), rel=1e-4
        )


def test_scoring_handles_edge_case_rows_and_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (None, "a")])
    )
    model = fit_attention_model(
        docs.limit(0), make_df(spark, SCHEMAS["labels"], [(1, 1)])
    )
    assert values(score_quality(docs, model), "score") == [0.5] * (
        len(EDGE_CASE_TEXTS) + 2
    )
    assert score_quality(docs.limit(0), model).isEmpty()
