"""Tests for the corpus pipeline, where each stage consumes the previous stage's output."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from mealmill.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import index_by_key, records, sample_dir, read_sample_rows, values

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_every_stage_processes_synthetic_documents(spark, tmp_path, monkeypatch):
    rng = random.Random(16)
    sample = read_sample_rows("sf0.001", "documents")
    high_quality_ids = {
        row["doc_id"] for row in read_sample_rows("sf0.001", "labels") if row["quality"]
    }
    vocabulary = [
        word
        for row in sample
        if row["doc_id"] in high_quality_ids
        for word in row["text"].split()
    ]

    def random_text(n_words, separator=" "):
        return separator.join(rng.choices(vocabulary, k=n_words))

    # Synthetic data: a low-quality text, a text with an exact and a near duplicate, and six texts sharing a footer.
    text, footer = random_text(400), random_text(60)
    synthetic_texts = [
        random_text(200, "$$$ "),
        text,
        text,
        f"{text} {random_text(9)}",
        *[f"{random_text(90)}\n{footer}" for _ in range(6)],
    ]
    rows = sample + [
        {"doc_id": 1000 + i, "text": text, "source": "small"}
        for i, text in enumerate(synthetic_texts)
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    pq.write_table(
        pa.Table.from_pylist(read_sample_rows("sf0.001", "labels")),
        tmp_path / "labels.parquet",
    )
    stage_outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda docs: stage_outputs.append(materialize(docs)) or stage_outputs[-1],
    )

    packed = records(corpus_pipeline.run(spark, str(tmp_path)))

    assert [docs.columns for docs in stage_outputs[:-1]] == [COLUMNS] * 4
    filtered, line_deduped, doc_deduped = (
        index_by_key(docs, "doc_id") for docs in stage_outputs[:3]
    )
    assert {
        row["doc_id"]
        for row in sample
        if row["doc_id"] in high_quality_ids and len(row["text"].split()) >= 50
    } < set(filtered)
    assert [doc_id for doc_id in sorted(filtered) if doc_id >= 1000] == list(
        range(1001, 1010)
    )
    assert line_deduped.keys() == filtered.keys() and [
        doc_id for doc_id in line_deduped if footer in line_deduped[doc_id]["text"]
    ] == [1009]
    assert all(row["n_chars"] == len(row["text"]) for row in line_deduped.values())
    assert [doc_id for doc_id in sorted(doc_deduped) if doc_id >= 1000] == [
        1001,
        *range(1004, 1010),
    ]
    sample_counts = Counter(values(stage_outputs[3], "doc_id"))
    assert set(sample_counts) < set(doc_deduped) and max(sample_counts.values()) > 1
    assert (
        Counter(row["doc_id"] for row in packed if row["start"] == 0) == sample_counts
    )
    assert len(set(values(packed, "bin_id", "doc_id"))) == len(packed)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, stage):
    docs = with_conflicting_columns(
        documents(
            spark,
            [*enumerate(EDGE_CASE_TEXTS[:-1]), (None, None), (4, "one"), (4, "one")],
        )
    )
    expected_count = {"quality_rules": 0, "jaccard_join": 9}.get(name, 12)
    assert stage(spark, docs, sample_dir("sf0.001")).count() == expected_count
    assert stage(spark, docs.limit(0), sample_dir("sf0.001")).count() == 0
