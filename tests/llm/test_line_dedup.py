"""Tests for line-level deduplication across documents."""

import random
from collections import defaultdict

import duckdb
import pyarrow as pa

from mealmill.llm import queries
from mealmill.llm.corpus import ASCII_WHITESPACE
from mealmill.llm.line_dedup import drop_common_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SQL_FOLDER,
    documents,
    lower_ascii,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sample_dir, values


def reference_line_dedup(rows, min_documents, min_chars):
    def normalize(line):
        return lower_ascii(line.strip(ASCII_WHITESPACE))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(-1 if doc_id is None else doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < min_chars
            or len(doc_ids) < min_documents
            or doc_id == max(doc_ids)
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        yield {
            "doc_id": doc_id,
            "text": "\n".join(kept_lines),
            "n_lines": len(lines),
            "n_dropped": len(lines) - len(kept_lines),
        }


def test_sample_output_matches_reference_sql(spark):
    with duckdb.connect() as connection:
        connection.read_parquet(
            f"{sample_dir('sf0.01')}/documents.parquet"
        ).create_view("documents")
        expected = pa.table(connection.sql((SQL_FOLDER / "line_dedup.sql").read_text()))
    assert any(values(expected, "n_dropped"))
    assert_same_rows(queries.line_dedup(spark, sample_dir("sf0.01")), expected)


def test_edge_case_rows_match_python_reference(spark, as_on_cluster):
    rng = random.Random(2)
    lines = [
        "menu",
        " MENU\r",
        "\x0bmenu\t",
        "\u00a0menu",
        "élan",
        "Élan",
        "😀😀😀",
        "😀😀😀😀",
        "",
    ]
    lines += map(str, range(990, 1040))
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 6))))
        for doc_id in range(20, 70)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "menu\nkept"),
        (25, "menu"),
        (15, "menu\n" * 50_000),
        *[(16, "twice")] * 4,
    ]

    cleaned = drop_common_lines(
        with_conflicting_columns(documents(spark, rows)), min_documents=3, min_chars=4
    ).toArrow()

    assert_same_rows(
        cleaned.select(["doc_id", "text", "n_lines", "n_dropped"]),
        reference_line_dedup(rows, 3, 4),
    )
    assert set(values(cleaned, "key", "_route", "a.b")) == {("extra",) * 3}


def test_empty_input_returns_no_documents(spark):
    assert drop_common_lines(documents(spark, [])).isEmpty()
