"""Tests for chat layouts and templates. All turns are synthetic, and some records are deliberately malformed."""

import json
import random

import pytest
from pyspark.sql.functions import col, lit

from mealmill.llm.chat_format import ChatTemplate, format_chats
from mealmill.llm.chat_layouts import (
    Field,
    to_json_records,
    normalize_turns,
    profile_schemas,
    extract_typed_turns,
)
from mealmill.llm.queries import format_conversations
from tests.llm.support import make_df, with_conflicting_columns
from tests.support import index_by_key, records, values

RECORDS_SCHEMA = "conv_id bigint, position bigint, record string"
TURNS_SCHEMA = "conv_id bigint, position bigint, index int, role string, text string"
ASKED = ("user", "Q")
ANSWERED = ("assistant", "A")


def test_normalizes_known_layouts_and_quarantines_unrecognized_records(spark):
    parts = [{"type": "text", "text": "Q"}, {"type": "image"}, {"text": "more"}]
    cases = [
        (
            {
                "messages": [
                    {"role": "user", "content": "Q"},
                    {"content": "A", "role": "assistant"},
                ]
            },
            [ASKED, ANSWERED],
        ),
        (
            {"messages": [{"role": "user", "content": parts}, {"role": None}]},
            [("user", "Q\n\nmore"), ("", "")],
        ),
        ({"contents": [{"role": "model", "parts": [{"text": "A"}]}]}, [ANSWERED]),
        (
            {
                "conversations": [
                    {"from": "human", "value": "Q"},
                    {"from": "tool", "value": 7},
                ]
            },
            [ASKED, ("tool", "7")],
        ),
        (
            {"instruction": "Q", "input": "", "output": "A", "text": "ignored"},
            [ASKED, ANSWERED],
        ),
        (
            {"instruction": "Q", "context": "C", "response": None},
            [("user", "Q\n\nC"), ("assistant", "")],
        ),
        (
            {"system": "S", "prompt": "Q", "completion": "A"},
            [("system", "S"), ASKED, ANSWERED],
        ),
        (
            {
                "prompt": "Q",
                "response": "A",
                "meta": {"deep": {"deeper": {"deepest": 1}}},
            },
            [ASKED, ANSWERED],
        ),
        ({"question": "Q", "answer": "A"}, [ASKED, ANSWERED]),
        ({"role": "user", "content": "Q"}, [ASKED]),
    ]
    unrecognized = [None, "", "{", "[1]", '"prompt"', '{"prompt": "Q"}']
    unrecognized += ['{"messages": []}', '{"messages": {"role": "user"}}']
    rows = [
        (i, 0, text)
        for i, text in enumerate(
            [json.dumps(record) for record, _ in cases] + unrecognized
        )
    ]

    turns_df, quarantined_df = normalize_turns(
        with_conflicting_columns(make_df(spark, RECORDS_SCHEMA, rows)).withColumn(
            "layout", lit("extra")
        )
    )

    expected = [
        (i, index, *turn)
        for i, (_, turns) in enumerate(cases)
        for index, turn in enumerate(turns)
    ]
    assert values(turns_df, "conv_id", "index", "role", "text") == expected
    assert values(quarantined_df, "conv_id", "position", "record") == rows[len(cases) :]


def test_schema_fingerprint_depends_only_on_paths_and_selects_declared_layout(spark):
    texts = [
        '{"q": {"body": "Q"}, "a": "A"}',
        '{"a": null, "q": {"body": 5}}',
        '{"q": [{"body": "Q"}], "a": "A"}',
    ]
    layouts = {"nested": [Field("user", ["q.body"]), Field("assistant", ["a"])]}
    profile_df = profile_schemas(
        make_df(spark, RECORDS_SCHEMA, [(0, 0, text) for text in texts]), layouts
    )
    assert values(profile_df, "records", "paths", "layout") == [
        (1, ["a", "q", "q[].body"], None),
        (2, ["a", "q", "q.body"], "nested"),
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_end|>")]
)
def test_adversarial_turns_round_trip_and_loss_spans_cover_only_assistant_text(
    spark, template
):
    rng = random.Random(1)
    fragments = [
        template.begin,
        template.end,
        template.end[:-1],
        "\\1",
        *"\\023\n😀é",
        "assistant",
        "",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [
            (rng.choice(["assistant", random_text()]), random_text())
            for _ in range(rng.randint(1, 9))
        ]
        for _ in range(200)
    ]
    chats.append([("assistant", "long " * 200_000)])
    rows = [
        (conv_id, i, 0, *turn)
        for conv_id, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    rng.shuffle(rows)

    formatted_df = format_chats(
        make_df(spark, TURNS_SCHEMA, rows), template
    ).withColumns(
        {
            "turns": template.parse(col("text")),
            "learned": template.masked_texts(col("text"), col("loss_spans")),
        }
    )

    by_id = index_by_key(formatted_df, "conv_id")
    for conv_id, chat in enumerate(chats):
        row = by_id[conv_id]
        assert [(turn["role"], turn["text"]) for turn in row["turns"]] == chat
        assert row["learned"] == [text for role, text in chat if role == "assistant"]
        assert (
            row["text"].count(template.begin)
            == row["text"].count(template.end)
            == row["n_turns"]
            == len(chat)
        )


def test_orders_nulls_ties_and_duplicates_deterministically_and_splits_long_conversations(
    spark,
):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [(1, 1, None, None), (1, 2, "assistant", "c"), (None, 0, "user", "")]
    input_df = make_df(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    )
    turns_df, _ = normalize_turns(
        to_json_records(with_conflicting_columns(input_df), position="turn")
    )

    formatted = records(
        format_chats(
            turns_df, ChatTemplate("[", "]"), learn_end=True, positions_per_part=2
        )
    )

    assert [
        (row[0], *row[2:])
        for row in values(formatted, "conv_id", "part", "text", "loss_spans")
    ] == [
        (None, "[user\n]\n", []),
        (1, "[user\na]\n[user\na]\n[user\nb]\n[\n]\n", []),
        (1, "[assistant\nc]\n", [{"start": 11, "length": 2}]),
        (1, "[user\nlast]\n", []),
    ]


def test_turn_exceeding_json_parser_limit_is_formatted_with_loss_span(spark, tmp_path):
    turn_exprs = [
        "1L AS conv_id",
        "id AS turn",
        "'assistant' AS role",
        "repeat('a', 1 + int(id) * 21000000) AS text",
    ]
    spark.range(2).selectExpr(*turn_exprs).write.parquet(
        str(tmp_path / "conversations.parquet")
    )
    chat = (
        format_conversations(spark, str(tmp_path))
        .select("n_turns", "loss_spans.length")
        .first()
    )
    assert tuple(chat) == (2, [1, 21_000_001])


@pytest.mark.parametrize(
    "schema, row",
    [
        (
            "system string, messages array<struct<role: string, content: string>>",
            ["S", [ASKED, None, ANSWERED]],
        ),
        (
            "role string, content array<struct<text: string>>",
            ["user", [("Q",), (None,), ("more",)]],
        ),
        (
            "contents array<struct<role: string, parts: array<struct<text: string>>>>",
            [[("model", [("A",)])]],
        ),
        ("instruction string, input string, output int", ["Q", None, 7]),
    ],
)
def test_typed_rows_and_json_records_produce_same_turns(spark, schema, row):
    typed_df = make_df(spark, f"conv_id bigint, {schema}", [(1, *row)])
    assert (
        records(extract_typed_turns(typed_df))
        == records(normalize_turns(to_json_records(typed_df))[0])
        != []
    )


@pytest.mark.parametrize(
    "schema", ["prompt string", "role string, content array<map<string, string>>"]
)
def test_rejects_typed_rows_without_matching_layout(spark, schema):
    with pytest.raises(ValueError):
        extract_typed_turns(spark.createDataFrame([], f"conv_id bigint, {schema}"))


def test_empty_input_returns_no_chats(spark):
    assert format_chats(
        normalize_turns(make_df(spark, RECORDS_SCHEMA, []))[0]
    ).isEmpty()


@pytest.mark.parametrize(
    "markers",
    [("", ">"), ("<", "<"), ("<a", "<ab"), ("##", ">"), ("\\a", ">"), ("1", ">")],
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
