"""Tests for parsing model replies. All replies are synthetic, and many are intentionally malformed."""

import json
import random

from mealmill.operators import replies
from mealmill.vocabulary import ANALYSIS_FIELDS, LIST_FIELDS, NUTRIENTS
from tests.support import index_by_key, reply, values

EXPECTED_REJECT_REASONS = {
    '{"name": "rice"}': None,
    'Sure!\n```json\n{"name": "rice"}\n```': None,
    '{"name": ""}': None,
    '{"name": null}': None,
    '{"n\\u0061me": "a } b"}': None,
    '[{"name": "rice"}]': None,
    '{"Name": "rice"}': "no_name",
    '{"dish": {"name": "rice"}}': "no_name",
    "{}": "no_name",
    "No dish found.": "no_json",
    "} {": "no_json",
    '{"name": "cut off': "no_json",
    "": "no_json",
    None: "no_json",
    "{'name': 'rice'}": "bad_json",
    '{"name": "rice",}': "bad_json",
    '{"name": "a"} and {"name": "b"}': "bad_json",
    '{"name": "a"}{"name": "b"}': "bad_json",
    '{"name": "a"}, {"name": "b"}': "bad_json",
    '{"name": "a"},{"0":0}]}': "bad_json",
    '{"name": "a"},{"\\u0030":0}]}': "bad_json",
    '{"name": "a"}], "items": [{"name": "b"}': "bad_json",
    '{"name": "a"}}': "bad_json",
    '{"name": "a", "note": NaN}': "bad_json",
    '{"name": "a", "note": 01}': "bad_json",
    '{"name": "a", "note": [1,]}': "bad_json",
    '{"name": "a", "note": "\\x"}': "bad_json",
    '{"name": "line\nbreak"}': "bad_json",
    '{"name": "a", "ingredients": ["tab\there"]}': "bad_json",
    '{"name": "a", "nutrients": {"fat": 1 "carbs": 2}}': "bad_json",
    '{"name": "a" /* comment */}': "bad_json",
}

EDGE_CASE_VALUES = [
    *[
        "12g",
        "12",
        "",
        " a ",
        'say "hi"\\',
        "'",
        "[1]",
        '{"fat": 1}',
        "null",
        "true",
        "line\nbreak",
        "रोटी",
    ],
    *[
        '"5',
        "\\\"'",
        "-",
        "'5",
        "1.0E7",
        "true story",
        ["5", "'", "\"'", {"5": "[", "'": "a\"'"}],
        0.0005,
        12345678.5,
    ],
    *[
        None,
        True,
        False,
        0,
        -5,
        12.5,
        [],
        {},
        ["a", None, 2, ["b", "c"], {"z": "1", "a": 1}],
        {"value": "6"},
    ],
]


def parse(table, texts):
    parsed = replies.parse_replies(
        table("replies", [reply(i, text) for i, text in enumerate(texts)])
    )
    return [row for _, row in sorted(index_by_key(parsed, "analysis_id").items())]


def reference_parse_reply(text):
    def to_text(value):
        is_text = value is None or isinstance(value, str)
        return (
            value
            if is_text
            else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        )

    def reject_constant(constant):
        raise ValueError(constant)

    row = dict.fromkeys([*ANALYSIS_FIELDS, "nutrients_num", "reject_reason"])
    if not 0 <= text.find("{") < text.rfind("}"):
        return {**row, "reject_reason": "no_json"}
    try:
        payload = json.loads(
            text[text.find("{") : text.rfind("}") + 1], parse_constant=reject_constant
        )
    except ValueError:
        return {**row, "reject_reason": "bad_json"}
    if "name" not in payload:
        return {**row, "reject_reason": "no_name"}
    for field in ANALYSIS_FIELDS:
        value = payload.get(field)
        if field in LIST_FIELDS:
            row[field] = (
                [to_text(element) for element in value]
                if isinstance(value, list)
                else None
            )
        elif field != "nutrients":
            row[field] = to_text(value)
        elif isinstance(value, dict):
            row["nutrients"] = {name: to_text(value.get(name)) for name in NUTRIENTS}
            row["nutrients_num"] = {
                n: value[n] if type(value.get(n)) in (int, float) else None
                for n in NUTRIENTS
            }
    return row


def random_reply(rng):
    def generate_object(keys, value_factory):
        return (
            "{"
            + ", ".join(
                f'"{key}": {value_factory(key)}'
                for key in rng.choices(keys, k=rng.randint(0, 9))
            )
            + "}"
        )

    def generate_value(key):
        if key == "nutrients" and rng.random() < 0.7:
            return generate_object([*NUTRIENTS, "salt"], generate_value)
        return json.dumps(
            rng.choice(EDGE_CASE_VALUES),
            ensure_ascii=False,
            indent=rng.choice([None, 1]),
        )

    text = generate_object(
        [*ANALYSIS_FIELDS, "name", "name", "name", "nutrients", "nutrients", "note"],
        generate_value,
    )
    if rng.random() < 0.4:
        pos = rng.randrange(len(text))
        text = (
            text[:pos]
            + rng.choice(["", '"', ",", "}", "{", "]", "\\", ":"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def test_reject_reasons(table):
    assert {
        text: row["reject_reason"]
        for text, row in zip(
            EXPECTED_REJECT_REASONS, parse(table, EXPECTED_REJECT_REASONS)
        )
    } == EXPECTED_REJECT_REASONS


def test_mistyped_duplicate_and_malformed_fields_match_reference_parser(table):
    rng = random.Random(2)
    texts = [random_reply(rng) for _ in range(6000)]
    for text, row in zip(texts, parse(table, texts)):
        expected = reference_parse_reply(text)
        assert {field: row[field] for field in expected} == expected, text


def test_long_replies_are_parsed_without_truncation(table):
    recipe = 'stir \\ "and" {wait} ' * 50_000
    valid_row, malformed_row = parse(
        table,
        [
            json.dumps({"how_its_made": recipe, "name": "stew"}),
            '{"' + '\\"{' * 200_000 + "}",
        ],
    )
    assert (valid_row["name"], valid_row["how_its_made"]) == ("stew", recipe)
    assert malformed_row["reject_reason"] == "bad_json"


def test_json_keys_distinguish_null_from_missing_fields(table):
    (row,) = parse(table, ['{"name": "a", "health_score": null, "note": 1}'])
    assert row["json_keys"] == ["name", "health_score", "note"]


def test_only_rejected_replies_retain_raw_text(table):
    assert [row["raw_text"] for row in parse(table, ['{"name": "a"}', "sorry"])] == [
        None,
        "sorry",
    ]


def test_field_audit_deduplicates_replies_and_uses_last_duplicate_key(table):
    first = reply(
        1,
        '{"name": 1, "name": "7", "Note": [], "nutrients": {"fat": "1", "fat": 1, "salt": false}}',
    )
    rows = [
        first,
        first,
        reply(2, '{"nutrients": "{}", "cuisine": null}'),
        reply(3, "{broken}"),
    ]
    counts = replies.audit_reply_fields(table("replies", rows))
    audit = values(counts, *counts.columns)
    assert [row for row in audit if row[2] != "missing"] == [
        ("", "Note", "array", False, 1),
        ("", "cuisine", "null", True, 1),
        ("", "name", "string", True, 1),
        ("", "nutrients", "object", True, 1),
        ("", "nutrients", "string", True, 1),
        ("nutrients", "fat", "number", True, 1),
        ("nutrients", "salt", "boolean", False, 1),
    ]
    for field in (*ANALYSIS_FIELDS, *NUTRIENTS):
        assert sum(row[4] for row in audit if row[1] == field) == 2
