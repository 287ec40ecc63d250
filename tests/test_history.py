"""Tests for meal history, favorites and comparisons."""

import json
import random
import re
from pathlib import Path

import pytest

from mealmill.operators import compare, favorites, history, reports
from mealmill.plans.history import queries
from mealmill.plans.replies.queries import append_history, ingest_replies
from mealmill.sources.stored import StoredTable, history_table
from mealmill.vocabulary import ANALYSIS_FIELDS
from tests.support import (
    Stopped,
    make_action,
    make_analysis,
    at,
    entry,
    food,
    index_by_key,
    records,
    reply,
    values,
)

# Synthetic replies: a known dish, an unknown dish, a refusal, a duplicate delivery and an already stored ID.
REPLIES = [
    reply(
        2,
        '{"name": "Rice", "nutrients": {"calories": 5}, "how_its_made": "Boil."}',
        ts=at(hours=23),
    ),
    reply(3, '{"name": "gruel", "nutrients": {"calories": 5}}', ts=at(days=1)),
    reply(4, "I cannot see any food."),
    reply(4, "I cannot see any food."),
    reply(1, '{"name": "imposter"}'),
]


@pytest.mark.parametrize("write_no", [1, 2, 3])
def test_ingest_stores_new_replies_exactly_once_after_interruption(
    spark, data, out_dir, stop_before_write, write_no
):
    data_dir = data(
        replies=REPLIES,
        foods=[food("rice", 200.5)],
        meal_history=[make_analysis(1, "stored")],
    )
    stop_before_write(write_no)
    with pytest.raises(Stopped):
        ingest_replies(spark, data_dir, out_dir)

    added = ingest_replies(spark, data_dir, out_dir)

    assert values(added, "analysis_id", "day", "calories", "matched_name") == [
        (2, at().date(), "200", "rice"),
        (3, at(days=1).date(), "5", None),
    ]
    stored = history_table(spark, out_dir).read()
    assert values(stored, "name", "how_its_made") == [
        ("Rice", "Boil."),
        ("gruel", None),
        ("stored", None),
    ]
    rejected = StoredTable(spark, f"{out_dir}/rejected_replies").read()
    assert values(rejected, "analysis_id", "reject_reason", "raw_text") == [
        (4, "no_json", "I cannot see any food.")
    ]


def test_ingest_result_does_not_scan_initial_history(spark, data, out_dir):
    added = ingest_replies(
        spark, data(replies=REPLIES, meal_history=[make_analysis(1, "stored")]), out_dir
    )
    (initial_file,) = Path(out_dir).glob("history/commit=00000000-*/**/*.parquet")
    initial_file.write_text("Damaged on purpose.")
    assert values(added, "analysis_id") == [2, 3]


def test_ingest_filters_deduplicates_and_parses_replies_in_one_shuffle(
    spark, data, as_on_cluster, written_plans
):
    added = ingest_replies(
        spark, data(replies=REPLIES * 3, meal_history=[make_analysis(1, "stored")])
    )
    (parse_plan,) = [plan for plan in written_plans if "from_json" in plan]
    # One exchange for the replies and one for the stored IDs.
    assert (
        re.findall(r"Exchange (\w+\(\w+)", parse_plan)
        == ["hashpartitioning(analysis_id"] * 2
    )
    assert values(added, "analysis_id") == [2, 3]


def test_ingest_deduplicates_replies_with_missing_id_or_text(
    spark, data, out_dir, as_on_cluster
):
    # Synthetic replies.
    edge_cases = [
        reply(None, '{"name": "soup"}'),
        reply(5, None),
        reply(6, ""),
        reply(7, '{"name": null}', None, ts=None),
    ]
    added = ingest_replies(
        spark, data(replies=edge_cases * 2, meal_history=[make_analysis(None)]), out_dir
    )
    assert values(added, "analysis_id", "name", "day") == [
        (None, "soup", at().date()),
        (7, None, None),
    ]
    rejected = StoredTable(spark, f"{out_dir}/rejected_replies").read()
    assert values(rejected, "analysis_id", "reject_reason", "raw_text") == [
        (5, "no_json", None),
        (6, "no_json", ""),
    ]


def test_purge_permanently_deletes_entries_despite_interruption(
    spark, data, out_dir, stop_before_write
):
    rows = [make_analysis(key, ts=at(minutes=key)) for key in range(1, 6)] + [
        make_analysis(6, user_id=2)
    ]
    actions = [
        make_action(1, "unfavorite", 1),
        make_action(2, "log_meal", 2),
        make_action(3, "favorite", 3, user_id=2),
    ]
    actions.append(make_action(4, "clear_history", ts=at(hours=1)))
    summaries = [
        {"summary_id": i, "analysis_id": key} for i, key in enumerate([1, 3, 3, 99])
    ]
    data_dir = data(meal_history=rows, user_actions=actions, summaries=summaries)
    stop_before_write(3)
    with pytest.raises(Stopped):
        queries.purge_cleared_analyses(spark, data_dir, out_dir)

    data_dir = data(
        meal_history=rows,
        user_actions=[*actions, make_action(5, "favorite", 4)],
        summaries=summaries,
    )
    outcomes = queries.purge_cleared_analyses(spark, data_dir, out_dir)

    assert values(
        outcomes, "analysis_id", "outcome", "summaries_removed", "summaries_left"
    ) == [
        (1, "favorite", 0, 1),
        (2, "logged", 0, 0),
        (3, "purged", 2, 0),
        (4, "purged", 0, 0),
        (5, "current", 0, 0),
        (6, "live", 0, 0),
    ]
    on_disk_df = spark.read.schema("analysis_id bigint").parquet(
        f"{out_dir}/retained_*/*/*.parquet"
    )
    assert set(values(on_disk_df, "analysis_id")) == {1, 2, 5, 6, 99}
    assert StoredTable(spark, f"{out_dir}/superseded_folders").read().count() == 2


def test_appending_overlapping_batches_creates_no_duplicates(spark, data, out_dir):
    append_history(spark, data(replies=REPLIES[:3]), out_dir)
    assert values(
        append_history(spark, data(replies=REPLIES), out_dir), "analysis_id"
    ) == [1, 2, 3]


def test_backfill_updates_only_stale_entries_and_is_idempotent(spark, data, out_dir):
    current = {"calories": "100", "protein": "5.0g", "carbs": "10.0g", "fat": "4.0g"}
    rows = [
        make_analysis(1, "rice", nutrients=current),
        make_analysis(
            2, "rice", nutrients={**current, "fat": "4g"}, how_its_made="Boil."
        ),
        make_analysis(3, "tofu"),
        make_analysis(4, "gruel", nutrients={"calories": "5"}),
    ]
    update = {
        "file_id": 1,
        "body": '{"tofu": {"calories": 80, "protein": 8, "carbs": 2, "fat": 4}}',
    }
    data_dir = data(meal_history=rows, foods=[food("rice")], catalog_files=[update])

    changed = queries.backfill_history(spark, data_dir, out_dir)

    assert values(changed, "analysis_id", "old_calories", "calories") == [
        (2, "100", "100"),
        (3, None, "80"),
    ]
    assert queries.backfill_history(spark, data_dir, out_dir).isEmpty()
    stored = (
        history_table(spark, out_dir)
        .read()
        .select("analysis_id", "nutrients.fat", "how_its_made")
    )
    assert values(stored, *stored.columns) == [
        (1, "4.0g", None),
        (2, "4.0g", "Boil."),
        (3, "4.0g", None),
        (4, None, None),
    ]


def test_export_overwrites_on_rerun_and_preserves_edge_case_strings(
    spark, data, out_dir
):
    edge_case_fields = {
        "name": 'a "b"\\\r\n\u2028😀\x00',
        "ingredients": ["x", None, "x", ""],
        "how_its_made": "é" * 100_000,
    }
    nutrients = {"calories": "12.50", "protein": "7", "carbs": None, "fat": ""}
    rows = [
        make_analysis(
            1, **edge_case_fields, nutrients=nutrients, nutrients_num={"calories": 12.5}
        ),
        make_analysis(2, None),
    ]
    queries.export_analyses(spark, data(meal_history=[make_analysis(9)]), out_dir)

    exported = index_by_key(
        queries.export_analyses(spark, data(meal_history=rows), out_dir), "analysis_id"
    )

    null_fields = dict.fromkeys(ANALYSIS_FIELDS)
    documents = {
        1: {
            **null_fields,
            **edge_case_fields,
            "nutrients": {**nutrients, "calories": 12.5},
        },
        2: null_fields,
    }
    assert {
        key: json.loads(row["document"]) for key, row in exported.items()
    } == documents
    assert {field: exported[1][field] for field in edge_case_fields} == edge_case_fields
    lines = map(json.loads, values(spark.read.text(f"{out_dir}/export"), "value"))
    assert [(line["analysis_id"], line["document"]) for line in lines] == list(
        documents.items()
    )


def test_clear_removes_only_target_list_entries_up_to_its_timestamp(spark, data):
    data_dir = data(
        meal_history=[
            make_analysis(1, ts=at(hours=1)),
            make_analysis(2, ts=at(hours=1, microseconds=1)),
            make_analysis(3, user_id=2),
        ],
        calorie_log=[entry(1, 5.0), entry(1, 5.0)],
        user_actions=[
            make_action(1, "clear_history", ts=at(hours=1)),
            make_action(2, "CLEAR_LOG", ts=at(hours=1)),
        ],
    )
    assert values(
        queries.since_last_clear(spark, data_dir), "list_name", "item_id", "cleared_at"
    ) == [
        ("history", 2, at(hours=1)),
        ("history", 3, None),
        ("log", 1, None),
    ]


def test_current_analysis_prefers_open_on_tie_and_ignores_older_events(
    spark, data, out_dir
):
    def run_current_analysis(*actions):
        rows = [
            make_analysis(1),
            make_analysis(2, ts=at(hours=1)),
            make_analysis(3, user_id=2),
        ]
        current_df = queries.current_analysis(
            spark, data(meal_history=rows, user_actions=actions), out_dir
        )
        return values(current_df.where("user_id = 1"), "analysis_id", "via")

    assert run_current_analysis(
        make_action(1, "open", 1, ts=at(hours=1)),
        make_action(2, "open", 3, ts=at(hours=9)),
    ) == [(1, "opened")]
    assert run_current_analysis(make_action(3, "open", 2, ts=at(minutes=30))) == [
        (1, "opened")
    ]
    assert run_current_analysis(make_action(4, "open", 2, ts=at(hours=1))) == [
        (2, "opened")
    ]


def test_overall_stats_are_empty_for_empty_history(table):
    assert history.history_stats(
        history.flatten_history(table("meal_history", [])), by=()
    ).isEmpty()


def test_report_fills_only_nulls(table):
    rows = [
        make_analysis(
            1,
            None,
            ingredients=["a", None, "", "a"],
            allergens=[None],
            cuisine="",
            health_benefits=[],
        )
    ]
    (report,) = records(reports.build_analysis_report(table("meal_history", rows)))
    assert (report["name"], report["cuisine"], report["ingredients"]) == (
        "Unknown Food",
        "",
        "a, , a",
    )
    assert (report["allergens"], report["has_allergens"], report["has_insights"]) == (
        "",
        True,
        False,
    )


def test_share_text_includes_available_fields_verbatim(table):
    rows = [
        make_analysis(1, " 100%s ", nutrients={"calories": "~9"}, health_score="7/10"),
        make_analysis(2, None),
    ]
    assert values(
        reports.build_share_texts(table("meal_history", rows), footer="Bye"),
        "analysis_id",
        "message",
    ) == [
        (1, " 100%s \nCalories: ~9\nHealth score: 7/10\nBye"),
        (2, "Health score: N/A\nBye"),
    ]


def test_favorites_match_sequential_action_replay(table, as_on_cluster):
    rng = random.Random(12)
    contents = [
        {},
        {"health_score": ""},
        {"ingredients": []},
        {"ingredients": [None]},
        {"ingredients": ["a", "b"]},
        {"ingredients": ["b", "a"]},
        {"nutrients": {}},
        {"nutrients_num": {}},
        {"nutrients_num": {"fat": 0.0}},
        {"nutrients_num": {"fat": -0.0}},
    ]
    stored = [(rng.randrange(8), rng.choice(contents)) for _ in range(160)]
    action_types = (
        ["favorite"] * 30
        + ["unfavorite"] * 12
        + ["clear_favorites", "clear_history", "FAVORITE", None]
    )
    action_rows = []
    for action_id, analysis_id in enumerate(rng.choices(range(160), k=700)):
        user_id = stored[analysis_id][0] if rng.random() < 0.9 else rng.randrange(8)
        action_rows.append(
            make_action(
                action_id,
                rng.choice(action_types),
                analysis_id,
                user_id,
                ts=at(minutes=rng.randrange(30)),
            )
        )

    favorites_by_user = {user_id: [] for user_id in range(8)}
    for action in sorted(
        action_rows, key=lambda action: (action["ts"], action["action_id"])
    ):
        favorite_ids, (owner, content) = (
            favorites_by_user[action["user_id"]],
            stored[action["analysis_id"]],
        )
        other_ids = [
            favorite_id
            for favorite_id in favorite_ids
            if stored[favorite_id][1] != content
        ]
        if action["action_type"] == "clear_favorites":
            favorite_ids.clear()
        elif action["action_type"] == "unfavorite" and owner == action["user_id"]:
            favorite_ids[:] = other_ids
        elif (
            action["action_type"] == "favorite"
            and owner == action["user_id"]
            and other_ids == favorite_ids
        ):
            favorite_ids.append(action["analysis_id"])
    expected = [
        (user_id, seq_no, favorite_id)
        for user_id, favorite_ids in favorites_by_user.items()
        for seq_no, favorite_id in enumerate(favorite_ids, 1)
    ]

    actions = table("user_actions", action_rows + action_rows[::5])
    analyses = table(
        "meal_history",
        [
            make_analysis(i, "dish", owner, **fields)
            for i, (owner, fields) in enumerate(stored)
        ],
    )
    assert (
        values(
            favorites.current_favorites(actions, analyses),
            "user_id",
            "seq_no",
            "analysis_id",
        )
        == expected
    )
    assert values(favorites.get_active_favorites(actions, analyses), "user_id") == [
        row[0] for row in expected
    ]


MISSING = object()
EXPECTED_VERDICTS = {
    ("8", "6"): "first",
    (" ７ ", "7.0"): "equal",
    (MISSING, "1"): "second",
    (MISSING, "-1e0"): "first",
    (None, "1"): None,
    ("7/10", "5"): None,
    ("7d", "5"): None,
    ("", "nan"): None,
    ("-NaN", "5"): "equal",
    ("5", "nan"): "equal",
    ("+INF", "1e308"): "first",
    ("-Infinity", "0"): "second",
    ("inf", "1e999"): "equal",
}


def test_healthier_verdict_compares_health_scores(table):
    rows, pairs = [], []
    for user_id, scores in enumerate(EXPECTED_VERDICTS):
        pairs.append(
            {"pair_id": user_id, "user_id": user_id, "name_1": "a", "name_2": "b"}
        )
        for name, score in zip("ab", scores):
            score_fields = (
                {}
                if score is MISSING
                else {"health_score": score, "json_keys": ["health_score"]}
            )
            rows.append(make_analysis(len(rows), name, user_id, **score_fields))
    verdicts = compare.healthier_verdict(
        table("comparisons", pairs), table("meal_history", rows)
    )
    assert values(verdicts, "pair_id", "verdict") == list(
        enumerate(EXPECTED_VERDICTS.values())
    )


def test_names_resolve_to_earliest_exact_match(table):
    fats = [("a", "0"), ("a", "9"), ("b", "0.25g"), ("", "1")]
    rows = [
        make_analysis(i, name, nutrients={"fat": fat})
        for i, (name, fat) in enumerate(fats)
    ]
    analyses = table("meal_history", rows)
    names = [("a", "b"), ("b", "a"), ("a", "a"), ("a", "B"), ("a", ""), (None, "a")]
    pairs = [
        {"pair_id": i, "user_id": 1, "name_1": name_1, "name_2": name_2}
        for i, (name_1, name_2) in enumerate(names)
    ]

    compared = compare.compare_items(table("comparisons", pairs), analyses).where(
        "nutrient = 'Fat'"
    )
    default = compare.compare_default_meals(analyses)

    assert values(compared, "pair_id", "difference") == [(0, 0.2), (1, -0.2), (2, 0.0)]
    assert values(default, "analysis_id_1", "analysis_id_2", "fat_diff", "verdict") == [
        (0, 0, 0.0, "equal")
    ]
