"""Tests for loading and refreshing the catalog. The input files are synthetic, and many are deliberately malformed."""

import json

import pytest

from mealmill.operators import catalog
from mealmill.plans.catalog.queries import (
    catalog_overview,
    catalog_versions,
    draft_catalog_entries,
    load_catalog,
    refresh_catalog,
)
from mealmill.sources.stored import StoredTable
from tests.support import (
    Stopped,
    make_analysis,
    assert_same_rows,
    at,
    food,
    index_by_key,
    values,
)

NUTRIENT_VALUES = {"calories": 1, "protein": 2, "carbs": 3, "fat": 4}


def body(**entries):
    return json.dumps(
        {name: {**NUTRIENT_VALUES, **fields} for name, fields in entries.items()},
        indent=2,
        ensure_ascii=False,
    )


def test_loads_directory_and_quarantines_invalid_files(spark, data, tmp_path, out_dir):
    bodies = [
        body(
            crêpe={
                "calories": " 2.5e2\t",
                "allergens": ["Egg", None, 3, "Egg"],
                "cuisine": ["a", "b"],
                "note": {},
            }
        ),
        body(
            plain={},
            nulls={"allergens": None, "cuisine": None},
            mistyped={"allergens": "Egg"},
        ),
        '{"twice": {"calories": "?"}, "twice": {"calories": 9, "calories": 1, "protein": 2, "carbs": 3, "fat": 4}}',
        "{}",
        body(good={}, bad={"fat": "4g"}),
        body(bad={"fat": True}),
        body(bad={"fat": "NaN"}),
        body(bad={}).replace("4", "1e999"),
        '{"bad": [1, 2, 3, 4]}',
        f"[{body(listed={})}]",
        body(cut={})[:-1],
        body(first={}) + body(second={}),
    ]
    catalog_dir = tmp_path / "catalog files"
    catalog_dir.mkdir()
    for file_id, text in enumerate(bodies):
        (catalog_dir / f"{file_id}.json").write_text(text, encoding="utf-8")

    loaded_df = load_catalog(spark, data(), out_dir, catalog_dir=str(catalog_dir))

    assert values(
        loaded_df, "file_id", "food_name", "calories", "allergens", "cuisine"
    ) == [
        (0, "crêpe", 250.0, ["Egg", None, "3", "Egg"], '["a","b"]'),
        (1, "mistyped", 1.0, None, ""),
        (1, "nulls", 1.0, None, None),
        (1, "plain", 1.0, [], ""),
        (2, "twice", 1.0, [], ""),
    ]
    rejected_df = StoredTable(spark, f"{out_dir}/refused_catalog_files").read()
    assert values(rejected_df, "file_id", "refusal_reason") == [
        *[(file_id, "bad_nutrient") for file_id in range(4, 9)],
        *[(file_id, "not_a_json_object") for file_id in range(9, 12)],
    ]


def test_every_file_is_loaded_or_rejected_with_unique_id(spark, tmp_path, out_dir):
    valid_paths = [
        "6.JSON",
        "_7.json",
        ".8.json",
        "2025.01.json",
        "2025.02.json",
        "9.json",
        "old/009.json",
    ]
    (tmp_path / "files" / "old").mkdir(parents=True)
    for name, text in {
        **{name: body(**{name: {}}) for name in valid_paths},
        "5.json": "",
        "notes.txt": "{}",
    }.items():
        (tmp_path / "files" / name).write_text(text)

    rows_by_file_id = index_by_key(
        load_catalog(spark, "unused", out_dir, catalog_dir=str(tmp_path / "files")),
        "file_id",
    )

    assert values(rows_by_file_id.values(), "food_name") == sorted(valid_paths)
    assert [file_id for file_id in rows_by_file_id if abs(file_id) < 10_000] == [6]
    rejected_df = StoredTable(spark, f"{out_dir}/refused_catalog_files").read()
    assert values(rejected_df, "path", "refusal_reason") == [
        ("5.json", "no_content"),
        ("notes.txt", "wrong_type"),
    ]


def test_late_file_can_remove_version_and_duplicate_files_are_ignored(
    spark, data, out_dir
):
    def make_file(file_id, day, calories):
        return {
            "file_id": file_id,
            "published_at": at(days=day),
            "body": body(rice={"calories": calories}),
        }

    files = [
        make_file(1, 1, 10),
        make_file(2, 2, 20),
        make_file(3, 3, 10),
        make_file(4, 4, 40),
    ]
    assert catalog_versions(spark, data(catalog_files=files), out_dir).count() == 4

    next_batch_dir = data(
        foods=[food("rice")], catalog_files=[make_file(5, 2, 10), files[0]]
    )
    assert values(
        catalog_versions(spark, next_batch_dir, out_dir),
        "version_no",
        "file_id",
        "valid_from",
        "valid_to",
    ) == [
        (1, None, None, at(days=1)),
        (2, 1, at(days=1), at(days=4)),
        (3, 4, at(days=4), None),
    ]


def test_drafts_overwrite_previous_output_and_load_as_catalog(spark, data, out_dir):
    def make_meals(name):
        return [
            make_analysis(
                key, name, key, nutrients={"calories": str(key)}, allergens=["Egg"]
            )
            for key in range(1, 5)
        ]

    draft_catalog_entries(spark, data(meal_history=make_meals("gruel")), out_dir)
    drafts_df = draft_catalog_entries(
        spark, data(meal_history=make_meals(' Dal "50%"\\😀')), out_dir
    )

    assert values(drafts_df, "food_name", "votes", "calories", "allergens") == [
        ('dal "50%"\\😀', 4, 2.5, ["egg"])
    ]
    loaded_df = load_catalog(spark, "unused", catalog_dir=f"{out_dir}/catalog_drafts")
    assert_same_rows(loaded_df.drop("file_id"), drafts_df.drop("votes"))


def test_single_file_with_any_name_loads_as_foods_table(spark, tmp_path):
    (tmp_path / "my foods.json").write_text(body(rice={}, dal={"calories": 9}))
    loaded_df = load_catalog(
        spark, str(tmp_path), catalog_dir=str(tmp_path / "my foods.json")
    )
    loaded_df.write.parquet(str(tmp_path / "foods.parquet"))
    assert None not in values(loaded_df, "file_id")
    assert values(
        catalog_overview(spark, str(tmp_path)), "total_foods", "avg_calories"
    ) == [(2, 5.0)]


FOODS = [
    food("kept"),
    food("same", 1.0, 2.0, 3.0, 4.0, allergens=[], cuisine=""),
    food("changed"),
]
FILES = [
    {
        "file_id": 9,
        "published_at": at(days=1),
        "body": body(changed={"calories": 9}, same={}),
    },
    {
        "file_id": 1,
        "published_at": at(days=2),
        "body": body(changed={"calories": 10}, Kept={}),
    },
    {"file_id": 2, "published_at": at(days=2), "body": body(changed={"calories": 20})},
    {
        "file_id": 3,
        "published_at": at(days=3),
        "body": body(changed={"calories": None}),
    },
    {"file_id": 4, "published_at": at(days=3), "body": None},
]


def test_refresh_upserts_from_latest_valid_file_regardless_of_arrival_order(
    spark, data, out_dir
):
    single_batch_df = refresh_catalog(spark, data(foods=FOODS, catalog_files=FILES))
    assert values(
        single_batch_df, "food_name", "calories", "file_id", "change_type"
    ) == [
        ("Kept", 1.0, 1, "inserted"),
        ("changed", 20.0, 2, "updated"),
        ("kept", 100.0, None, "unchanged"),
        ("same", 1.0, 9, "unchanged"),
    ]
    refresh_catalog(spark, data(foods=FOODS, catalog_files=FILES[2:]), out_dir)
    assert_same_rows(
        refresh_catalog(spark, data(foods=FOODS, catalog_files=FILES[:2]), out_dir),
        single_batch_df,
    )


def test_interrupted_refresh_can_be_retried(spark, data, out_dir, stop_before_write):
    data_dir = data(foods=FOODS, catalog_files=FILES)
    stop_before_write(3)
    with pytest.raises(Stopped):
        refresh_catalog(spark, data_dir, out_dir)
    assert (
        index_by_key(refresh_catalog(spark, data_dir, out_dir), "food_name")["changed"][
            "calories"
        ]
        == 20.0
    )
    assert values(
        StoredTable(spark, f"{out_dir}/refused_catalog_files").read(), "file_id"
    ) == [3, 4]


def test_cuisines_are_ranked_by_food_count_with_nulls_first_on_ties(
    table, as_on_cluster
):
    rows = [
        food("a", 300.5, cuisine="B"),
        food("b", 400.0, cuisine="B"),
        food("c", cuisine=""),
        food("d"),
    ]
    stats_df = catalog.cuisine_stats(table("foods", rows))
    assert values(stats_df, "rank_no", "cuisine", "avg_calories") == [
        (1, "B", 350.3),
        (2, None, 100.0),
        (3, "", 100.0),
    ]


def test_unknown_metric_falls_back_to_calories_and_ties_break_by_name(table):
    foods_df = table(
        "foods", [food("b", 9.0), food("a", 9.0), food("c", 1.0, fat=50.0)]
    )
    top_df = catalog.top_foods(foods_df, ["fat", "sugar"], limit=1)
    assert values(top_df, "metric", "food_name", "amount") == [
        ("fat", "c", 50.0),
        ("sugar", "a", 9.0),
    ]


def test_audit_reports_all_issues_per_food(table):
    rows = [
        food("fine", 120.0, cuisine="A", allergens=["None", " none", "", None]),
        food("Twin ", 120.5, cuisine="A"),
        food("twin", 0.0, -1.0, 1.0, 0.0, cuisine="\t", allergens=["NONE", "Egg"]),
    ]
    assert values(
        catalog.audit_catalog_entries(table("foods", rows)), "food_name", "issue"
    ) == [
        ("Twin ", "energy_mismatch"),
        ("Twin ", "name_clash"),
        ("twin", "allergen_conflict"),
        ("twin", "name_clash"),
        ("twin", "negative_value"),
        ("twin", "no_cuisine"),
    ]


def test_swap_has_strictly_fewer_calories_and_same_cuisine(table, as_on_cluster):
    rows = [
        ("heavy", 500.0, 20.0),
        ("z", 200.0, 20.0),
        ("y", 200.0, 20.0),
        ("thin", 50.0, 19.0),
        ("air", 0.0, 99.0),
    ]
    foods = [
        *(food(*row, cuisine="A") for row in rows),
        food("foreign", 1.0, 99.0, cuisine="a"),
    ]
    swaps_df = catalog.find_lower_calorie_swaps(table("foods", foods))
    assert values(swaps_df, "food_name", "swap_name", "calories_saved") == [
        ("heavy", "y", 300.0)
    ]
