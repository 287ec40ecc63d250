"""Tests for profiles, calorie logs and budgets."""

import random

import pytest

from mealmill.operators import budget, calorie_log, diet, profiles
from mealmill.plans.definitions import build_sql_definition
from mealmill.plans.tracker import queries
from mealmill.sources.stored import StoredTable
from mealmill.sources.tables import read_tables
from tests.support import (
    Stopped,
    make_action,
    make_analysis,
    assert_same_rows,
    at,
    entry,
    food,
    run_sql,
    values,
)


def make_edit(edit_id, user_id=1, **fields):
    return {"edit_id": edit_id, "user_id": user_id, **fields}


def test_energy_targets(table):
    cases = [
        ({}, (1617, 2507, 2007, 3007)),
        ({"gender": "Female"}, (1451, 2249, 1749, 2749)),
        ({"gender": "male"}, (1451, 2249, 1749, 2749)),
        ({"weight": 1.0, "height": 1.0, "age": 30}, (-128, -199, -699, 300)),
        (
            {"age": 2**31 - 1, "activity": "Sedentary"},
            (-10737416467, -12884899761, -12884900261, -12884899261),
        ),
        ({"weight": 0.99}, (None,) * 4),
        ({"age": 0}, (None,) * 4),
        ({"activity": "moderate"}, (None,) * 4),
    ]
    profiles_df = table(
        "user_profiles",
        [{"user_id": i, **overrides} for i, (overrides, _) in enumerate(cases)],
    )
    targets_df = profiles.compute_energy_targets(profiles_df)
    assert values(targets_df, *targets_df.columns) == [
        (i, *expected) for i, (_, expected) in enumerate(cases)
    ]


def test_budget_status_is_over_at_zero_remaining_and_null_for_invalid_profile(
    spark, table
):
    totals_df = spark.createDataFrame(
        [(1, 735.0), (2, 1941.0), (3, 5.0), (4, 5.0)], "user_id bigint, total double"
    )
    profile_rows = [
        {"user_id": 2, "activity": "Sedentary"},
        {"user_id": 3, "age": 0},
        {"user_id": 4, "age": 999},
    ]
    budgets_df = budget.with_budget(totals_df, table("user_profiles", profile_rows))
    assert values(budgets_df, "user_id", "status", "amount", "progress") == [
        (1, "remaining", 1772, 735 / 2507.125),
        (2, "over", 0, 1.0),
        (3, None, None, None),
        (4, "over", 5007, None),
    ]


def test_tracker_logs_users_own_meals_and_positive_quick_adds_exactly_once(
    spark, data, out_dir
):
    analyses = [
        make_analysis(1, nutrients={"calories": "250.7"}),
        make_analysis(
            2, nutrients={"calories": "250.7"}, nutrients_num={"calories": 250.7}
        ),
        make_analysis(3, nutrients={"calories": "N/A"}),
        make_analysis(4, user_id=2, nutrients={"calories": "999"}),
    ]
    meals = [
        make_action(i, "log_meal", analysis_id, amount=9)
        for i, analysis_id in enumerate([1, 1, 2, 3, 4, 5, None])
    ]
    quick_adds = [
        make_action(i, "quick_add", amount=amount)
        for i, amount in enumerate([100, 0, -5, None], start=10)
    ]
    data_dir = data(meal_history=analyses, user_actions=(meals + quick_adds) * 2)
    queries.track_calories(spark, data_dir, out_dir)

    assert values(
        queries.track_calories(spark, data_dir, out_dir), "entries", "total"
    ) == [(5, 850.7)]
    assert values(
        StoredTable(spark, f"{out_dir}/calorie_entries").read(), "calories"
    ) == [0, 100, 250, 250, 250.7]
    assert values(
        StoredTable(spark, f"{out_dir}/refused_quick_adds").read(), "action_id"
    ) == [11, 12, 13]


@pytest.mark.parametrize("write_no", [1, 2, 3, 4])
def test_profile_upsert_handles_late_and_duplicate_edits_after_restart(
    spark, data, out_dir, stop_before_write, write_no
):
    profile_rows = [
        {"user_id": 1, "weight": 50.0, "height": -1.0, "lang": "Hindi"},
        {"user_id": 3},
    ]
    edits = [
        make_edit(1, ts=at(days=5), weight=80.0),
        make_edit(2, 2, weight=90.0, age=0),
    ]
    late_edits = [
        make_edit(3, ts=at(days=1), weight=60.0, diet="Keto"),
        make_edit(4, ts=at(days=1), diet="Vegan"),
        make_edit(5, 4),
    ]
    stop_before_write(write_no)
    with pytest.raises(Stopped):
        queries.upsert_profiles(
            spark, data(user_profiles=profile_rows, profile_edits=edits), out_dir
        )
    queries.upsert_profiles(
        spark, data(user_profiles=profile_rows, profile_edits=edits), out_dir
    )

    profile_rows.append({"user_id": 5, "diet": "Paleo"})
    merged_df = queries.upsert_profiles(
        spark,
        data(user_profiles=profile_rows, profile_edits=late_edits * 2 + edits[1:]),
        out_dir,
    )

    assert values(
        merged_df, "user_id", "weight", "height", "lang", "diet", "edits", "updated_at"
    ) == [
        (1, 80.0, -1.0, "Hindi", "Vegan", 3, at(days=5)),
        (2, 70.0, 170.0, "English", "None", 0, None),
        (3, 70.0, 170.0, "English", "None", 0, None),
        (4, 70.0, 170.0, "English", "None", 1, at()),
        (5, 70.0, 170.0, "English", "Paleo", 0, None),
    ]
    assert values(StoredTable(spark, f"{out_dir}/refused_edits").read(), "edit_id") == [
        2
    ]


def test_profile_arriving_after_its_first_edit_is_merged(spark, data, out_dir):
    tables = {"profile_edits": [make_edit(1, diet="Vegan")]}
    queries.upsert_profiles(spark, data(**tables), out_dir)
    data_dir = data(
        **tables,
        user_profiles=[
            {"user_id": 1, "weight": 55.0, "gender": "Female", "diet": "Keto"}
        ],
    )
    merged_df = queries.upsert_profiles(spark, data_dir, out_dir)
    assert values(merged_df, "weight", "gender", "diet") == [(55, "Female", "Vegan")]


def test_totals_at_rounding_boundary_are_independent_of_partitioning(table):
    rng = random.Random(15)
    rows = []
    expected = [(-1, 1e300)]
    for user_id in range(20):
        hundredths = [rng.randrange(200_000) for _ in range(3000)]
        hundredths[0] += 5 - sum(hundredths) % 10
        rows += [
            entry(user_id * 3000 + i, value / 100, user_id)
            for i, value in enumerate(hundredths)
        ]
        expected.append((user_id, (sum(hundredths) + 5) // 10 / 10))
    log_df = table("calorie_log", [*rows, entry(-1, 1e300, -1), entry(-2, 0.5, -1)])
    for num_partitions in 1, 7:
        assert (
            values(
                calorie_log.calorie_log_stats(log_df.repartition(num_partitions)),
                "user_id",
                "total",
            )
            == expected
        )


def test_profile_edit_takes_effect_from_its_edit_date(spark, data):
    edits = [
        make_edit(1, ts=at(days=2, microseconds=-1), weight=80.0),
        make_edit(2, ts=at(days=3), activity="Lazy"),
    ]
    data_dir = data(
        calorie_log=[entry(day, 100.0, ts=at(days=day)) for day in (0, 1, 2, 5)],
        profile_edits=edits,
    )
    assert [
        row[1:]
        for row in values(
            queries.daily_budget(spark, data_dir), "day", "weight", "status"
        )
    ] == [
        (70.0, "remaining"),
        (80.0, "remaining"),
        (80.0, "remaining"),
        (80.0, None),
    ]


def test_streak_ends_on_over_budget_or_missing_day(spark, data):
    calories_by_day = {0: 1.0, 1: None, 2: 9000.0, 3: 1.0, 5: 1.0, 6: 1.0}
    data_dir = data(
        calorie_log=[
            entry(day, kcal, ts=at(days=day)) for day, kcal in calories_by_day.items()
        ]
    )
    streaks = values(
        queries.budget_streaks(spark, data_dir), "first_day", "days", "is_longest"
    )
    assert [row[1:] for row in streaks] == [(2, True), (1, False), (2, False)]


def test_outlier_detection_requires_ten_entries_and_nonzero_median_absolute_deviation(
    table,
):
    baseline = [99.0, 101.0] * 4 + [100.0]
    logs = {
        1: [*baseline, 106.0, 93.0],
        2: [*baseline[:8], 900.0, None],
        3: [100.0] * 10 + [900.0],
    }
    rows = [
        entry(user_id * 100 + i, kcal, user_id)
        for user_id, log in logs.items()
        for i, kcal in enumerate(log)
    ]
    outliers_df = calorie_log.find_log_outliers(table("calorie_log", rows * 2))
    assert values(outliers_df, *outliers_df.columns) == [
        (110, 1, 93.0, 100.0, 1.0, -7.0)
    ]


def test_foods_within_budget_includes_food_equal_to_remaining_calories(
    spark, table, as_on_cluster
):
    budgets_df = spark.createDataFrame(
        [(-1, 100.0), (2, 99.5), (3, 0.0), (4, 1.0)], "user_id bigint, remaining double"
    )
    rows = [
        ("exact", 100.0, 30.0),
        ("b", 50.0, 9.0),
        ("a", 50.0, 9.0),
        ("light", 40.0, 9.0),
        ("air", 0.0, 99.0),
    ]
    suggestions_df = diet.foods_within_budget(
        budgets_df, table("foods", [food(*row) for row in rows])
    )
    assert values(suggestions_df, "user_id", "rank_no", "food_name") == [
        *[
            (-1, rank_no, name)
            for rank_no, name in enumerate(["exact", "light", "a"], 1)
        ],
        *[(2, rank_no, name) for rank_no, name in enumerate(["light", "a", "b"], 1)],
    ]


def test_day_menu_is_independent_of_page_size(spark, data, as_on_cluster):
    rng = random.Random(13)
    calorie_values = ["0", "0.1", "35.5", "400", "900", "1500", "9000"]
    rows = [
        make_analysis(
            i,
            f"dish {rng.randrange(80)}",
            i % 3,
            nutrients={"calories": kcal},
            health_score=str(i % 10),
        )
        for i, kcal in enumerate(rng.choices(calorie_values, k=200))
    ]
    data_dir = data(meal_history=rows, user_profiles=[{"user_id": 2, "age": 0}])
    menus_df = diet.plan_day_menu(
        *read_tables(spark, data_dir, "meal_history", "user_profiles"), page_size=5
    )
    assert_same_rows(menus_df, run_sql(build_sql_definition("plan_day_menu"), data_dir))
