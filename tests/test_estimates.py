"""Compare sketch estimates with exact counts and evaluate models on held-out data."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import explode, expr, lit

from mealmill.models import forecast, nutrients, predictors, recommender
from mealmill.operators import calorie_log, usage
from mealmill.plans import discover_plans
from mealmill.plans.definitions import build_sql_definition
from mealmill.sources.tables import read_table
from tests.support import (
    make_analysis,
    assert_same_rows,
    at,
    entry,
    food,
    index_by_key,
    records,
    run_sql,
    sample_dir,
    read_sample_rows,
    values,
)

SAMPLE = "sf0.01"


@pytest.fixture
def run(spark):
    return lambda name, sample=SAMPLE: records(
        discover_plans()[name](spark, sample_dir(sample))
    )


def term(text):
    return (text or "").lower().strip()


def filter_by_split(rows, split):
    return [row for row in rows if row["data_split"] == split]


def get_exact_food_matches():
    foods = index_by_key(read_sample_rows(SAMPLE, "foods"), "food_name")
    matches = run_sql(build_sql_definition("lookup_foods"), sample_dir(SAMPLE))
    return {
        row["analysis_id"]: foods[row["matched_name"]]
        for row in matches
        if row["match_type"] == "exact"
    }


def ids_with_ingredients():
    history = read_sample_rows(SAMPLE, "meal_history")
    return sorted(
        row["analysis_id"]
        for row in history
        if any(map(term, row["ingredients"] or []))
    )


def assert_every_fifth_is_held_out(rows):
    for row in rows:
        labeled_split = "train" if row["analysis_id"] % 5 else "test"
        assert row["data_split"] == (
            "unlabeled" if row["label"] is None else labeled_split
        )


def test_active_user_estimates_are_within_five_percent(spark):
    days = [0, 1, 2, 6, 7, 27, 28, 60]
    events_df = spark.range(30_000).select("id", explode(lit(days)).alias("day"))
    events_df = events_df.selectExpr(
        "id + day * 5000 AS user_id", "timestamp_seconds(day * 86400 + id) AS ts"
    )
    estimates = values(
        usage.approx_active_users(events_df.union(events_df)),
        "day",
        "users_1d",
        "users_7d",
        "users_28d",
    )
    assert [(row[0] - estimates[0][0]).days for row in estimates] == days
    for day, (_, *counts) in zip(days, estimates):
        windows = [
            [
                range(d * 5000, d * 5000 + 30_000)
                for d in days
                if 0 <= day - d < window_days
            ]
            for window_days in (1, 7, 28)
        ]
        assert counts == pytest.approx(
            [len(set().union(*window)) for window in windows], rel=0.05
        )


def test_frequent_searches_are_found_when_long_tail_exceeds_sketch_capacity(spark):
    text_expr = "if(id % 200 = 0, ' Soup', if(id % 260 = 1, 'stew', if(id % 3 = 0, 'rice', string(id))))"
    searches_df = spark.range(400_000).selectExpr(
        f"explode(array({text_expr}, if(id < 99, ' ', NULL))) AS search_text"
    )
    estimates = values(
        usage.approx_frequent_searches(searches_df),
        "search_key",
        "est_count",
        "total_searches",
    )
    rice_count = sum(
        i % 3 == 0 and i % 200 != 0 and i % 260 != 1 for i in range(400_000)
    )
    assert estimates == [
        ("rice", pytest.approx(rice_count, abs=400), 400_000),
        ("soup", pytest.approx(2000, abs=400), 400_000),
    ]


def test_calorie_quantiles_are_observed_values_within_rank_error(run):
    groups = defaultdict(list)
    for row in {
        row["entry_id"]: row for row in read_sample_rows("sf0.1", "calorie_log")
    }.values():
        if row["calories"] is not None:
            groups[
                row["ts"].date() - timedelta(row["ts"].weekday()), row["entry_type"]
            ].append(row["calories"])
    rows = run("approx_calorie_quantiles", "sf0.1")
    assert len(rows) == len(groups)
    for row in rows:
        calories = sorted(groups[row["week_start"], row["entry_type"]])
        assert row["entries"] == len(calories)
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            rank_errors = [
                abs(rank - quantile * len(calories))
                for rank, kcal in enumerate(calories, 1)
                if kcal == row[column]
            ]
            assert min(rank_errors) <= 0.002 * len(calories) + 1


def test_quantiles_ignore_null_calories_and_duplicates_but_keep_null_entry_type(table):
    rows = (
        [entry(kcal, float(kcal)) for kcal in range(-9, 91)]
        + [entry(-9, -9.0)] * 500
        + [entry(99, None)]
    )
    quantiles_df = calorie_log.approx_calorie_quantiles(table("calorie_log", rows))
    assert values(quantiles_df, *quantiles_df.columns) == [
        (at().date(), None, 100, 40.0, 80.0, 89.0)
    ]


def test_health_score_model_beats_mean_baseline_without_label_leakage(spark, run):
    rows = run("predict_health_score")
    scores = values(run("flatten_history"), "analysis_id", "health_score")
    assert values(rows, "analysis_id", "label") == [
        (key, score if 1 <= score <= 10 else None) for key, score in scores
    ]
    assert_every_fifth_is_held_out(rows)
    assert all(1 <= row["predicted_score"] <= 10 for row in rows)
    labels, predictions = np.array(
        values(filter_by_split(rows, "test"), "label", "predicted_score")
    ).T
    train_mean = statistics.mean(values(filter_by_split(rows, "train"), "label"))
    assert np.linalg.norm(labels - predictions) <= 0.9 * np.linalg.norm(
        labels - train_mean
    )

    history_df = read_table(spark, sample_dir(SAMPLE), "meal_history")
    relabeled_df = history_df.withColumn(
        "health_score", expr("if(analysis_id % 5 = 0, '1', health_score)")
    )
    columns = ("analysis_id", "predicted_score")
    assert values(predictors.predict_health_score(relabeled_df), *columns) == values(
        rows, *columns
    )


def test_cuisine_model_meets_accuracy_threshold(run):
    rows = run("predict_cuisine")
    foods = get_exact_food_matches()
    labels = [
        (key, term(foods.get(key, {}).get("cuisine")) or None)
        for key in ids_with_ingredients()
    ]
    assert values(rows, "analysis_id", "label") == labels
    assert_every_fifth_is_held_out(rows)
    assert set(values(rows, "predicted_cuisine")) <= set(
        values(filter_by_split(rows, "train"), "label")
    )
    assert (
        statistics.mean(
            row["label"] == row["predicted_cuisine"]
            for row in filter_by_split(rows, "test")
        )
        >= 0.7
    )


def test_cuisine_model_handles_many_classes_and_predicts_most_frequent_for_unseen_ingredients(
    spark,
):
    cuisine_expr = "if(id < 25000, id DIV 5, 7)"
    matched_df = spark.range(-1, 25_010).selectExpr(
        "id AS analysis_id",
        "if(id < 0, 'none', 'exact') AS match_type",
        f"named_struct('cuisine', concat('region ', {cuisine_expr})) AS food",
        f"array(if(id < 0, 'stone', concat('herb ', {cuisine_expr}))) AS ingredients",
    )
    rows = index_by_key(predictors.predict_cuisine(matched_df), "analysis_id")
    assert rows.pop(-1)["predicted_cuisine"] == "region 7"
    assert len(rows) == 25_010 and all(
        row["predicted_cuisine"] == row["label"] for row in rows.values()
    )


def test_allergen_model_meets_auc_threshold(run):
    rows = run("predict_allergens")
    foods = get_exact_food_matches()
    assert_every_fifth_is_held_out(rows)
    assert all(0 <= row["risk"] <= 1 for row in rows)
    ground_truth = {
        key: set(map(term, row["allergens"]))
        for key, row in foods.items()
        if row["allergens"] is not None
    }
    for allergen in predictors.TARGET_ALLERGENS:
        allergen_rows = [row for row in rows if row["allergen"] == allergen]
        labels = [
            (key, allergen in ground_truth[key] if key in ground_truth else None)
            for key in ids_with_ingredients()
        ]
        assert values(allergen_rows, "analysis_id", "label") == labels
        positives, negatives = (
            [
                row["risk"]
                for row in filter_by_split(allergen_rows, "test")
                if row["label"] is label
            ]
            for label in (True, False)
        )
        area_under_curve = (
            np.sign(np.subtract.outer(positives, negatives)).mean() + 1
        ) / 2
        assert area_under_curve >= 0.85


def test_predictors_learn_synthetic_rule_regardless_of_ingredient_order_and_case(
    spark, data
):
    staples = {
        "wheat": ("Gluten", "North", "3"),
        "milk": ("Dairy", "Alpine", "5"),
        "cod": ("Fish", "Coast", "9"),
    }
    foods = [
        food(f"{staple} pot", allergens=[labels[0]], cuisine=labels[1])
        for staple, labels in staples.items()
    ]
    rng, rows = random.Random(15), []
    for analysis_id, staple in enumerate(rng.choices(list(staples), k=300)):
        ingredients = [
            staple,
            *rng.sample(["salt", "oil", "dill", "leek", None, " "], 3),
        ]
        rows.append(
            make_analysis(
                analysis_id,
                f"{staple} pot",
                ingredients=ingredients,
                health_score=staples[staple][2],
            )
        )
    rows.append(
        make_analysis(-1, "unknown", ingredients=["cod", "dill"], health_score="7/10")
    )
    rows.append(
        make_analysis(
            -2, None, ingredients=[" DILL", None, "Cod", "cod"], health_score="50"
        )
    )
    data_dir = data(foods=foods, meal_history=rows)
    plans = discover_plans()

    scores, cuisines, risks = (
        records(plans[f"predict_{target}"](spark, data_dir))
        for target in ("health_score", "cuisine", "allergens")
    )

    assert all(
        abs(row["label"] - row["predicted_score"]) < 0.3
        for row in filter_by_split(scores, "test")
    )
    assert all(
        row["label"] == row["predicted_cuisine"]
        for row in filter_by_split(cuisines, "test")
    )
    assert all(
        row["label"] == (row["risk"] > 0.5) for row in filter_by_split(risks, "test")
    )
    assert (
        len(set(values(filter_by_split(scores, "unlabeled"), "predicted_score"))) == 1
    )
    assert values(filter_by_split(cuisines, "unlabeled"), "predicted_cuisine") == [
        "coast",
        "coast",
    ]
    distinct_risks = set(
        values(filter_by_split(risks, "unlabeled"), "allergen", "risk")
    )
    assert len(distinct_risks) == 5 and [
        allergen for allergen, risk in distinct_risks if risk > 0.5
    ] == ["fish"]


@pytest.mark.parametrize(
    "foods",
    [[], [food("rice", cuisine=" Asian", allergens=["EGG"])]],
    ids=["none", "one"],
)
def test_predictors_handle_zero_or_one_labeled_row(spark, data, foods):
    score = "7" if foods else None
    rows = [
        make_analysis(1, "rice", ingredients=["rice"], health_score=score),
        make_analysis(2, "new", ingredients=["unseen"]),
    ]
    data_dir = data(
        foods=foods,
        meal_history=[*rows, make_analysis(3, None, nutrients_num={"fat": -9.0})],
    )
    plans = discover_plans()
    assert (
        values(plans["predict_cuisine"](spark, data_dir), "predicted_cuisine")
        == ["asian" if foods else None] * 2
    )
    assert (
        values(
            plans["predict_allergens"](spark, data_dir).where("allergen = 'egg'"),
            "risk",
        )
        == [len(foods)] * 2
    )
    assert (
        values(plans["predict_health_score"](spark, data_dir), "predicted_score")
        == [7.0 if foods else 5.5] * 3
    )


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01", "sf0.1"])
def test_food_clustering_converges_with_low_inertia(run, sample):
    foods = index_by_key(read_sample_rows(sample, "foods"), "food_name")
    rows = run("cluster_foods", sample)
    assert values(rows, "food_name") == sorted(foods)
    macros = ("protein", "carbs", "fat")
    points = np.array(
        [[foods[row["food_name"]][macro] for macro in macros] for row in rows]
    )
    centers = np.array(
        [[row[f"center_{macro}"] for macro in macros] for row in rows]
    ) / points.std(axis=0)
    points, labels = points / points.std(axis=0), np.array(
        [row["cluster_no"] for row in rows]
    )
    assert set(labels) <= set(range(8))

    costs = ((points - centers) ** 2).sum(axis=1)
    assert costs == pytest.approx(
        ((points[:, None] - np.unique(centers, axis=0)) ** 2).sum(axis=2).min(axis=1)
    )
    assert costs.sum() <= 0.4 * points.size
    recentered_cost = sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )
    assert recentered_cost >= 0.98 * costs.sum()


def test_synthetic_clusters_are_recovered_despite_constant_feature(table):
    true_centers = [
        (protein, carbs) for protein in (-5.0, 40.0) for carbs in (0.0, 900.0)
    ]
    rows = [
        food(f"{x + offset} {y}", 1.0, x + offset, y, 2.0)
        for x, y in true_centers
        for offset in (-1, 0, 1)
    ]
    clusters_df = nutrients.cluster_foods(table("foods", rows), clusters=4)
    centers = np.round(
        values(clusters_df, "center_protein", "center_carbs", "center_fat"), 6
    ).tolist()
    assert sorted(centers) == [
        [*center, 2.0] for center in true_centers for _ in range(3)
    ]


def test_identical_foods_form_one_cluster(table):
    clusters_df = nutrients.cluster_foods(
        table("foods", [food(name, protein=0.1) for name in "abc"])
    )
    assert (
        values(clusters_df, "cluster_no", "center_protein")
        == [(0, pytest.approx(0.1))] * 3
    )


def test_calorie_factors_are_null_without_unique_solution(table):
    def fit(*macros):
        rows = [
            food(str(i), 4 * p + 4 * c + 9 * f, p, c, f)
            for i, (p, c, f) in enumerate(macros)
        ]
        return tuple(nutrients.fit_calorie_factors(table("foods", rows)).first())

    assert fit((1.0, 0.0, 2.0), (3.0, 1.0, 0.0), (0.1, 7.0, 1.0)) == pytest.approx(
        (3, 4, 4, 9, 0), abs=1e-9
    )
    assert fit((0.1, 0.2, 0.3), (1.1, 2.3, 3.4), (7.0, 0.7, 7.7), (0.0, 0.0, 0.0)) == (
        4,
        None,
        None,
        None,
        None,
    )
    assert fit((1.0, 2.0, 0.0), (2.0, 1.0, 0.0), (5.0, 5.0, 0.0)) == (
        3,
        None,
        None,
        None,
        None,
    )


def test_recommender_hit_rate_beats_popularity_baseline(run):
    history = [
        (row["user_id"], term(row["name"]), row["ts"].date())
        for row in read_sample_rows("sf0.1", "meal_history")
    ]
    cutoff = max(day for _, _, day in history) - timedelta(14)
    train_dishes = defaultdict(set)
    test_dishes = defaultdict(set)
    for user_id, dish, day in history:
        if dish:
            (train_dishes if day <= cutoff else test_dishes)[user_id].add(dish)
    user_counts = Counter(dish for dishes in train_dishes.values() for dish in dishes)
    popular = sorted(
        (dish for dish in user_counts if user_counts[dish] >= 2),
        key=lambda dish: (-user_counts[dish], dish),
    )
    recommendations = defaultdict(dict)
    for user_id, _, dish, score in values(
        run("recommend_dishes", "sf0.1"), "user_id", "rank_no", "dish", "score"
    ):
        recommendations[user_id][dish] = score

    assert set(recommendations) == set(train_dishes)
    hits = popularity_hits = 0
    for user_id, scores in recommendations.items():
        unseen = [dish for dish in popular if dish not in train_dishes[user_id]]
        assert len(scores) == 10 and set(scores) <= set(unseen)
        assert list(scores.values()) == sorted(scores.values(), reverse=True)
        hits += len(test_dishes[user_id] & set(scores))
        popularity_hits += len(test_dishes[user_id] & set(unseen[:10]))
    assert hits > 1.1 * popularity_hits


def test_recommends_all_unseen_dishes_when_few_candidates_remain(table, as_on_cluster):
    user_dishes = {1: range(30), 2: range(30), 3: range(28), 4: [99]}
    rows = [
        make_analysis(user_id * 100 + dish, f"dish {dish}", user_id)
        for user_id in user_dishes
        for dish in user_dishes[user_id]
    ]
    recommendations_df = recommender.recommend_dishes(
        table("meal_history", [*rows, make_analysis(0, None, 5, ts=at(days=14))])
    )
    assert Counter(values(recommendations_df, "user_id")) == {3: 2, 4: 10}
    assert values(recommendations_df.where("user_id = 3"), "dish") == [
        "dish 28",
        "dish 29",
    ]


def test_forecast_beats_last_value_baseline_without_data_leakage(spark, run):
    totals = values(
        run_sql(build_sql_definition("daily_totals"), sample_dir(SAMPLE)),
        "user_id",
        "day",
        "total",
    )
    cutoff = max(day for _, day, _ in totals) - timedelta(7)
    train_totals = defaultdict(list)
    for user_id, day, total in totals:
        if day <= cutoff:
            train_totals[user_id].append(total)
    actuals = {(user_id, day): total for user_id, day, total in totals}
    eligible_users = [
        user_id
        for user_id, user_totals in train_totals.items()
        if len(user_totals) >= 3
    ]
    keys = [
        (user_id, cutoff + timedelta(horizon))
        for user_id in eligible_users
        for horizon in range(1, 8)
    ]

    rows = run("forecast_intake")

    assert values(rows, "user_id", "day", "actual") == [
        (*key, actuals.get(key)) for key in keys
    ]
    assert all(row["predicted"] >= 0 for row in rows)
    eval_rows = [row for row in rows if row["actual"] is not None]
    median_error = statistics.median(
        abs(row["actual"] - row["predicted"]) for row in eval_rows
    )
    assert median_error <= 0.9 * statistics.median(
        abs(row["actual"] - train_totals[row["user_id"]][-1]) for row in eval_rows
    )

    perturbed_totals = [
        (user_id, day, total if day <= cutoff else 1e6)
        for user_id, day, total in totals
    ]
    perturbed_forecast_df = forecast.forecast_intake(
        spark.createDataFrame(
            perturbed_totals, "user_id bigint, day date, total double"
        )
    )
    assert_same_rows(
        perturbed_forecast_df.drop("actual"),
        [{k: v for k, v in row.items() if k != "actual"} for row in rows],
    )


def test_forecast_captures_weekly_seasonality_ignores_outliers_and_is_non_negative(
    spark, data
):
    daily_calories = {
        1: {day: 3000.0 if day % 7 == 5 else 2000.0 for day in range(35)}
        | {2: 20_000.0},
        2: {0: -50.0, 1: -60.0, 2: None},
        3: {0: 500.0, 1: 500.0, 34: 500.0},
    }
    log = [
        entry(user * 100 + day, kcal, user, ts=at(days=day))
        for user in daily_calories
        for day, kcal in daily_calories[user].items()
    ]
    forecasts = values(
        discover_plans()["forecast_intake"](spark, data(calorie_log=log * 2)),
        "user_id",
        "day",
        "predicted",
    )
    assert [row[2] for row in forecasts] == [2000.0] * 5 + [3000.0, 2000.0] + [0.0] * 7
