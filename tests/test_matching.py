"""Tests for food name matching and analysis enrichment."""

import random

from pyspark.sql.functions import col

from mealmill.operators import matching
from mealmill.operators.substrings import containment_join
from mealmill.session import settings
from tests.support import (
    make_analysis,
    assert_same_rows,
    food,
    index_by_key,
    max_shuffle_rows,
    values,
)

FOODS = [
    food("rice"),
    food("Rice"),
    food("wild rice"),
    food("soup "),
    food("roast chicken", 300.5, 30.0, 0.0, 0.25, allergens=["None"], cuisine="Global"),
    food("chicken noodles"),
    food("chocolate"),
    food("diet cola", allergens=None, cuisine=""),
    food("100% rye"),
]

EXPECTED_MATCHES = {
    "  RICE\u3000": ("exact", "Rice"),
    "chicken": ("partial", "roast chicken"),
    "cola": ("partial", "chocolate"),
    "soup": ("partial", "soup "),
    "%": ("partial", "100% rye"),
    " ": ("partial", "Rice"),
    "fried rice": ("none", None),
    "r_ce": ("none", None),
    "": ("none", None),
    None: ("none", None),
}


def test_match_foods_prefers_exact_match_then_shortest_name(table):
    history = table(
        "meal_history",
        [make_analysis(i, name) for i, name in enumerate(EXPECTED_MATCHES)],
    )
    matched = matching.match_foods(history, table("foods", FOODS)).select(
        "name", "match_type", "food.food_name"
    )
    assert {
        name: (row["match_type"], row["food_name"])
        for name, row in index_by_key(matched, "name").items()
    } == EXPECTED_MATCHES


def test_containment_join_finds_every_pair_once(spark, as_on_cluster):
    rng = random.Random(3)
    texts = {
        "",
        *("".join(rng.choices("ab é😀", k=rng.randint(1, 60))) for _ in range(150)),
    }
    substrings = [
        text[rng.randint(0, 9) :][: rng.randint(0, 45)]
        for text in sorted(texts)
        for _ in range(3)
    ]
    keys = [*substrings, *(substring + "a" for substring in substrings), *texts, None]
    joined = containment_join(
        spark.createDataFrame([(text,) for text in texts], "text string"),
        col("text"),
        spark.createDataFrame([(key,) for key in keys], "key string"),
    )
    assert values(joined, "text", "key") == sorted(
        (t, key) for t in texts for key in set(keys) - {None} if key in t
    )


def test_containment_join_shuffles_only_substrings_matching_a_key_prefix(
    spark, as_on_cluster
):
    texts = [
        f"slowly braised lentil stew with herbs, no. {number}" for number in range(100)
    ]
    texts += [texts[7], "", None]
    keys = [
        "lentil stew",
        "lentil stew",
        "lentil soup",
        "herbs, no. 7",
        "braised lentil stew with",
        None,
    ]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = containment_join(
            spark.createDataFrame([(text,) for text in texts], "text string"),
            col("text"),
            spark.createDataFrame([(key,) for key in keys], "key string"),
        )
        assert max_shuffle_rows(joined) < 10 * len(texts)
    expected = [
        (text, key)
        for text in texts
        if text
        for key in set(keys) - {None}
        if key in text
    ]
    assert values(joined, "text", "key") == sorted(expected)


def test_enrich_overwrites_matches_even_with_empty_values_and_preserves_unmatched_rows(
    table,
):
    estimate = {
        "nutrients": {"fat": "9"},
        "nutrients_num": {"fat": 9.0},
        "allergens": ["Soy"],
        "cuisine": "X",
    }
    rows = [
        make_analysis(1, "Chicken"),
        make_analysis(2, "diet cola", **estimate),
        make_analysis(3, "unheard of", **estimate),
    ]
    history = table("meal_history", rows)
    foods = table("foods", FOODS)
    enriched_df = matching.enrich_analyses(history, foods)
    rows_by_id = index_by_key(enriched_df, "analysis_id")

    assert rows_by_id[1]["name"] == "Chicken"
    assert rows_by_id[1]["nutrients"] == {
        "calories": "300",
        "protein": "30.0g",
        "carbs": "0.0g",
        "fat": "0.25g",
    }
    assert (
        rows_by_id[2]["allergens"],
        rows_by_id[2]["cuisine"],
        rows_by_id[2]["nutrients_num"]["fat"],
    ) == (None, "", None)
    assert_same_rows(
        enriched_df.where("NOT was_enriched").select(history.columns),
        history.where("analysis_id = 3"),
    )
    assert_same_rows(
        matching.enrich_analyses(enriched_df, foods).select(enriched_df.columns),
        enriched_df,
    )


def test_search_orders_matches_by_name_and_applies_limit(table):
    texts = ["RICE ", "", None, "\t", ".*", "rice"]
    searches = table(
        "searches",
        [{"search_id": i, "search_text": text} for i, text in enumerate(texts)],
    )
    results = matching.search_foods(searches, table("foods", FOODS), limit=2)
    assert values(results, "search_id", "rank_no", "food_name") == [
        (0, 1, "Rice"),
        (0, 2, "rice"),
        (3, 1, "100% rye"),
        (3, 2, "Rice"),
        (5, 1, "Rice"),
        (5, 2, "rice"),
    ]
