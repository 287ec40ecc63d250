"""Macro splits, diet conflicts and food recommendations within a calorie budget."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_intersect,
    array_max,
    asc_nulls_first,
    col,
    collect_list,
    count,
    expr,
    negative,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from mealmill.functions.analysis import amount, score
from mealmill.functions.dates import week_start
from mealmill.functions.energy import macro_calories
from mealmill.functions.expressions import map_lookup
from mealmill.functions.numbers import truncate
from mealmill.functions.text import term_set
from mealmill.operators.history import get_earliest_by_name
from mealmill.operators.matching import enrich_analyses
from mealmill.operators.ordering import with_running_smallest
from mealmill.operators.profiles import with_tdee
from mealmill.operators.skew import skew_join, top_k_per_group
from mealmill.sources.scratch import materialize
from mealmill.vocabulary import DIET_EXCLUSIONS, KCAL_PER_GRAM, MACROS


def weekly_macro_split(meals: DataFrame, foods: DataFrame) -> DataFrame:
    """Compute grams and energy shares of protein, carbs and fat per user and week from catalog-enriched meals."""
    weekly_totals = (
        enrich_analyses(meals, foods)
        .groupBy("user_id", week_start().alias("week_start"))
        .agg(
            count("*").alias("meals"),
            *[F.sum(amount(macro)).alias(macro) for macro in MACROS],
        )
    )
    energy = macro_calories()
    return weekly_totals.withColumns(
        {
            f"{macro}_share": when(energy > 0, kcal * col(macro) / energy)
            for macro, kcal in KCAL_PER_GRAM.items()
        }
    )


def diet_conflicts(
    meals: DataFrame, foods: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return logged meals that, after catalog enrichment, contain allergens excluded by the user's diet."""
    user_diets = profiles.where(col("diet").isin(*DIET_EXCLUSIONS)).select(
        "user_id", "diet"
    )
    enriched = enrich_analyses(skew_join(meals, user_diets, "user_id", "inner"), foods)
    conflicts = array_intersect(
        term_set("allergens"), map_lookup("diet", DIET_EXCLUSIONS)
    ).alias("conflicts")
    return enriched.select(
        "action_id", "user_id", "analysis_id", "diet", "was_enriched", conflicts
    ).where("size(conflicts) > 0")


def foods_within_budget(
    budgets: DataFrame, foods: DataFrame, limit: int = 3
) -> DataFrame:
    """Return the ``limit`` highest-protein foods that fit within each user's ``remaining`` calories.

    Foods and users are unioned and sorted by calories, and each user row gets the running top-k of preceding foods.
    """
    sort_key = struct(
        negative("protein").alias("more_protein"), "calories", "food_name", "protein"
    )
    candidates = foods.where("calories > 0").select(
        col("calories").alias("kcal"), sort_key.alias("offer")
    )
    users = budgets.where("remaining > 0").selectExpr("remaining AS kcal", "user_id")
    combined = candidates.unionByName(users, allowMissingColumns=True)
    top_k = with_running_smallest(
        combined, ["kcal", asc_nulls_first("user_id"), "offer"], "offer", limit
    )
    ranked = top_k.where("user_id IS NOT NULL").select(
        "user_id", "kcal", posexplode("smallest").alias("at", "food")
    )
    return ranked.selectExpr(
        "user_id",
        "at + 1 AS rank_no",
        "kcal AS remaining",
        "food.food_name",
        "food.calories",
        "food.protein",
    )


def plan_day_menu(
    history: DataFrame, profiles: DataFrame, page_size: int = 1000
) -> DataFrame:
    """Greedily fill each user's daily calorie budget from their own dishes, healthiest first, skipping any over budget.

    Each selection depends on all earlier ones. Dishes are processed in pages of ``page_size`` so that no task has to
    hold all of a user's dishes. Only dishes that still fit reach the next page, and the loop ends when none remain.
    """
    earliest = get_earliest_by_name(
        history, keep=["nutrients", "nutrients_num", "health_score"]
    )
    dishes = earliest.withColumns(
        {"calories": amount("calories"), "health_score": score()}
    ).where("calories > 0")
    sort_key = expr(
        "struct(-health_score AS a, -calories AS b, analysis_id, name, calories, health_score)"
    )
    candidates = with_tdee(dishes, profiles).select(
        "user_id",
        sort_key.alias("dish"),
        truncate(col("tdee")).cast("double").alias("budget"),
        expr("0L AS already_taken"),
    )
    pages = []
    while True:
        candidates = materialize(candidates.where("dish.calories <= budget"))
        page = materialize(_select_dishes_from_page(candidates, page_size))
        pages.append(page)
        pending_users = page.where("is_full").selectExpr(
            "user_id",
            "last_dish",
            "menu.budget",
            "already_taken + size(menu.taken) AS already_taken",
        )
        if pending_users.isEmpty():
            break
        candidates = skew_join(
            candidates.select("user_id", "dish"), pending_users, "user_id", "inner"
        )
        candidates = candidates.where("dish > last_dish").drop("last_dish")

    menus = reduce(DataFrame.unionByName, pages)
    return menus.select(
        "user_id", "already_taken", posexplode("menu.taken").alias("at", "pick")
    ).selectExpr(
        "user_id",
        "already_taken + at + 1 AS seq_no",
        *[
            f"pick.dish.{column}"
            for column in ("analysis_id", "name", "calories", "health_score")
        ],
        "pick.budget_left",
    )


def _select_dishes_from_page(candidates: DataFrame, page_size: int) -> DataFrame:
    """Scan each user's next ``page_size`` dishes in order and select those that fit the remaining budget."""

    def add_if_within_budget(acc: Column, dish: Column) -> Column:
        remaining = acc["budget"] - dish["calories"]
        selected = array_append(
            acc["taken"], struct(dish.alias("dish"), remaining.alias("budget_left"))
        )
        return when(
            remaining >= 0, struct(remaining.alias("budget"), selected.alias("taken"))
        ).otherwise(acc)

    dish_type = candidates.schema["dish"].dataType.simpleString()
    empty_selection = array().cast(
        f"array<struct<dish: {dish_type}, budget_left: double>>"
    )
    pages = (
        top_k_per_group(candidates, ["user_id"], ["dish"], page_size)
        .groupBy("user_id", "budget", "already_taken")
        .agg(sort_array(collect_list("dish")).alias("page"))
    )
    return pages.select(
        "user_id",
        "already_taken",
        aggregate(
            "page",
            struct("budget", empty_selection.alias("taken")),
            add_if_within_budget,
        ).alias("menu"),
        array_max("page").alias("last_dish"),
        (size("page") == page_size).alias("is_full"),
    )
