"""Catalog version history and draft entries for missing foods."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    desc,
    explode,
    expr,
    length,
    lit,
    sort_array,
    struct,
    substring,
)

from mealmill.functions.analysis import amount, to_json_with_nulls
from mealmill.functions.text import or_default, strip, term_set
from mealmill.operators.dishes import filter_unmatched_dishes, with_dish
from mealmill.operators.ordering import compute_medians, with_row_numbers
from mealmill.operators.skew import skew_join, top_k_per_group
from mealmill.sources.scratch import materialize
from mealmill.vocabulary import FOOD_VALUES, NUTRIENTS


def build_food_versions(updates: DataFrame) -> DataFrame:
    """Build each food's SCD Type 2 history. Initial records have a null ``published_at`` and ``file_id``.

    Timestamp ties are resolved by the highest ``file_id``, and updates that change no values create no version.
    Adjacent rows are joined on row number rather than read with a window, since one food may appear in many files.
    """
    latest = top_k_per_group(
        updates, ["food_name", "published_at"], [desc("file_id")], 1
    ).drop("rank_no")
    numbered = materialize(with_row_numbers(latest, ["food_name"], ["published_at"]))
    values = struct(*FOOD_VALUES)
    join_keys = ["food_name", "seq_no"]
    previous = numbered.select(
        "food_name", expr("seq_no + 1 AS seq_no"), values.alias("before")
    )
    changes = (
        numbered.join(previous, join_keys, "left")
        .where(~values.eqNullSafe(col("before")))
        .select(latest.columns)
    )

    versions = materialize(with_row_numbers(changes, ["food_name"], ["published_at"]))
    next_versions = versions.selectExpr(
        "food_name", "seq_no - 1 AS seq_no", "published_at AS valid_to"
    )
    return versions.join(next_versions, join_keys, "left").selectExpr(
        "food_name",
        "int(seq_no) AS version_no",
        *FOOD_VALUES,
        "file_id",
        "published_at AS valid_from",
        "valid_to",
    )


def build_draft_entries(
    history: DataFrame, foods: DataFrame, min_votes: int = 3
) -> DataFrame:
    """Draft a catalog entry, with its ``votes`` count, for each unmatched dish with at least ``min_votes`` votes.

    A user's vote is their latest analysis of the dish with positive calories, so no single account can dominate.
    Nutrients are the medians of the positive values, the cuisine is the most frequent one, and an allergen must appear
    in at least half the votes.
    """
    entries = with_dish(history).select(
        "dish",
        "user_id",
        struct("ts", "analysis_id").alias("made"),
        *[amount(nutrient).alias(nutrient) for nutrient in NUTRIENTS],
        strip("cuisine").alias("cuisine"),
        array_remove(term_set("allergens"), "none").alias("allergens"),
    )
    latest = materialize(
        top_k_per_group(
            entries.where("calories > 0"), ["dish", "user_id"], [desc("made")], 1
        )
    )
    dishes = filter_unmatched_dishes(
        latest.groupBy("dish")
        .agg(count("*").alias("votes"))
        .where(f"votes >= {min_votes}"),
        foods,
    )
    votes = materialize(skew_join(latest, dishes, "dish", "inner"))

    amounts = votes.unpivot("dish", NUTRIENTS, "nutrient", "amount").where("amount > 0")
    medians = compute_medians(amounts, ["dish", "nutrient"], col("amount"))
    nutrients = medians.groupBy("dish").pivot("nutrient", list(NUTRIENTS)).max("median")
    cuisine_counts = votes.where("cuisine != ''").groupBy("dish", "cuisine").count()
    cuisines = top_k_per_group(cuisine_counts, ["dish"], [desc("count"), "cuisine"], 1)
    allergen_votes = votes.select(
        "dish", "votes", explode("allergens").alias("allergen")
    )
    accepted_allergens = (
        allergen_votes.groupBy(allergen_votes.columns)
        .count()
        .where("2 * count >= votes")
    )
    allergens = accepted_allergens.groupBy("dish").agg(
        sort_array(collect_list("allergen")).alias("allergens")
    )
    for attributes in nutrients, cuisines, allergens:
        dishes = dishes.join(attributes, "dish", "left")
    return dishes.select(
        col("dish").alias("food_name"),
        "votes",
        *[or_default(nutrient, 0.0).alias(nutrient) for nutrient in NUTRIENTS],
        coalesce("allergens", lit(["None"])).alias("allergens"),
        or_default("cuisine", "").alias("cuisine"),
    )


def serialize_catalog_entries(foods: DataFrame) -> DataFrame:
    """Serialize each food as a ``"name": {...}`` JSON member for a catalog file."""
    entry_json = to_json_with_nulls(create_map("food_name", struct(*FOOD_VALUES)))
    return foods.select(substring(entry_json, 2, length(entry_json) - 2))
