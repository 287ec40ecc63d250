"""Match catalog foods by name and enrich model estimates with verified catalog values."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    isnotnull,
    length,
    lit,
    lower,
    struct,
    when,
)

from mealmill.functions.numbers import decimal_text, integer_text
from mealmill.functions.text import fold, or_default
from mealmill.operators.skew import skew_join, top_k_per_group
from mealmill.operators.substrings import containment_join, join_stored_keys
from mealmill.sources.scratch import materialize
from mealmill.sources.stored import StoredTable
from mealmill.vocabulary import FOOD_VALUES, MACROS, NUTRIENTS

Matcher = Callable[[DataFrame, DataFrame], DataFrame]


def _with_join_key(df: DataFrame, text_col: str) -> DataFrame:
    # Empty text gets a null key and matches nothing. Whitespace-only text normalizes to "", which matches every food.
    return df.withColumn("key", when(col(text_col) != "", fold(text_col)))


def find_foods_containing(keys: DataFrame, foods: DataFrame) -> DataFrame:
    """Return every ``key`` and ``food_name`` pair where the lowercased, untrimmed name contains the key."""
    return containment_join(foods.select("food_name"), lower("food_name"), keys)


def best_matches(keys: DataFrame, foods: DataFrame) -> DataFrame:
    """Return ``key``, ``match_type`` and the best ``food`` struct for each distinct key found in a food name.

    Exact matches are resolved with an equi-join; only the unmatched keys go through substring search.
    """
    names = foods.select("food_name")
    lower_name = lower("food_name")
    exact_lookup = materialize(
        keys.select("key")
        .distinct()
        .join(names.withColumn("key", lower_name), "key", "left")
    )
    unmatched_keys = exact_lookup.where("key IS NOT NULL AND food_name IS NULL").select(
        "key"
    )
    candidates = exact_lookup.dropna().unionByName(
        join_stored_keys(names, lower_name, unmatched_keys)
    )
    matches = top_k_per_group(
        candidates, ["key"], [length("food_name"), "food_name"], 1
    ).join(foods, "food_name")
    match_type = (
        when(lower_name == col("key"), "exact").otherwise("partial").alias("match_type")
    )
    return materialize(
        matches.select(
            "key", match_type, struct("food_name", *FOOD_VALUES).alias("food")
        )
    )


def make_caching_matcher(cache: StoredTable) -> Matcher:
    """Return a matcher that caches :func:`best_matches` so each key is searched once. Assumes a static catalog."""

    def match(keys: DataFrame, foods: DataFrame) -> DataFrame:
        uncached_keys = materialize(
            cache.unseen(keys.select("key").dropna().distinct())
        )
        if not (cache.exists() and uncached_keys.isEmpty()):
            cache.upsert(
                uncached_keys.join(best_matches(uncached_keys, foods), "key", "left")
            )
        return cache.read()

    return match


def match_foods(
    df: DataFrame,
    foods: DataFrame,
    name_col: str = "name",
    matcher: Matcher = best_matches,
) -> DataFrame:
    """Add the matching catalog entry for each row's dish as a ``food`` struct, along with ``match_type``.

    A food whose name equals the dish is an 'exact' match; otherwise, one whose name contains it is 'partial'. Ties are
    broken by shortest name, then code point order. For 'none', ``food`` is null. Each distinct name is matched once,
    regardless of how many rows share it.
    """
    keyed = _with_join_key(df, name_col)
    matched = skew_join(keyed, matcher(keyed, foods), "key")
    return matched.drop("key").withColumn(
        "match_type", or_default("match_type", "none")
    )


def enrich_analyses(
    analyses: DataFrame, foods: DataFrame, matcher: Matcher = best_matches
) -> DataFrame:
    """Overwrite nutrients, allergens and cuisine with catalog values for matched dishes.

    Catalog values take precedence even when empty. Name and score are preserved. Adds ``matched_name``,
    ``match_type`` and ``was_enriched``.
    """
    matched = match_foods(analyses.drop("match_type"), foods, matcher=matcher)
    is_matched = isnotnull("food")

    def override(column: str, catalog_value: Column) -> Column:
        return when(is_matched, catalog_value).otherwise(col(column))

    formatted_nutrients = struct(
        integer_text(col("food.calories")).alias("calories"),
        *[
            concat(decimal_text(col(f"food.{macro}")), lit("g")).alias(macro)
            for macro in MACROS
        ],
    )
    null_nutrients = struct(
        *[expr(f"double(NULL) AS {nutrient}") for nutrient in NUTRIENTS]
    )
    return matched.withColumns(
        {
            "nutrients": override("nutrients", formatted_nutrients),
            "nutrients_num": override("nutrients_num", null_nutrients),
            "allergens": override("allergens", col("food.allergens")),
            "cuisine": override("cuisine", col("food.cuisine")),
            "matched_name": col("food.food_name"),
            "was_enriched": is_matched,
        }
    ).drop("food")


def get_outdated_analyses(analyses: DataFrame, foods: DataFrame) -> DataFrame:
    """Return enriched versions of the analyses that differ from the catalog, with their ``old_calories`` text."""
    compared_fields = struct("nutrients", "allergens", "cuisine")
    enriched = enrich_analyses(analyses.withColumn("_stored", compared_fields), foods)
    changed = enriched.where(col("was_enriched") & (compared_fields != col("_stored")))
    return changed.withColumn("old_calories", col("_stored.nutrients.calories")).drop(
        "_stored"
    )


def search_foods(searches: DataFrame, foods: DataFrame, limit: int = 8) -> DataFrame:
    """Return the first ``limit`` foods per search whose name contains the search text, ranked by name."""
    keyed = _with_join_key(searches, "search_text")
    top_matches = top_k_per_group(
        find_foods_containing(keyed, foods), ["key"], ["food_name"], limit
    )
    results = materialize(top_matches.join(foods, "food_name"))
    return skew_join(keyed, results, "key", "inner").select(
        "search_id", "rank_no", "food_name", *FOOD_VALUES
    )
