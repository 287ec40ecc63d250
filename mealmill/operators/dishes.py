"""Analysis of dish names from users and the model, including gaps in catalog coverage.

A *dish* is a name that has been lowercased and trimmed. Entries whose normalized name is empty are excluded.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    length,
    lower,
    monotonically_increasing_id,
    negative,
    size,
    struct,
    unix_date,
)

from mealmill.functions.analysis import amount
from mealmill.functions.dates import week_start
from mealmill.functions.text import or_default, normalize_term, term_set
from mealmill.operators.edit_distance import (
    find_nearest_spellings,
    build_single_edit_edges,
)
from mealmill.operators.graphs import connected_components
from mealmill.operators.matching import find_foods_containing
from mealmill.operators.ordering import compute_medians
from mealmill.operators.profiles import with_settings
from mealmill.operators.set_similarity import find_most_similar_sets
from mealmill.operators.skew import skew_join, top_k_per_group
from mealmill.sources.scratch import materialize


def with_dish(df: DataFrame, name_col: str = "name") -> DataFrame:
    """Normalize ``name_col`` into a ``dish`` column and drop rows without a dish name."""
    return df.withColumn("dish", normalize_term(name_col)).where("dish IS NOT NULL")


def _dish_counts(history: DataFrame) -> DataFrame:
    return with_dish(history).groupBy("dish").agg(count("*").alias("analyses"))


def filter_unmatched_dishes(dishes: DataFrame, foods: DataFrame) -> DataFrame:
    """Return the rows whose ``dish`` has no match in the catalog."""
    dishes = materialize(dishes)
    matched = (
        find_foods_containing(dishes.selectExpr("dish AS key"), foods)
        .selectExpr("key AS dish")
        .distinct()
    )
    return materialize(dishes.join(matched, "dish", "left_anti"))


def match_coverage(matched: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count how many analyses matched a catalog ``food``, by user language and week."""
    return (
        with_settings(matched, profiles, "lang")
        .groupBy("lang", week_start().alias("week_start"))
        .agg(
            count("*").alias("analyses"),
            expr("count_if(match_type = 'exact') AS exact_matches"),
            expr("count_if(match_type = 'partial') AS partial_matches"),
            expr("count_if(match_type = 'none') AS misses"),
            expr("count_if(match_type != 'none') / count(*) AS match_rate"),
            count_distinct("food.food_name").alias("foods_hit"),
        )
    )


def missing_foods(
    history: DataFrame, searches: DataFrame, foods: DataFrame
) -> DataFrame:
    """Report demand and the model's median calorie estimate for analysed or searched dishes with no catalog match."""
    analyses = with_dish(history)
    events = analyses.selectExpr(
        "dish", "user_id", "ts", "true AS is_analysis"
    ).unionByName(
        with_dish(searches, "search_text").selectExpr(
            "dish", "user_id", "ts", "false AS is_analysis"
        )
    )
    demand = events.groupBy("dish").agg(
        count_if("is_analysis").alias("analysis_count"),
        count_if(~col("is_analysis")).alias("search_count"),
        count_distinct("user_id").alias("users"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )
    unmatched = filter_unmatched_dishes(demand, foods)
    estimates = analyses.select("dish", amount("calories").alias("calories")).where(
        "calories > 0"
    )
    medians = compute_medians(
        skew_join(estimates, unmatched, "dish", "left_semi"), ["dish"], col("calories")
    )
    return unmatched.join(
        medians.selectExpr("dish", "median AS median_calories"), "dish", "left"
    )


def spelling_suggestions(
    history: DataFrame, foods: DataFrame, min_length: int = 5
) -> DataFrame:
    """Suggest the nearest food within two edits of each unmatched dish.

    Names shorter than ``min_length`` are skipped because they produce too many false matches.
    """
    unmatched = filter_unmatched_dishes(
        _dish_counts(history).where(length("dish") >= min_length), foods
    )
    tiebreaker = struct(length("food_name").alias("size"), "food_name")
    food_names = foods.select(
        lower("food_name").alias("word"), tiebreaker.alias("item")
    )
    nearest = find_nearest_spellings(
        unmatched.selectExpr("dish AS text"), food_names
    ).withColumnRenamed("text", "dish")
    return nearest.join(unmatched, "dish").select(
        "dish", "item.food_name", "distance", "analyses"
    )


def dish_name_clusters(history: DataFrame, min_length: int = 6) -> DataFrame:
    """Cluster dishes connected by single edits, using each cluster's most analysed dish as its canonical name."""
    dishes = materialize(
        _dish_counts(history).withColumn("node", monotonically_increasing_id())
    )
    edges = build_single_edit_edges(
        dishes.where(length("dish") >= min_length).selectExpr(
            "node AS id", "dish AS text"
        )
    )
    members = dishes.join(connected_components(edges), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    clusters = members.groupBy("root").agg(
        F.min(struct(negative("analyses"), "dish"))["dish"].alias("canonical_dish"),
        count("*").alias("cluster_size"),
    )
    return skew_join(members, clusters, "root").select(
        "dish", "analyses", "canonical_dish", "cluster_size"
    )


def weekly_top_dishes(history: DataFrame, limit: int = 10) -> DataFrame:
    """Return each week's top ``limit`` dishes by distinct users, with the previous week's user count."""
    weekly_counts = (
        with_dish(history)
        .groupBy(week_start().alias("week_start"), "dish")
        .agg(count_distinct("user_id").alias("users"), count("*").alias("analyses"))
    )
    previous_week_window = (
        Window.partitionBy("dish").orderBy(unix_date("week_start")).rangeBetween(-7, -7)
    )
    with_previous = weekly_counts.withColumn(
        "previous_users", or_default(F.max("users").over(previous_week_window), 0)
    )
    ranked = top_k_per_group(
        with_previous, ["week_start"], [desc("users"), desc("analyses"), "dish"], limit
    )
    return ranked.select(
        "week_start", "rank_no", "dish", "users", "analyses", "previous_users"
    )


def similar_dishes(
    history: DataFrame,
    limit: int = 5,
    min_similarity: float = 0.6,
    min_ingredients: int = 3,
) -> DataFrame:
    """Find each dish's ``limit`` nearest neighbours by the Jaccard similarity of their ingredients.

    Ingredients come from the dish's earliest entry that lists at least ``min_ingredients``.
    """
    entries = with_dish(history).select(
        "dish", "ts", "analysis_id", term_set("ingredients").alias("items")
    )
    recipes = top_k_per_group(
        entries.where(size("items") >= min_ingredients),
        ["dish"],
        ["ts", "analysis_id"],
        1,
    )
    pairs = find_most_similar_sets(
        recipes.selectExpr("dish AS name", "items"), limit, min_similarity
    )
    return pairs.selectExpr("name AS dish", "other_name AS other_dish", "similarity")
