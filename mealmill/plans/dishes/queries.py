"""Dish analytics over all users' analyses, including cleared entries."""

from pyspark.sql import DataFrame, SparkSession

from mealmill.models import predictors, recommender
from mealmill.operators import dishes, itemsets
from mealmill.operators.matching import match_foods
from mealmill.sources.tables import read_table, read_tables


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many analyses match the verified catalog, by language and week."""
    return dishes.match_coverage(
        _read_matched_history(spark, data_dir),
        read_table(spark, data_dir, "user_profiles"),
    )


def missing_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List analysed or searched dishes that are missing from the catalog, to prioritize verification."""
    return dishes.missing_foods(
        *read_tables(spark, data_dir, "meal_history", "searches", "foods")
    )


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a catalog food for each unmatched name that is within one or two edits of it."""
    return dishes.spelling_suggestions(
        *read_tables(spark, data_dir, "meal_history", "foods")
    )


def dish_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spelling variants of dish names, using the most frequent variant as the canonical name."""
    return dishes.dish_name_clusters(read_table(spark, data_dir, "meal_history"))


def weekly_top_dishes(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Rank each week's dishes by the number of users who analysed them, including the previous week's count."""
    return dishes.weekly_top_dishes(read_table(spark, data_dir, "meal_history"), limit)


def frequent_ingredient_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four ingredients across meals."""
    return itemsets.frequent_ingredient_sets(
        read_table(spark, data_dir, "meal_history")
    )


def similar_dishes(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """For each dish, find other dishes with nearly the same ingredients."""
    return dishes.similar_dishes(read_table(spark, data_dir, "meal_history"), limit)


def predict_health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or unparseable health scores with a model trained on nutrients, ingredients and cuisine."""
    return predictors.predict_health_score(read_table(spark, data_dir, "meal_history"))


def predict_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict cuisine from ingredients for dishes missing from the catalog, using verified cuisines as labels."""
    return predictors.predict_cuisine(_read_matched_history(spark, data_dir))


def predict_allergens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict allergens from ingredients for dishes missing from the catalog, using verified allergens as labels."""
    return predictors.predict_allergens(_read_matched_history(spark, data_dir))


def recommend_dishes(
    spark: SparkSession, data_dir: str, limit: int = 10, held_out_days: int = 14
) -> DataFrame:
    """Recommend new dishes to each user, based on what similar users analysed.

    The last ``held_out_days`` days are a holdout set for counting hits; pass 0 to train on all data.
    """
    return recommender.recommend_dishes(
        read_table(spark, data_dir, "meal_history"), limit, held_out_days
    )


def _read_matched_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_foods(*read_tables(spark, data_dir, "meal_history", "foods"))
