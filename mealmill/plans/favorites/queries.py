"""User favorites, which persist after the history is cleared."""

from pyspark.sql import DataFrame, SparkSession

from mealmill.operators import favorites
from mealmill.sources.scratch import output_folder
from mealmill.sources.stored import StoredTable
from mealmill.sources.tables import read_tables


def current_favorites(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the ``favorites`` table from each user's add, remove and clear events."""
    table = StoredTable(spark, f"{output_folder(spark, out_dir)}/favorites")
    table.replace(
        favorites.current_favorites(
            *read_tables(spark, data_dir, "user_actions", "meal_history")
        )
    )
    return table.read()


def distinct_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct analyses that each user has ever favorited."""
    return favorites.distinct_favorites(
        *read_tables(spark, data_dir, "user_actions", "meal_history")
    )
