"""Derived inputs shared by several plan packages."""

from pyspark.sql import DataFrame, SparkSession

from mealmill.operators import calorie_log, history
from mealmill.sources.tables import read_tables


def read_live_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the analyses created since each user last cleared their history."""
    return history.get_active_history(
        *read_tables(spark, data_dir, "meal_history", "user_actions")
    )


def read_live_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated calorie entries created since each user last cleared their log."""
    return calorie_log.get_active_log(
        *read_tables(spark, data_dir, "calorie_log", "user_actions")
    )
