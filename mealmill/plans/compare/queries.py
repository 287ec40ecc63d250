"""Compare dishes that users select by name from their live history."""

from pyspark.sql import DataFrame, SparkSession

from mealmill.operators import compare, history
from mealmill.plans.inputs import read_live_history
from mealmill.sources.tables import read_tables


def compare_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the nutrients and scores of the two dishes in each requested pair."""
    return compare.compare_items(*_read_pairs_and_history(spark, data_dir))


def healthier_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which dish in each requested pair has the better health score."""
    return compare.healthier_verdict(*_read_pairs_and_history(spark, data_dir)).drop(
        "name_1", "name_2"
    )


def default_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's default pair for the comparison page: the names of their two oldest entries."""
    return compare.default_pairs(read_live_history(spark, data_dir))


def compare_default_meals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences and the verdict for each user's default pair."""
    return compare.compare_default_meals(read_live_history(spark, data_dir))


def rank_dishes_by_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all users' comparison verdicts into a single dish ranking."""
    return compare.rank_dishes_by_verdicts(
        compare.healthier_verdict(*_read_pairs_and_history(spark, data_dir))
    )


def _read_pairs_and_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    pairs, analyses, actions = read_tables(
        spark, data_dir, "comparisons", "meal_history", "user_actions"
    )
    return pairs, history.get_active_history(
        compare.filter_requested_entries(analyses, pairs), actions
    )
