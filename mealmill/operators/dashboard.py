"""Panels and summaries for the analytics dashboard."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, collect_list, count, lit, sort_array, struct

from mealmill.operators.catalog import catalog_overview, cuisine_stats, top_foods
from mealmill.operators.history import flatten_history, history_aggregates


def build_panels(foods: DataFrame, history: DataFrame) -> dict[str, DataFrame]:
    """Build the four panels, keyed by name. In ``history_stats``, the null ``user_id`` row aggregates all users."""
    return {
        "catalog_overview": catalog_overview(foods),
        "cuisine_stats": cuisine_stats(foods),
        "top_foods": top_foods(foods),
        "history_stats": flatten_history(history)
        .rollup("user_id")
        .agg(*history_aggregates()),
    }


def summarize_panels(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Return exactly one row with the panels' key metrics, even if the panels are empty."""
    ranked_names = sort_array(collect_list(struct("rank_no", "food_name")))["food_name"]
    overall_stats = (
        panels["history_stats"].where("user_id IS NULL").select(struct("*")).scalar()
    )
    return panels["catalog_overview"].withColumns(
        {
            "cuisines": panels["cuisine_stats"].agg(count("*")).scalar(),
            "top_names": panels["top_foods"].agg(ranked_names).scalar(),
            "analyses": coalesce(overall_stats["analyses"], lit(0)),
            "avg_meal_calories": overall_stats["avg_calories"],
            "avg_health_score": overall_stats["avg_health_score"],
        }
    )


def build_user_summaries(
    users: DataFrame, reports: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per user with key metrics from their history, default comparison and calorie budget."""
    latest = reports["history_listing"].where("display_no = 1")
    for report in (
        reports["history_stats"],
        latest,
        reports["default_comparisons"],
        reports["budgets"],
    ):
        users = users.join(report, "user_id", "left")
    return users.selectExpr(
        "user_id",
        "coalesce(analyses, 0) AS analyses",
        "coalesce(new_analyses, 0) AS new_analyses",
        "total_calories",
        "avg_calories",
        "avg_health_score",
        "analysis_id AS latest_analysis_id",
        "name AS latest_name",
        "verdict",
        "total AS logged_total",
        "tdee",
        "status",
        "amount",
    )
