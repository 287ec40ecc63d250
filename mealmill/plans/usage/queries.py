"""Queries for the app's counters, dashboard and usage statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from mealmill.operators import compare, dashboard, history, usage
from mealmill.plans.catalog.queries import refresh_catalog
from mealmill.plans.inputs import read_live_history
from mealmill.plans.replies.queries import ingest_replies
from mealmill.plans.tracker.queries import calorie_budget, upsert_profiles
from mealmill.sources.scratch import output_folder
from mealmill.sources.stored import StoredTable, history_table
from mealmill.sources.tables import DataDirOverlay, read_table, read_tables


def quick_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sidebar counters for every known user: analyses, favorites and calories logged."""
    tables = read_tables(
        spark, data_dir, "user_actions", "meal_history", "user_profiles", "calorie_log"
    )
    return usage.compute_quick_stats(*tables)


def refresh_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge catalog files, ingest replies and apply profile edits, then report on every user from the updated tables.

    This runs ``refresh_catalog``, ``ingest_replies`` and ``upsert_profiles`` in one folder, and replaces the tables
    ``history_listing``, ``history_stats``, ``default_comparisons`` and ``budgets`` in ``reports``.
    """
    out_dir = output_folder(spark, out_dir)
    for job in refresh_catalog, ingest_replies, upsert_profiles:
        job(spark, data_dir, out_dir)
    overlay_dir = DataDirOverlay(data_dir, out_dir)
    full_history = history_table(spark, out_dir).read()
    active_history = history.get_active_history(
        full_history, read_table(spark, data_dir, "user_actions")
    )
    new_analyses = expr("count_if(origin = 'reply') AS new_analyses")
    reports = {
        "history_listing": history.history_listing(active_history),
        "history_stats": history.history_stats(
            history.flatten_history(active_history, keep=["origin"]),
            extra=[new_analyses],
        ),
        "default_comparisons": compare.compare_default_meals(active_history),
        "budgets": calorie_budget(spark, overlay_dir),
    }
    users = usage.get_distinct_users(
        full_history, *read_tables(spark, overlay_dir, "user_profiles", "calorie_log")
    )
    return dashboard.build_user_summaries(
        users, _publish_reports(reports, f"{out_dir}/reports")
    )


def _publish_reports(
    reports: dict[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    published = {}
    for name, df in reports.items():
        table = StoredTable(df.sparkSession, f"{folder}/{name}")
        table.replace(df)
        published[name] = table.read()
    return published


def publish_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the analytics dashboard panels and return one row of summary metrics from the published tables.

    Overwrites the ``catalog_overview``, ``cuisine_stats``, ``top_foods`` and ``history_stats`` tables in ``dashboard``.
    """
    panels = dashboard.build_panels(
        read_table(spark, data_dir, "foods"), read_live_history(spark, data_dir)
    )
    return dashboard.summarize_panels(
        _publish_reports(panels, f"{output_folder(spark, out_dir)}/dashboard")
    )


def nutrition_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate meal analyses into a cube by diet, gender and activity level, including all subtotals."""
    analyses, profiles = read_tables(spark, data_dir, "meal_history", "user_profiles")
    return usage.build_nutrition_cube(history.flatten_history(analyses), profiles)


def meal_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the analyses per day that are reopened, favorited or logged within 24 hours."""
    return usage.build_meal_funnel(
        *read_tables(spark, data_dir, "meal_history", "user_actions")
    )


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for weekly cohorts of new users, based on meal analysis and logging activity."""
    return usage.build_retention_cohorts(
        usage.activity(*read_tables(spark, data_dir, "meal_history", "calorie_log"))
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and four-week active user counts."""
    tables = read_tables(spark, data_dir, "user_actions", "meal_history", "calorie_log")
    return usage.approx_active_users(usage.activity(*tables))


def approx_frequent_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find queries that account for at least 0.5% of all catalog searches, with approximate counts."""
    return usage.approx_frequent_searches(read_table(spark, data_dir, "searches"))
