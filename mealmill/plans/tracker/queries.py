"""Calorie tracker queries.

A user's active (*live*) log contains all entries since they last cleared it, regardless of date. Daily and weekly
plans use UTC and ignore clear events.
"""

from pyspark.sql import DataFrame, SparkSession

from mealmill.models import forecast
from mealmill.operators import budget, calorie_log, diet, profiles
from mealmill.operators.actions import filter_since_last_clear
from mealmill.operators.skew import skew_join
from mealmill.operators.usage import get_distinct_users
from mealmill.plans.inputs import read_live_history, read_live_log
from mealmill.sources.scratch import materialize, output_folder
from mealmill.sources.stored import StoredTable
from mealmill.sources.tables import read_raw_table, read_table, read_tables


def energy_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's resting energy expenditure, daily calorie requirement, and weight loss and gain targets."""
    return profiles.compute_energy_targets(read_table(spark, data_dir, "user_profiles"))


def upsert_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert user edits into the ``profiles`` table, keeping the latest edit of each setting.

    Base profiles are tracked in ``saved_profiles`` and edits in ``applied_edits``, or ``refused_edits`` if out of
    range. Users with new data are recomputed from all their records, so the result is independent of arrival order
    and batching.
    """
    out_dir = output_folder(spark, out_dir)
    source_profiles = read_raw_table(spark, data_dir, "user_profiles")
    edits = read_table(spark, data_dir, "profile_edits")
    profiles_table = StoredTable(spark, f"{out_dir}/profiles", ["user_id"])
    base_profiles_table = StoredTable(spark, f"{out_dir}/saved_profiles", ["user_id"])
    applied_edits_table = StoredTable(spark, f"{out_dir}/applied_edits", ["edit_id"])
    rejected_edits_table = StoredTable(spark, f"{out_dir}/refused_edits", ["edit_id"])

    new_profiles = materialize(base_profiles_table.unseen(source_profiles))
    new_edits = materialize(
        rejected_edits_table.unseen(applied_edits_table.unseen(edits.distinct()))
    )
    affected_users = get_distinct_users(new_profiles, new_edits)
    previous_edits = skew_join(
        applied_edits_table.read_or_empty(new_edits.schema),
        affected_users,
        "user_id",
        "left_semi",
    )
    base_profiles = new_profiles.unionByName(
        base_profiles_table.read_or_empty(source_profiles.schema)
    )
    profiles_table.upsert(
        profiles.apply_profile_edits(
            affected_users,
            base_profiles,
            profiles.filter_valid_edits(new_edits).unionByName(previous_edits),
        )
    )
    # Mark rows as processed last, so that after an earlier failure they are reapplied rather than lost.
    base_profiles_table.append(new_profiles)
    applied_edits_table.append(profiles.filter_valid_edits(new_edits))
    rejected_edits_table.append(profiles.refused_edits(new_edits))
    return profiles_table.read()


def build_calorie_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calorie entries from log-meal and quick-add actions."""
    return calorie_log.build_calorie_log(
        *read_tables(spark, data_dir, "user_actions", "meal_history")
    )


def track_calories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the tracker pipeline from user actions to per-user log statistics and budgets.

    Overwrites the ``calorie_entries``, ``refused_quick_adds`` and ``budgets`` tables.
    """
    out_dir = output_folder(spark, out_dir)
    actions, user_profiles = read_tables(
        spark, data_dir, "user_actions", "user_profiles"
    )
    entries_table = StoredTable(spark, f"{out_dir}/calorie_entries")
    budgets_table = StoredTable(spark, f"{out_dir}/budgets")
    StoredTable(spark, f"{out_dir}/refused_quick_adds").replace(
        calorie_log.refused_quick_adds(actions)
    )
    entries_table.replace(build_calorie_log(spark, data_dir))
    stats = calorie_log.calorie_log_stats(
        filter_since_last_clear(entries_table.read(), actions, "clear_log")
    )
    budgets_table.replace(budget.with_budget(stats, user_profiles))
    return budgets_table.read().drop("remaining")


def calorie_log_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each user's active log."""
    return calorie_log.calorie_log_stats(read_live_log(spark, data_dir))


def calorie_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calories remaining or over the daily requirement for each user with an active log."""
    totals = calorie_log_stats(spark, data_dir).select("user_id", "total")
    return budget.with_budget(totals, read_table(spark, data_dir, "user_profiles"))


def log_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the entries in each user's active log."""
    return calorie_log.number_log_entries(read_live_log(spark, data_dir))


def daily_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each logged day's intake with the calorie requirement from the user's profile as of that day."""
    user_profiles, edits = read_tables(
        spark, data_dir, "user_profiles", "profile_edits"
    )
    return budget.daily_budget(
        _read_daily_totals(spark, data_dir), user_profiles, edits
    )


def rolling_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's daily calories with a seven-day rolling mean, day-over-day change and running total."""
    return calorie_log.rolling_intake(_read_daily_totals(spark, data_dir))


def budget_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days on which a user stayed below their daily calorie requirement."""
    return budget.budget_streaks(
        _read_daily_totals(spark, data_dir),
        read_table(spark, data_dir, "user_profiles"),
    )


def forecast_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each user's daily calories for the last recorded week from prior weeks, alongside the actuals."""
    return forecast.forecast_intake(_read_daily_totals(spark, data_dir))


def unusual_log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag calorie entries that are outliers for their user, such as typos."""
    return calorie_log.find_log_outliers(read_table(spark, data_dir, "calorie_log"))


def approx_calorie_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of calories per entry, by week and entry type."""
    return calorie_log.approx_calorie_quantiles(
        read_table(spark, data_dir, "calorie_log")
    )


def weekly_macro_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly protein, carb and fat totals and their energy shares for each user's logged meals."""
    return diet.weekly_macro_split(
        _materialize_logged_meals(spark, data_dir), read_table(spark, data_dir, "foods")
    )


def diet_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged meals whose allergens conflict with the user's diet."""
    return diet.diet_conflicts(
        _materialize_logged_meals(spark, data_dir),
        *read_tables(spark, data_dir, "foods", "user_profiles"),
    )


def foods_within_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the three highest-protein foods within each user's remaining calorie budget."""
    return diet.foods_within_budget(
        calorie_budget(spark, data_dir), read_table(spark, data_dir, "foods")
    )


def plan_day_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a menu for each user's daily calorie requirement from the healthiest dishes in their active history."""
    return diet.plan_day_menu(
        read_live_history(spark, data_dir), read_table(spark, data_dir, "user_profiles")
    )


def _read_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return calorie_log.daily_totals(read_table(spark, data_dir, "calorie_log"))


def _materialize_logged_meals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the join with the history to avoid recomputing it, since matching scans its input twice."""
    actions, history = read_tables(spark, data_dir, "user_actions", "meal_history")
    analyses = history.select(
        "analysis_id",
        "user_id",
        "name",
        "nutrients",
        "nutrients_num",
        "allergens",
        "cuisine",
    )
    return materialize(calorie_log.get_logged_meals(actions, analyses))
