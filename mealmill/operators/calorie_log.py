"""Calorie logs. Entries are ordered by ``(ts, entry_id)``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, percentile_approx, unix_date

from mealmill.functions.analysis import logged_calories
from mealmill.functions.dates import utc_day, week_start
from mealmill.functions.numbers import exact_mean, exact_sum, round_total
from mealmill.functions.text import or_default
from mealmill.operators.actions import (
    get_distinct_actions,
    join_user_analyses,
    filter_since_last_clear,
)
from mealmill.operators.ordering import compute_medians, with_row_numbers
from mealmill.operators.skew import skew_join
from mealmill.sources.scratch import materialize


def get_logged_meals(actions: DataFrame, history: DataFrame) -> DataFrame:
    """Join each 'log_meal' action to its analysis. Logging the same meal twice produces two rows."""
    return join_user_analyses(get_distinct_actions(actions, "log_meal"), history)


def build_calorie_log(actions: DataFrame, history: DataFrame) -> DataFrame:
    """Build log entries from all logged meals (including 0 kcal meals) and quick adds with a positive amount."""
    meals = get_logged_meals(
        actions,
        history.select("analysis_id", "user_id", logged_calories().alias("calories")),
    )
    quick_adds = get_distinct_actions(actions, "quick_add").where("amount > 0")
    entries = meals.unionByName(
        quick_adds.withColumn("calories", col("amount").cast("double"))
    )
    return entries.selectExpr(
        "action_id", "user_id", "ts", "action_type AS entry_type", "calories"
    )


def refused_quick_adds(actions: DataFrame) -> DataFrame:
    """Return the quick adds rejected for having a null or non-positive amount."""
    return get_distinct_actions(actions, "quick_add").where(
        "amount IS NULL OR amount <= 0"
    )


def select_entry_columns(log: DataFrame) -> DataFrame:
    """Select the columns needed to aggregate a batch or streaming log. Null calories default to 0."""
    return log.select(
        "entry_id", "user_id", "ts", or_default("calories", 0.0).alias("calories")
    )


def deduplicate_entries(log: DataFrame) -> DataFrame:
    """Return the log entries with redelivered duplicates removed."""
    return select_entry_columns(log).distinct()


def get_active_log(log: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the distinct entries since each user last cleared their log."""
    return (
        filter_since_last_clear(select_entry_columns(log), actions, "clear_log")
        .drop("cleared_at")
        .distinct()
    )


def log_aggregates() -> list[Column]:
    """Return count, sum, mean and max aggregates of ``calories``, the last three rounded to one decimal."""
    return [
        count("*").alias("entries"),
        round_total(exact_sum("calories")).alias("total"),
        round_total(exact_mean("calories")).alias("average"),
        F.round(F.max("calories"), 1).alias("max_entry"),
    ]


def calorie_log_stats(
    entries: DataFrame, by: Sequence[Column | str] = ("user_id",)
) -> DataFrame:
    """Compute count, sum, mean and max per group. ``by=()`` returns one overall row, or none for an empty log."""
    return entries.groupBy(*by).agg(*log_aggregates()).where("entries > 0")


def number_log_entries(entries: DataFrame) -> DataFrame:
    """Assign 1-based sequence numbers to each user's entries."""
    numbered = with_row_numbers(entries, ["user_id"], ["ts", "entry_id"])
    return numbered.select("entry_id", "user_id", "ts", "calories", "seq_no")


def daily_totals(log: DataFrame) -> DataFrame:
    """Compute the unrounded ``total`` for each ``user_id`` and ``day`` with entries.

    The result has at most one row per user and calendar day, so windows partitioned by user are safe from skew.
    """
    return (
        deduplicate_entries(log)
        .groupBy("user_id", utc_day().alias("day"))
        .agg(exact_sum("calories").alias("total"))
    )


def rolling_intake(totals: DataFrame) -> DataFrame:
    """Add a 7-day rolling average (logged days only), day-over-day change and running total to the daily totals."""
    user_window = Window.partitionBy("user_id").orderBy("day_no")
    window_7d = user_window.rangeBetween(-6, 0)
    return totals.withColumn("day_no", unix_date("day")).select(
        *totals.columns,
        count("*").over(window_7d).alias("logged_days"),
        avg("total").over(window_7d).alias("avg_7d"),
        (col("total") - F.sum("total").over(user_window.rangeBetween(-1, -1))).alias(
            "day_change"
        ),
        F.sum("total").over(user_window).alias("running_total"),
    )


def find_log_outliers(
    log: DataFrame, min_entries: int = 10, threshold: float = 6.0
) -> DataFrame:
    """Return entries more than ``threshold`` median absolute deviations (MAD) from their user's median."""
    entries = materialize(
        log.where("calories IS NOT NULL")
        .select("entry_id", "user_id", "calories")
        .distinct()
    )
    medians = compute_medians(entries, ["user_id"], col("calories")).where(
        col("group_size") >= min_entries
    )
    medians = materialize(medians.selectExpr("user_id", "median AS user_median"))
    residual = col("calories") - col("user_median")
    mads = compute_medians(
        skew_join(entries, medians, "user_id", "inner"), ["user_id"], F.abs(residual)
    )
    user_stats = medians.join(
        mads.where("median > 0").selectExpr("user_id", "median AS user_mad"), "user_id"
    )
    return (
        skew_join(entries, user_stats, "user_id", "inner")
        .where(F.abs(residual) > threshold * col("user_mad"))
        .select(
            *entries.columns,
            "user_median",
            "user_mad",
            (residual / col("user_mad")).alias("deviation"),
        )
    )


def approx_calorie_quantiles(log: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Approximate the p50, p90 and p99 of calories by week and entry type, with rank error up to ``1 / accuracy``."""
    entries = (
        log.where("calories IS NOT NULL")
        .select("entry_id", "ts", "entry_type", "calories")
        .distinct()
    )
    quantiles = entries.groupBy(week_start().alias("week_start"), "entry_type").agg(
        count("*").alias("entries"),
        percentile_approx("calories", [0.5, 0.9, 0.99], accuracy).alias("p"),
    )
    return quantiles.selectExpr(
        "week_start",
        "entry_type",
        "entries",
        "p[0] AS p50",
        "p[1] AS p90",
        "p[2] AS p99",
    )
