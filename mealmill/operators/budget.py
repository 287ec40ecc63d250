"""Compare calorie intake with total daily energy expenditure (TDEE)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, unix_date

from mealmill.functions.energy import budget_columns, total_daily_energy_expenditure
from mealmill.functions.numbers import round_total
from mealmill.operators.ordering import running_sum
from mealmill.operators.profiles import with_tdee, with_settings_on_day
from mealmill.operators.skew import top_k_per_group


def with_budget(totals: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``tdee``, ``remaining``, ``status``, ``amount`` and ``progress`` to rows with a user's rounded ``total``."""
    return with_tdee(totals, profiles).withColumns(budget_columns())


def daily_budget(totals: DataFrame, profiles: DataFrame, edits: DataFrame) -> DataFrame:
    """Compute daily budget status from point-in-time settings, so that later edits do not change past results."""
    days = with_settings_on_day(totals, profiles, edits)
    days = days.withColumns(
        {"total": round_total(col("total")), "tdee": total_daily_energy_expenditure()}
    ).withColumns(budget_columns())
    return days.select(
        "user_id", "day", "total", "weight", "activity", "tdee", "status", "amount"
    )


def budget_streaks(totals: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return every maximal streak of consecutive logged days below TDEE, flagging each user's longest."""
    under_budget = with_tdee(totals, profiles).where(
        round_total(col("total")) < col("tdee")
    )
    user_window = Window.partitionBy("user_id")
    # Gaps and islands: the date minus the row number is constant within a streak, so it serves as the grouping key.
    runs = under_budget.withColumn(
        "run", unix_date("day") - row_number().over(user_window.orderBy("day"))
    )
    streaks = runs.groupBy("user_id", "run").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        count("*").alias("days"),
    )
    is_longest = row_number().over(user_window.orderBy(desc("days"), "first_day")) == 1
    return streaks.drop("run").withColumn("is_longest", is_longest)


def budget_alerts(entries: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the first entry per ``user_id`` and ``day`` at which the running calorie total reaches TDEE."""
    keys = ["user_id", "day"]
    order_by = ["ts", "entry_id"]
    entries_with_tdee = with_tdee(entries, profiles).where("tdee IS NOT NULL")
    cumulative = running_sum(entries_with_tdee, keys, order_by, col("calories"))
    breaches = cumulative.withColumn(
        "running_total", round_total(col("running"))
    ).where("running_total >= tdee")
    return top_k_per_group(breaches, keys, order_by, 1).select(
        *keys, "entry_id", "ts", "running_total", "tdee"
    )
