"""Retention rules for analyses that were cleared from a user's history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from mealmill.functions.text import or_default
from mealmill.operators.actions import (
    ANALYSIS_JOIN_KEYS,
    get_all_latest_clears,
    filter_actions,
)
from mealmill.operators.history import current_analysis
from mealmill.operators.skew import skew_join


def classify_retention(
    history: DataFrame, actions: DataFrame, purged: DataFrame
) -> DataFrame:
    """Assign a retention ``outcome`` to each history entry.

    Uncleared entries are 'live'. Cleared entries take the first of 'favorite', 'current' and 'logged' that applies,
    and are otherwise 'purged'. An unfavorite action also retains its analysis, which is needed to identify the equal
    analyses it removed. Ids in ``purged`` stay purged even if they are referenced later.
    """
    latest_actions = (
        filter_actions(actions, "favorite", "unfavorite", "log_meal")
        .groupBy(*ANALYSIS_JOIN_KEYS)
        .agg(
            expr(
                "max(struct(ts, action_id)) FILTER (WHERE action_type != 'log_meal') AS marked"
            ),
            expr("max(ts) FILTER (WHERE action_type = 'log_meal') AS logged_at"),
        )
    )
    current = current_analysis(
        history.join(purged, "analysis_id", "left_anti"), actions
    )
    users = current.selectExpr("user_id", "analysis_id AS shown_id").join(
        get_all_latest_clears(actions), "user_id", "left"
    )
    entries = history.join(
        purged.withColumn("is_gone", lit(True)), "analysis_id", "left"
    )
    outcome = expr("""CASE WHEN is_gone THEN 'purged'
            WHEN history_cleared_at IS NULL OR ts > history_cleared_at THEN 'live'
            WHEN marked IS NOT NULL AND (favorites_cleared IS NULL OR marked > favorites_cleared) THEN 'favorite'
            WHEN analysis_id = shown_id THEN 'current'
            WHEN logged_at IS NOT NULL AND (log_cleared_at IS NULL OR logged_at > log_cleared_at) THEN 'logged'
            ELSE 'purged' END AS outcome""")
    return skew_join(
        entries.join(latest_actions, ANALYSIS_JOIN_KEYS, "left"), users, "user_id"
    ).select(*ANALYSIS_JOIN_KEYS, outcome)


def with_summary_counts(
    entries: DataFrame, summaries_before: DataFrame, summaries_after: DataFrame
) -> DataFrame:
    """Add each entry's counts of removed and remaining summaries as ``summaries_removed`` and ``summaries_left``."""
    remaining = summaries_after.selectExpr("analysis_id", "-1 AS removed", "1 AS left")
    deltas = remaining.unionByName(
        summaries_before.selectExpr("analysis_id", "1 AS removed", "0 AS left")
    )
    counts = deltas.groupBy("analysis_id").agg(
        F.sum("removed").alias("removed"), F.sum("left").alias("left")
    )
    return entries.join(counts, "analysis_id", "left").select(
        *entries.columns,
        *[
            or_default(name, 0).alias(f"summaries_{name}")
            for name in ("removed", "left")
        ],
    )
