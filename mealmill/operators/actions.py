"""User action events and their effects on each user's lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from mealmill.operators.skew import skew_join, materialize_for_size_estimate

# An action references an analysis only if both keys match.
ANALYSIS_JOIN_KEYS = ["analysis_id", "user_id"]


def filter_actions(actions: DataFrame, *action_types: str) -> DataFrame:
    """Return actions whose type exactly matches one of ``action_types``, including redelivered duplicates."""
    return actions.where(col("action_type").isin(*action_types))


def get_distinct_actions(actions: DataFrame, *action_types: str) -> DataFrame:
    """Return deduplicated actions whose type exactly matches one of ``action_types``."""
    columns = ["action_id", "user_id", "ts", "action_type", "analysis_id", "amount"]
    return filter_actions(actions, *action_types).select(columns).distinct()


def join_user_analyses(actions: DataFrame, analyses: DataFrame) -> DataFrame:
    """Join actions to their analyses, dropping actions that reference an unknown analysis or another user's."""
    return skew_join(actions, analyses.drop("ts"), ANALYSIS_JOIN_KEYS, "inner")


def get_latest_clears(actions: DataFrame, clear_type: str) -> DataFrame:
    """Return the timestamp of each user's latest ``clear_type`` action as ``cleared_at``."""
    return (
        filter_actions(actions, clear_type)
        .groupBy("user_id")
        .agg(F.max("ts").alias("cleared_at"))
    )


def get_all_latest_clears(actions: DataFrame) -> DataFrame:
    """Return the latest clear of each type for every user with at least one action.

    ``history_cleared_at`` and ``log_cleared_at`` are timestamps; ``favorites_cleared`` is a ``(ts, action_id)`` struct.
    """
    return actions.groupBy("user_id").agg(
        expr(
            "max(ts) FILTER (WHERE action_type = 'clear_history') AS history_cleared_at"
        ),
        expr("max(ts) FILTER (WHERE action_type = 'clear_log') AS log_cleared_at"),
        expr(
            "max(struct(ts, action_id)) FILTER (WHERE action_type = 'clear_favorites') AS favorites_cleared"
        ),
    )


def filter_since_last_clear(
    df: DataFrame, actions: DataFrame, clear_type: str
) -> DataFrame:
    """Keep rows strictly after the user's latest clear, by event time rather than arrival order; add ``cleared_at``."""
    clears = materialize_for_size_estimate(get_latest_clears(actions, clear_type))
    return skew_join(df, clears, "user_id").where(
        "cleared_at IS NULL OR ts > cleared_at"
    )
