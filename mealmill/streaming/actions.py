"""Streaming jobs over user actions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    make_dt_interval,
    when,
)

from mealmill.functions.dates import time_bucket, utc_day
from mealmill.operators.actions import filter_actions
from mealmill.operators.favorites import (
    ITEM_KEYS,
    get_clear_markers,
    favorite_items,
    get_item_markers,
    is_active_favorite,
)
from mealmill.operators.skew import skew_join
from mealmill.sources.scratch import materialize
from mealmill.sources.stored import StoredTable, lower_bound_filter
from mealmill.streaming.context import StreamContext, bucket_id, min_timestamp_literal

# A clear action is stored as the removal of an item with this sentinel fingerprint, which matches no analysis.
_ALL_ITEMS_KEY = b""


def maintain_favorite_counts(context: StreamContext) -> StoredTable:
    """Maintain the ``favorite_counts`` table: the number of favorites and distinct users per dish.

    The ``favorite_marks`` table stores each item's latest add and removal. Each batch compares its users' favorites
    before and after the batch, and applies only the delta to the counts.
    """
    items = materialize(favorite_items(context.fixed("meal_history")))

    def process_batch(
        actions: DataFrame, markers: StoredTable, counts: StoredTable
    ) -> None:
        merged = materialize(_merge_marks(actions, items, markers))
        deltas = materialize(_compute_count_deltas(merged))
        existing = counts.read_or_empty(deltas.schema, near=deltas).join(
            deltas, "dish", "left_semi"
        )
        totals = [F.sum(name).alias(name) for name in ("favorites", "users")]
        counts.upsert(
            deltas.unionByName(existing).groupBy("dish").agg(*totals),
            delete_when=col("favorites") == 0,
        )
        markers.upsert(
            merged.drop("was_added", "was_removed")
            .where("is_changed")
            .drop("is_changed")
        )

    actions = filter_actions(
        context.feed("user_actions"), "favorite", "unfavorite", "clear_favorites"
    )
    counts = context.table("favorite_counts", ["dish"], bucket_id("dish"))
    context.run(
        actions,
        process_batch,
        context.table("favorite_marks", ITEM_KEYS, bucket_id("user_id")),
        counts,
    )
    return counts


def _merge_marks(
    actions: DataFrame, items: DataFrame, markers: StoredTable
) -> DataFrame:
    """Return all markers for the batch's users, with their updated and previous values."""
    clears = (
        get_clear_markers(actions)
        .withColumnRenamed("cleared", "removed")
        .withColumn("fingerprint", lit(_ALL_ITEMS_KEY))
    )
    candidate_items = items.where(lower_bound_filter(actions, "analysis_id"))
    incoming = get_item_markers(actions, candidate_items).unionByName(
        clears, allowMissingColumns=True
    )
    users = actions.select("user_id").distinct()
    existing = skew_join(
        markers.read_or_empty(incoming.schema, near=actions),
        users,
        "user_id",
        "left_semi",
    )
    existing = existing.withColumns(
        {"was_added": col("added"), "was_removed": col("removed")}
    )
    latest = [
        F.max(name).alias(name)
        for name in ("added", "removed", "was_added", "was_removed")
    ]
    merged = (
        existing.unionByName(incoming, allowMissingColumns=True)
        .groupBy(*ITEM_KEYS, "dish")
        .agg(*latest)
    )
    return merged.withColumn(
        "is_changed", expr("NOT (added <=> was_added AND removed <=> was_removed)")
    )


def _compute_count_deltas(markers: DataFrame) -> DataFrame:
    """Compute the change in each dish's favorite and user counts."""
    clears = markers.where(col("fingerprint") == _ALL_ITEMS_KEY)
    clears = clears.selectExpr(
        "user_id", "removed AS cleared", "was_removed AS was_cleared"
    )
    user_dish_counts = (
        skew_join(markers.where("dish IS NOT NULL"), clears, "user_id")
        .groupBy("user_id", "dish")
        .agg(
            count_if(is_active_favorite(col("added"), "removed", "cleared")).alias(
                "now"
            ),
            count_if(
                is_active_favorite(col("was_added"), "was_removed", "was_cleared")
            ).alias("before"),
        )
    )
    return (
        user_dish_counts.where("now != before")
        .groupBy("dish")
        .agg(
            expr("sum(now - before) AS favorites"),
            expr("count_if(before = 0) - count_if(now = 0) AS users"),
        )
    )


def maintain_sessions(context: StreamContext, gap_seconds: int = 1800) -> StoredTable:
    """Maintain the ``sessions`` table: each user's actions, split at inactivity longer than ``gap_seconds``.

    Actions in the same gap-sized time bucket always share a session. Each batch is therefore pre-aggregated to one
    partial session per user and bucket, then merged with the stored sessions. This bounds the rows per user by elapsed
    time, even for a shared account.
    """
    gap = make_dt_interval(secs=lit(gap_seconds))

    def process_batch(actions: DataFrame, sessions: StoredTable) -> None:
        partials = actions.groupBy(
            "user_id", time_bucket("ts", gap_seconds).alias("slot")
        ).agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            count("*").alias("actions"),
            count_if(col("action_type").isin("log_meal", "quick_add")).alias(
                "log_presses"
            ),
        )
        partials = partials.drop("slot")
        recent = sessions.read_or_empty(
            partials.schema,
            col("session_end") >= min_timestamp_literal(actions, "ts") - gap,
        )
        existing = recent.join(
            actions.select("user_id").distinct(), "user_id", "left_semi"
        )
        sessions.upsert(
            _merge_sessions(partials, existing, gap), delete_when=isnull("actions")
        )

    actions = context.timely_feed("user_actions").select(
        "action_id", "user_id", "ts", "action_type"
    )
    sessions = context.table(
        "sessions", ["user_id", "session_start"], utc_day("session_start")
    )
    context.run(actions.dropDuplicates(["action_id", "ts"]), process_batch, sessions)
    return sessions


def _merge_sessions(partials: DataFrame, existing: DataFrame, gap: Column) -> DataFrame:
    """Return new and updated sessions, plus tombstones (null ``actions``) for existing sessions merged into them."""
    spans = existing.withColumn("stored_start", col("session_start")).unionByName(
        partials, allowMissingColumns=True
    )
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    timeout_at = (
        F.max("session_end").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        + gap
    )
    new_session_start = when(
        timeout_at.isNull() | (col("session_start") > timeout_at), col("session_start")
    )
    merged = (
        spans.withColumn("opening", new_session_start)
        .withColumn("start", F.max("opening").over(user_window))
        .groupBy("user_id", "start")
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("actions").alias("actions"),
            F.sum("log_presses").alias("log_presses"),
            collect_set(coalesce("stored_start", "start")).alias("starts"),
            bool_or(isnull("stored_start")).alias("is_changed"),
        )
    )
    changes = merged.where("is_changed").withColumn("session_start", explode("starts"))
    return changes.selectExpr(
        "user_id",
        "session_start",
        "session_end",
        "if(session_start = start, actions, NULL) AS actions",
        "log_presses",
    )
