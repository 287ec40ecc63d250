"""Favorites lists, deduplicated by content fingerprint rather than by analysis ID."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, greatest, struct, when

from mealmill.functions.analysis import fingerprint
from mealmill.functions.text import or_default, normalize_term
from mealmill.operators.actions import (
    ANALYSIS_JOIN_KEYS,
    get_distinct_actions,
    join_user_analyses,
    filter_actions,
)
from mealmill.operators.ordering import with_row_numbers
from mealmill.operators.skew import skew_join, materialize_for_size_estimate
from mealmill.sources.scratch import materialize
from mealmill.sources.sizing import join_hint

ITEM_KEYS = ["user_id", "fingerprint"]


def _action_sort_key() -> Column:
    return struct("ts", "action_id")


def _latest_action(action_type: str) -> Column:
    return F.max(when(col("action_type") == action_type, _action_sort_key()))


def filter_referenced_entries(history: DataFrame, actions: DataFrame) -> DataFrame:
    """Filter history to entries referenced by a favorite or unfavorite action, to avoid fingerprinting the rest.

    If the IDs are too large to broadcast, return it unfiltered: shuffling its text would cost more than fingerprinting.
    """
    ids = materialize_for_size_estimate(
        filter_actions(actions, "favorite", "unfavorite").select("analysis_id")
    )
    return (
        history.join(broadcast(ids), "analysis_id", "left_semi")
        if join_hint(ids) == "broadcast"
        else history
    )


def favorite_items(history: DataFrame) -> DataFrame:
    """Project history to the lookup columns needed to resolve favorite actions."""
    return history.select(
        "analysis_id",
        "user_id",
        fingerprint().alias("fingerprint"),
        normalize_term("name").alias("dish"),
    )


def get_item_markers(actions: DataFrame, items: DataFrame) -> DataFrame:
    """Return when each user last ``added`` and ``removed`` each item, regardless of duplicates or arrival order."""
    by_analysis = filter_actions(actions, "favorite", "unfavorite").groupBy(
        *ANALYSIS_JOIN_KEYS
    )
    markers = by_analysis.agg(
        _latest_action("favorite").alias("added"),
        _latest_action("unfavorite").alias("removed"),
    )
    by_item = markers.join(items, ANALYSIS_JOIN_KEYS).groupBy(*ITEM_KEYS, "dish")
    return by_item.agg(F.max("added").alias("added"), F.max("removed").alias("removed"))


def get_clear_markers(actions: DataFrame) -> DataFrame:
    """Return when each user last ``cleared`` their favorites."""
    return (
        filter_actions(actions, "clear_favorites")
        .groupBy("user_id")
        .agg(F.max(_action_sort_key()).alias("cleared"))
    )


def is_active_favorite(
    added: Column, removed: Column | str, cleared: Column | str
) -> Column:
    """Check that an add exists and is later than both the last removal and the last clear."""
    return added.isNotNull() & (added == greatest(added, removed, cleared))


def get_active_favorites(
    actions: DataFrame, history: DataFrame, clear_markers: DataFrame | None = None
) -> DataFrame:
    """Return each user's active favorites, unordered. Pass ``clear_markers`` to reuse :func:`get_clear_markers` output."""
    items = favorite_items(filter_referenced_entries(history, actions))
    markers = skew_join(
        get_item_markers(actions, items),
        (
            materialize_for_size_estimate(get_clear_markers(actions))
            if clear_markers is None
            else clear_markers
        ),
        "user_id",
    )
    return markers.where(is_active_favorite(col("added"), "removed", "cleared")).select(
        *ITEM_KEYS, "dish"
    )


def distinct_favorites(actions: DataFrame, history: DataFrame) -> DataFrame:
    """Return every distinct item each user has ever favorited, with its first add and the number of adds."""
    entries = filter_referenced_entries(history, actions)
    items = entries.select(
        "analysis_id",
        "user_id",
        fingerprint().alias("fingerprint"),
        "name",
        "health_score",
    )
    return (
        join_user_analyses(get_distinct_actions(actions, "favorite"), items)
        .groupBy(*ITEM_KEYS, "name", "health_score")
        .agg(
            F.min(struct("ts", "action_id", "analysis_id")).alias("add"),
            count("*").alias("adds"),
        )
        .selectExpr(
            "user_id",
            "add.action_id",
            "add.analysis_id",
            "add.ts AS added_at",
            "name",
            "health_score",
            "adds",
        )
    )


def current_favorites(actions: DataFrame, history: DataFrame) -> DataFrame:
    """Return each user's ordered favorites after applying all adds, removals and clears.

    Actions are not replayed sequentially: items are ordered by their first add since their last removal or clear.
    """
    items = favorite_items(filter_referenced_entries(history, actions))
    changes = join_user_analyses(
        get_distinct_actions(actions, "favorite", "unfavorite"), items
    )
    changes = materialize(
        changes.select(*ITEM_KEYS, "action_type", "ts", "action_id", "analysis_id")
    )
    removals = (
        filter_actions(changes, "unfavorite")
        .groupBy(*ITEM_KEYS)
        .agg(F.max(_action_sort_key()).alias("removed"))
    )
    adds = skew_join(
        skew_join(filter_actions(changes, "favorite"), removals, ITEM_KEYS),
        materialize_for_size_estimate(get_clear_markers(actions)),
        "user_id",
    )
    active_favorites = (
        adds.where(is_active_favorite(_action_sort_key(), "removed", "cleared"))
        .groupBy(*ITEM_KEYS)
        .agg(F.min(struct("ts", "action_id", "analysis_id")).alias("add"))
        .select("user_id", "add.*")
    )
    return join_user_analyses(
        with_row_numbers(active_favorites, ["user_id"], ["ts", "action_id"]), history
    ).select(
        "user_id",
        "seq_no",
        "analysis_id",
        col("ts").alias("added_at"),
        or_default("name", "Unknown").alias("name"),
        or_default("short_description", "").alias("short_description"),
        or_default("cuisine", "").alias("cuisine"),
        "nutrients.calories",
        "health_score",
    )
