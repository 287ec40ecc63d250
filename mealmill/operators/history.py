"""Users' analysis histories. Entries are ordered by ``(ts, analysis_id)``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct

from mealmill.functions.analysis import amount, score
from mealmill.functions.dates import utc_day
from mealmill.functions.numbers import exact_mean, exact_sum, round_total
from mealmill.functions.text import or_default
from mealmill.operators.actions import (
    ANALYSIS_JOIN_KEYS,
    filter_actions,
    filter_since_last_clear,
)
from mealmill.operators.ordering import with_row_numbers
from mealmill.operators.skew import top_k_per_group
from mealmill.vocabulary import ANALYSIS_FIELDS, NUTRIENTS

_SUMMARY_FIELDS = ("name", "nutrients.calories", "health_score")


def get_active_history(history: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the history entries that users have not cleared."""
    return filter_since_last_clear(history, actions, "clear_history").drop("cleared_at")


def to_history_rows(analyses: DataFrame, origin: str | None = None) -> DataFrame:
    """Conform analyses to the history table schema, filling missing provenance columns with null.

    ``origin`` is 'archive' for the initial load and 'reply' for later entries. Omit it to keep the existing column.
    """
    provenance_types = {
        "upload_id": "bigint",
        "matched_name": "string",
        "match_type": "string",
        "was_enriched": "boolean",
    }
    new_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in provenance_types.items()
        if name not in analyses.columns
    }
    new_columns |= {
        "origin": lit(origin) if origin else col("origin"),
        "day": utc_day(),
    }
    return analyses.withColumns(new_columns).select(
        "analysis_id",
        "user_id",
        "ts",
        *ANALYSIS_FIELDS,
        "nutrients_num",
        "json_keys",
        *provenance_types,
        "day",
        "origin",
    )


def flatten_history(history: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten nutrients and score to numeric columns, using 0 if unparseable. ``keep`` columns are passed through."""
    return history.select(
        "analysis_id",
        "user_id",
        "ts",
        or_default("name", "Unknown").alias("name"),
        *[amount(nutrient).alias(nutrient) for nutrient in NUTRIENTS],
        score().alias("health_score"),
        or_default("cuisine", "").alias("cuisine"),
        *keep,
    )


def history_aggregates() -> list[Column]:
    """Return count, total and mean aggregates for flattened history. Unparseable values count as 0 in the means."""
    return [
        count("*").alias("analyses"),
        round_total(exact_sum("calories")).alias("total_calories"),
        *[
            round_total(exact_mean(metric)).alias(f"avg_{metric}")
            for metric in ("calories", "health_score", "protein")
        ],
    ]


def history_stats(
    flat_history: DataFrame,
    by: Sequence[str] = ("user_id",),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute the standard and ``extra`` aggregates. ``by=()`` returns one global row, or none for an empty history."""
    return (
        flat_history.groupBy(*by)
        .agg(*history_aggregates(), *extra)
        .where("analyses > 0")
    )


def history_listing(history: DataFrame) -> DataFrame:
    """Number each user's entries: ``seq_no`` from the oldest, ``display_no`` from the newest."""
    entries = history.select("analysis_id", "user_id", "ts", *_SUMMARY_FIELDS)
    return with_row_numbers(entries, ["user_id"], ["ts", "analysis_id"]).selectExpr(
        "analysis_id",
        "user_id",
        "seq_no",
        "group_size + 1 - seq_no AS display_no",
        "name",
        "calories",
        "health_score",
    )


def get_earliest_by_name(history: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the earliest entry per user and exact name, with its ``keep`` columns and the name's ``entries`` count.

    This entry represents the dish when a user selects it by name. Null and empty names are excluded.
    """
    by_name = history.where("name != ''").groupBy("user_id", "name")
    earliest = by_name.agg(
        F.min(struct("ts", "analysis_id", *keep)).alias("entry"),
        count("*").alias("entries"),
    )
    return earliest.select(
        "user_id",
        "name",
        *[f"entry.{column}" for column in ("analysis_id", "ts", *keep)],
        "entries",
    )


def current_analysis_sort_key() -> Column:
    """Return the sort key whose maximum is a user's current analysis. On ties, 'opened' sorts after 'analyzed'."""
    return struct("shown_at", "via", "event_id")


def current_analysis(history: DataFrame, actions: DataFrame) -> DataFrame:
    """Return each user's most recently created or opened analysis, with the event that displayed it."""
    analyzed_events = history.selectExpr(
        *ANALYSIS_JOIN_KEYS,
        "ts AS shown_at",
        "'analyzed' AS via",
        "analysis_id AS event_id",
    )
    opened_events = (
        filter_actions(actions, "open")
        .groupBy(*ANALYSIS_JOIN_KEYS)
        .agg(F.max(struct("ts", "action_id")).alias("press"))
        .join(history, ANALYSIS_JOIN_KEYS, "left_semi")
        .selectExpr(
            *ANALYSIS_JOIN_KEYS,
            "press.ts AS shown_at",
            "'opened' AS via",
            "press.action_id AS event_id",
        )
    )
    latest_events = top_k_per_group(
        analyzed_events.unionByName(opened_events),
        ["user_id"],
        [current_analysis_sort_key().desc()],
        1,
    )
    current = latest_events.join(history, ANALYSIS_JOIN_KEYS)
    return current.select(
        "user_id", "analysis_id", "shown_at", "via", "event_id", *_SUMMARY_FIELDS
    )


def get_current_analysis_updates(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the :func:`current_analysis` rows whose user has no stored row or an older one."""
    stored_keys = stored.select("user_id", current_analysis_sort_key().alias("held"))
    return (
        incoming.join(stored_keys, "user_id", "left")
        .where(isnull("held") | (current_analysis_sort_key() > col("held")))
        .drop("held")
    )
