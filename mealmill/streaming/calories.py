"""Streaming jobs over calorie log entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnull, lit, window

from mealmill.functions.dates import utc_day
from mealmill.functions.numbers import exact_sum
from mealmill.operators.actions import filter_actions
from mealmill.operators.budget import budget_alerts, with_budget
from mealmill.operators.calorie_log import select_entry_columns, log_aggregates
from mealmill.operators.skew import skew_join
from mealmill.sources.scratch import materialize
from mealmill.sources.stored import StoredTable
from mealmill.streaming.context import StreamContext, bucket_id, min_timestamp_literal

_LIVE_TOTALS_SCHEMA = (
    "user_id bigint, cleared_at timestamp, entries bigint, calories double"
)


def _read_distinct_entries(context: StreamContext) -> DataFrame:
    return select_entry_columns(context.timely_feed("calorie_log")).dropDuplicates(
        ["entry_id", "ts"]
    )


def maintain_daily_budget(context: StreamContext) -> StoredTable:
    """Maintain the ``daily_budget`` table: calorie statistics and budget per user and UTC day."""
    profiles = context.fixed("user_profiles")
    windows = (
        _read_distinct_entries(context)
        .groupBy("user_id", window("ts", "1 day"))
        .agg(*log_aggregates())
    )
    daily_stats = windows.withColumn(
        "window", utc_day("window.start")
    ).withColumnRenamed("window", "day")
    budget = context.table("daily_budget", ["user_id", "day"], col("day"))
    context.run(
        daily_stats,
        lambda updates, table: table.upsert(with_budget(updates, profiles)),
        budget,
        mode="update",
    )
    return budget


def maintain_budget_alerts(context: StreamContext) -> StoredTable:
    """Maintain the ``budget_alerts`` table: the entry that exhausted each user's daily calorie budget.

    A late entry can move or retract an alert, so entries are persisted and each affected day is recomputed.
    """
    profiles = context.fixed("user_profiles")
    keys = ["user_id", "day"]

    def process_batch(
        entries: DataFrame, ledger: StoredTable, alerts: StoredTable
    ) -> None:
        affected_days = entries.select(keys).distinct()
        recent = ledger.read_or_empty(
            entries.schema, col("day") >= utc_day(min_timestamp_literal(entries, "ts"))
        )
        new_alerts = budget_alerts(
            entries.unionByName(skew_join(recent, affected_days, keys, "left_semi")),
            profiles,
        )
        alerts.upsert(
            affected_days.join(new_alerts, keys, "left"), delete_when=isnull("entry_id")
        )
        ledger.append(entries)

    alerts = context.table("budget_alerts", keys, col("day"))
    context.run(
        _read_distinct_entries(context).withColumn("day", utc_day()),
        process_batch,
        context.table("entries"),
        alerts,
    )
    return alerts


def maintain_live_totals(context: StreamContext) -> StoredTable:
    """Maintain the ``live_totals`` table: the count and unrounded ``calories`` of each user's uncleared entries."""
    clears = filter_actions(context.feed("user_actions"), "clear_log").select(
        "user_id", "ts"
    )
    events = _read_distinct_entries(context).unionByName(
        clears, allowMissingColumns=True
    )
    totals = context.table("live_totals", ["user_id"], bucket_id("user_id"))
    context.run(events, _update_live_totals, context.table("entries"), totals)
    return totals


def _update_live_totals(
    events: DataFrame, ledger: StoredTable, totals: StoredTable
) -> None:
    """Add new entries to the totals, recomputing from ``ledger`` only for users whose ``cleared_at`` changed."""
    new_entries = events.where("entry_id IS NOT NULL")
    batch_users = events.groupBy("user_id").agg(
        expr("max(ts) FILTER (WHERE entry_id IS NULL) AS new_clear")
    )
    latest_clear = greatest("cleared_at", "new_clear")
    users = materialize(
        batch_users.join(
            totals.read_or_empty(_LIVE_TOTALS_SCHEMA, near=events), "user_id", "left"
        ).withColumns(
            {
                "cleared_at": latest_clear,
                "starts_over": ~latest_clear.eqNullSafe(col("cleared_at")),
            }
        )
    )

    reset_users = users.where("starts_over")
    existing = ledger.read_or_empty(
        events.schema, col("ts") > min_timestamp_literal(reset_users, "cleared_at")
    )
    candidates = new_entries.withColumn("is_new", lit(True)).unionByName(
        existing.withColumn("is_new", lit(False))
    )
    deltas = (
        skew_join(
            candidates,
            users.select("user_id", "cleared_at", "starts_over"),
            "user_id",
            "inner",
        )
        .where("(is_new OR starts_over) AND (cleared_at IS NULL OR ts > cleared_at)")
        .selectExpr("user_id", "cleared_at", "1L AS entries", "calories")
    )
    base_totals = [
        expr(f"if(starts_over, 0, coalesce({name}, 0)) AS {name}")
        for name in ("entries", "calories")
    ]
    grouped = deltas.unionByName(
        users.select("user_id", "cleared_at", *base_totals)
    ).groupBy("user_id", "cleared_at")
    totals.upsert(
        grouped.agg(
            F.sum("entries").alias("entries"), exact_sum("calories").alias("calories")
        )
    )
    ledger.append(new_entries)
