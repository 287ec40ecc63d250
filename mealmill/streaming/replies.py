"""Streaming jobs over model replies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    make_dt_interval,
    struct,
    when,
    window,
)

from mealmill.functions.dates import micros_between, utc_day
from mealmill.operators.history import to_history_rows
from mealmill.operators.matching import enrich_analyses, make_caching_matcher
from mealmill.operators.replies import (
    REJECT_REASONS,
    accepted,
    parse_distinct_replies,
    parse_replies,
    filter_rejected,
)
from mealmill.operators.skew import skew_join
from mealmill.sources.scratch import materialize, scratch_path
from mealmill.sources.stored import StoredTable, lower_bound_filter, history_table
from mealmill.streaming.context import StreamContext, min_timestamp_literal


def maintain_history(context: StreamContext) -> StoredTable:
    """Append each reply once: enriched to ``history``, or with its reject reason to ``rejected_replies``.

    Each batch skips ids already in either table, so the job needs no streaming state and can follow a batch ingest.
    Catalog matches are cached during a run, so only names not seen in an earlier batch are looked up.
    """
    spark = context.spark
    foods = context.fixed("foods")
    match_cache = StoredTable(spark, scratch_path(spark, "matches"), ["key"])

    def process_batch(
        replies: DataFrame, history: StoredTable, quarantine: StoredTable
    ) -> None:
        id_filter = lower_bound_filter(replies, "analysis_id")
        parsed = materialize(
            parse_distinct_replies(
                quarantine.unseen(history.unseen(replies, id_filter), id_filter)
            )
        )
        quarantine.append(filter_rejected(parsed))
        enriched = enrich_analyses(
            accepted(parsed), foods, make_caching_matcher(match_cache)
        )
        history.append(to_history_rows(enriched, "reply"))
        match_cache.expire()

    history = history_table(spark, context.out_dir)
    context.run(
        context.feed("replies"),
        process_batch,
        history,
        context.table("rejected_replies", ["analysis_id"]),
    )
    return history


def maintain_reply_health(
    context: StreamContext, duration: str = "6 hours", slide: str = "1 hour"
) -> StoredTable:
    """Maintain the ``reply_health`` table: the reply rejection rate per sliding window."""
    parsed = parse_replies(context.timely_feed("replies")).select(
        "analysis_id", "ts", "reject_reason"
    )
    counts = (
        parsed.dropDuplicates(["analysis_id", "ts"])
        .groupBy(window("ts", duration, slide))
        .agg(
            count("*").alias("reply_count"),
            *[
                count_if(col("reject_reason") == reason).alias(reason)
                for reason in REJECT_REASONS
            ],
            (count("reject_reason") / count("*")).alias("reject_rate"),
        )
    )
    windows = counts.selectExpr(
        "window.start AS window_start", "window.end AS window_end", "* EXCEPT (window)"
    )
    health = context.table("reply_health", ["window_start"])
    context.run(
        windows, lambda updates, table: table.upsert(updates), health, mode="update"
    )
    return health


def maintain_upload_answers(
    context: StreamContext, timeout_seconds: int = 600
) -> StoredTable:
    """Maintain the ``upload_answers`` table: each upload's reply count and first reply within the timeout.

    An upload is written immediately, even if unanswered. Replies are persisted in ``reply_times`` instead of in
    stream-stream join state, and each batch reads only the stored uploads and replies recent enough to match it.
    """
    timeout = make_dt_interval(secs=lit(timeout_seconds))
    uploads = context.feed("uploads").select("upload_id", "user_id", "ts")
    replies = (
        context.feed("replies")
        .where("upload_id IS NOT NULL")
        .select("upload_id", "analysis_id", "ts")
    )

    def process_batch(
        events: DataFrame, ledger: StoredTable, answers: StoredTable
    ) -> None:
        cutoff = min_timestamp_literal(events, "ts") - timeout
        new_uploads = events.where("analysis_id IS NULL").selectExpr(
            "upload_id", "user_id", "ts AS uploaded_at"
        )
        batch_replies = events.where("analysis_id IS NOT NULL").select(replies.columns)
        stored_replies = ledger.read_or_empty(batch_replies.schema, col("ts") >= cutoff)
        existing = answers.read_or_empty(
            new_uploads.schema, col("uploaded_at") >= cutoff
        ).select(new_uploads.columns)
        affected = new_uploads.union(
            existing.join(
                events.select("upload_id").distinct(), "upload_id", "left_semi"
            )
        )
        new_replies = materialize(batch_replies.distinct().subtract(stored_replies))
        answers.upsert(
            _with_reply_stats(
                affected.distinct(), new_replies.union(stored_replies), timeout
            )
        )
        ledger.append(new_replies)

    answers = context.table("upload_answers", ["upload_id"], utc_day("uploaded_at"))
    context.run(
        uploads.unionByName(replies, allowMissingColumns=True),
        process_batch,
        context.table("reply_times"),
        answers,
    )
    return answers


def _with_reply_stats(
    uploads: DataFrame, replies: DataFrame, timeout: Column
) -> DataFrame:
    """Add each upload's count of replies within ``timeout``, and the id and latency of the first one."""
    uploaded_at = col("uploaded_at")
    joined = skew_join(replies, uploads, "upload_id", "inner")
    on_time_replies = joined.where(
        col("ts").between(uploaded_at, uploaded_at + timeout)
    )
    reply = struct(
        micros_between(uploaded_at, "ts").alias("latency_micros"), "analysis_id"
    )
    first_reply = F.min(when(isnotnull("analysis_id"), reply))
    return (
        on_time_replies.unionByName(uploads, allowMissingColumns=True)
        .groupBy(uploads.columns)
        .agg(
            count("analysis_id").alias("answers"),
            first_reply["analysis_id"].alias("analysis_id"),
            first_reply["latency_micros"].alias("latency_micros"),
        )
    )
