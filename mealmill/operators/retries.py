"""Find model calls that have no usable response yet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from mealmill.functions.text import or_default
from mealmill.operators.prompts import summary_status


def get_pending_recognitions(photos: DataFrame, parsed_replies: DataFrame) -> DataFrame:
    """Return the photos with no accepted reply, regardless of the reply's user or timestamp."""
    attempts = parsed_replies.groupBy("upload_id").agg(
        count("*").alias("attempts"),
        expr("max(struct(ts, analysis_id, reject_reason AS reason)) AS latest"),
        expr("bool_or(reject_reason IS NULL) AS is_done"),
    )
    return _get_pending_items(photos, attempts, "upload_id", "recognition")


def get_pending_summaries(analyses: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return the analyses that have no summary, or whose latest summary failed or is empty."""
    latest = F.max(struct("ts", "summary_id", summary_status().alias("reason")))
    attempts = summaries.groupBy("analysis_id").agg(
        count("*").alias("attempts"), latest.alias("latest")
    )
    attempts_with_status = attempts.withColumn("is_done", expr("latest.reason = 'ok'"))
    return _get_pending_items(analyses, attempts_with_status, "analysis_id", "summary")


def _get_pending_items(
    items: DataFrame, attempts: DataFrame, join_key: str, call_type: str
) -> DataFrame:
    """Return the items that have not completed, with their retry metadata.

    Adds ``call_type``, ``item_id``, the number of ``attempts``, ``last_attempt_at`` and the last attempt's ``reason``.
    """
    pending = items.join(attempts, join_key, "left").where("is_done IS NOT TRUE")
    return pending.select(
        *items.columns,
        lit(call_type).alias("call_type"),
        col(join_key).alias("item_id"),
        or_default("attempts", 0).alias("attempts"),
        col("latest.ts").alias("last_attempt_at"),
        or_default("latest.reason", "unanswered").alias("reason"),
    )
