"""Ingest vision model replies into the meal history and evaluate their quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from mealmill.operators import accuracy, history, matching, replies
from mealmill.sources.scratch import materialize, output_folder
from mealmill.sources.stored import StoredTable, lower_bound_filter, history_table
from mealmill.sources.tables import DataDirOverlay, read_raw_table, read_table


def parse_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each free-text reply into an analysis or a rejection reason."""
    parsed = replies.parse_distinct_replies(read_table(spark, data_dir, "replies"))
    return replies.flatten_nutrients(parsed.drop("upload_id", "raw_text", "json_keys"))


def meal_stats_from_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user meal statistics directly from the raw replies, enriched with catalog values."""
    columns = [
        "analysis_id",
        "user_id",
        "ts",
        "nutrients",
        "nutrients_num",
        "health_score",
        "allergens",
        "cuisine",
    ]
    enriched = matching.enrich_analyses(
        _materialize_analyses(spark, data_dir, *columns),
        read_table(spark, data_dir, "foods"),
    )
    flattened = history.flatten_history(enriched, keep=["was_enriched"])
    return history.history_stats(
        flattened, extra=[count_if("was_enriched").alias("enriched")]
    ).select(
        "user_id",
        "analyses",
        "enriched",
        "total_calories",
        "avg_calories",
        "avg_protein",
        "avg_health_score",
    )


def append_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich new replies with catalog values, append them to the history table, and return the full history.

    Valid replies go to ``history``; invalid ones go to ``rejected_replies`` with their text and a rejection reason.
    IDs already in either table are skipped before parsing, so reruns are idempotent. If the output folder contains a
    refreshed catalog, it is used instead of ``foods``.
    """
    out_dir = output_folder(spark, out_dir)
    target_table = history_table(spark, out_dir)
    quarantine_table = StoredTable(
        spark, f"{out_dir}/rejected_replies", ["analysis_id"]
    )
    incoming_replies = read_table(spark, data_dir, "replies")
    min_id_filter = lower_bound_filter(incoming_replies, "analysis_id")
    new_replies = quarantine_table.unseen(
        target_table.unseen(incoming_replies, min_id_filter), min_id_filter
    )
    parsed = materialize(
        replies.parse_distinct_replies(new_replies, uses_all_fields=True)
    )
    quarantine_table.append(replies.filter_rejected(parsed))
    foods = read_table(spark, DataDirOverlay(data_dir, out_dir), "foods")
    target_table.append(
        history.to_history_rows(
            matching.enrich_analyses(replies.accepted(parsed), foods), "reply"
        )
    )
    return target_table.read()


def ingest_replies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse, enrich and append new replies, then return the history rows that came from replies.

    Seeds the ``history`` table from ``meal_history`` and runs ``append_history``. Invalid replies go to
    ``rejected_replies``.
    """
    out_dir = output_folder(spark, out_dir)
    archive = read_raw_table(spark, data_dir, "meal_history")
    history_table(spark, out_dir).start_from(
        history.to_history_rows(archive, "archive")
    )
    ingested = append_history(spark, data_dir, out_dir).where("origin = 'reply'")
    key_columns = ["analysis_id", "user_id", "upload_id", "ts", "day"]
    value_columns = [
        "name",
        "health_score",
        "nutrients.*",
        "allergens",
        "cuisine",
        "matched_name",
        "was_enriched",
    ]
    return ingested.select(*key_columns, *value_columns)


def reply_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit replies against the requested JSON schema for missing, wrongly typed or unexpected fields."""
    return replies.audit_reply_fields(read_table(spark, data_dir, "replies"))


def estimate_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the model's nutrient estimates against the verified values."""
    return accuracy.compute_error_metrics(
        _read_matched_analyses(spark, data_dir, "nutrients", "nutrients_num")
    )


def missed_allergens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the model's false negatives and false positives against the verified allergens."""
    matched = _read_matched_analyses(spark, data_dir, "user_id", "allergens")
    return accuracy.allergen_confusion_counts(
        matched, read_table(spark, data_dir, "user_profiles")
    )


def repeat_photo_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how consistent the model's replies are across duplicate photos."""
    return accuracy.duplicate_photo_consistency(
        _read_analyses(spark, data_dir), read_table(spark, data_dir, "uploads")
    )


def _read_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    return replies.accepted(
        replies.parse_distinct_replies(read_table(spark, data_dir, "replies"))
    )


def _materialize_analyses(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize only the required columns to avoid reparsing, since matching scans its input twice."""
    return materialize(_read_analyses(spark, data_dir).select("name", *columns))


def _read_matched_analyses(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return matching.match_foods(
        _materialize_analyses(spark, data_dir, *columns),
        read_table(spark, data_dir, "foods"),
    )
