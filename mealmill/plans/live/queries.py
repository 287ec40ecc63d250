"""Streaming jobs that each maintain an output table.

Each job accepts the fields of :class:`~mealmill.streaming.context.StreamOptions` as keyword arguments and returns its
table once it has caught up. Redelivered rows are deduplicated and late rows are applied by event time, so batching,
arrival order and restarts do not affect the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mealmill.functions.numbers import round_total
from mealmill.sources.scratch import output_folder
from mealmill.streaming import actions, calories, replies
from mealmill.streaming.context import StreamContext, StreamOptions


def stream_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Parse and correct model replies as they arrive, and append them to the history."""
    history = replies.maintain_history(
        _create_stream_context(spark, data_dir, out_dir, options)
    ).read()
    value_columns = [
        "name",
        "health_score",
        "nutrients.*",
        "allergens",
        "cuisine",
        "matched_name",
        "match_type",
    ]
    return history.select("analysis_id", "user_id", "ts", *value_columns)


def stream_reply_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Monitor the rate of unusable replies over six-hour sliding windows to detect model outages."""
    return replies.maintain_reply_health(
        _create_stream_context(spark, data_dir, out_dir, options)
    ).read()


def stream_upload_answers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Match each upload to its first reply within ten minutes to identify slow or missing replies."""
    return (
        replies.maintain_upload_answers(
            _create_stream_context(spark, data_dir, out_dir, options)
        )
        .read()
        .drop("uploaded_at")
    )


def stream_budget(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Maintain each user's daily calorie statistics and budget."""
    return (
        calories.maintain_daily_budget(
            _create_stream_context(spark, data_dir, out_dir, options)
        )
        .read()
        .drop("remaining")
    )


def stream_budget_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Emit one alert per user and day, for the entry that exhausts their daily calorie budget."""
    return calories.maintain_budget_alerts(
        _create_stream_context(spark, data_dir, out_dir, options)
    ).read()


def stream_live_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Maintain each user's calorie total since their last clear, from the log entry and clear event streams."""
    totals = calories.maintain_live_totals(
        _create_stream_context(spark, data_dir, out_dir, options)
    ).read()
    return totals.withColumn("total", round_total(col("calories"))).drop("calories")


def stream_favorite_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Maintain the number of users who currently have each dish in their favorites."""
    return actions.maintain_favorite_counts(
        _create_stream_context(spark, data_dir, out_dir, options)
    ).read()


def stream_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Sessionize each user's actions, ending a session after more than 30 minutes of inactivity."""
    return actions.maintain_sessions(
        _create_stream_context(spark, data_dir, out_dir, options)
    ).read()


def _create_stream_context(
    spark: SparkSession, data_dir: str, out_dir: str | None, options: dict
) -> StreamContext:
    return StreamContext(
        spark, data_dir, output_folder(spark, out_dir), StreamOptions(**options)
    )
