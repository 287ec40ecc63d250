"""Build vision and language model requests, and clean the returned summaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from mealmill.functions.analysis import document, to_json_with_nulls
from mealmill.functions.expressions import map_lookup
from mealmill.functions.text import strip
from mealmill.operators.profiles import with_settings
from mealmill.operators.skew import skew_join
from mealmill.vocabulary import ANALYSIS_FIELDS, LIST_FIELDS, NUTRIENTS, SPEECH_CODES

RECOGNITION_PROMPT = (
    "Identify the dish in the attached photo and estimate what one serving of it contains.\n"
    "The diet of the person asking is: %s.\n"
    "Answer with JSON only: one object, with no code fence and no text around it.\n"
    f"Its keys are {', '.join(ANALYSIS_FIELDS)}.\n"
    f"nutrients is an object with the keys {', '.join(NUTRIENTS)}; health_score is a number out of 10; "
    f"{', '.join(LIST_FIELDS)} are lists of strings.\n"
    "Leave the keys in English and write the values in %s."
)

SUMMARY_PROMPT = (
    "Tell a friend about the meal below in four to five conversational sentences, in %s.\n"
    "They will be read aloud, so answer in plain text, without JSON or markup.\n\n"
    "%s"
)


def build_analysis_requests(photos: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the user's ``lang`` and ``diet``, the expected ``reply_keys`` and the recognition ``prompt``."""
    return with_settings(photos, profiles, "lang", "diet").withColumns(
        {
            "reply_keys": lit(list(ANALYSIS_FIELDS)),
            "prompt": format_string(RECOGNITION_PROMPT, "diet", "lang"),
        }
    )


def image_uri(uploads_path: str) -> Column:
    """Build the URI of a request's photo, so that the request does not have to embed the image."""
    return format_string("%s#upload_id=%d", lit(uploads_path), "upload_id").alias(
        "image_uri"
    )


def build_summary_requests(
    history: DataFrame, profiles: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one spoken-style summary request per analysis in the user's language, retaining the ``keep`` columns."""
    requests = with_settings(history, profiles, "lang").select(
        "analysis_id",
        "user_id",
        "ts",
        "lang",
        map_lookup("lang", SPEECH_CODES).alias("speech_code"),
        to_json_with_nulls(document()).alias("food_json"),
        *keep,
    )
    return requests.withColumn(
        "prompt", format_string(SUMMARY_PROMPT, "lang", "food_json")
    )


def summary_status() -> Column:
    """Classify a summary attempt as 'error', 'empty' or 'ok'."""
    is_empty = isnull("summary_text") | (col("summary_text") == "")
    return (
        when(isnotnull("error_text"), "error").when(is_empty, "empty").otherwise("ok")
    )


def clean_summaries(
    summaries: DataFrame, history: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Label each summary 'error', 'empty' or 'ok', strip the 'ok' ones, and flag the latest attempt per analysis.

    Emptiness is checked before stripping, so a whitespace-only summary is 'ok' with an empty ``clean_text``.
    """
    attempt_order = struct("ts", "summary_id")
    latest_attempts = summaries.groupBy("analysis_id").agg(
        F.max(attempt_order).alias("latest")
    )
    analyses = latest_attempts.join(
        history.select("analysis_id", "user_id"), "analysis_id", "left"
    )
    status = summary_status()
    return skew_join(
        summaries, with_settings(analyses, profiles, "lang"), "analysis_id"
    ).select(
        "summary_id",
        "analysis_id",
        status.alias("status"),
        when(status == "ok", strip("summary_text")).alias("clean_text"),
        (attempt_order == col("latest")).alias("is_latest"),
        "user_id",
        when(isnotnull("user_id"), map_lookup("lang", SPEECH_CODES)).alias(
            "speech_code"
        ),
    )


def build_speech_requests(cleaned_summaries: DataFrame) -> DataFrame:
    """Return the latest cleaned summary per analysis, with an ``error_text`` if it cannot be converted to speech."""
    error_reason = (
        when(col("status") == "error", "summary_failed")
        .when(expr("coalesce(clean_text, '') = ''"), "summary_empty")
        .when(isnull("user_id"), "unknown_analysis")
        .when(isnull("speech_code"), "unsupported_language")
    )
    return cleaned_summaries.where("is_latest").select(
        "analysis_id",
        "summary_id",
        "user_id",
        "speech_code",
        "clean_text",
        error_reason.alias("error_text"),
    )
