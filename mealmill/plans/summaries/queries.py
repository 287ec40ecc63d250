"""Generate analysis summaries and convert them to speech in each user's language."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import BinaryType, StringType, StructField

from mealmill.operators import photos, prompts, replies, retries
from mealmill.operators.model_calls import CallPolicy, process_requests
from mealmill.plans.inputs import read_live_history
from mealmill.sources.files import as_json_lines, export_json
from mealmill.sources.scratch import materialize, output_folder
from mealmill.sources.sizing import task_count
from mealmill.sources.stored import StoredTable
from mealmill.sources.tables import read_tables, table_path


def summary_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a request for a short spoken-style summary of each analysis."""
    return _build_summary_requests(spark, data_dir).drop("ts")


def generate_summaries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: Callable[[str], str],
    id_offset: int = 0,
    **policy,
) -> DataFrame:
    """Summarize each analysis with a language model, resuming from any previous run.

    ``model(prompt)`` returns the summary, and ``policy`` accepts the fields of ``CallPolicy``. Writes the
    ``generated_summaries`` table with the ``summaries`` schema, so failed calls have ``error_text`` set. Each summary
    uses the timestamp of its analysis, and its ``summary_id`` is ``analysis_id + id_offset``.
    """
    summary_id = (col("analysis_id") + id_offset).alias("summary_id")
    requests = _build_summary_requests(spark, data_dir).select(
        summary_id, "analysis_id", "ts", struct("prompt").alias("arguments")
    )
    table = StoredTable(
        spark, f"{output_folder(spark, out_dir)}/generated_summaries", ["analysis_id"]
    )
    process_requests(
        requests,
        model,
        StructField("summary_text", StringType()),
        table,
        CallPolicy(**policy),
    )
    return table.read()


def clean_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and clean the returned summaries, and flag the one to use for speech synthesis for each analysis."""
    return prompts.clean_summaries(
        *read_tables(spark, data_dir, "summaries", "meal_history", "user_profiles")
    )


def synthesize_speech(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: Callable[[str, str], bytes],
    **policy,
) -> DataFrame:
    """Synthesize speech for the latest summary of each analysis, resuming from any previous run.

    ``model(text, speech_code)`` returns the bytes of an audio file, and ``policy`` accepts ``CallPolicy`` fields.
    Writes the ``speech`` table; summaries ineligible for synthesis skip the model and go to ``unspoken_summaries``.
    Returns one row per analysis, with either ``audio`` or ``error_text``.
    """
    out_dir = output_folder(spark, out_dir)
    latest_summaries = materialize(
        prompts.build_speech_requests(clean_summaries(spark, data_dir))
    )
    skipped_table = StoredTable(spark, f"{out_dir}/unspoken_summaries")
    skipped_table.replace(
        latest_summaries.where("error_text IS NOT NULL").drop("clean_text")
    )

    requests = latest_summaries.where("error_text IS NULL").withColumn(
        "arguments", struct("clean_text", "speech_code")
    )
    speech_table = StoredTable(spark, f"{out_dir}/speech", ["summary_id"])
    audio_field = StructField("audio", BinaryType())
    process_requests(
        requests.drop("clean_text", "error_text"),
        model,
        audio_field,
        speech_table,
        CallPolicy(**policy),
    )
    speech_results = speech_table.read().join(requests, "summary_id", "left_semi")
    return speech_results.unionByName(skipped_table.read(), allowMissingColumns=True)


def queue_retries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Queue retries for accepted photos with no usable recognition and active analyses with no usable summary.

    Overwrites the plain JSON Lines export in ``retry_outbox`` with one request per item, regardless of attempt count.
    """
    tables = read_tables(
        spark, data_dir, "uploads", "replies", "summaries", "user_profiles"
    )
    uploads, raw_replies, summaries, profiles = tables
    attempt_columns = ["attempts", "last_attempt_at", "reason"]
    call_columns = ["call_type", "item_id", "user_id", *attempt_columns, "lang"]

    pending_recognitions = retries.get_pending_recognitions(
        photos.filter_accepted_uploads(uploads),
        replies.parse_distinct_replies(raw_replies),
    )
    recognition_retries = prompts.build_analysis_requests(
        pending_recognitions, profiles
    ).select(
        *call_columns,
        "prompt",
        "diet",
        "reply_keys",
        prompts.image_uri(table_path(data_dir, "uploads")),
    )
    pending_summaries = retries.get_pending_summaries(
        read_live_history(spark, data_dir), summaries
    )
    summary_retries = prompts.build_summary_requests(
        pending_summaries, profiles, keep=["call_type", "item_id", *attempt_columns]
    ).select(*call_columns, "prompt", "speech_code", "food_json")
    lines, observation = as_json_lines(
        recognition_retries.unionByName(summary_retries, allowMissingColumns=True),
        keep=call_columns,
    )
    requests = materialize(lines)
    export_json(
        requests,
        f"{output_folder(spark, out_dir)}/retry_outbox",
        task_count(requests),
        observation.get["size"],
    )
    return requests.select(call_columns)


def _build_summary_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return prompts.build_summary_requests(
        *read_tables(spark, data_dir, "meal_history", "user_profiles")
    )
