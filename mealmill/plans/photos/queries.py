"""Ingest meal photos and send them to a vision model for recognition."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct
from pyspark.sql.types import StringType, StructField

from mealmill.operators import history, photos, prompts, thumbnails
from mealmill.operators.model_calls import CallPolicy, process_requests
from mealmill.plans.inputs import read_live_history
from mealmill.plans.replies.queries import ingest_replies
from mealmill.sources.files import export_json, list_files, read_files
from mealmill.sources.scratch import materialize, output_folder
from mealmill.sources.stored import StoredTable
from mealmill.sources.tables import DataDirOverlay, read_table, read_tables, table_path


def scan_images(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    photo_dir: str | None = None,
) -> DataFrame:
    """Ingest photos of an allowed type and size as raw bytes, and record a rejection reason for the rest.

    ``uploads`` lists the submissions. Content is read from ``<user_id>/<upload_id>`` under ``photo_dir`` if given,
    otherwise from ``uploads``. Writes the ``images`` table in one pass, partitioned by ``status``: 'accepted' or the
    rejection reason. Rejected content is not stored. Files with no matching upload get the status 'unknown_file'.
    """
    uploads = read_table(spark, data_dir, "uploads")
    if photo_dir:
        uploads = photos.with_file_content(uploads, photo_dir)
    table = StoredTable(
        spark, f"{output_folder(spark, out_dir)}/images", partition_by=["status"]
    )
    table.replace(photos.build_image_records(uploads))
    return table.read(col("status") == "accepted").drop("ts", "content", "status")


def sync_photo_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, photo_dir: str
) -> DataFrame:
    """Sync the photo library with arbitrarily named files in per-user subdirectories, and report each file's status.

    The ``photo_index`` table lists every file with its hash and status, and ``photo_contents`` stores the deduplicated
    accepted photos. ``change_type`` marks each file as 'new', 'changed' or 'unchanged' since the last sync.
    Deleted files are removed from the index. No input table is read.
    """
    out_dir = output_folder(spark, out_dir)
    index_table = StoredTable(spark, f"{out_dir}/photo_index", ["path"])
    contents_table = StoredTable(spark, f"{out_dir}/photo_contents", ["content_sha256"])
    current_files = photos.index_photo_files(list_files(spark, photo_dir), photo_dir)
    previous_hashes = index_table.read_or_empty(current_files.schema).selectExpr(
        "path", "content_sha256 AS before"
    )
    change_sql = "CASE WHEN before IS NULL THEN 'new' WHEN before = content_sha256 THEN 'unchanged' ELSE 'changed' END"
    diff = materialize(
        current_files.join(previous_hashes, "path", "full").withColumn(
            "change_type", expr(change_sql)
        )
    )

    accepted_by_hash = diff.where("status = 'accepted'").groupBy(
        "content_sha256", col("content_bytes").alias("length")
    )
    new_photos = contents_table.unseen(
        accepted_by_hash.agg(F.min("path").alias("path"))
    )
    if not new_photos.isEmpty():
        # Skip files modified since they were hashed; the next sync picks them up.
        contents = read_files(new_photos, photo_dir, lit(True)).where(
            "sha2(content, 256) = content_sha256"
        )
        contents_table.append(contents.select("content_sha256", "content"))
    changes = diff.where("change_type != 'unchanged'").select(current_files.columns)
    if not (index_table.exists() and changes.isEmpty()):
        index_table.upsert(changes, delete_when=isnull("status"))
    return (
        photos.with_copy_counts(index_table.read())
        .join(diff.select("path", "change_type"), "path")
        .drop("path")
    )


def inspect_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each upload's image format (PNG or JPEG) and dimensions from its header."""
    return photos.inspect_images(read_table(spark, data_dir, "uploads"))


def render_thumbnails(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, width: int = 150
) -> DataFrame:
    """Render a thumbnail of each accepted photo for the history page.

    Writes the ``thumbnails`` table, partitioned by ``status`` so that failures are stored separately.
    """
    accepted = photos.filter_accepted_uploads(read_table(spark, data_dir, "uploads"))
    table = StoredTable(
        spark, f"{output_folder(spark, out_dir)}/thumbnails", partition_by=["status"]
    )
    table.replace(thumbnails.render_thumbnails(accepted, width))
    return table.read()


def history_gallery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, width: int = 150
) -> DataFrame:
    """Build each user's history page, pairing every live entry with a thumbnail of its source photo.

    Runs ``ingest_replies`` first and overwrites the ``history_gallery`` table. Entries without a usable photo are kept.
    """
    out_dir = output_folder(spark, out_dir)
    ingest_replies(spark, data_dir, out_dir)
    listing = history.history_listing(
        read_live_history(spark, DataDirOverlay(data_dir, out_dir))
    ).drop("display_no")
    table = StoredTable(spark, f"{out_dir}/history_gallery")
    table.replace(
        thumbnails.history_gallery(
            listing, *read_tables(spark, data_dir, "replies", "uploads"), width
        )
    )
    return table.read()


def analysis_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a recognition request for each accepted photo, with its user's diet and language.

    Overwrites the JSON Lines files in the plain directory ``outbox``. Requests reference their photo by ``image_uri``.
    """
    image_uri = prompts.image_uri(table_path(data_dir, "uploads"))
    columns = ["upload_id", "user_id", "lang", "diet", "reply_keys", "prompt"]
    requests = materialize(
        _build_analysis_requests(spark, data_dir).select(*columns, image_uri)
    )
    return export_json(requests, f"{output_folder(spark, out_dir)}/outbox").select(
        columns
    )


def recognize_dishes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: Callable[[str, bytes], str],
    id_offset: int = 0,
    **policy,
) -> DataFrame:
    """Send each accepted photo to a vision model and store its raw reply, resuming where an earlier run stopped.

    ``model(prompt, photo)`` returns the reply text, and ``policy`` accepts the fields of ``CallPolicy``. Writes the
    ``recognitions`` table. Rows without an ``error_text`` can be ingested as ``replies``: they have the upload's
    timestamps and use ``upload_id + id_offset`` as ``analysis_id``.
    """
    analysis_id = (col("upload_id") + id_offset).alias("analysis_id")
    requests = _build_analysis_requests(spark, data_dir).select(
        analysis_id,
        "user_id",
        "ts",
        "received_at",
        "upload_id",
        struct("prompt", "content").alias("arguments"),
    )
    table = StoredTable(
        spark, f"{output_folder(spark, out_dir)}/recognitions", ["upload_id"]
    )
    process_requests(
        requests,
        model,
        StructField("raw_text", StringType()),
        table,
        CallPolicy(**policy),
    )
    return table.read()


def _build_analysis_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    uploads, profiles = read_tables(spark, data_dir, "uploads", "user_profiles")
    return prompts.build_analysis_requests(
        photos.filter_accepted_uploads(uploads), profiles
    )
