"""Load, validate and inspect uploaded meal photos."""

import hashlib
import struct
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    isnull,
    lit,
    lower,
    nvl2,
    pandas_udf,
    regexp_extract,
    regexp_replace,
    substring,
    substring_index,
    when,
)

from mealmill.functions.expressions import map_lookup
from mealmill.operators.skew import skew_join, top_k_per_group
from mealmill.sources.files import list_files, read_files

MAX_UPLOAD_BYTES = 20 * 1024 * 1024

# Allowed file extensions and their expected image formats.
FORMAT_BY_EXTENSION = {"jpg": "jpeg", "jpeg": "jpeg", "png": "png"}

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
JPEG_SIGNATURE = b"\xff\xd8\xff"

# JPEG markers: start-of-frame (SOF), standalone (no length field), and those that cannot precede a frame header.
_FRAME_MARKERS = frozenset(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}
_STANDALONE_MARKERS = frozenset({0x01, *range(0xD0, 0xD9)})
_STOP_MARKERS = frozenset({0x00, 0xD9, 0xDA})


def _extension() -> Column:
    return lower(regexp_extract("file_name", r"\.([^.]*+)\z", 1))


def _metadata_rejection_reason(max_bytes: int = MAX_UPLOAD_BYTES) -> Column:
    return (
        when(isnull("upload_id"), "unknown_file")
        .when(~_extension().isin(*FORMAT_BY_EXTENSION), "wrong_type")
        .when(col("size_bytes") > max_bytes, "too_large")
    )


def with_file_content(uploads: DataFrame, root_dir: str) -> DataFrame:
    """Load each upload's ``content`` from the file ``<user_id>/<upload_id>`` (any extension) under ``root_dir``.

    Paths are matched first, and a file is opened only if its upload passes metadata validation. Each unmatched file
    produces a row with a null ``upload_id`` and its path as ``file_name``.
    """
    files = list_files(uploads.sparkSession, root_dir).withColumn(
        "place", substring_index("path", ".", 1)
    )
    keyed_uploads = uploads.selectExpr(
        "* EXCEPT (content)",
        "concat_ws('/', user_id, upload_id) AS place",
        "1 AS rank_no",
    )
    first_paths = top_k_per_group(files, ["place"], ["path"], 1).select(
        "path", "rank_no"
    )
    joined = keyed_uploads.join(
        files.join(first_paths, "path", "left"), ["place", "rank_no"], "full"
    )
    metadata = joined.withColumn("file_name", coalesce("file_name", "path"))
    return read_files(metadata, root_dir, isnull(_metadata_rejection_reason())).select(
        uploads.columns
    )


def index_photo_files(files: DataFrame, root_dir: str) -> DataFrame:
    """Index the listed files in the per-user directories of ``root_dir``, adding ``content_sha256`` and ``status``.

    The status is the first match of 'bad_type' (by extension), 'empty' and 'too_large', otherwise 'accepted'. Files
    outside a numeric user directory get a null ``user_id`` and the status 'no_user'.
    """
    user_id = regexp_extract("path", r"\A(0|-?[1-9]\d*)/", 1).try_cast("bigint")
    file_name = nvl2(user_id, regexp_replace("path", r"\A[^/]*/", ""), col("path"))
    status = (
        when(isnull("user_id"), "no_user")
        .when(~_extension().isin(*FORMAT_BY_EXTENSION), "bad_type")
        .when(col("length") == 0, "empty")
        .when(col("length") > MAX_UPLOAD_BYTES, "too_large")
        .otherwise("accepted")
    )
    metadata = files.withColumns(
        {"user_id": user_id, "file_name": file_name}
    ).withColumn("status", status)
    return read_files(metadata, root_dir, lit(True), _hash_file).selectExpr(
        "path",
        "user_id",
        "file_name",
        "length AS content_bytes",
        "lower(hex(content)) AS content_sha256",
        "status",
    )


def _hash_file(file: BinaryIO) -> bytes:
    digest = hashlib.sha256()
    while block := file.read(1 << 20):
        digest.update(block)
    return digest.digest()


def with_copy_counts(index: DataFrame) -> DataFrame:
    """Add ``copies`` to each accepted file: the number of accepted files with its content hash, including itself."""
    counts = (
        index.where("status = 'accepted'")
        .groupBy("content_sha256", "status")
        .agg(count("*").alias("copies"))
    )
    return skew_join(index, counts, ["content_sha256", "status"]).select(
        *index.columns, "copies"
    )


def validate_uploads(
    uploads: DataFrame, max_bytes: int = MAX_UPLOAD_BYTES
) -> DataFrame:
    """Add the lowercase ``extension`` and a ``refusal_reason`` (null if accepted), without decoding the image."""
    reason = _metadata_rejection_reason(max_bytes).when(
        expr("content IS NULL OR length(content) = 0"), "no_content"
    )
    return uploads.withColumn("extension", _extension()).withColumn(
        "refusal_reason", reason
    )


def filter_accepted_uploads(uploads: DataFrame) -> DataFrame:
    """Return the non-empty uploads with an allowed type and size."""
    return (
        validate_uploads(uploads).where("refusal_reason IS NULL").drop("refusal_reason")
    )


def build_image_records(uploads: DataFrame) -> DataFrame:
    """Return each upload with its content size, SHA-256 hash and ``status`` ('accepted' or the rejection reason)."""
    return validate_uploads(uploads).selectExpr(
        "upload_id",
        "user_id",
        "ts",
        "file_name",
        "extension",
        "bigint(length(content)) AS content_bytes",
        "sha2(content, 256) AS content_sha256",
        "if(refusal_reason IS NULL, content, NULL) AS content",
        "coalesce(refusal_reason, 'accepted') AS status",
    )


def with_image_header(uploads: DataFrame) -> DataFrame:
    """Add ``image_format`` ('png', 'jpeg' or 'other'), plus ``width`` and ``height`` if present in the header."""

    def starts_with(signature: bytes) -> Column:
        return substring("content", 1, len(signature)) == lit(signature)

    image_format = when(starts_with(PNG_SIGNATURE), "png").when(
        starts_with(JPEG_SIGNATURE), "jpeg"
    )
    png_size = expr(
        "transform(array(17, 21), at -> bigint(conv(hex(substr(content, at, 4)), 16, 10)))"
    )
    jpeg_size = pandas_udf(_parse_jpeg_sizes, "array<bigint>")(
        when(image_format == "jpeg", col("content"))
    )
    size = when(
        (image_format == "png") & (F.length("content") >= 24), png_size
    ).otherwise(jpeg_size)
    parsed = uploads.withColumns(
        {"image_format": image_format.otherwise("other"), "_size": size}
    )
    return parsed.withColumns(
        {"width": get("_size", 0), "height": get("_size", 1)}
    ).drop("_size")


def inspect_images(uploads: DataFrame) -> DataFrame:
    """Return each upload's detected format and dimensions, and whether its extension matches that format."""
    extension_ok = (
        col("image_format")
        .eqNullSafe(map_lookup(_extension(), FORMAT_BY_EXTENSION))
        .alias("extension_ok")
    )
    return with_image_header(uploads).select(
        "upload_id", "image_format", "width", "height", extension_ok
    )


def _parse_jpeg_sizes(contents: pd.Series) -> pd.Series:
    return contents.map(_parse_jpeg_size, na_action="ignore")


def _parse_jpeg_size(content: bytes) -> list[int] | None:
    """Parse ``[width, height]`` from the first frame header, skipping whole segments to ignore embedded thumbnails."""
    offset = 2
    while offset + 9 <= len(content) and content[offset] == 0xFF:
        marker, length, _, height, width = struct.unpack_from(
            ">BHBHH", content, offset + 1
        )
        if marker == 0xFF:
            offset += 1
        elif marker in _STANDALONE_MARKERS:
            offset += 2
        elif marker in _STOP_MARKERS or length < 2:
            break
        elif marker in _FRAME_MARKERS:
            return [width, height]
        else:
            offset += 2 + length
    return None
