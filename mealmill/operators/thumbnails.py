"""Render the thumbnails shown beside history entries."""

import os
import struct
import subprocess
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, sha2
from pyspark.sql.types import StructType

from mealmill.operators.photos import (
    PNG_SIGNATURE,
    filter_accepted_uploads,
    with_image_header,
)
from mealmill.operators.skew import (
    skew_join,
    materialize_with_join_hint,
    repartition_small_scan,
)

# Maximum number of decoded pixels averaged horizontally into one thumbnail pixel.
OVERSAMPLING = 4

_DECODER = Path(__file__).with_name("Subsample.java")
_JAVA_OPTIONS = [
    "-Xmx256m",
    "-XX:+UseSerialGC",
    "-XX:TieredStopAtLevel=1",
    "-Xlog:disable",
    "-Djava.awt.headless=true",
]

# PNG colour types by number of channels: RGB and RGBA.
_PNG_COLOUR_TYPES = {3: 2, 4: 6}


def with_thumbnails(photos: DataFrame, width: int = 150) -> DataFrame:
    """Replace each photo's ``content`` with a PNG ``thumbnail`` of the given width, or null if it cannot be decoded.

    Spark's ``image`` source only reads files and loads them at full resolution. Instead, each task pipes its photos
    through Java's image readers, which subsample while decoding. The executors require Linux and a JDK.
    """
    source = _DECODER.read_text()

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _start_java(source, str(width * OVERSAMPLING // 2)) as decoder:
            for batch in batches:
                thumbnails = [
                    _render_thumbnail(decoder, content.as_py() or b"", width)
                    for content in batch["content"]
                ]
                yield batch.drop_columns("content").append_column(
                    "thumbnail", pa.array(thumbnails, pa.binary())
                )

    return photos.mapInArrow(
        render_batches,
        StructType(photos.drop("content").schema.fields).add("thumbnail", "binary"),
    )


def render_thumbnails(photos: DataFrame, width: int = 150) -> DataFrame:
    """Return each photo's ``status`` and, if it is 'rendered', a ``thumbnail`` with its ``width`` and ``height``.

    A failed photo has the status 'not_an_image' if its header is invalid, and 'undecodable' otherwise.
    """
    return _render_deduplicated(photos, width).selectExpr(
        "upload_id",
        "user_id",
        f"nvl2(thumbnail, {width}, NULL) AS width",
        "int(conv(hex(substr(thumbnail, 21, 4)), 16, 10)) AS height",
        "thumbnail",
        "nvl2(thumbnail, 'rendered', if(least(width, height) > 0, 'undecodable', 'not_an_image')) AS status",
    )


def history_gallery(
    listing: DataFrame, replies: DataFrame, uploads: DataFrame, width: int = 150
) -> DataFrame:
    """Add the ``upload_id``, original ``width`` and ``height``, and ``thumbnail`` of each entry's photo, if any.

    An entry's photo is the accepted upload that its reply references, provided it belongs to the same user.
    """
    thumbnails = materialize_with_join_hint(
        _render_deduplicated(filter_accepted_uploads(uploads), width).withColumn(
            "photo_id", col("upload_id")
        )
    )
    entries = listing.join(
        replies.select("analysis_id", "upload_id").distinct(), "analysis_id", "left"
    )
    return skew_join(entries, thumbnails, ["upload_id", "user_id"]).selectExpr(
        *listing.columns, "photo_id AS upload_id", "width", "height", "thumbnail"
    )


def _render_deduplicated(uploads: DataFrame, width: int) -> DataFrame:
    """Return each upload's ids, image header and ``thumbnail``, rendering identical content only once."""
    hashed_uploads = uploads.withColumn(
        "digest", sha2(coalesce("content", lit(b"")), 256)
    )
    unique_photos = repartition_small_scan(
        hashed_uploads.select("digest", "content").dropDuplicates(["digest"])
    )
    thumbnails = materialize_with_join_hint(
        with_thumbnails(with_image_header(unique_photos), width)
    )
    return skew_join(
        hashed_uploads.select("upload_id", "user_id", "digest"), thumbnails, "digest"
    ).drop("digest")


def _start_java(source: str, argument: str) -> subprocess.Popen:
    """Start a single-file Java program from in-memory source, with piped stdin and stdout."""
    java = (
        Path(os.environ["JAVA_HOME"], "bin", "java")
        if os.environ.get("JAVA_HOME")
        else "java"
    )
    with open(descriptor := os.memfd_create("program"), "w") as source_file:
        print(source, file=source_file, flush=True)
        command = [
            java,
            *_JAVA_OPTIONS,
            "--source",
            "17",
            f"/dev/fd/{descriptor}",
            argument,
        ]
        return subprocess.Popen(
            command,
            stdin=subprocess.PIPE,
            stdout=subprocess.PIPE,
            pass_fds=[descriptor],
        )


def _render_thumbnail(
    decoder: subprocess.Popen, content: bytes, width: int
) -> bytes | None:
    decoder.stdin.write(struct.pack(">i", len(content)) + content)
    decoder.stdin.flush()
    full_width, full_height, num_columns, num_rows = struct.unpack(
        ">4i", decoder.stdout.read(16)
    )
    if not num_columns:
        return None
    argb = np.frombuffer(
        decoder.stdout.read(4 * num_columns * num_rows), np.uint8
    ).reshape(num_rows, num_columns, 4)
    pixels = argb[:, :, 1:] if argb[:, :, 0].min() == 255 else np.roll(argb, -1, axis=2)
    height = max(1, int(full_height * width / full_width + 0.5))
    resized = _resample(
        _resample(pixels, min(height, num_rows)).swapaxes(0, 1), width
    ).swapaxes(0, 1)
    return _encode_png(resized, height)


def _resample(pixels: np.ndarray, num_rows: int) -> np.ndarray:
    """Resize to ``num_rows`` rows, repeating rows to upsample and averaging them to downsample."""
    starts = np.arange(num_rows) * len(pixels) // num_rows
    if num_rows >= len(pixels):
        return pixels[starts]
    counts = np.diff(starts, append=len(pixels))[:, None, None]
    return np.rint(np.add.reduceat(pixels, starts, dtype=np.uint32) / counts).astype(
        np.uint8
    )


def _encode_png(pixels: np.ndarray, height: int) -> bytes:
    """Encode ``pixels`` as a PNG of the given ``height``.

    Rows are upsampled in batches during compression, since a narrow photo can produce a very tall thumbnail.
    """

    def encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    num_rows, width, channels = pixels.shape
    header = struct.pack(
        ">IIBBBBB", width, height, 8, _PNG_COLOUR_TYPES[channels], 0, 0, 0
    )
    scanlines = np.insert(pixels.reshape(num_rows, -1), 0, 0, axis=1)
    compressor = zlib.compressobj()
    row_batches = (
        np.arange(top, min(top + 4096, height)) * num_rows // height
        for top in range(0, height, 4096)
    )
    compressed = (
        b"".join(
            compressor.compress(scanlines[batch].tobytes()) for batch in row_batches
        )
        + compressor.flush()
    )
    return (
        PNG_SIGNATURE
        + encode_chunk(b"IHDR", header)
        + encode_chunk(b"IDAT", compressed)
        + encode_chunk(b"IEND", b"")
    )
