"""Tests for photo uploads. The files are synthetic, and many are intentionally corrupt."""

import hashlib
import struct
import zlib
from pathlib import Path

import numpy as np

from mealmill.operators.photos import MAX_UPLOAD_BYTES, PNG_SIGNATURE, inspect_images
from mealmill.operators.thumbnails import with_thumbnails
from mealmill.plans.photos import queries
from mealmill.sources.stored import StoredTable
from mealmill.vocabulary import ANALYSIS_FIELDS, NUTRIENTS
from tests.support import make_analysis, index_by_key, reply, sample_dir, values


def make_upload(
    upload_id, file_name="a.jpg", content=b"bytes", size_bytes=1, user_id=1
):
    return dict(
        upload_id=upload_id,
        user_id=user_id,
        file_name=file_name,
        content=content,
        size_bytes=size_bytes,
    )


def make_jpeg_segment(marker: int, payload: bytes) -> bytes:
    return struct.pack(">BBH", 0xFF, marker, len(payload) + 2) + payload


def make_jpeg_frame(width: int, height: int, marker: int = 0xC0) -> bytes:
    return make_jpeg_segment(
        marker, struct.pack(">BHH", 8, height, width) + b"\x01\x01\x11\x00"
    )


def png(width: int, height: int, rgb_rows: list[bytes]) -> bytes:
    header = b"IHDR" + struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    pixels = b"IDAT" + zlib.compress(b"".join(b"\x00" + row for row in rgb_rows))
    chunks = [
        struct.pack(">I", len(c) - 4) + c + struct.pack(">I", zlib.crc32(c))
        for c in (header, pixels, b"IEND")
    ]
    return PNG_SIGNATURE + b"".join(chunks)


def test_scan_reads_user_folders_and_records_reject_reasons(
    spark, data, tmp_path, out_dir
):
    uploads = [
        make_upload(1, "_ごはん 1.JPEG", size_bytes=MAX_UPLOAD_BYTES),
        make_upload(2, ".png", user_id=2),
        make_upload(3, "a.jpg "),
        make_upload(4, "jpg"),
        make_upload(5, "a.jpg\n"),
        make_upload(6, size_bytes=MAX_UPLOAD_BYTES + 1),
        make_upload(7, content=b""),
        make_upload(8, content=None),
    ]
    for row in uploads[:-1]:
        user_dir = tmp_path / "photos" / str(row["user_id"])
        user_dir.mkdir(parents=True, exist_ok=True)
        (user_dir / str(row["upload_id"])).write_bytes(row["content"])
    unmatched_paths = ["1/1.jpg", "1/lunch.jpg", "2/1", "_notes"]
    for path in unmatched_paths:
        (tmp_path / "photos" / path).write_bytes(b"stray")
    manifest = data(uploads=[{**row, "content": None} for row in uploads])

    accepted = queries.scan_images(
        spark, manifest, out_dir, photo_dir=str(tmp_path / "photos")
    )

    digest = hashlib.sha256(b"bytes").hexdigest()
    assert values(accepted, *accepted.columns) == [
        (1, 1, "_ごはん 1.JPEG", "jpeg", 5, digest),
        (2, 2, ".png", "png", 5, digest),
    ]
    rejected = (
        StoredTable(spark, f"{out_dir}/images")
        .read()
        .where("status != 'accepted' AND content IS NULL")
    )
    reasons = ["wrong_type"] * 3 + ["too_large"] + ["no_content"] * 2
    assert values(rejected, "upload_id", "status") == [
        (None, "unknown_file")
    ] * 4 + list(enumerate(reasons, start=3))
    assert values(rejected.where("upload_id IS NULL"), "file_name") == unmatched_paths


def test_sync_reports_every_file_and_deduplicates_content(spark, tmp_path, out_dir):
    def sync(dir_name, files):
        for path, content in files.items():
            (tmp_path / dir_name / path).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / dir_name / path).write_bytes(content)
        synced = queries.sync_photo_folder(
            spark, "unused", out_dir, photo_dir=str(tmp_path / dir_name)
        )
        return values(synced, "user_id", "file_name", "status", "copies", "change_type")

    unchanged_files = {
        "1/_a%20:*.JPG": b"same",
        "2/.png": b"same",
        "2/empty.png": b"",
        "2/notes": b"same",
        "loose.png": b"x",
    }
    sync("monday", {**unchanged_files, "1/b.png": b"old", "1/gone.png": b"same"})
    files = {
        **unchanged_files,
        "1/b.png": b"new",
        "1/trip/huge.png": bytes(MAX_UPLOAD_BYTES + 1),
    }

    assert sync("tuesday", files) == [
        (None, "loose.png", "no_user", None, "unchanged"),
        (1, "_a%20:*.JPG", "accepted", 2, "unchanged"),
        (1, "b.png", "accepted", 1, "changed"),
        (1, "trip/huge.png", "too_large", None, "new"),
        (2, ".png", "accepted", 2, "unchanged"),
        (2, "empty.png", "empty", None, "unchanged"),
        (2, "notes", "bad_type", None, "unchanged"),
    ]
    assert values(
        StoredTable(spark, f"{out_dir}/photo_contents").read(), "content"
    ) == [b"new", b"old", b"same"]
    paths_before = set(Path(out_dir).rglob("*"))
    assert {row[-1] for row in sync("tuesday", {})} == {"unchanged"} and set(
        Path(out_dir).rglob("*")
    ) == paths_before


def test_dimensions_are_read_only_from_valid_image_header(table):
    soi_marker = b"\xff\xd8"
    cases = [
        (
            "a.JPG",
            soi_marker
            + make_jpeg_segment(0xE1, make_jpeg_frame(1, 1))
            + make_jpeg_segment(0xC4, bytes(9))
            + make_jpeg_frame(40, 30),
            ("jpeg", 40, 30, True),
        ),
        (
            "a.png",
            soi_marker + b"\xff\xff\x01" + make_jpeg_frame(65535, 2, marker=0xC2),
            ("jpeg", 65535, 2, False),
        ),
        ("a.jpeg", soi_marker + make_jpeg_frame(4, 3)[:9], ("jpeg", 4, 3, True)),
        ("a.jpeg", soi_marker + make_jpeg_frame(4, 3)[:8], ("jpeg", None, None, True)),
        (
            "a.jpeg",
            soi_marker + make_jpeg_segment(0xE0, b"") + b"junk" + make_jpeg_frame(4, 3),
            ("jpeg", None, None, True),
        ),
        (
            "a.jpeg",
            soi_marker + b"\xff\xe0\x00\x00" + make_jpeg_frame(4, 3),
            ("jpeg", None, None, True),
        ),
        ("a.png", png(2**32 - 1, 7, [])[:24], ("png", 2**32 - 1, 7, True)),
        ("a.png", png(9, 7, [])[:23], ("png", None, None, True)),
        ("a.other", b"GIF89a", ("other", None, None, False)),
        ("a.png", b"", ("other", None, None, False)),
        ("a", None, ("other", None, None, False)),
    ]
    inspected = inspect_images(
        table("uploads", [make_upload(i, *case[:2]) for i, case in enumerate(cases)])
    )
    assert values(inspected, *inspected.columns) == [
        (i, *case[2]) for i, case in enumerate(cases)
    ]


def test_thumbnails_preserve_aspect_ratio_and_colors_and_flag_invalid_files(
    spark, data, tmp_path
):
    red_blue_png = png(600, 200, [b"\xff\x00\x00" * 300 + b"\x00\x00\xff" * 300] * 200)
    contents = [
        red_blue_png,
        red_blue_png,
        red_blue_png[:60],
        b"no picture",
        png(50_000, 50_000, []),
        png(1, 90_000, []),
    ]
    uploads = [
        make_upload(i, content=content) for i, content in enumerate(contents)
    ] + [make_upload(9, "a.gif", red_blue_png)]

    thumbnails = index_by_key(
        queries.render_thumbnails(spark, data(uploads=uploads)), "upload_id"
    )

    statuses = [
        "rendered",
        "rendered",
        "undecodable",
        "not_an_image",
        "undecodable",
        "undecodable",
    ]
    assert values(thumbnails.values(), "upload_id", "status") == list(
        enumerate(statuses)
    )
    (tmp_path / "thumbnail.png").write_bytes(thumbnails[1]["thumbnail"])
    image = (
        spark.read.format("image").load(str(tmp_path / "thumbnail.png")).first().image
    )
    assert (
        (image.width, image.height)
        == (thumbnails[1]["width"], thumbnails[1]["height"])
        == (150, 50)
    )
    bgr_pixels = np.frombuffer(image.data, np.uint8).reshape(50, 150, 3)
    assert (bgr_pixels[:, :75] == [0, 0, 255]).all() and (
        bgr_pixels[:, 75:] == [255, 0, 0]
    ).all()


def test_duplicate_photos_are_rendered_once_and_share_a_thumbnail(
    spark, data, monkeypatch
):
    images = [png(4, height, [bytes(12)] * height) for height in (2, 4)]
    render_counts = []

    def spy_with_thumbnails(photos, width):
        render_counts.append(photos.count())
        return with_thumbnails(photos, width)

    monkeypatch.setattr(
        "mealmill.operators.thumbnails.with_thumbnails", spy_with_thumbnails
    )
    uploads = [make_upload(i, content=images[i % 2], user_id=i % 3) for i in range(20)]

    thumbnails = queries.render_thumbnails(spark, data(uploads=uploads))

    assert values(thumbnails, "upload_id", "user_id", "height") == [
        (i, i % 3, (75, 150)[i % 2]) for i in range(20)
    ]
    assert render_counts == [2]


def test_valid_photos_with_extreme_dimensions_are_rendered(spark, data):
    sizes = [(12_000, 9000), (1, 1), (3, 700), (9000, 2)]
    uploads = [
        make_upload(i, content=png(w, h, [b"\x10\x80\xf0" * w] * h))
        for i, (w, h) in enumerate(sizes)
    ]
    thumbnails = queries.render_thumbnails(spark, data(uploads=uploads))
    assert values(thumbnails, "upload_id", "height") == list(
        enumerate([113, 150, 35_000, 1])
    )


def test_gallery_joins_existing_and_new_entries_to_their_own_photos(spark, data):
    image = png(4, 2, [bytes(12)] * 2)
    uploads = [
        make_upload(1, content=image),
        make_upload(2, content=image[:40]),
        make_upload(3, content=image, user_id=2),
    ]
    upload_id_by_analysis = {1: 1, 3: 1, 4: 2, 5: 3, 6: None}
    replies = [
        reply(key, '{"name": "new"}', upload_id=upload_id)
        for key, upload_id in upload_id_by_analysis.items()
    ]
    data_dir = data(
        uploads=uploads,
        replies=replies * 2,
        meal_history=[make_analysis(1, "old"), make_analysis(2, "old")],
    )

    gallery = index_by_key(queries.history_gallery(spark, data_dir), "analysis_id")

    assert values(
        gallery.values(), "seq_no", "name", "upload_id", "width", "height"
    ) == [
        (1, "old", 1, 4, 2),
        (2, "old", None, None, None),
        (3, "new", 1, 4, 2),
        (4, "new", 2, 4, 2),
        (5, "new", None, None, None),
        (6, "new", None, None, None),
    ]
    assert [key for key in sorted(gallery) if gallery[key]["thumbnail"]] == [1, 3]
    assert struct.unpack_from(">II", gallery[1]["thumbnail"], 16) == (150, 75)


def test_sample_jpeg_and_png_thumbnails_preserve_aspect_ratio(spark):
    headers = index_by_key(
        queries.inspect_images(spark, sample_dir("sf0.001")), "upload_id"
    )
    thumbnails = index_by_key(
        queries.render_thumbnails(spark, sample_dir("sf0.001")), "upload_id"
    )
    rendered = {
        key: row for key, row in thumbnails.items() if row["status"] == "rendered"
    }
    assert len(rendered) > 0.8 * len(thumbnails)
    assert {headers[key]["image_format"] for key in rendered} == {"jpeg", "png"}
    for key, row in rendered.items():
        assert struct.unpack_from(">II", row["thumbnail"], 16) == (150, row["height"])
        assert (
            abs(row["height"] - 150 * headers[key]["height"] / headers[key]["width"])
            <= 0.5
        )


def test_outbox_is_partitioned_by_request_size_not_photo_size(
    spark, data, out_dir, monkeypatch
):
    monkeypatch.setattr("mealmill.sources.files.BYTES_PER_PART", 100_000, raising=False)

    requests = queries.analysis_requests(
        spark, data(uploads=[make_upload(key) for key in range(2000)]), out_dir
    )

    assert values(requests, "upload_id") == list(range(2000))
    assert (
        max(part.stat().st_size for part in Path(out_dir, "outbox").iterdir()) < 150_000
    )


def test_requests_include_user_settings_and_image_uri(spark, data, out_dir):
    uploads = [make_upload(1), make_upload(2, user_id=2), make_upload(3, "a.gif")]
    data_dir = data(
        uploads=uploads,
        user_profiles=[{"user_id": 1, "lang": "Klingon %s", "diet": "Keto"}],
    )

    queries.analysis_requests(spark, data_dir, out_dir)
    requests = index_by_key(
        queries.analysis_requests(spark, data_dir, out_dir), "upload_id"
    )

    assert values(requests.values(), "upload_id", "lang", "diet") == [
        (1, "Klingon %s", "Keto"),
        (2, "English", "None"),
    ]
    for row in requests.values():
        assert row["reply_keys"] == list(ANALYSIS_FIELDS)
        assert all(
            word in row["prompt"]
            for word in (row["lang"], row["diet"], "JSON", *ANALYSIS_FIELDS, *NUTRIENTS)
        )
    outbox = spark.read.json(f"{out_dir}/outbox")
    assert values(outbox, "image_uri") == [
        f"{data_dir}/uploads.parquet#upload_id={key}" for key in (1, 2)
    ]
