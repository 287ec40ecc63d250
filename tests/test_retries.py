"""Tests for queueing retries of model calls that have no valid response yet."""

import json
from pathlib import Path

import pytest

from mealmill.plans.summaries.queries import queue_retries
from mealmill.sources import files
from tests.support import make_analysis, at, reply, values


def outbox(out_dir):
    parts = Path(out_dir).glob("retry_outbox/*")
    return [
        json.loads(line) for part in parts for line in part.read_bytes().splitlines()
    ]


def test_requests_are_built_serialized_and_sized_in_one_pass(
    spark, data, out_dir, monkeypatch
):
    export_calls = []
    original_export_text = files.export_text

    def spy_export_text(texts, *args, **kwargs):
        export_calls.append(
            (texts._jdf.queryExecution().analyzed().toString(), kwargs.get("size"))
        )
        original_export_text(texts, *args, **kwargs)

    monkeypatch.setattr(files, "export_text", spy_export_text)
    monkeypatch.setattr(files, "BYTES_PER_PART", 50_000)
    queued = queue_retries(
        spark,
        data(meal_history=[make_analysis(key, "crêpe") for key in range(300)]),
        out_dir,
    )

    ((plan, size),) = export_calls
    part_sizes = [part.stat().st_size for part in Path(out_dir).glob("retry_outbox/*")]
    line_breaks = 300 - len(part_sizes)
    assert "to_json" not in plan
    assert size == sum(part_sizes) - line_breaks
    assert max(part_sizes) < 70_000
    assert not [file for file in queued.inputFiles() if "retry_outbox" in file]
    assert (
        values(queued, "item_id")
        == values(outbox(out_dir), "item_id")
        == list(range(300))
    )


@pytest.mark.usefixtures("as_on_cluster")
def test_queues_edge_case_rows_and_clears_outbox_when_nothing_is_pending(
    spark, data, out_dir
):
    # The photo, replies and summary are synthetic.
    uploads = [
        {
            "upload_id": 1,
            "user_id": 1,
            "file_name": "a.png",
            "size_bytes": 1,
            "content": b"x",
        }
    ]
    replies = [
        reply(8, None, upload_id=1),
        reply(8, None, upload_id=1),
        reply(9, '{"name": "soup"}'),
    ]
    entries = [
        make_analysis(2, None, None),
        make_analysis(2, None, None),
        make_analysis(None, ""),
    ]
    profiles = [{"user_id": 1, "lang": ' "Ελληνικά"\n'}]
    data_dir = data(
        uploads=uploads, replies=replies, meal_history=entries, user_profiles=profiles
    )

    queued = queue_retries(spark, data_dir, out_dir)

    assert values(queued, *queued.columns) == [
        ("recognition", 1, 1, 1, at(), "no_json", profiles[0]["lang"]),
        ("summary", None, 1, 0, None, "unanswered", profiles[0]["lang"]),
        *[("summary", 2, None, 0, None, "unanswered", "English")] * 2,
    ]
    fields = [
        *queued.columns,
        "prompt",
        "diet",
        "reply_keys",
        "image_uri",
        "speech_code",
        "food_json",
    ]
    assert [list(request) for request in outbox(out_dir)] == [fields] * 4

    completed_data_dir = data(
        meal_history=entries[:1],
        summaries=[{"summary_id": 1, "analysis_id": 2, "summary_text": "Soup."}],
    )
    assert queue_retries(spark, completed_data_dir, out_dir).isEmpty()
    assert not outbox(out_dir)
