"""Tests for jobs that call external models, using stub models and synthetic responses."""

import json
from uuid import uuid4

import pytest

from mealmill.operators.replies import parse_replies
from mealmill.plans.photos.queries import recognize_dishes
from mealmill.plans.summaries import queries
from mealmill.sources import stored
from mealmill.sources.stored import StoredTable
from mealmill.sources.tables import read_table
from tests.support import Stopped, make_analysis, at, index_by_key, values


@pytest.fixture
def photos(data):
    uploads = [
        {
            "upload_id": i,
            "user_id": 1,
            "file_name": "a.png",
            "size_bytes": 1,
            "content": str(i).encode(),
        }
        for i in range(12)
    ]
    return data(uploads=uploads, user_profiles=[{"user_id": 1, "diet": "Paleo"}])


@pytest.fixture
def calls(tmp_path):
    """Return a directory for recording one file per model call, since models run in separate processes."""
    (tmp_path / "calls").mkdir()
    return tmp_path / "calls"


def read_called_ids(calls_dir):
    return sorted(int(file.read_bytes()) for file in calls_dir.iterdir())


def test_recognition_resumes_after_last_committed_batch(
    spark, photos, out_dir, calls, stop_before_write
):
    def stub_model(prompt, photo):
        return f"{photo.decode()} {'Paleo' in prompt}"

    def recording_model(prompt, photo):
        (calls / uuid4().hex).write_bytes(photo)
        return stub_model(prompt, photo)

    stop_before_write(2)
    with pytest.raises(Stopped):
        recognize_dishes(spark, photos, out_dir, model=stub_model, rows_per_commit=4)
    committed_ids = values(
        StoredTable(spark, f"{out_dir}/recognitions").read(), "upload_id"
    )

    replies = recognize_dishes(
        spark, photos, out_dir, model=recording_model, rows_per_commit=4
    )

    assert values(replies, "upload_id", "raw_text") == [
        (i, f"{i} True") for i in range(12)
    ]
    assert committed_ids and sorted(committed_ids + read_called_ids(calls)) == list(
        range(12)
    )


def test_later_batches_do_not_rewrite_earlier_replies(
    spark, photos, out_dir, monkeypatch
):
    monkeypatch.setattr(stored, "UPSERTS_BETWEEN_COMPACTIONS", 1)
    replies = recognize_dishes(
        spark, photos, out_dir, model=lambda prompt, photo: "soup", rows_per_commit=4
    )
    assert values(replies, "upload_id") == list(range(12))
    assert StoredTable(spark, f"{out_dir}/recognitions").superseded_folders() == []


def test_recognitions_can_be_ingested_as_replies(spark, photos):
    replies = recognize_dishes(
        spark, photos, model=lambda prompt, photo: '{"name": "soup"}', id_offset=100
    )
    assert (
        replies.drop("error_text").dtypes == read_table(spark, photos, "replies").dtypes
    )
    assert values(parse_replies(replies), "analysis_id", "name") == [
        (i + 100, "soup") for i in range(12)
    ]


def test_failures_are_retried_then_recorded_and_resolved_on_rerun(
    spark, photos, out_dir, calls
):
    def failing_model(prompt, photo):
        if photo == b"5":
            (calls / uuid4().hex).write_bytes(photo)
            raise TimeoutError("no answer")
        return "first run"

    replies = recognize_dishes(
        spark, photos, out_dir, model=failing_model, attempts=2, backoff_seconds=0
    )
    assert values(replies.where("raw_text IS NULL"), "upload_id", "error_text") == [
        (5, "TimeoutError: no answer")
    ]
    assert read_called_ids(calls) == [5, 5]

    replies = recognize_dishes(
        spark, photos, out_dir, model=lambda prompt, photo: "second run"
    )
    assert values(replies, "raw_text", "error_text") == [("first run", None)] * 11 + [
        ("second run", None)
    ]


def test_summary_requests_use_the_users_language(spark, data):
    meal = make_analysis(
        1,
        'Dal "50%"',
        nutrients={"fat": "2", "carbs": "3g"},
        nutrients_num={"fat": 2.0},
    )
    profiles = [{"user_id": 1, "lang": "Hindi"}, {"user_id": 2, "lang": "hindi"}]
    data_dir = data(
        meal_history=[meal, make_analysis(2, user_id=2), make_analysis(3, user_id=3)],
        user_profiles=profiles,
    )

    requests = index_by_key(queries.summary_requests(spark, data_dir), "analysis_id")
    summaries = queries.generate_summaries(spark, data_dir, model=str.upper)

    assert [requests[key]["speech_code"] for key in (1, 2, 3)] == ["hi", None, "en"]
    assert all(
        row["lang"] in row["prompt"] and row["food_json"] in row["prompt"]
        for row in requests.values()
    )
    assert json.loads(requests[1]["food_json"])["nutrients"] == dict(
        calories=None, protein=None, carbs="3g", fat=2
    )
    assert summaries.dtypes == read_table(spark, data_dir, "summaries").dtypes
    assert values(summaries, "analysis_id", "summary_text") == [
        (k, requests[k]["prompt"].upper()) for k in (1, 2, 3)
    ]


def test_speech_synthesis_uses_latest_summary_only_if_valid(spark, data, out_dir):
    attempts = [
        {"analysis_id": 1, "summary_text": "old"},
        {"analysis_id": 1, "summary_text": " new\n", "ts": at(hours=1)},
        {"analysis_id": 2, "summary_text": "fine"},
        {"analysis_id": 2, "summary_text": "cut", "error_text": ""},
        {"analysis_id": 3, "summary_text": "\u3000"},
        {"analysis_id": 4, "summary_text": "fine"},
        {"analysis_id": 5, "summary_text": "fine"},
    ]
    rows = [{"summary_id": i, **attempt} for i, attempt in enumerate(attempts)]
    tables = {
        "meal_history": [
            make_analysis(1),
            make_analysis(2),
            make_analysis(3),
            make_analysis(4, user_id=2),
        ],
        "user_profiles": [
            {"user_id": 1, "lang": "French"},
            {"user_id": 2, "lang": "Latin"},
        ],
    }

    def stub_tts_model(text, speech_code):
        return f"{speech_code}:{text}".encode()

    queries.synthesize_speech(
        spark, data(summaries=rows[:1], **tables), out_dir, model=stub_tts_model
    )
    speech = queries.synthesize_speech(
        spark, data(summaries=rows, **tables), out_dir, model=stub_tts_model
    )

    assert values(speech, "analysis_id", "audio", "error_text") == [
        (1, b"fr:new", None),
        (2, None, "summary_failed"),
        (3, None, "summary_empty"),
        (4, None, "unsupported_language"),
        (5, None, "unknown_analysis"),
    ]
