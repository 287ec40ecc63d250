"""Test that streaming jobs converge to the batch result regardless of arrival order and restarts."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from mealmill.plans.definitions import build_sql_definition
from mealmill.plans.live import queries
from mealmill.plans.replies.queries import append_history
from mealmill.sources import stored
from mealmill.sources.tables import SCHEMAS
from mealmill.streaming import context
from tests.support import (
    make_action,
    make_arrow_table,
    assert_same_rows,
    at,
    entry,
    reply,
    run_sql,
    sample_dir,
    read_sample_rows,
    values,
)

# Job name -> (input feeds, write number to fail at). Each job fails before the last write of its second micro-batch.
JOBS = {
    "stream_history": (["replies"], 6),
    "stream_reply_health": (["replies"], 2),
    "stream_upload_answers": (["uploads", "replies"], 4),
    "stream_budget": (["calorie_log"], 2),
    "stream_budget_alerts": (["calorie_log"], 4),
    "stream_live_log": (["calorie_log", "user_actions"], 4),
    "stream_favorite_counts": (["user_actions"], 4),
    "stream_sessions": (["user_actions"], 2),
}


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def deliver(inbox):
    """Return a function that writes one Parquet file to each given feed's input directory."""

    def write_feeds(**feeds):
        for name, rows in feeds.items():
            feed_dir = inbox / name
            feed_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(name, rows),
                feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet",
            )

    return write_feeds


@pytest.fixture
def catch_up(spark, data, out_dir, inbox, deliver):
    """Return a function that writes new input rows, resumes a streaming job and returns its output table."""
    data_dir = data()

    def run_job(job, max_lateness=None, **feeds):
        deliver(**feeds)
        return job(
            spark, data_dir, out_dir, inbox=str(inbox), max_lateness=max_lateness
        )

    return run_job


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_with_out_of_order_rows_duplicates_restart_and_compaction(
    spark, data, out_dir, inbox, deliver, stop_before_write, monkeypatch, name
):
    feeds, write_no = JOBS[name]
    tables = {table: read_sample_rows("sf0.001", table) for table in SCHEMAS}
    rng = random.Random(14)
    for feed in feeds:
        rows = tables[feed] + ([] if feed == "uploads" else tables[feed][::4])
        rng.shuffle(rows)
        for file_index in range(3):
            deliver(**{feed: rows[file_index::3]})
    data_dir = data(**tables)
    job = getattr(queries, name)

    stop_before_write(write_no)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job(spark, data_dir, out_dir, inbox=str(inbox), files_per_batch=1)

    monkeypatch.setattr(stored, "UPSERTS_BETWEEN_COMPACTIONS", 1)
    monkeypatch.setattr(context, "KEY_BUCKETS", 4)
    resumed_df = job(spark, data_dir, out_dir, inbox=str(inbox), files_per_batch=1)
    assert_same_rows(resumed_df, run_sql(build_sql_definition(name), data_dir))


@pytest.mark.parametrize("name", JOBS)
def test_watermark_has_no_effect_without_late_rows(spark, inbox, deliver, name):
    data_dir = sample_dir("sf0.001")
    deliver(**{feed: read_sample_rows("sf0.001", feed) for feed in JOBS[name][0]})
    result_df = getattr(queries, name)(
        spark, data_dir, inbox=str(inbox), max_lateness="7 days"
    )
    assert_same_rows(result_df, run_sql(build_sql_definition(name), data_dir))


def test_replay_ingests_rows_added_since_previous_run(spark, data, out_dir):
    for log in (
        [entry(1, 1.0)],
        [entry(1, 1.0), entry(2, 2.0)],
        [entry(2, 2.0), entry(1, 1.0)],
    ):
        assert values(
            queries.stream_budget(spark, data(calorie_log=log), out_dir), "entries"
        ) == [len(log)]


def test_stream_after_batch_ingest_creates_no_duplicates(spark, data, out_dir):
    # The replies are synthetic test data.
    replies = [
        reply(1, '{"name": "soup"}'),
        reply(2, "No food here."),
        reply(3, '{"name": "rice"}'),
    ]
    append_history(spark, data(replies=replies[:2]), out_dir)
    assert values(
        queries.stream_history(spark, data(replies=replies), out_dir), "analysis_id"
    ) == [1, 3]
    assert values(
        stored.StoredTable(spark, f"{out_dir}/rejected_replies").read(), "analysis_id"
    ) == [2]


def test_max_lateness_requires_inbox(spark, data):
    with pytest.raises(ValueError, match="needs an inbox"):
        queries.stream_budget(spark, data(), max_lateness="7 days")


def test_late_action_merges_two_sessions(catch_up):
    times = [at(), at(minutes=60), at(minutes=90, microseconds=1)]
    initial_df = catch_up(
        queries.stream_sessions,
        user_actions=[make_action(n, None, ts=ts) for n, ts in enumerate(times)],
    )
    assert values(initial_df, "session_start") == times

    merged_df = catch_up(
        queries.stream_sessions,
        user_actions=[make_action(9, "quick_add", ts=at(minutes=30))],
    )
    assert values(merged_df, *merged_df.columns) == [
        (1, times[0], times[1], 3, 1),
        (1, times[2], times[2], 1, 0),
    ]


def test_late_entries_update_and_retract_alert(catch_up):
    def get_alerts_after(*entries):
        return values(
            catch_up(queries.stream_budget_alerts, calorie_log=entries),
            "entry_id",
            "running_total",
        )

    assert get_alerts_after(
        entry(1, 2000.0, ts=at(hours=8)), entry(2, 600.0, ts=at(hours=20))
    ) == [(2, 2600.0)]
    assert get_alerts_after(entry(3, 507.15, ts=at(hours=7))) == [(1, 2507.2)]
    assert get_alerts_after(entry(4, -1000.0, ts=at(hours=6))) == []


def test_clear_log_removes_entries_by_event_time_not_arrival_order(catch_up):
    def get_totals_after(entries, actions):
        return values(
            catch_up(
                queries.stream_live_log, calorie_log=entries, user_actions=actions
            ),
            "entries",
            "total",
        )

    assert get_totals_after(
        [entry(1, 1.0, ts=at(hours=5)), entry(2, 10.0, ts=at(hours=6))], []
    ) == [(2, 11.0)]
    assert get_totals_after([], [make_action(1, "clear_log", ts=at(hours=5))]) == [
        (1, 10.0)
    ]
    late_entries = [entry(3, 100.0, ts=at(hours=4)), entry(4, None, ts=at(hours=7))]
    assert get_totals_after(
        late_entries, [make_action(2, "clear_log", ts=at(hours=1))]
    ) == [(2, 10.0)]


@pytest.mark.parametrize("max_lateness", [None, "7 days"])
def test_reply_arriving_before_its_upload_is_matched(catch_up, max_lateness):
    times = [
        at(minutes=7, microseconds=-1),
        at(minutes=17),
        at(minutes=7),
        at(minutes=17, microseconds=1),
    ]
    early_replies = [reply(n, None, upload_id=1, ts=ts) for n, ts in enumerate(times)]
    catch_up(
        queries.stream_upload_answers, max_lateness, uploads=[], replies=early_replies
    )

    uploads = [{"upload_id": n, "user_id": 1, "ts": at(minutes=7)} for n in (1, 2)]
    answers_df = catch_up(
        queries.stream_upload_answers,
        max_lateness,
        uploads=uploads,
        replies=early_replies,
    )
    assert values(answers_df, *answers_df.columns) == [
        (1, 1, 2, 2, 0),
        (2, 1, 0, None, None),
    ]


@pytest.mark.parametrize(
    "max_lateness, totals", [(None, [1.0, 2.0, 3.0]), ("7 days", [1.0, 2.0])]
)
def test_late_rows_are_dropped_only_beyond_configured_max_lateness(
    catch_up, max_lateness, totals
):
    catch_up(
        queries.stream_budget,
        max_lateness,
        calorie_log=[entry(1, 1.0, ts=at(days=400))],
    )
    late_entries = [entry(2, 2.0, ts=at(days=395)), entry(3, 3.0)]
    assert (
        values(
            catch_up(queries.stream_budget, max_lateness, calorie_log=late_entries),
            "total",
        )
        == totals
    )


def test_rows_are_counted_or_quarantined_exactly_once_after_restart(
    spark, catch_up, out_dir, stop_before_write
):
    catch_up(
        queries.stream_budget, "7 days", calorie_log=[entry(1, 1.0, ts=at(days=10))]
    )
    late_entries = [entry(2, 2.0), entry(3, 3.0, ts=at(days=3))]
    on_time_entry = entry(4, 4.0, ts=at(days=3, microseconds=1))

    stop_before_write(2)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        catch_up(
            queries.stream_budget, "7 days", calorie_log=[*late_entries, on_time_entry]
        )

    assert values(catch_up(queries.stream_budget, "7 days"), "total") == [1.0, 4.0]
    quarantined_df = stored.StoredTable(spark, f"{out_dir}/late_calorie_log").read()
    assert_same_rows(quarantined_df, make_arrow_table("calorie_log", late_entries))


def test_row_accepted_while_watermark_lags_is_not_quarantined(
    spark, data, out_dir, inbox, deliver
):
    for i, day in enumerate([100, 1, 2]):
        deliver(user_actions=[make_action(i, "open", ts=at(days=day))])
        os.utime(inbox / "user_actions" / f"{i}.parquet", (i + 1, i + 1))
    options = {"inbox": str(inbox), "files_per_batch": 1, "max_lateness": "7 days"}
    sessions_df = queries.stream_sessions(spark, data(), out_dir, **options)
    assert values(sessions_df, "session_start") == [at(days=1), at(days=100)]
    assert values(
        stored.StoredTable(spark, f"{out_dir}/late_user_actions").read(), "ts"
    ) == [at(days=2)]
