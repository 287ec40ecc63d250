"""Tests for stored tables, JSON exports and scratch space."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, left, lit

from mealmill.operators.history import to_history_rows
from mealmill.sources import stored
from mealmill.sources.files import export_json
from mealmill.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_path,
    scratch_scope,
)
from mealmill.sources.stored import StoredTable, history_table
from mealmill.sources.tables import read_table
from tests.support import Stopped, make_analysis, assert_same_rows, at, values


@pytest.fixture
def rows(spark):
    return lambda **pairs: spark.createDataFrame(
        list(pairs.items()), "key string, value int"
    ).coalesce(1)


@pytest.fixture
def kept(spark, out_dir):
    return StoredTable(spark, out_dir, ["key"])


def content(table):
    pairs = values(
        StoredTable(table.spark, table.path, batch_id=table.batch_id).read(),
        "key",
        "value",
    )
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def test_append_upsert_delete_and_replace(kept, rows):
    kept.start_from(rows(a=1, b=1))
    kept.start_from(rows(ignored=1))
    kept.append(kept.unseen(rows(a=9, c=1)))
    kept.upsert(rows(a=2, c=0, d=2), delete_when=col("value") == 0)
    assert content(kept) == {"a": 2, "b": 1, "d": 2}
    kept.upsert(rows(a=3, c=3))
    assert content(kept) == {"a": 3, "b": 1, "c": 3, "d": 2}
    kept.replace(kept.read().where("value = 3"))
    assert content(kept) == {"a": 3, "c": 3}
    assert len(kept.folders()) == 1


@pytest.mark.parametrize("weeks, is_shuffled", [(0, False), (3, False), (40, True)])
def test_initial_load_shuffles_only_for_many_partitions(
    spark, data, out_dir, written_plans, weeks, is_shuffled
):
    entries = [make_analysis(i, ts=at(weeks=i % weeks)) for i in range(3 * weeks)]
    edge_cases = [make_analysis(None, None, ts=None), entries[0]] if entries else []
    archive_df = to_history_rows(
        read_table(spark, data(meal_history=entries + edge_cases), "meal_history"),
        "archive",
    )
    table = history_table(spark, out_dir)
    original_conf = spark.conf.getAll

    table.start_from(archive_df)

    assert ["Exchange" in plan for plan in written_plans] == [is_shuffled]
    assert_same_rows(table.read(), archive_df)
    assert len(
        list(Path(out_dir).glob("history/*/origin=archive/week=*/*.parquet"))
    ) == weeks + bool(edge_cases)
    assert spark.conf.getAll == original_conf


def test_uncommitted_write_is_not_visible(kept, rows, stop_before_write):
    stop_before_write(1)
    with pytest.raises(Stopped):
        kept.append(rows(a=1))
    with pytest.raises(FileNotFoundError):
        kept.read()
    kept.append(rows(a=2))
    assert content(kept) == {"a": 2}


def test_batch_replay_reads_same_snapshot_and_is_idempotent_across_compaction(
    kept, rows, monkeypatch
):
    monkeypatch.setattr(stored, "UPSERTS_BETWEEN_COMPACTIONS", 2)
    kept.replace(rows(counter=0))
    for batch_id in (0, 0, 1, 1, 2, 2, 3):
        batch_view = kept.in_batch(batch_id)
        batch_view.upsert(batch_view.read().withColumn("value", col("value") + 1))
        assert content(batch_view) == {"counter": batch_id}
    assert content(kept) == {"counter": 4}
    assert len(kept.folders()) == 3


def test_batch_is_not_reapplied_when_table_is_compacted_before_stream_resumes(
    kept, rows
):
    kept.in_batch(0).append(rows(a=1))
    kept.compact()
    kept.in_batch(0).append(rows(a=1))
    assert content(kept) == {"a": 1}


def test_compaction_skips_untouched_partitions_and_expire_keeps_previous_run_commits(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(stored, "VERSIONS_KEPT_READABLE", 2)

    def open_table():
        return StoredTable(
            spark, out_dir, ["key"], ["initial"], {"initial": left("key", lit(1))}
        )

    def make_row(key, value):
        return spark.sql("SELECT ? AS key, ? AS value", [key, value])

    open_table().append(
        make_row("a1", 0)
        .union(make_row("b1", 0))
        .union(make_row("b2", 0))
        .union(make_row("c1", 0))
    )
    open_table().upsert(make_row("c1", 0), delete_when=lit(True))
    previous_commits = set(Path(out_dir).glob("commit=*"))
    table = open_table()
    for value in range(stored.UPSERTS_BETWEEN_COMPACTIONS + 3):
        table.upsert(make_row("b1", value))
        table.expire()

    assert content(table) == {"a1": 0, "b1": value, "b2": 0}
    (untouched_partition,) = Path(out_dir).glob("*/initial=a")
    assert (
        untouched_partition.parent in previous_commits
        and str(untouched_partition) in table.folders()
    )
    assert values(table.read(near=make_row("b9", 0)), "key") == ["b1", "b2"]
    assert set(map(Path, table.superseded_folders())) == previous_commits - {
        untouched_partition.parent
    }


def test_smaller_export_fully_overwrites_previous_export(spark, out_dir):
    export_json(spark.range(100), out_dir, parts=5)
    assert values(export_json(spark.range(2), out_dir, parts=1), "id") == [0, 1]
    assert export_json(spark.range(0), out_dir, parts=1).isEmpty()


def test_export_file_count_scales_with_data_size(spark, out_dir, monkeypatch):
    monkeypatch.setattr("mealmill.sources.files.BYTES_PER_PART", 50_000, raising=False)
    for num_rows in (1000, 4000):
        exported_df = export_json(
            spark.range(num_rows).withColumn("note", lit("é" * 100)), out_dir, parts=1
        )
        assert values(exported_df, "id") == list(range(num_rows))
        assert (
            max(part_file.stat().st_size for part_file in Path(out_dir).iterdir())
            < 70_000
        )


def test_scratch_scope_removes_only_its_own_intermediate_results(spark, rows):
    unscoped_df = materialize(rows(a=1))
    with scratch_scope(spark):
        (scoped_path,) = [
            Path(urlparse(uri).path) for uri in materialize(rows(b=1)).inputFiles()
        ]
        assert scoped_path.exists()
    assert not scoped_path.exists()
    assert values(unscoped_df, "key") == ["a"]


def test_scratch_path_raises_on_cluster_without_shared_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_path(fake_spark, "step")
