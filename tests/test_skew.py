"""Data skew tests: one hot key holds a third of the rows and must be split across tasks without changing results."""

import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from mealmill.operators import ordering
from mealmill.operators.skew import (
    skew_join,
    materialize_with_join_hint,
    top_k_per_group,
)
from mealmill.session import settings
from tests.support import values

pytestmark = pytest.mark.usefixtures("as_on_cluster")

HOT_KEY = 7


@pytest.fixture
def rows():
    rng = random.Random(4)
    return [
        (HOT_KEY if i % 3 == 0 else rng.randrange(60), i, float(rng.randint(-40, 400)))
        for i in range(3000)
    ]


@pytest.fixture
def frame(spark, rows):
    return spark.createDataFrame(rows, "key int, id int, value double")


@pytest.fixture
def groups(rows):
    return {
        key: [row for row in rows if row[0] == key] for key in {row[0] for row in rows}
    }


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, frame):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
    }
    max_df = frame.groupBy("key").agg(F.max("value").alias("top"))
    gap = F.sum(col("top") - col("value")).alias("gap")
    with settings(spark, skew_conf):
        skew_join_df = skew_join(frame, max_df, "key").groupBy("key").agg(gap)
        plain_join_df = frame.join(max_df, "key", "left").groupBy("key").agg(gap)
        assert "skew=true" in get_executed_plan(skew_join_df)
        assert "skew=true" not in get_executed_plan(plain_join_df)
        assert values(skew_join_df, "key", "gap") == values(plain_join_df, "key", "gap")


def test_skew_join_matches_int_and_bigint_keys(spark, frame):
    assert skew_join(frame, spark.range(60).toDF("key"), "key", "inner").count() == 3000


def test_materialized_table_is_broadcast_only_within_threshold(spark, frame):
    for threshold, strategy in (
        ("10MB", "BroadcastHashJoin"),
        ("100", "SortMergeJoin"),
    ):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            assert strategy in get_executed_plan(
                frame.join(materialize_with_join_hint(frame.select("id")), "id")
            )


def test_top_k_per_group_applies_limit_before_shuffle(frame):
    assert "3, Partial" in get_executed_plan(
        top_k_per_group(frame, ["key"], ["value"], 3)
    )


def test_hot_key_is_split_across_range_slices(frame):
    sliced_df = ordering.with_range_slice(frame, ["key", "id"])
    assert (
        max(values(sliced_df.groupBy(ordering.SLICE_COLUMN).count(), "count"))
        < 3000 / 5
    )


def test_with_row_numbers(frame, groups):
    expected = [
        (row[1], i, len(group))
        for group in groups.values()
        for i, row in enumerate(reversed(group), 1)
    ]
    numbered_df = ordering.with_row_numbers(frame, ["key"], [desc("id")])
    assert values(numbered_df, "id", "seq_no", "group_size") == sorted(expected)


@pytest.mark.parametrize(
    "operator, step",
    [(ordering.running_sum, float.__add__), (ordering.running_min, min)],
)
def test_running_aggregates(frame, groups, operator, step):
    expected = [
        (row[1], running)
        for group in groups.values()
        for row, running in zip(group, accumulate((row[2] for row in group), step))
    ]
    assert values(
        operator(frame, ["key"], ["id"], col("value")), "id", "running"
    ) == sorted(expected)


def test_compute_medians(frame, groups):
    expected = [
        (key, statistics.median(row[2] for row in group), len(group))
        for key, group in groups.items()
    ]
    assert values(
        ordering.compute_medians(frame, ["key"], col("value")),
        "key",
        "median",
        "group_size",
    ) == sorted(expected)


def test_running_smallest_carries_forward_across_all_null_slices(spark, rows):
    items = [
        None if 500 < row_id < 2000 or row_id % 2 == 0 else value - row_id // 10
        for _, row_id, value in rows
    ]
    df = spark.createDataFrame(list(enumerate(items)), "id int, item double")
    expected = accumulate(
        items,
        lambda acc, item: acc if item is None else sorted([*acc, item])[:3],
        initial=[],
    )
    result_df = ordering.with_running_smallest(df, ["id"], "item", 3)
    assert values(result_df, "id", "smallest") == list(enumerate(list(expected)[1:]))
