"""Row numbers, running totals and medians for groups of any size.

A window function sorts an entire group in one task. To avoid that, rows are first range-partitioned by sort order into
slices of similar size, so a large group spans many slices. Windows then run within each slice, and each group's
aggregate over earlier slices is joined in from a summary with one or two rows per slice.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    sort_array,
    spark_partition_id,
    when,
)

from mealmill.operators.skew import top_k_per_group
from mealmill.sources.scratch import materialize

SLICE_COLUMN = "_slice"

SortOrder = Sequence[Column | str]


def with_range_slice(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Add ``SLICE_COLUMN``, a range partition ID that is non-decreasing along ``order``.

    There are at most ``spark.sql.shuffle.partitions`` slices. Their boundaries are sampled, so the result is
    materialized: every downstream stage, including retries, must see the same slices.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn(SLICE_COLUMN, spark_partition_id())
    )


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value: Column,
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add ``running`` and ``overall``. ``combine`` merges earlier slices' aggregate (null if none) with the local one."""
    slices = with_range_slice(rows, [*keys, *order])
    group_window = Window.partitionBy(*keys)
    # Keep only groups that cross a slice boundary, which leaves at most two rows per slice.
    prefix_aggregates = (
        slices.groupBy(*keys, SLICE_COLUMN)
        .agg(aggregate(value).alias("_part"))
        .select(
            *keys,
            SLICE_COLUMN,
            aggregate("_part")
            .over(_cumulative_window(group_window.orderBy(SLICE_COLUMN), -1))
            .alias("_before"),
            aggregate("_part").over(group_window).alias("_overall"),
            count("*").over(group_window).alias("_slices"),
        )
        .where("_slices > 1")
    )
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN)
    local_running = aggregate(value).over(
        _cumulative_window(slice_window.orderBy(*order), Window.currentRow)
    )
    return slices.join(
        broadcast(prefix_aggregates), [*keys, SLICE_COLUMN], "left"
    ).select(
        *rows.columns,
        combine(col("_before"), local_running).alias("running"),
        coalesce("_overall", aggregate(value).over(slice_window)).alias("overall"),
    )


def running_sum(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, value: Column
) -> DataFrame:
    """Add ``running``, the group's cumulative sum through the current row, and ``overall``, the group total.

    ``keys`` must not be null, and ``order`` must be unique within each group.
    """
    return _running_aggregate(
        rows,
        keys,
        order,
        value,
        F.sum,
        lambda prefix, local: coalesce(prefix, lit(0)) + local,
    )


def running_min(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, value: Column
) -> DataFrame:
    """Add each group's ``running`` and ``overall`` minimum, with the same requirements as :func:`running_sum`."""
    return _running_aggregate(rows, keys, order, value, F.min, least)


def with_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add ``seq_no``, the 1-based row number within each group, and ``group_size``."""
    numbered = running_sum(rows, keys, order, lit(1))
    return numbered.withColumnsRenamed({"running": "seq_no", "overall": "group_size"})


def compute_medians(rows: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Compute each group's exact ``median`` and ``group_size``. ``value`` must not be null."""
    histogram = rows.groupBy(*keys, value.alias("value")).agg(
        count("*").alias("weight")
    )
    cumulative = running_sum(histogram, keys, ["value"], col("weight"))
    middle_values = cumulative.where(
        "2 * running >= overall AND 2 * (running - weight) <= overall"
    )
    return middle_values.groupBy(*keys).agg(
        (F.min("value") / 2 + F.max("value") / 2).alias("median"),
        F.max("overall").alias("group_size"),
    )


def with_running_smallest(
    rows: DataFrame, order: SortOrder, value_col: str, k: int
) -> DataFrame:
    """Add ``smallest``: the ``k`` smallest non-null values of ``value_col`` up to and including the current row."""
    slices = with_range_slice(rows, order)
    # At most k rows per slice reach the unpartitioned window.
    slice_top_k = top_k_per_group(
        slices.select(SLICE_COLUMN, value_col),
        [SLICE_COLUMN],
        [asc_nulls_last(value_col)],
        k,
    )
    global_window = Window.orderBy(SLICE_COLUMN, "rank_no")
    prefix_smallest = (
        _with_window_smallest(slice_top_k, global_window, value_col, k)
        .withColumn("_before", lag("smallest").over(global_window))
        .where("rank_no = 1")
        .select(SLICE_COLUMN, "_before")
    )
    local_smallest = _with_window_smallest(
        slices, Window.partitionBy(SLICE_COLUMN).orderBy(*order), value_col, k
    )
    merged = sort_array(concat("smallest", coalesce("_before", array())))
    return local_smallest.join(broadcast(prefix_smallest), SLICE_COLUMN).select(
        *rows.columns, F.slice(merged, 1, k).alias("smallest")
    )


def _with_window_smallest(
    rows: DataFrame, window: WindowSpec, value_col: str, k: int
) -> DataFrame:
    """Add ``smallest``, the running ``k`` smallest values over ``window``, using one running minimum per rank.

    Each pass compares a row's value with the preceding minimum and feeds the larger of the two into the next pass.
    """
    rank_cols = [f"_place_{rank}" for rank in range(k)]
    rows = rows.withColumn("_contender", col(value_col))
    for rank_col in rank_cols:
        rows = rows.withColumn(
            "_holder", F.min("_contender").over(_cumulative_window(window, -1))
        ).withColumns(
            {
                rank_col: least("_contender", "_holder"),
                "_contender": when(
                    isnotnull("_contender") & isnotnull("_holder"),
                    greatest("_contender", "_holder"),
                ),
            }
        )
    return rows.withColumn("smallest", array_compact(array(*rank_cols))).drop(
        "_contender", "_holder", *rank_cols
    )
