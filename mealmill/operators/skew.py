"""Skew-tolerant joins and rankings, for when one user or dish accounts for a large share of all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from mealmill.sources.scratch import materialize
from mealmill.sources.sizing import (
    MAX_BYTES_PER_TASK,
    get_parallelism,
    join_hint,
    size_in_bytes,
)

_ROUTE_COLUMN = "_route"


def skew_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup_df`` that has few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small at runtime, and otherwise splits hot keys
    across tasks. However, it only splits a join that has its own shuffles, not one that reuses the partitioning of an
    upstream ``groupBy`` or whose partitioning a downstream ``groupBy`` reuses. Adding a hash of the key as an extra
    join key prevents both.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    dtypes = dict(df.dtypes)
    key_hash = F.hash(*[col(key).try_cast(dtypes[key]) for key in join_keys])
    return (
        df.withColumn(_ROUTE_COLUMN, key_hash)
        .join(
            lookup_df.withColumn(_ROUTE_COLUMN, key_hash),
            [*join_keys, _ROUTE_COLUMN],
            how,
        )
        .drop(_ROUTE_COLUMN)
    )


def materialize_for_size_estimate(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame estimated to be too large to broadcast, so that the planner uses its actual size.

    Intended for small subsets of large tables. AQE also detects the size, but only after shuffling the other side.
    """
    return df if join_hint(df) == "broadcast" else materialize(df)


def with_join_hint(scan: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if it is small enough, and a sort-merge hint otherwise.

    Intended for joins with exploded rows, which Spark estimates at their pre-explode size and might broadcast.
    """
    return scan.hint(join_hint(scan))


def materialize_with_join_hint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and apply :func:`with_join_hint` based on its actual size."""
    return with_join_hint(materialize(df))


def repartition_small_scan(
    df: DataFrame, partition_key: str | None = None
) -> DataFrame:
    """Repartition a scan that is too small to be split across all cores, to parallelize expensive per-row work.

    Using a unique column as ``partition_key`` adds no shuffle if the rows were just joined or grouped on it.
    """
    if df.isStreaming or size_in_bytes(df) >= get_parallelism(df) * MAX_BYTES_PER_TASK:
        return df
    return (
        df.repartition(partition_key)
        if partition_key
        else df.repartition(get_parallelism(df))
    )


def top_k_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their row number in ``rank_no``.

    For ``k`` up to 1000, Spark also applies the limit before the shuffle, so tasks emit at most ``k`` rows per group.
    """
    window = Window.partitionBy(*group_keys).orderBy(*order_by)
    return df.withColumn("rank_no", row_number().over(window)).where(
        col("rank_no") <= k
    )
