"""Choose task counts and join strategies based on scan size."""

from math import ceil

from pyspark.sql import DataFrame

MIN_BYTES_PER_TASK = 1 << 20
MAX_BYTES_PER_TASK = 128 << 20


def size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is the total size of its files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_parallelism(df: DataFrame) -> int:
    """Return the cluster's default parallelism."""
    return df.sparkSession.sparkContext.defaultParallelism


def task_count(scan: DataFrame, share: float = 1.0) -> int:
    """Return the task count for a fraction ``share`` of a scan: one per core, unless tasks would be too small or large."""
    return tasks_for_bytes(scan, size_in_bytes(scan) * share, MAX_BYTES_PER_TASK)


def tasks_for_bytes(df: DataFrame, total_bytes: float, max_bytes_per_task: int) -> int:
    """Like :func:`task_count`, but for a DataFrame whose size in bytes is already known."""
    return max(
        1,
        min(get_parallelism(df), ceil(total_bytes / MIN_BYTES_PER_TASK)),
        ceil(total_bytes / max_bytes_per_task),
    )


def join_hint(scan: DataFrame) -> str:
    """Return 'broadcast' if the scan size is within the session's auto-broadcast threshold, otherwise 'merge'."""
    threshold = (
        scan.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return "broadcast" if size_in_bytes(scan) <= threshold else "merge"
