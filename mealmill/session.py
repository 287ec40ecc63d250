"""Spark session settings."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark tracks only the average shuffle block size, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Micro-batches and iterations repeat plans. A shared class loader and a larger codegen cache avoid recompilation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of each Column costs more than constructing it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(app_name: str = "mealmill") -> SparkSession:
    """Return a session for running jobs. Cluster job sizing is left to ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Apply session settings for the duration of the block."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def default_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Like :func:`settings`, but only for keys that are not already set on the session."""
    return settings(
        spark,
        {
            name: value
            for name, value in values.items()
            if spark.conf.get(name, None) is None
        },
    )
