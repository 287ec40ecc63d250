"""Intermediate results, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from mealmill.session import is_local
from mealmill.sources.filesystem import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], ManagedFolder] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
    )


def _get_application_folder(spark: SparkSession) -> str:
    shared_folder = _get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_folder)
    if key not in _application_folders:
        _application_folders[key] = ManagedFolder(spark, shared_folder)
        _application_folders[key].remove_at_exit()
    return _application_folders[key].path


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path, cleaned up when the application or the enclosing :func:`scratch_scope` exits."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, so they do not accumulate in long-running applications."""
    folder = ManagedFolder(spark, _get_application_folder(spark))
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return the job's output folder: ``out_dir`` if given, otherwise a scratch folder for a trial run."""
    return str(out_dir) if out_dir else scratch_path(spark, "output")


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Eagerly write ``df`` to Parquet and return a scan of the result.

    This truncates the lineage like a checkpoint. It also enables downstream column pruning and replaces the
    optimizer's size estimate with the actual size.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "step")
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
