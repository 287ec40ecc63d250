"""Parquet-backed result tables with atomic append, upsert and replace.

Every write goes to a new folder and becomes visible only once a manifest references it::

    <table>/commit=00000003-5f0c.../part-....parquet
    <table>/_manifests/00000003.json

An interrupted write therefore leaves the table unchanged, and a job can read the table it is writing. Files are never
overwritten, and a run deletes only folders that it created. Concurrent writers are not supported.
"""

import dataclasses
import json
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    desc,
    lit,
    row_number,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from mealmill.functions.dates import week_start
from mealmill.session import settings
from mealmill.sources.filesystem import (
    ManagedFolder,
    exists,
    matches,
    publish_text,
    read_text,
)

OPEN_FILES_PER_TASK = 10
UPSERTS_BETWEEN_COMPACTIONS = 32
VERSIONS_KEPT_READABLE = 32

_DELETED_COLUMN = "_deleted"


class _Manifest(NamedTuple):
    """Metadata for the table snapshot produced by a commit.

    Rows in ``upserts`` supersede same-key rows in earlier folders. ``batch_id`` is the last committed micro-batch.
    """

    version: int = -1
    batch_id: int | None = None
    version_before_batch: int = -1
    schema: dict | None = None
    key: Sequence[str] = ()
    inserts: Sequence[str] = ()
    upserts: Sequence[str] = ()

    def commits(self) -> set[str]:
        return {folder.partition("/")[0] for folder in (*self.inserts, *self.upserts)}


@dataclasses.dataclass(frozen=True)
class StoredTable:
    """A versioned table stored at ``path``. Readers need only the path.

    For writers, ``key`` lists the non-null primary key columns and ``partition_by`` the partition columns. Partition
    columns in ``computed`` are derived from other columns and hidden from readers. If the table receives upserts,
    partition values must be dates, integers or strings without special characters, and must never change for a key.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    computed: Mapping[str, Column] = dataclasses.field(default_factory=dict)
    batch_id: int | None = None
    _made: list[tuple[int, ManagedFolder]] = dataclasses.field(default_factory=list)

    def in_batch(self, batch_id: int) -> "StoredTable":
        """Return a view of the table scoped to one micro-batch, so that retrying the batch is idempotent.

        Reads return the snapshot before the batch. The batch's single write is skipped if it is already committed.
        """
        return dataclasses.replace(self, batch_id=batch_id)

    def exists(self) -> bool:
        return self._visible().version >= 0

    def read(
        self, where: Column | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot.

        ``where`` is pushed down to the scan, before superseded row versions are dropped. If it matches one version of
        a row, it must therefore match all later versions. ``near`` is a partition pruning hint: partitions that none
        of its rows map to may be skipped.
        """
        return self._rows(self._visible(), where, near)

    def _rows(
        self,
        manifest: _Manifest,
        where: Column | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        if manifest.schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        schema = StructType.fromJson(manifest.schema).add(_DELETED_COLUMN, "boolean")
        columns = schema.names[:-1]
        key_columns = list(manifest.key)

        def scan(folders: Sequence[str]) -> DataFrame:
            paths = [f"{self.path}/{folder}" for folder in folders]
            df = self.spark.read.load(paths, "parquet", schema, basePath=self.path)
            return df if where is None else df.where(where)

        def scan_inserts() -> DataFrame:
            df = scan(manifest.inserts)
            if near is None or not set(self.partition_by) <= set(df.columns):
                return df
            return df.where(self._partition_name().isin(self._partitions_of(near)))

        if not manifest.upserts:
            return scan_inserts().select(columns)
        changes = latest = scan(manifest.upserts)
        if len(manifest.upserts) > 1:
            dedup_window = Window.partitionBy(*key_columns).orderBy(desc("commit"))
            latest = changes.withColumn("_age", row_number().over(dedup_window)).where(
                "_age = 1"
            )
        df = latest.where(~col(_DELETED_COLUMN)).select(columns)
        if manifest.inserts:
            df = df.unionByName(
                scan_inserts().join(changes, key_columns, "left_anti").select(columns)
            )
        return df

    def read_or_empty(
        self,
        schema: StructType | str,
        where: Column | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame with ``schema`` if the table does not exist yet."""
        return (
            self.read(where, near)
            if self.exists()
            else self.spark.createDataFrame([], schema).limit(0)
        )

    def unseen(self, df: DataFrame, where: Column | None = None) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table. ``where`` limits the stored rows checked."""
        return (
            df.join(self.read(where), list(self.key), "left_anti")
            if self.exists()
            else df
        )

    def folders(self) -> list[str]:
        """List the data folders of the current snapshot."""
        manifest = self._visible()
        return [
            f"{self.path}/{folder}" for folder in (*manifest.inserts, *manifest.upserts)
        ]

    def superseded_folders(self) -> list[str]:
        """List commit folders not in the latest manifest. Their owner can delete them while no job uses the table."""
        in_use = self._latest().commits()
        return [
            f"{self.path}/{name}"
            for name in matches(self.spark, self.path, "commit=*")
            if name not in in_use
        ]

    def start_from(self, source_df: DataFrame) -> None:
        """Initialize the table from the scan ``source_df`` if it does not exist.

        If each task covers only a few partitions, as in a chronological archive, concurrent writers avoid a shuffle
        and a sort. Otherwise the rows are rebalanced first to avoid producing many small files.
        """
        if self.exists():
            return
        if not self.partition_by or self._is_scattered(source_df):
            return self.append(source_df)
        # Spark falls back to a sort-based write as soon as a task has this many files open.
        with settings(
            self.spark,
            {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES_PER_TASK + 1)},
        ):
            self.replace(source_df)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``, without shuffling it."""
        self._commit(
            df.withColumns(self.computed),
            self._latest()._replace(inserts=(), upserts=()),
            "inserts",
        )

    def append(self, df: DataFrame) -> None:
        """Append rows. Their keys must never have existed in the table."""
        self._commit(self._gathered(df), self._latest(), "inserts")

    def upsert(self, df: DataFrame, delete_when: Column | None = None) -> None:
        """Upsert ``df``, which must have one row per key. Rows matching ``delete_when`` delete their key instead.

        Changes are written to a single unpartitioned folder and merged into their partitions by the next compaction.
        """
        if len(self._visible().upserts) >= UPSERTS_BETWEEN_COMPACTIONS:
            dataclasses.replace(self, batch_id=None).compact()
        changes = df.withColumn(
            _DELETED_COLUMN, lit(False) if delete_when is None else delete_when
        )
        self._commit(changes, self._latest(), "upserts")

    def compact(self) -> None:
        """Merge pending upserts, rewriting only the affected partitions.

        A table with no partitions or no upserts is rewritten into a single folder.
        """
        latest = self._latest()
        if not (self.partition_by and latest.upserts):
            return self.replace(self._gathered(self.read()))
        reader = self.spark.read.schema(StructType.fromJson(latest.schema))
        affected = self._partitions_of(
            reader.parquet(*[f"{self.path}/{folder}" for folder in latest.upserts])
        )
        pattern = "/".join(f"{name}=*" for name in self.partition_by)
        partitions = [folder for folder in latest.inserts if "/" in folder]
        for commit_folder in set(latest.inserts) - set(partitions):
            partitions += matches(self.spark, self.path, f"{commit_folder}/{pattern}")
        unaffected = [
            folder for folder in partitions if folder.partition("/")[2] not in affected
        ]
        merged = self._rows(
            latest._replace(inserts=sorted(set(partitions) - set(unaffected)))
        )
        self._commit(
            self._gathered(merged),
            latest._replace(inserts=unaffected, upserts=()),
            "inserts",
        )

    def expire(self) -> None:
        """Delete this instance's commits that none of the last ``VERSIONS_KEPT_READABLE`` versions reference."""
        cutoff_version = (
            self._made[-1][0] - VERSIONS_KEPT_READABLE if self._made else -1
        )
        if cutoff_version >= 0:
            in_use = self._load(cutoff_version).commits()
            for version, folder in list(self._made):
                if version <= cutoff_version and folder.name not in in_use:
                    folder.remove()
                    self._made.remove((version, folder))

    def _partition_name(self) -> Column:
        segments = [
            concat(lit(f"{name}="), col(name).cast("string"))
            for name in self.partition_by
        ]
        return concat_ws("/", *segments)

    def _partitions_of(self, df: DataFrame) -> list[str]:
        return [
            name
            for (name,) in df.withColumns(self.computed)
            .select(self._partition_name())
            .distinct()
            .collect()
        ]

    def _is_scattered(self, source_df: DataFrame) -> bool:
        """Return whether any scan task would write to more than ``OPEN_FILES_PER_TASK`` partitions."""
        targets = source_df.withColumns(self.computed).select(
            spark_partition_id().alias("_task"), *self.partition_by
        )
        return (
            not targets.distinct()
            .groupBy("_task")
            .count()
            .where(col("count") > OPEN_FILES_PER_TASK)
            .isEmpty()
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition to limit the file count while still splitting partitions too large for one task."""
        return (
            df.withColumns(self.computed).hint("rebalance", *self.partition_by)
            if self.partition_by
            else df
        )

    def _commit(self, df: DataFrame, base: _Manifest, field_name: str) -> None:
        """Write ``df`` to a new folder and publish the next version of ``base`` with it added to ``field_name``."""
        if self._is_own(base):
            return
        version = base.version + 1
        folder = ManagedFolder(self.spark, self.path, f"commit={version:08d}")
        df.write.partitionBy(
            *(self.partition_by if field_name == "inserts" else ())
        ).parquet(folder.path, "append")
        manifest = base._replace(
            version=version,
            schema=df.drop(_DELETED_COLUMN, *self.computed).schema.jsonValue(),
            key=self.key,
            **{field_name: [*getattr(base, field_name), folder.name]},
        )
        if self.batch_id is not None:
            manifest = manifest._replace(
                batch_id=self.batch_id, version_before_batch=base.version
            )
        publish_text(
            self.spark, self._manifest_file(version), json.dumps(manifest._asdict())
        )
        self._made.append((version, folder))

    def _manifest_file(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:08d}.json"

    def _load(self, version: int) -> _Manifest:
        if version < 0:
            return _Manifest()
        return _Manifest(
            **json.loads(read_text(self.spark, self._manifest_file(version)))
        )

    def _latest(self) -> _Manifest:
        """Load the latest manifest. Versions are contiguous, so an exponential search finds it in a few lookups."""

        def is_missing(version: int) -> bool:
            return not exists(self.spark, self._manifest_file(version))

        bound = 1
        while not is_missing(bound - 1):
            bound *= 2
        return self._load(
            bisect_left(range(bound - 1), True, lo=bound // 2, key=is_missing) - 1
        )

    def _visible(self) -> _Manifest:
        latest = self._latest()
        return (
            self._load(latest.version_before_batch) if self._is_own(latest) else latest
        )

    def _is_own(self, manifest: _Manifest) -> bool:
        return self.batch_id is not None and manifest.batch_id == self.batch_id


def history_table(spark: SparkSession, out_dir: str) -> StoredTable:
    """Return the analysis history table, with the layout shared by the ingest, streaming and backfill jobs."""
    return StoredTable(
        spark,
        f"{out_dir}/history",
        ["analysis_id"],
        ["origin", "week"],
        {"week": week_start()},
    )


def lower_bound_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate that lets a scan skip files below the minimum of ``column`` in ``df``, such as older ids."""
    return col(column) >= df.agg(F.min(column)).scalar()
