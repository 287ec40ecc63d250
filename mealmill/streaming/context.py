"""Shared infrastructure for streaming jobs: sources, output tables and micro-batch execution."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    pmod,
    struct,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
)

from mealmill.session import SHUFFLE_PARTITIONS, default_settings, settings
from mealmill.sources.filesystem import read_text
from mealmill.sources.scratch import materialize, scratch_path, scratch_scope
from mealmill.sources.sizing import task_count
from mealmill.sources.stored import StoredTable
from mealmill.sources.tables import SCHEMAS, DataDirOverlay, read_table

KEY_BUCKETS = 256

# RocksDB keeps state on disk instead of the executor heap, changelog checkpointing uploads only each batch's changes,
# and disabling row count tracking avoids a read on every write.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Source, watermark and trigger options for a streaming job.

    Attributes:
        inbox: Landing directory for Parquet files, with one subdirectory per table. If unset, the archived table is
            replayed to rebuild the job's tables. Later runs replay only the rows added since.
        files_per_batch: Maximum number of inbox files read from each source per micro-batch.
        replay_batches: Number of micro-batches to split a replay into.
        max_lateness: Watermark delay, such as '7 days'. Older state is evicted and late rows are routed to the
            ``late_<feed>`` table. If unset, every row is processed and every id stays in state.
        interval: Processing-time trigger interval, such as '1 minute'. If unset, the job stops once it has caught up.
    """

    inbox: str | None = None
    files_per_batch: int = 1000
    replay_batches: int = 3
    max_lateness: str | None = None
    interval: str | None = None

    def __post_init__(self) -> None:
        if self.max_lateness and not self.inbox:
            raise ValueError(
                "max_lateness needs an inbox: the batches of a replay come in no particular order."
            )


@dataclass(frozen=True)
class StreamContext:
    """Context for one streaming job. ``out_dir`` holds its checkpoint and tables, so reusing it resumes the job."""

    spark: SparkSession
    data_dir: str
    out_dir: str
    options: StreamOptions = StreamOptions()
    _replayed: list[DataFrame] = field(default_factory=list, init=False)
    _watermarked: dict[str, DataFrame] = field(default_factory=dict, init=False)

    def fixed(self, name: str) -> DataFrame:
        """Read an input table as a static DataFrame, including any updates stored in ``out_dir``."""
        return read_table(self.spark, DataDirOverlay(self.data_dir, self.out_dir), name)

    def feed(self, name: str) -> DataFrame:
        """Read an input table as a stream."""
        if self.options.inbox:
            folder = f"{self.options.inbox}/{name}"
            files_per_batch = self.options.files_per_batch
        else:
            folder, files_per_batch = self._replay(name)
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(folder)

    def timely_feed(self, name: str) -> DataFrame:
        """Read an optionally watermarked :meth:`feed` to deduplicate by id and ``ts``. :meth:`run` saves late rows."""
        stream = self.feed(name)
        if not self.options.max_lateness:
            return stream
        self._watermarked[f"late_{name}"] = stream
        return stream.withWatermark("ts", self.options.max_lateness)

    def table(
        self, name: str, key: Sequence[str] = (), part: Column | None = None
    ) -> StoredTable:
        """Return an output table, partitioned by ``part`` so a batch reads and compacts only affected partitions."""
        computed = {} if part is None else {"part": part}
        return StoredTable(
            self.spark, f"{self.out_dir}/{name}", key, list(computed), computed
        )

    def run(
        self,
        stream: DataFrame,
        apply_batch: Callable[..., None],
        *tables: StoredTable,
        mode="append",
    ) -> None:
        """Call ``apply_batch(df, *tables)`` for every micro-batch. It may write to each table at most once."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                # Materializing the batch runs the stateful operators exactly once, even if a retried batch has nothing
                # left to commit. Reading it back in the main session re-enables adaptive query execution (AQE).
                path = scratch_path(self.spark, "batch")
                batch_df.write.parquet(path)
                df = self.spark.read.schema(batch_df.schema.toDDL()).parquet(path)
                apply_batch(
                    self._set_late_rows_aside(df, batch_id),
                    *[table.in_batch(batch_id) for table in tables],
                )
            for table in tables:
                table.expire()

        # Stateful operators silently drop late rows, so a copy of each input row bypasses them as a struct.
        for name, source in self._watermarked.items():
            stream = stream.unionByName(
                source.select(struct("*").alias(name)), allowMissingColumns=True
            )
        trigger = (
            {"processingTime": self.options.interval}
            if self.options.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with default_settings(self.spark, STATE_SETTINGS), settings(
            self.spark, self._state_partitioning()
        ):
            query = writer.option(
                "checkpointLocation", f"{self.out_dir}/checkpoint"
            ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _set_late_rows_aside(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Persist the late rows dropped by the stateful operators and return only the operators' output."""
        for name in self._watermarked:
            late_rows = batch_df.select(f"{name}.*").where(
                col("ts") <= self._late_until(batch_id)
            )
            if not late_rows.isEmpty():
                self.table(name).in_batch(batch_id).append(late_rows)
            batch_df = batch_df.where(isnull(name)).drop(name)
        return batch_df

    def _late_until(self, batch_id: int) -> Column:
        """Read the previous batch's watermark from the offset log. Spark uses it to drop this batch's late rows."""
        watermark_ms = 0
        if batch_id:
            offset_log = read_text(
                self.spark, f"{self.out_dir}/checkpoint/offsets/{batch_id - 1}"
            )
            watermark_ms = json.loads(offset_log.splitlines()[1])["batchWatermarkMs"]
        return timestamp_millis(lit(watermark_ms))

    def _state_partitioning(self) -> dict[str, str]:
        """Return settings that cap a replay's shuffle partitions by size, as AQE cannot coalesce state partitions."""
        if not self._replayed:
            return {}
        num_partitions = 2 * sum(map(task_count, self._replayed))
        return {
            SHUFFLE_PARTITIONS: str(
                min(num_partitions, int(self.spark.conf.get(SHUFFLE_PARTITIONS)))
            )
        }

    def _replay(self, name: str) -> tuple[str, int]:
        """Stage a table as files range-partitioned by arrival time. Return their glob and the files per batch."""
        df = self.fixed(name)
        self._replayed.append(df)
        files_per_batch = task_count(df, share=1 / self.options.replay_batches)
        replay_table = self.table(f"replay/{name}")
        indexed = df.withColumn("_row", col("_metadata.row_index"))
        partitioned = indexed.repartitionByRange(
            files_per_batch * self.options.replay_batches, "received_at", "_row"
        )
        if not replay_table.exists():
            replay_table.append(partitioned.drop("_row"))
        elif not (new_rows := materialize(df.exceptAll(replay_table.read()))).isEmpty():
            replay_table.append(new_rows)
        return (
            f"{replay_table.path}/{{{','.join(map(basename, replay_table.folders()))}}}",
            files_per_batch,
        )


def bucket_id(key: str) -> Column:
    """Return the hash bucket of ``key``, for partitioning tables that have no natural date partition."""
    return pmod(F.hash(key), lit(KEY_BUCKETS))


def min_timestamp_literal(df: DataFrame, ts: Column | str) -> Column:
    """Return a batch's minimum timestamp as a literal, so that stored table scans can skip older files."""
    micros = df.agg(unix_micros(F.min(ts))).first()[0]
    return timestamp_micros(lit(micros).cast("bigint"))
