"""Distributed whole-file I/O for catalog updates, photos and exports.

Spark's built-in readers skip files that are empty or whose names start with a dot or underscore, and list folders on a
single machine. Here executors do the listing, reading and writing, so all files are listed and only selected ones opened.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import methodcaller
from posixpath import basename, dirname
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from mealmill.sources.filesystem import arrow_uri, create_folder, matches
from mealmill.sources.scratch import materialize
from mealmill.sources.sizing import MAX_BYTES_PER_TASK, get_parallelism, tasks_for_bytes

BYTES_PER_BATCH = 16 << 20
BYTES_PER_PART = 32 << 20
FILES_PER_TASK = 20_000

_LISTING_SCHEMA = "path string, length bigint"
_JSON_LINE_COLUMN = "_json_line"
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list each file's relative ``path`` and ``length``. If ``folder`` is a file, its path is empty.

    One task lists the top level, then the subfolders are listed in parallel.
    """
    uri = arrow_uri(spark, folder)

    def expand_folders(entries: DataFrame, recursive: bool) -> DataFrame:
        def list_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)
            for batch in batches:
                yield pa.record_batch(batch.drop_null().columns, batch.column_names)
                for path in batch["path"].filter(batch["length"].is_null()).to_pylist():
                    info = fs.get_file_info(_join_path(root, path))
                    file_infos = (
                        [info]
                        if info.is_file
                        else fs.get_file_info(
                            FileSelector(info.path, recursive=recursive)
                        )
                    )
                    yield _to_listing_batch(file_infos, root)

        return entries.mapInArrow(list_partition, _LISTING_SCHEMA)

    top_level = expand_folders(
        spark.sql("SELECT '' AS path, bigint(NULL) AS length"), recursive=False
    )
    return materialize(
        expand_folders(
            top_level.repartition(get_parallelism(top_level), "path"), recursive=True
        ).where("length IS NOT NULL")
    )


def _join_path(root: str, path: str) -> str:
    return f"{root}/{path}" if path else root


def _to_listing_batch(file_infos: list[FileInfo], root: str) -> pa.RecordBatch:
    """Convert file metadata to a record batch. Folders have a null ``length``."""
    paths = pa.array([info.path[len(root) + 1 :] for info in file_infos], pa.string())
    return pa.record_batch(
        {
            "path": paths,
            "length": pa.array([info.size for info in file_infos], pa.int64()),
        }
    )


def read_files(
    files: DataFrame,
    folder: str,
    predicate: Column,
    read_fn: Callable[[BinaryIO], bytes] = methodcaller("read"),
) -> DataFrame:
    """Add ``content`` to a file listing (``path``, ``length``), leaving it null where ``predicate`` does not hold.

    ``read_fn`` extracts the content from each open file. The listing is repartitioned first to avoid shuffling content.
    """
    uri = arrow_uri(files.sparkSession, folder)
    files = materialize(files.withColumn("content", when(predicate, col("path"))))
    num_files, total_bytes = (
        files.where("content IS NOT NULL")
        .selectExpr("count(*)", "coalesce(sum(length), 0)")
        .first()
    )
    num_partitions = max(
        min(get_parallelism(files), num_files),
        num_files // FILES_PER_TASK,
        total_bytes // MAX_BYTES_PER_TASK,
        1,
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)

        def read_content(path: str) -> bytes:
            with fs.open_input_file(_join_path(root, path)) as file:
                return read_fn(file)

        for batch in batches:
            rows_per_chunk = max(
                1,
                BYTES_PER_BATCH
                // max(
                    [
                        1,
                        *batch["length"]
                        .filter(batch["content"].is_valid())
                        .to_pylist(),
                    ]
                ),
            )
            for chunk in (
                batch[start : start + rows_per_chunk]
                for start in range(0, len(batch), rows_per_chunk)
            ):
                contents = [
                    None if path is None else read_content(path)
                    for path in chunk["content"].to_pylist()
                ]
                yield chunk.drop_columns("content").append_column(
                    "content", pa.array(contents, pa.binary())
                )

    schema = StructType(files.drop("content").schema.fields).add("content", "binary")
    return files.repartition(num_partitions).mapInArrow(read_partition, schema)


def read_catalog_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_id``, ``path`` and ``body`` of every file in a folder, or of a single file.

    Only files with a ``.json`` extension (case-insensitive) are read; the rest are flagged ``wrong_type``. The ID is
    the file name without the extension if that is a unique integer, and a hash of the path otherwise.
    """
    name = coalesce(nullif("path", lit("")), lit(basename(folder)))
    file_number = regexp_extract(name, r"(?i)(?:\A|/)(-?\d+)\.json\z", 1).try_cast(
        "bigint"
    )
    files = list_files(spark, folder).withColumns(
        {"number": file_number, "wrong_type": ~lower(name).endswith(".json")}
    )
    unique_ids = (
        files.groupBy("number")
        .count()
        .where("count = 1")
        .selectExpr("number", "number AS file_id")
    )
    return read_files(
        files.join(unique_ids, "number", "left"), folder, ~col("wrong_type")
    ).select(
        coalesce("file_id", xxhash64(name)).alias("file_id"),
        name.alias("path"),
        "wrong_type",
        col("content").cast("string").alias("body"),
    )


def write_files(df: DataFrame, folder: str) -> None:
    """Write each non-null binary ``content`` to its ``path`` in ``folder`` from the executors. Paths must be unique."""
    uri = arrow_uri(df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> None:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            files = {
                f"{root}/{path}": data
                for path, data in zip(batch["path"], batch["content"])
                if data.is_valid
            }
            for parent in set(map(dirname, files)):
                fs.create_dir(parent)
            for path, data in files.items():
                with fs.open_output_stream(path, compression=None) as stream:
                    stream.write(data.as_buffer())

    create_folder(df.sparkSession, folder, exist_ok=True)
    _for_each_partition(df, write_partition)


def export_text(
    texts: DataFrame,
    folder: str,
    parts: int = 1,
    frame: tuple[str, str, str] = ("", "\n", ""),
    size: int | None = None,
) -> None:
    """Export the single-column DataFrame ``texts`` to ``part-<number>.json`` files, writing each value once.

    ``frame`` is the (prefix, separator, suffix) of each file. The output is intended for external tools. A previous
    export is replaced by overwriting all its part files, so the file count never decreases. The write is not atomic:
    an interrupted export must be rerun before the folder is read.

    Writes at least ``parts`` files, and more if needed to keep each within roughly ``BYTES_PER_PART``, since each is
    written by one task. If ``size`` (in bytes) is omitted, it is computed in an extra pass, so materialize expensive
    inputs first.
    """
    spark = texts.sparkSession
    create_folder(spark, folder, exist_ok=True)
    min_part_counts = [
        int(name[5:-5]) + 1
        for name in matches(spark, folder, f"part-{'[0-9]' * 6}.json")
    ]
    if size is None:
        size = texts.toDF("text").agg(_total_bytes("text")).first()[0]
    parts = max(parts, tasks_for_bytes(texts, size, BYTES_PER_PART), *min_part_counts)
    uri = arrow_uri(spark, folder)
    prefix, separator, suffix = (delimiter.encode() for delimiter in frame)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> None:
        fs, root = FileSystem.from_uri(uri)
        rows = (
            row
            for batch in batches
            for row in zip(batch["part"].to_pylist(), batch["text"].to_pylist())
        )
        for part, part_rows in groupby(rows, key=lambda row: row[0]):
            with fs.open_output_stream(
                f"{root}/part-{part:06d}.json", None, buffer_size=1 << 20
            ) as stream:
                stream.write(prefix)
                for index, text in enumerate(
                    text for _, text in part_rows if text is not None
                ):
                    stream.write(separator + text if index else text)
                stream.write(suffix)

    bucketed = texts.toDF("text").selectExpr(
        f"pmod(hash(text), {parts}) AS part", "binary(text) AS text"
    )
    part_placeholders = spark.range(parts, numPartitions=1).selectExpr(
        "int(id)", "NULL"
    )
    _for_each_partition(
        bucketed.union(part_placeholders)
        .repartitionById(parts, "part")
        .sortWithinPartitions("part"),
        write_partition,
    )


def export_json(
    df: DataFrame, folder: str, parts: int = 1, size: int | None = None
) -> DataFrame:
    """Export ``df`` as UTF-8 JSON Lines with :func:`export_text`, and read it back.

    Lines already serialized by :func:`as_json_lines` are reused.
    """
    export_text(df.select(_json_line(df)), folder, parts, size=size)
    return df.sparkSession.read.schema(df.drop(_JSON_LINE_COLUMN).schema).json(folder)


def as_json_lines(df: DataFrame, keep: Sequence[str]) -> tuple[DataFrame, Observation]:
    """Return the ``keep`` columns with JSON lines for :func:`export_json`, and an observation of the lines' ``size``.

    Materializing the result serializes and measures the lines in one pass. The size is only available after that.
    """
    lines = df.select(*keep, _json_line(df).alias(_JSON_LINE_COLUMN))
    observation = Observation()
    return (
        lines.observe(observation, _total_bytes(_JSON_LINE_COLUMN).alias("size")),
        observation,
    )


def _json_line(df: DataFrame) -> Column:
    return (
        col(_JSON_LINE_COLUMN)
        if _JSON_LINE_COLUMN in df.columns
        else to_json(struct("*"), _JSON_OPTIONS)
    )


def _total_bytes(text: str) -> Column:
    return coalesce(F.sum(octet_length(text)), lit(0))


def _for_each_partition(
    df: DataFrame, partition_fn: Callable[[Iterator[pa.RecordBatch]], None]
) -> None:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_fn(batches)
        yield from ()

    df.mapInArrow(process_partition, "nothing int").write.format("noop").mode(
        "append"
    ).save()
