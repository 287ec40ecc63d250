"""Store token ids as length-delimited binary records, with an offset index for random access.

::

    <folder>/shards/000000.rec    one record per document for a doc_id range, in ascending order
    <folder>/index/               Parquet: doc_id, shard, offset, size, start, n_tokens

Record layout (little-endian): payload length (8 bytes), masked checksum of the length (4), payload, and masked checksum
of the payload (4). Checksums are CRC-32. Masking rotates a checksum right by 15 bits and adds ``0xA282EAD8``, which
keeps checksums robust over data with embedded checksums. Payload layout: ``doc_id`` (8 bytes), a flag for a non-null
``doc_id`` (1), bytes per token id (1), padding (2), and the token ids.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    floor,
    lit,
    spark_partition_id,
    xxhash64,
)

from mealmill.llm.corpus import get_shuffle_partitions, sanitize_text
from mealmill.llm.tokens import ENCODE_BYTES, Encoder, broadcast_encoder
from mealmill.llm.words import iter_slices
from mealmill.sources.filesystem import arrow_uri, create_folder
from mealmill.sources.scratch import materialize

READ_BYTES = 4 << 20

_MASK_DELTA = 0xA282EAD8
_LENGTH_FORMAT = "<Q"
_CHECKSUM_FORMAT = "<I"
_PREAMBLE_FORMAT = "<q?Bxx"
_PAYLOAD_SLICE = slice(12, -4)
_IDS_SLICE = slice(12, None)
_INDEX_COLUMNS = ("doc_id", "shard", "offset", "size", "start", "n_tokens")
_INDEX_SCHEMA = ", ".join(f"{name} bigint" for name in _INDEX_COLUMNS)


def write_records(
    docs: DataFrame, folder: str, end_id: int, vocabulary: str | None = None
) -> None:
    """Tokenize each row, append ``end_id``, and write the records and index to a new ``folder`` on shared storage.

    Token ids use two bytes if the whole vocabulary fits, and four otherwise. Null or empty text produces only
    ``end_id``. Records are sorted by ``doc_id`` (nulls first), then by text hash, and duplicate rows are preserved.
    In the index, ``start`` is the global token offset: the number of tokens in all preceding records.

    Shard writes are atomic and idempotent, so a retried task writes identical bytes. The index is written last, so its
    presence marks the output as complete.
    """
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, vocabulary)
    create_folder(spark, f"{folder}/shards")
    uri = arrow_uri(spark, f"{folder}/shards")
    # The input partition id is only a salt, so that a heavily duplicated row can be spread across shards.
    salted = docs.select("doc_id", "text", spark_partition_id().alias("input"))
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = salted.repartitionByRange(*sort_keys, "input").sortWithinPartitions(
        *sort_keys
    )
    entries = materialize(
        sorted_docs.select(
            "doc_id", sanitize_text().alias("text"), spark_partition_id().alias("shard")
        ).mapInArrow(
            lambda batches: _write_shard(batches, uri, encoder.value, end_id),
            _INDEX_SCHEMA,
        )
    )
    # The unpartitioned window and broadcast are safe: there is at most one row per shuffle partition.
    totals = entries.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shard_starts = totals.select(
        "shard",
        (F.sum("total").over(Window.orderBy("shard")) - col("total")).alias("before"),
    )
    index = entries.join(broadcast(shard_starts), "shard").withColumn(
        "start", expr("before + start")
    )
    index.select(*_INDEX_COLUMNS).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the offset index for the records in ``folder``."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(
    index: DataFrame, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` and ``ids`` for the records in ``index``, which may be a subset of the full index.

    With ``shuffle_seed``, the row order depends only on the seed and the records. Otherwise rows are ordered for read
    throughput. A corrupt or truncated record fails the job.
    """
    uri = arrow_uri(index.sparkSession, f"{folder}/shards")
    n_partitions = get_shuffle_partitions(index)
    if shuffle_seed is None:
        partitioned_index = index.repartition(
            n_partitions, "shard", floor(col("offset") / READ_BYTES)
        )
        sorted_index = partitioned_index.sortWithinPartitions("shard", "offset")
    else:
        shuffle_key = xxhash64(lit(shuffle_seed), "start")
        sorted_index = index.repartitionByRange(
            n_partitions, shuffle_key
        ).sortWithinPartitions(shuffle_key)
    return sorted_index.mapInArrow(
        lambda batches: _read_entries(batches, uri),
        "doc_id bigint, start bigint, ids binary",
    )


def encode_record(payload: bytes) -> bytes:
    """Frame a payload with its length prefix and checksums."""
    length = struct.pack(_LENGTH_FORMAT, len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def decode_record(record: bytes) -> bytes | None:
    """Return a record's payload, or None if the length or either checksum is invalid."""
    payload = record[_PAYLOAD_SLICE]
    return payload if encode_record(payload) == record else None


def _masked_checksum(data: bytes) -> bytes:
    checksum = zlib.crc32(data)
    return struct.pack(
        _CHECKSUM_FORMAT, ((checksum >> 15 | checksum << 17) + _MASK_DELTA) & 0xFFFFFFFF
    )


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/{shard:06d}.rec"


def _write_shard(
    batches: Iterator[pa.RecordBatch], uri: str, encoder: Encoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Stream a partition to one shard file and yield its index entries, with ``start`` relative to that shard."""
    if (first_batch := next(batches, None)) is None:
        return
    fs, root = FileSystem.from_uri(uri)
    shard = first_batch["shard"][0].as_py()
    temp_path = f"{root}/.{uuid4().hex}.draft"
    id_width = 2 if max(end_id, encoder.largest_id) < 1 << 16 else 4
    end_id_bytes = end_id.to_bytes(id_width, "little")
    offset = 0
    start = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=READ_BYTES
    ) as stream:
        for batch in chain([first_batch], batches):
            for rows in iter_slices(
                batch, pc.binary_length(batch["text"]), ENCODE_BYTES
            ):
                entries = []
                for doc_id, encoded in zip(
                    rows["doc_id"].to_pylist(), encoder.encode(rows["text"]).to_pylist()
                ):
                    ids = np.frombuffer(encoded, "<u4").astype(f"<u{id_width}")
                    preamble = struct.pack(
                        _PREAMBLE_FORMAT, doc_id or 0, doc_id is not None, id_width
                    )
                    record = encode_record(preamble + ids.tobytes() + end_id_bytes)
                    stream.write(record)
                    entries.append(
                        (doc_id, shard, offset, len(record), start, len(ids) + 1)
                    )
                    offset, start = offset + len(record), start + len(ids) + 1
                yield pa.record_batch(
                    [pa.array(column, pa.int64()) for column in zip(*entries)],
                    _INDEX_COLUMNS,
                )
    fs.move(temp_path, _shard_path(root, shard))


def _read_entries(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    for entries in chain.from_iterable(
        iter_slices(batch, batch["size"], READ_BYTES) for batch in batches
    ):
        doc_ids = [None] * len(entries)
        ids = [b""] * len(entries)
        locations = sorted(
            zip(
                *(entries[name].to_pylist() for name in ("shard", "offset", "size")),
                range(len(entries)),
            )
        )
        for shard, shard_locations in groupby(
            locations, key=lambda location: location[0]
        ):
            with fs.open_input_file(_shard_path(root, shard)) as file:
                for _, offset, size, row_index in shard_locations:
                    if (payload := decode_record(file.read_at(size, offset))) is None:
                        raise OSError(
                            f"Damaged record at byte {offset} of {_shard_path(root, shard)}"
                        )
                    doc_id, has_id, id_width = struct.unpack_from(
                        _PREAMBLE_FORMAT, payload
                    )
                    doc_ids[row_index] = doc_id if has_id else None
                    ids[row_index] = (
                        np.frombuffer(payload[_IDS_SLICE], f"<u{id_width}")
                        .astype("<u4")
                        .tobytes()
                    )
        columns = [
            pa.array(doc_ids, pa.int64()),
            entries["start"],
            pa.array(ids, pa.binary()),
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "ids"])
