"""Pack documents into fixed-length training sequences using best-fit bin packing with conflicts.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language Modeling", 2024).
A sequence (bin) never contains two chunks from the same source or duplicate cluster, so a model cannot learn to copy
from another document in its context window.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    format_string,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from mealmill.llm.corpus import sanitize_text
from mealmill.llm.jaccard_join import SimilarityConfig, find_near_duplicates
from mealmill.llm.tokens import ID_BYTES, broadcast_encoder, token_count
from mealmill.operators.ordering import with_row_numbers
from mealmill.operators.skew import skew_join
from mealmill.sources.scratch import materialize

_BIN_BITS = 24


@dataclass(slots=True)
class _Bin:
    """A bin's remaining token capacity and bitmasks of the sources and clusters it contains."""

    residual: int
    sources: int = 0
    clusters: int = 0


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    vocabulary: str | None = None,
    separate_sources: bool = True,
    similarity: SimilarityConfig | None = None,
) -> DataFrame:
    """Pack rows of ``doc_id``, ``text`` and ``source`` with :func:`pack_best_fit`, clustering exact duplicates.

    If ``similarity`` is set, clusters are the connected components of near-duplicates. It can be omitted if
    near-duplicates have already been removed.

    A document's length is its token count plus one end-of-document token, so null or empty text has length 1.
    ``separate_sources`` needs one bin per chunk of the largest source, so disable it if that leaves bins underfilled.
    """
    n_tokens = token_count(broadcast_encoder(docs.sparkSession, vocabulary)) + 1
    source = when(lit(separate_sources), col("source")).alias("source")
    item_columns = [col("doc_id"), n_tokens.alias("n_tokens"), source]
    if similarity:
        items = find_near_duplicates(docs, similarity, *item_columns).withColumnRenamed(
            "leader_hash", "cluster"
        )
    else:
        items = docs.select(*item_columns, xxhash64(sanitize_text()).alias("cluster"))
    return pack_best_fit(items, capacity)


def pack_best_fit(
    items: DataFrame, capacity: int = 2048, pieces_per_shard: int = 4096
) -> DataFrame:
    """Pack rows of ``doc_id``, ``n_tokens``, ``source`` and ``cluster`` into bins of ``capacity`` tokens.

    Returns one row per chunk: ``bin_id``, ``offset`` within the bin, ``doc_id``, ``copy``, ``start`` within the
    document, ``n_tokens``, ``source`` and ``cluster``. No tokens are dropped. Bin ids are unique but not consecutive.

    Chunks are hash-partitioned into shards of about ``pieces_per_shard``, which distributes large sources and clusters
    evenly. Each shard is packed best-fit decreasing: longest chunk first, into the fullest bin that has enough
    capacity and no conflict.

    A null source or cluster never conflicts, so set the source to null to let its documents share a bin. Duplicate
    rows are each packed, with a zero-based index in ``copy``. Rows with a null or non-positive token count produce no
    chunks. Ties are broken by id, so the result is independent of row order.
    """
    if capacity < 1 or not 0 < pieces_per_shard < 1 << _BIN_BITS - 1:
        raise ValueError(
            "The capacity must be positive, and a shard must hold between one and eight million pieces"
        )
    item = struct(
        "doc_id", col("n_tokens").cast("bigint").alias("n_tokens"), "source", "cluster"
    ).alias("item")
    nonempty = materialize(
        items.select(item, monotonically_increasing_id().alias("row"))
    ).where("item.n_tokens > 0")
    n_chunks = (
        nonempty.agg(F.sum(F.ceil(col("item.n_tokens") / capacity))).first()[0] or 1
    )

    numbered = with_row_numbers(nonempty, ["item"], ["row"]).select(
        "item.*", (col("seq_no") - 1).alias("copy")
    )
    exploded = numbered.withColumn(
        "start", explode(sequence(lit(0), col("n_tokens") - 1, lit(capacity)))
    )
    length = least(col("n_tokens") - col("start"), lit(capacity)).alias("n_tokens")
    chunks = exploded.select("doc_id", "copy", "start", length, "source", "cluster")
    shard = pmod(xxhash64(*chunks.columns), lit(ceil(n_chunks / pieces_per_shard)))

    def pack_group(table: pa.Table) -> pa.Table:
        return _pack_shard(
            table.drop_columns("shard"),
            table["shard"][0].as_py() << _BIN_BITS,
            capacity,
        )

    schema = chunks.selectExpr(
        "0L AS bin_id", "0L AS offset", "*"
    ).schema.simpleString()
    return (
        chunks.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(pack_group, schema)
    )


def build_packed_sequences(placements: DataFrame, tokenized: DataFrame) -> DataFrame:
    """Build one sequence per ``bin_id``, with its token ``ids`` and the ``doc_ids`` and ``offsets`` of its chunks.

    ``tokenized`` must have one row of binary ``ids`` per ``doc_id``. The job fails if a chunk's document is missing.
    """
    doc_chunks = placements.groupBy("doc_id", "copy").agg(
        collect_list(struct("bin_id", "offset", "start", "n_tokens")).alias("pieces")
    )
    ids = coalesce(
        "ids", raise_error(format_string("Document %s has no token ids", "doc_id"))
    )
    joined = skew_join(doc_chunks, tokenized.select("doc_id", "ids"), "doc_id").select(
        "doc_id", "ids", inline("pieces")
    )
    chunk_ids = substring(
        ids, col("start") * ID_BYTES + 1, col("n_tokens") * ID_BYTES
    ).alias("ids")
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", chunk_ids)))
    return joined.groupBy("bin_id").agg(
        aggregate(
            sorted_chunks["ids"], lit(b""), lambda acc, chunk: concat(acc, chunk)
        ).alias("ids"),
        sorted_chunks["doc_id"].alias("doc_ids"),
        sorted_chunks["offset"].alias("offsets"),
    )


def _to_bitmasks(column: pa.ChunkedArray) -> list[int]:
    """Encode each distinct value as a unique single-bit mask, and null as 0."""
    codes = column.combine_chunks().dictionary_encode().indices
    return [0 if code is None else 1 << code for code in codes.to_pylist()]


def _pack_shard(chunks: pa.Table, first_bin_id: int, capacity: int) -> pa.Table:
    tiebreakers = [
        (name, "ascending") for name in chunks.column_names if name != "n_tokens"
    ]
    chunks = chunks.sort_by([("n_tokens", "descending"), *tiebreakers])
    bins: list[_Bin] = []
    bins_by_residual: list[tuple[int, int]] = []
    lengths = chunks["n_tokens"].to_pylist()
    bin_ids = []
    offsets = []
    for length, source_bit, cluster_bit in zip(
        lengths, _to_bitmasks(chunks["source"]), _to_bitmasks(chunks["cluster"])
    ):
        for i in range(
            bisect_left(bins_by_residual, (length, 0)), len(bins_by_residual)
        ):
            target_bin = bins[bin_index := bins_by_residual[i][1]]
            if not (
                target_bin.sources & source_bit or target_bin.clusters & cluster_bit
            ):
                del bins_by_residual[i]
                break
        else:
            bin_index = len(bins)
            bins.append(target_bin := _Bin(capacity))
        bin_ids.append(first_bin_id + bin_index)
        offsets.append(capacity - target_bin.residual)
        target_bin.residual -= length
        target_bin.sources |= source_bit
        target_bin.clusters |= cluster_bit
        if target_bin.residual:
            insort(bins_by_residual, (target_bin.residual, bin_index))
    return chunks.add_column(0, "offset", [offsets]).add_column(0, "bin_id", [bin_ids])
