"""Order a corpus's shingles globally by ascending frequency and split each shingle set along fragments of that order.

There are about as many shingles as words, so both shuffles pack them into arrays instead of using one row each. The
first shuffle buckets them by shingle hash for counting, and the second buckets them by set ID.
"""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, struct

from mealmill.llm.corpus import row_key, share, get_shuffle_partitions, sanitize_text
from mealmill.llm.words import (
    Runs,
    as_binary,
    combine_hashes,
    distinct_window_hashes,
    group_into_runs,
    is_run_start,
    apply_text_udf,
    text_bytes,
    iter_text_slices,
    hash_words,
)
from mealmill.session import default_settings
from mealmill.sources.scratch import materialize

SHINGLES_PER_BUCKET = 1_500_000
MAX_HOT_SHINGLES = 1 << 20
SAMPLES_PER_HOT_SHINGLE = 64
PARITY_WORDS = 4

# A shingle's global rank is its quantized log frequency, followed by the high bits of its hash.
_LEVELS_PER_DOUBLING = 16
_HASH_BITS = 53

# Use binary columns because Spark copies them in bulk, whereas it copies arrays element by element.
_SHUFFLE_BLOCK_SCHEMA = "bucket int, set_ids binary, counts binary, items binary"
_SEGMENT_SCHEMA = """
    set_id bigint, size bigint, shared bigint, parities array<bigint>,
    fragment bigint, rest bigint, ranks array<bigint>"""
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class _HotShingles(NamedTuple):
    """Sorted hashes and estimated frequencies of shingles that are too frequent to count in a single task."""

    hashes: np.ndarray
    frequencies: np.ndarray

    def frequency(self, shingles: np.ndarray) -> np.ndarray:
        """Return the estimated frequency of each shingle, or 0 if it is not hot."""
        is_hot_suffix = np.zeros(1 << 16, bool)
        is_hot_suffix[self.hashes.astype(np.uint16)] = True
        candidates = np.flatnonzero(is_hot_suffix.take(shingles.astype(np.uint16)))
        indices = np.minimum(
            np.searchsorted(self.hashes, shingles[candidates]), len(self.hashes) - 1
        )
        estimates = np.zeros(len(shingles), np.int64)
        estimates[candidates] = np.where(
            self.hashes[indices] == shingles[candidates], self.frequencies[indices], 0
        )
        return estimates


def build_set_segments(
    docs: DataFrame,
    shingle_words: int,
    min_shared_fraction: float,
    hot_frequency: int,
    *columns: Column,
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized members and segments of a corpus.

    Members hold the ``key``, ``set_id`` and ``n_shingles`` of every row; ``set_id`` is null if the text has no words.
    A segment holds the sorted ``ranks`` of one set's shingles in one ``fragment``, limited to shingles that also occur
    in another set. It includes the set's ``size`` and ``rest``, the number of ranks in this and later segments. A set
    has no segments if less than ``min_shared_fraction`` of its shingles occur in other sets.

    Each segment also summarizes all ranks of its set: ``shared`` is their count, and ``parities`` is a bitmap in which
    each rank toggles one bit.

    Any ``columns`` are computed in the same pass over the texts and returned in the members' ``extra`` struct.
    """
    sample_interval = max(1, hot_frequency // SAMPLES_PER_HOT_SHINGLE)

    def build_shingle_sets(texts: pa.Array) -> Runs:
        return distinct_window_hashes(hash_words(texts), shingle_words)

    set_summary = apply_text_udf(
        lambda texts: _summarize_sets(build_shingle_sets(texts), sample_interval),
        "set_id bigint, n_shingles bigint, probes array<bigint>",
    )
    extra = [struct(*columns).alias("extra")] if columns else []
    members = materialize(
        docs.select(row_key(), *extra, set_summary.alias("set"))
        .select("*", "set.*")
        .drop("set")
    )
    sets = materialize(members.where("n_shingles > 0").drop("key", "extra").distinct())
    total_shingles = sets.agg(F.sum("n_shingles")).first()[0] or 0
    num_buckets = max(
        get_shuffle_partitions(docs), ceil(total_shingles / SHINGLES_PER_BUCKET)
    )
    hot_shingles = share(
        docs.sparkSession, _find_hot_shingles(sets, sample_interval, hot_frequency)
    )

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_text_slices(batch["text"]):
                yield _partition_shingles(
                    build_shingle_sets(texts), hot_shingles.value, num_buckets
                )

    def rank_shingles(blocks: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_rank_shared_shingles(blocks, hot_shingles.value, num_buckets)]
        )

    def build_segments(blocks: pa.Table, sizes: pa.Table) -> pa.Table:
        return _split_into_segments(blocks, sizes, min_shared_fraction)

    def group_by_bucket(df: DataFrame) -> GroupedData:
        return df.repartitionById(num_buckets, "bucket").groupBy("bucket")

    partitioned = docs.select(sanitize_text().alias("text")).mapInArrow(
        partition_batches, _SHUFFLE_BLOCK_SCHEMA
    )
    ranked = group_by_bucket(partitioned).applyInArrow(
        rank_shingles, _SHUFFLE_BLOCK_SCHEMA
    )
    sizes = sets.selectExpr(
        f"int(pmod(set_id, {num_buckets})) AS bucket", "set_id", "n_shingles"
    )
    segments = (
        group_by_bucket(ranked)
        .cogroup(group_by_bucket(sizes))
        .applyInArrow(build_segments, _SEGMENT_SCHEMA)
    )
    with default_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return members.drop("probes"), materialize(segments)


def _compute_set_ids(sets: Runs) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, sets.each()), np.uint64, len(sets.sizes)
    )


def _summarize_sets(sets: Runs, sample_interval: int) -> pa.StructArray:
    """Return each set's ID, size and ``probes``, an independent one-in-``sample_interval`` sample of its shingles."""
    ids = _compute_set_ids(sets)
    probes = sets.where(
        combine_hashes(sets.values, np.repeat(ids, sets.sizes))
        <= np.uint64((2**64 - 1) // sample_interval)
    )
    columns = [
        pa.array(ids.view(np.int64), mask=sets.sizes == 0),
        pa.array(sets.sizes),
        probes.to_arrow(),
    ]
    return pa.StructArray.from_arrays(columns, ["set_id", "n_shingles", "probes"])


def _find_hot_shingles(
    sets: DataFrame, sample_interval: int, hot_frequency: int
) -> _HotShingles:
    """Estimate frequencies from the sampled shingles and return up to ``MAX_HOT_SHINGLES`` hot shingles.

    A hot shingle beyond that limit is counted normally and accounts for under a millionth of all occurrences.
    """
    probes = sets.select(explode("probes").alias("shingle"))
    estimates = probes.groupBy("shingle").agg(
        (count("*") * sample_interval).alias("frequency")
    )
    frequent = estimates.where(col("frequency") >= max(hot_frequency, 2))
    top_shingles = (
        frequent.orderBy(desc("frequency"), "shingle").limit(MAX_HOT_SHINGLES).toArrow()
    )
    hashes = top_shingles["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return _HotShingles(hashes[order], top_shingles["frequency"].to_numpy()[order])


def _pack_shuffle_blocks(
    bucket_ids: np.ndarray, set_ids: np.ndarray, items: np.ndarray
) -> pa.RecordBatch:
    """Pack one row per bucket. A set's items stay contiguous, so set IDs are run-length encoded with one-byte counts."""
    bucket_ids = bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0)))
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    set_ids = set_ids[order]
    items = items[order]
    is_start = is_run_start(bucket_ids, set_ids)
    is_start[:: np.iinfo(np.uint8).max] = True
    runs = Runs(items, np.append(np.flatnonzero(is_start), len(items)))
    starts = runs.offsets[:-1]
    set_ids_by_bucket = group_into_runs(set_ids[starts], bucket_ids[starts])
    return pa.record_batch(
        {
            "bucket": bucket_ids[starts[set_ids_by_bucket.offsets[:-1]]].astype(
                np.int32
            ),
            "set_ids": as_binary(
                set_ids_by_bucket.values, set_ids_by_bucket.offsets * set_ids.itemsize
            ),
            "counts": as_binary(runs.sizes.astype(np.uint8), set_ids_by_bucket.offsets),
            "items": as_binary(
                items, runs.offsets[set_ids_by_bucket.offsets] * items.itemsize
            ),
        }
    )


def _unpack_shuffle_blocks(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids, counts, items = (
        text_bytes(blocks[name].combine_chunks()).values
        for name in ("set_ids", "counts", "items")
    )
    return np.repeat(ids.view(np.int64), counts), items.view(np.int64)


def _partition_shingles(
    sets: Runs, hot_shingles: _HotShingles, num_buckets: int
) -> pa.RecordBatch:
    """Bucket the shingles of each distinct set by hash. Hot shingles are bucketed by set ID to avoid skew."""
    ids = _compute_set_ids(sets)
    is_first = np.zeros(len(ids), bool)
    is_first[np.unique(ids, return_index=True)[1]] = True
    shingles = sets.values[np.repeat(is_first, sets.sizes)]
    set_ids = np.repeat(ids, sets.sizes * is_first)
    partition_keys = np.where(hot_shingles.frequency(shingles) > 0, set_ids, shingles)
    return _pack_shuffle_blocks(
        partition_keys.view(np.int64) % num_buckets, set_ids, shingles
    )


def _compute_ranks(frequencies: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    levels = (_LEVELS_PER_DOUBLING * np.log2(frequencies)).round().astype(np.int64)
    return levels << _HASH_BITS | (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)


def _find_candidate_duplicates(hashes: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicate hashes, plus a few false positives that share only their high bits.

    The index is packed into the low bits because sorting values is much faster than an argsort.
    """
    index_mask = (1 << len(hashes).bit_length()) - 1
    keys = hashes & ~index_mask
    keys |= np.arange(len(keys))
    keys.sort()
    is_start = is_run_start(keys | index_mask)
    return keys[~(is_start & np.roll(is_start, -1))] & index_mask


def _rank_shared_shingles(
    blocks: pa.Table, hot_shingles: _HotShingles, num_buckets: int
) -> pa.RecordBatch:
    """Count the sets containing each shingle in a bucket and return the shared shingles' ranks, bucketed by set ID."""
    set_ids, shingles = _unpack_shuffle_blocks(blocks)
    candidates = _find_candidate_duplicates(shingles)
    # Deduplicate (shingle, set ID) pairs, since several tasks may have emitted the same set.
    order = candidates[np.lexsort((set_ids[candidates], shingles[candidates]))]
    order = order[is_run_start(shingles[order], set_ids[order])]
    counts = group_into_runs(order, shingles[order]).sizes
    frequencies = hot_shingles.frequency(shingles.view(np.uint64))
    frequencies[order] = np.where(
        frequencies[order] > 0, frequencies[order], np.repeat(counts, counts)
    )
    shared = np.flatnonzero(frequencies > 1)
    ranks = _compute_ranks(frequencies[shared], shingles[shared].view(np.uint64))
    return _pack_shuffle_blocks(set_ids[shared] % num_buckets, set_ids[shared], ranks)


def _fragment_boundaries() -> np.ndarray:
    """Return each fragment's starting rank. Most shared shingles occur in only two sets, so those span four fragments."""
    quartile_starts = _compute_ranks(
        np.full(4, 2), np.arange(4, dtype=np.uint64) << np.uint64(62)
    )
    frequencies = 3 * 4 ** np.arange(20)
    return np.concatenate(
        [
            quartile_starts,
            _compute_ranks(frequencies, np.zeros(len(frequencies), np.uint64)),
        ]
    )


def _split_into_segments(
    blocks: pa.Table, sets: pa.Table, min_shared_fraction: float
) -> pa.Table:
    # set_refs identifies each entry's set: first by set ID, later by index into ids and sizes.
    set_refs, ranks = _unpack_shuffle_blocks(blocks)
    order = np.lexsort((ranks, set_refs))
    order = order[is_run_start(set_refs[order], ranks[order])]
    shared = group_into_runs(ranks[order], set_refs[order])
    ids = set_refs[order[shared.offsets[:-1]]]
    sets = sets.sort_by("set_id")
    sizes = sets["n_shingles"].to_numpy()[
        np.searchsorted(sets["set_id"].to_numpy(), ids)
    ]

    shared = shared.where(
        np.repeat(shared.sizes >= np.floor(min_shared_fraction * sizes), shared.sizes)
    )
    set_refs = shared.owners
    fragments = np.searchsorted(_fragment_boundaries(), shared.values, side="right") - 1
    segments = group_into_runs(shared.values, set_refs, fragments)
    starts = segments.offsets[:-1]
    set_refs = set_refs[starts]
    return pa.table(
        {
            "set_id": ids[set_refs],
            "size": sizes[set_refs],
            "shared": shared.sizes[set_refs],
            "parities": _compute_parity_bitmaps(shared).take(set_refs),
            "fragment": fragments[starts],
            "rest": shared.offsets[set_refs + 1] - starts,
            "ranks": segments.to_arrow(),
        }
    )


def _compute_parity_bitmaps(sets: Runs) -> pa.ListArray:
    words = np.zeros(len(sets.sizes) * PARITY_WORDS, np.int64)
    bits = sets.values % (64 * PARITY_WORDS)
    np.bitwise_xor.at(words, sets.owners * PARITY_WORDS + bits // 64, 1 << bits % 64)
    return Runs(words, np.arange(0, len(words) + 1, PARITY_WORDS)).to_arrow()
