"""Top-k neighbours by Jaccard similarity, without comparing all sets that share an item."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    least,
    md5,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from mealmill.operators.skew import (
    skew_join,
    materialize_with_join_hint,
    repartition_small_scan,
    top_k_per_group,
)
from mealmill.session import SHUFFLE_PARTITIONS
from mealmill.sources.scratch import materialize

# When more than CROWD sets share a pair of rare items, they are compared in tiles rather than joined row by row.
# Neither constant affects the resulting similarities.
CROWD = 128
KINDS_PER_TILE = 2048

_ITEMS_PER_PRODUCT = 1024


def find_most_similar_sets(
    sets: DataFrame, k: int, threshold: float, short: int = 10
) -> DataFrame:
    """Return ``name``, ``other_name`` and ``similarity`` for each set's top ``k`` neighbours that meet the threshold.

    ``sets`` must have a unique ``name`` and distinct ``items``. Sets of up to ``short`` items are joined on their
    subsets. Longer sets have too many subsets, so pairs involving one are found by prefix filtering on the rarest
    items. Both methods are exact. For a large group of long sets without rare items, the work is quadratic in the
    group size and is distributed in tiles of bounded size. Ties are broken arbitrarily.
    """
    if threshold * (short + 1) <= 1:
        raise ValueError(
            "The threshold must call for at least two shared items in a long set."
        )
    sets = materialize(
        sets.withColumns({"id": monotonically_increasing_id(), "size": F.size("items")})
    )
    pairs = _pairs_by_subset(sets.where(col("size") <= short), k, threshold, short)
    pruned_sets = _extract_shared_items(
        sets.where(col("size") / (short + 1) >= threshold), threshold
    )
    if not pruned_sets.where(col("size") > short).isEmpty():
        pairs = pairs.unionByName(
            _pairs_by_prefix_filter(pruned_sets, k, threshold, short)
        )

    pairs = (
        pairs.where("id != other_id")
        .groupBy("id", "other_id")
        .agg(F.max("similarity").alias("similarity"))
    )
    top_pairs = top_k_per_group(pairs, ["id"], [desc("similarity"), "other_id"], k)
    other_names = sets.selectExpr("id AS other_id", "name AS other_name")
    named_pairs = skew_join(
        top_pairs.join(sets.select("id", "name"), "id"), other_names, "other_id"
    )
    return named_pairs.select("name", "other_name", "similarity")


def _jaccard(shared: Column, size: str, other_size: str) -> Column:
    return (shared / (col(size) + col(other_size) - shared)).alias("similarity")


def _pairs_by_subset(
    sets: DataFrame, k: int, threshold: float, short: int
) -> DataFrame:
    """Find similar pairs by joining on every subset large enough to be the intersection with a similar set.

    Among the sets containing a subset, the smallest score highest against any other, so keeping ``k + 1`` is enough.
    A pair matched on only part of its intersection has its similarity underestimated, but then ``k`` others outrank it.
    """
    # Bit i of a mask selects the set's i-th item. Hash functions skip nulls, so equal subsets get equal keys.
    subset_items = [
        expr(f"if(bit_get(mask, {i}) = 1, get(items, {i}), NULL)") for i in range(short)
    ]
    subsets = (
        repartition_small_scan(sets)
        .withColumn("items", sort_array("items"))
        .withColumn("mask", explode(expr("sequence(1, shiftleft(1, size) - 1)")))
        .withColumn("shared", bit_count("mask"))
        .where(col("shared") / col("size") >= threshold)
        .select(
            "id",
            "size",
            "shared",
            xxhash64(*subset_items).alias("subset"),
            F.hash(*subset_items).alias("check"),
        )
    )
    subset_keys = ["subset", "check"]
    smallest_sets = top_k_per_group(
        subsets, subset_keys, ["size", "id"], k + 1
    ).groupBy(*subset_keys)
    inverted_index = smallest_sets.agg(
        collect_list(struct("id", "size")).alias("holders")
    ).where("size(holders) > 1")
    joined = skew_join(
        subsets, materialize_with_join_hint(inverted_index), subset_keys, "inner"
    ).withColumn("other", explode("holders"))
    scored = joined.select(
        "id",
        col("other.id").alias("other_id"),
        _jaccard(col("shared"), "size", "other.size"),
    )
    return scored.where(col("similarity") >= threshold)


def _extract_shared_items(sets: DataFrame, threshold: float) -> DataFrame:
    """Compute each set's ``core``: its items that also occur in other sets, in ascending order of frequency.

    Sets with too few such items to meet the threshold are dropped. An item unique to one set affects only that set's
    size, so sets with the same core and size form one equivalence class, identified by ``kind``.
    """
    set_items = sets.select("id", "size", explode("items").alias("item"))
    item_frequencies = (
        set_items.groupBy("item").agg(count("*").alias("holders")).where("holders > 1")
    )
    return materialize(
        skew_join(
            set_items, materialize_with_join_hint(item_frequencies), "item", "inner"
        )
        .groupBy("id", "size")
        .agg(sort_array(collect_list(struct("holders", "item")))["item"].alias("core"))
        .where(F.size("core") / col("size") >= threshold)
        .withColumn("kind", md5(to_json(struct("size", "core"))))
    )


def _pairs_by_prefix_filter(
    pruned_sets: DataFrame, k: int, threshold: float, short: int
) -> DataFrame:
    """Find similar pairs by prefix filtering: similar sets share two items in the prefixes of their ``core`` arrays.

    Each equivalence class (``kind``) is compared once and is represented by up to ``k + 1`` of its members.
    """
    kinds = top_k_per_group(pruned_sets, ["kind"], ["id"], k + 1).groupBy(
        "kind", "size", "core"
    )
    kinds = materialize(kinds.agg(collect_list("id").alias("members")))

    candidates = _candidates(kinds, k, threshold, short)
    other_kinds = kinds.selectExpr(
        "kind AS other_kind", "size AS other_size", "core AS other_core", "members"
    )
    joined = skew_join(
        skew_join(candidates, kinds.drop("members"), "kind"), other_kinds, "other_kind"
    )
    shared = F.size(array_intersect("core", "other_core"))
    scored = joined.select("kind", "members", _jaccard(shared, "size", "other_size"))
    similar_pairs = scored.where(col("similarity") >= threshold).withColumn(
        "other_id", explode("members")
    )
    top_pairs = top_k_per_group(
        similar_pairs, ["kind"], [desc("similarity"), "other_id"], k + 1
    )
    return skew_join(
        pruned_sets.select("id", "kind"), top_pairs, "kind", "inner"
    ).select("id", "other_id", "similarity")


def _candidates(kinds: DataFrame, k: int, threshold: float, short: int) -> DataFrame:
    """Generate candidate (``kind``, ``other_kind``) pairs that include each class's nearest neighbours.

    The number of candidates is linear in the number of classes.
    """
    prefixes = _generate_prefix_pairs(repartition_small_scan(kinds), threshold)
    prefix_stats = prefixes.groupBy("front").agg(
        count("*").alias("holders"), F.max("size").alias("longest")
    )
    prefixes = skew_join(
        prefixes,
        materialize_with_join_hint(prefix_stats.where(col("longest") > short)),
        "front",
        "inner",
    )
    rare_prefixes = prefixes.where(col("holders") <= CROWD)
    hot_prefixes = prefixes.where(col("holders") > CROWD)

    long_set_prefixes = rare_prefixes.where(col("size") > short).selectExpr(
        "front", "kind AS other_kind", "size AS other_size", "reach AS other_reach"
    )
    joined = skew_join(
        rare_prefixes, materialize_with_join_hint(long_set_prefixes), "front", "inner"
    )
    pairs = joined.where(
        _jaccard(least("reach", "other_reach"), "size", "other_size") >= threshold
    )
    pairs = pairs.selectExpr(
        "stack(2, kind, other_kind, other_kind, kind) AS (kind, other_kind)"
    )
    blocks = materialize(hot_prefixes.select("crowd", "kind").distinct())
    if not blocks.isEmpty():
        pairs = pairs.union(_find_nearest_in_blocks(blocks, kinds, k + 1, threshold))
    return pairs.distinct()


def _find_nearest_in_blocks(
    blocks: DataFrame, kinds: DataFrame, top_k: int, threshold: float
) -> DataFrame:
    """Pair each ``kind`` with the ``top_k`` most similar classes in its blocks (``crowd``), including itself.

    Each block is split into tiles, and each tile pair is compared once, emitting only the nearest neighbours per class.
    """
    tile_counts = blocks.groupBy("crowd").agg(
        ceil(count("*") / KINDS_PER_TILE).alias("tiles")
    )
    members = skew_join(
        skew_join(blocks, materialize_with_join_hint(tile_counts), "crowd"),
        kinds.select("kind", "size", "core"),
        "kind",
    )
    replicated = members.selectExpr(
        "*",
        "pmod(xxhash64(kind), tiles) AS home",
        "explode(sequence(0, tiles - 1)) AS tile",
    )
    tile_pair_rows = replicated.selectExpr(
        "crowd",
        "least(home, tile) AS low",
        "greatest(home, tile) AS high",
        "home",
        "kind",
        "size",
        "core",
    )

    def compare_tile_pair(table: pa.Table) -> pa.Table:
        return _compare_tiles(table, top_k, threshold)

    # Tile pairs are compute-heavy relative to their size in bytes, so AQE must not coalesce these partitions.
    tile_pair_keys = ["crowd", "low", "high"]
    num_partitions = int(blocks.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    tile_pairs = tile_pair_rows.repartition(num_partitions, *tile_pair_keys).groupBy(
        *tile_pair_keys
    )
    nearest = tile_pairs.applyInArrow(
        compare_tile_pair, "kind string, other_kind string, similarity double"
    ).distinct()
    return top_k_per_group(
        nearest, ["kind"], [desc("similarity"), "other_kind"], top_k
    ).select("kind", "other_kind")


def _compare_tiles(table: pa.Table, top_k: int, threshold: float) -> pa.Table:
    """Find each class's nearest neighbours in the opposite tile. ``low`` and ``high`` may be the same tile."""
    table = table.sort_by("kind")
    low, high = (
        table.filter(table["home"].to_numpy() == table[tile].to_numpy())
        for tile in ("low", "high")
    )
    shared = _intersection_sizes(
        low["core"].combine_chunks(), high["core"].combine_chunks()
    )
    similarity = np.add.outer(
        low["size"].to_numpy().astype(float), high["size"].to_numpy().astype(float)
    )
    similarity -= shared
    np.divide(shared, similarity, out=similarity)

    def find_nearest(
        queries: pa.Table, candidates: pa.Table, scores: np.ndarray
    ) -> pa.Table:
        matched_rows = np.flatnonzero(scores.max(axis=1, initial=0) >= threshold)
        scores = scores[matched_rows]
        top_indices = (
            np.argpartition(scores, -top_k)[:, -top_k:]
            if len(candidates) > top_k
            else np.argsort(scores)
        )
        rows, positions = np.nonzero(
            np.take_along_axis(scores, top_indices, 1) >= threshold
        )
        neighbours = top_indices[rows, positions]
        columns = [
            queries["kind"].take(matched_rows[rows]),
            candidates["kind"].take(neighbours),
            scores[rows, neighbours],
        ]
        return pa.table(columns, ["kind", "other_kind", "similarity"])

    if table["low"][0] == table["high"][0]:
        return find_nearest(low, high, similarity)
    return pa.concat_tables(
        [find_nearest(low, high, similarity), find_nearest(high, low, similarity.T)]
    )


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes of the left and right sets by multiplying their bitmaps in chunks."""
    all_sets = pa.concat_arrays([left, right])
    set_ids = all_sets.value_parent_indices().to_numpy()
    items = all_sets.flatten().dictionary_encode().indices.to_numpy()
    common_items = np.intersect1d(
        items[set_ids < len(left)], items[set_ids >= len(left)]
    )
    shared = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(common_items), _ITEMS_PER_PRODUCT):
        chunk = common_items[start : start + _ITEMS_PER_PRODUCT]
        in_chunk = np.isin(items, chunk)
        bitmaps = np.zeros((len(all_sets), len(chunk)), np.float32)
        bitmaps[set_ids[in_chunk], np.searchsorted(chunk, items[in_chunk])] = 1
        shared += bitmaps[: len(left)] @ bitmaps[len(left) :].T
    return shared


def _generate_prefix_pairs(kinds: DataFrame, threshold: float) -> DataFrame:
    """Generate the item pairs (hashed as ``front``) that could be the first two items shared with a similar set.

    ``reach`` is the resulting upper bound on the intersection size. Pairs with the same first item share the
    blocking key ``crowd``.
    """
    return (
        kinds.withColumn("second", explode(expr("sequence(0, size(core) - 1)")))
        .withColumn("reach", expr("size(core) - second + 1"))
        .where(col("reach") / col("size") >= threshold)
        .withColumn("first_item", explode(expr("slice(core, 1, second)")))
        .selectExpr(
            "kind",
            "size",
            "reach",
            "xxhash64(first_item, core[second]) AS front",
            "hash(first_item) AS crowd",
        )
    )
