"""Exact Jaccard self-join on word shingles, using vertical partitioning.

Shingles are ordered globally by ascending frequency, and that order is partitioned into fragments. This splits each
document's set into segments, one per fragment. Sets are compared per fragment, and partial overlaps are summed per pair
(Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics", 2017).

Three optimizations reduce the number of candidate pairs without introducing false negatives:

* Identical sets are deduplicated before the join, and shingles unique to one set are counted but not stored.
* Two sets are compared only if both have enough shingles remaining from their first common shingle, and their parity
  bitmaps do not rule out a match. Frequent shingles sort last, so boilerplate does not generate candidate pairs.
* For connected components, sets that share a shingle are first compared with one representative. After that, only sets
  in different components are paired, so a large cluster of near-duplicates costs a few comparisons per member.

Shingles and sets are identified by their hashes.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    least,
    pmod,
    posexplode,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from mealmill.functions.expressions import sum_columns
from mealmill.llm.corpus import pack_keyed_rows, sanitize_text
from mealmill.llm.fragments import PARITY_WORDS, build_set_segments
from mealmill.operators.graphs import connected_components
from mealmill.operators.skew import skew_join, top_k_per_group, with_join_hint
from mealmill.sources.scratch import materialize

SETS_PER_TILE = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` consecutive words, with A-Z lowercased. A shorter text forms a single shingle, and a
    text with no words matches nothing. Shingles in more than about ``hot_frequency`` sets are distributed across tasks
    to avoid skew, which does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    hot_frequency: int = 16_384

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs at least one word, and the threshold must be above 0 and at most 1"
            )

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets of these sizes sharing ``overlap`` shingles meet the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return (
            overlap * ratio.denominator
            >= (size + other_size - overlap) * ratio.numerator
        )


def jaccard_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ID in its connected component.

    A row with no words forms its own component. Duplicate rows, and rows that share only an ID, are each matched on
    their own text. A row with a null ID still connects other rows; ``component_id`` is null if no member has an ID.
    """
    return _with_representatives(docs, similarity).selectExpr(
        "key.doc_id", "n_shingles", "leader.doc_id AS component_id"
    )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig(), *columns: Column
) -> DataFrame:
    """Map each distinct non-representative ``text_hash`` to the ``leader_hash`` of its component's representative.

    Both are the ``xxhash64`` of the ``sanitize_text`` output, so they distinguish components even when IDs are null or
    duplicated.

    If ``columns`` are given, return those and ``leader_hash`` for every row, including representatives. They are
    computed during the join's existing scan of the texts, which saves an extra scan and a join.
    """
    members = _with_representatives(
        docs.withColumn("text", sanitize_text()), similarity, *columns
    )
    leader_hash = col("leader.text_hash").alias("leader_hash")
    if columns:
        return members.select("extra.*", leader_hash)
    return materialize(
        members.select("key.text_hash", leader_hash)
        .where("text_hash != leader_hash")
        .distinct()
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each connected component, unchanged.

    Ties are broken by row hash, and exact duplicates are reduced to one row. Rows with no words match nothing and are
    all kept.
    """
    members = _with_representatives(docs, similarity).where("n_shingles > 0")
    key_counts = members.groupBy("key", expr("key = leader AS stays")).count()
    duplicate_keys = materialize(
        key_counts.where("NOT stays OR count > 1").drop("count")
    ).hint("merge")
    keyed_rows = pack_keyed_rows(docs)
    deduplicated = (
        skew_join(keyed_rows, duplicate_keys, "key")
        .where("stays IS NULL")
        .select("row")
    )
    if not duplicate_keys.where("stays").isEmpty():
        ties = skew_join(keyed_rows, duplicate_keys.where("stays"), "key", "inner")
        deduplicated = deduplicated.union(
            top_k_per_group(ties, ["key"], [xxhash64(to_json("row"))], 1).select("row")
        )
    return deduplicated.select("row.*")


def jaccard_self_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return the full self-join as members and links. Unlike components, it grows quadratically with cluster size.

    Members have ``doc_id``, ``set_id``, ``n_shingles`` and ``n_links``, the number of other rows that a row matches.
    Rows with identical sets share a ``set_id``, which is null if the text has no words. Links are the matching pairs,
    with ``set_id``, a larger ``other_id``, ``overlap`` and ``similarity``.
    """
    members, segments = build_set_segments(
        docs, similarity.shingle_words, similarity.threshold, similarity.hot_frequency
    )
    prefixes = _extract_prefixes(segments, similarity).withColumn(
        "component", col("set_id")
    )
    links = _links(_pair_across_components(prefixes, similarity), segments, similarity)

    set_counts = members.where("n_shingles > 0").groupBy("set_id").count()
    edges = links.selectExpr(
        "stack(2, set_id, other_id, other_id, set_id) AS (set_id, other_id)"
    )
    neighbors = skew_join(
        edges, set_counts.withColumnRenamed("set_id", "other_id"), "other_id"
    ).select("set_id", "count")
    degrees = (
        neighbors.union(set_counts.selectExpr("set_id", "count - 1"))
        .groupBy("set_id")
        .agg(F.sum("count").alias("n"))
    )
    members_with_degrees = skew_join(members, degrees, "set_id")
    return (
        members_with_degrees.selectExpr(
            "key.doc_id", "set_id", "n_shingles", "coalesce(n, 0) AS n_links"
        ),
        links,
    )


def _with_representatives(
    docs: DataFrame, similarity: SimilarityConfig, *columns: Column
) -> DataFrame:
    """Return the members from :func:`build_set_segments` with ``leader``, the key of their component's representative."""
    members, segments = build_set_segments(
        docs,
        similarity.shingle_words,
        similarity.threshold,
        similarity.hot_frequency,
        *columns,
    )
    prefixes = _extract_prefixes(segments, similarity)

    def build_edges(pairs: DataFrame) -> DataFrame:
        return _links(pairs, segments, similarity).select("set_id", "other_id")

    initial_roots = connected_components(
        build_edges(_pair_with_representatives(prefixes, similarity))
    )
    remaining_pairs = _pair_across_components(
        _assign_components(prefixes, initial_roots), similarity
    )
    clustered = _assign_components(
        members, _merge_components(initial_roots, build_edges(remaining_pairs))
    )
    min_key = F.min(struct(isnull("key.doc_id"), "key"))["key"]
    representatives = (
        clustered.where("n_shingles > 0")
        .groupBy("component")
        .agg(min_key.alias("leader"))
    )
    return skew_join(clustered, representatives, "component").withColumn(
        "leader", coalesce("leader", "key")
    )


def _assign_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = skew_join(
        df, with_join_hint(roots).withColumnRenamed("node", "set_id"), "set_id"
    )
    return joined.withColumn("component", coalesce("root", "set_id")).drop("root")


def _merge_components(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Update ``roots`` by merging the components connected by ``links``, contracting each component to a single node."""
    if links.isEmpty():
        return roots
    partial_edges = _assign_components(links, roots).selectExpr(
        "component AS other_component", "other_id AS set_id"
    )
    merged = connected_components(
        _assign_components(partial_edges, roots).select("component", "other_component")
    )
    remapped = skew_join(roots, with_join_hint(merged).toDF("root", "new_root"), "root")
    return materialize(
        remapped.selectExpr("node", "coalesce(new_root, root) AS root").union(merged)
    )


def _extract_prefixes(segments: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each set's prefix: the shingles that could be the first it has in common with a matching set.

    ``rest`` is the number of shingles remaining in the set, including the current one.
    """
    size, suffix_size = col("size"), col("rest")
    can_match = similarity.is_reached(suffix_size, size, suffix_size)
    set_columns = ["set_id", "size", "shared", "parities"]
    shingles = segments.where(can_match).select(
        *set_columns, "rest", posexplode("ranks").alias("place", "rank")
    )
    return shingles.select(
        "rank", *set_columns, (suffix_size - col("place")).alias("rest")
    ).where(can_match)


def _size_columns() -> tuple[Column, Column]:
    return col("size"), col("other_size")


def _add_other_prefix(df: DataFrame, *shared: str) -> DataFrame:
    """Rename the right side of a self-join to ``other_id``, ``other_size`` and so on, except the ``shared`` columns."""
    return df.toDF(
        *[
            name if name in shared else f"other_{name.removeprefix('set_')}"
            for name in df.columns
        ]
    )


def _filter_candidate_pairs(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Apply the positional filter: return distinct pairs that could match given full overlap from the joined shingle on."""
    filtered = candidates.where(
        similarity.is_reached(least("rest", "other_rest"), *_size_columns())
    )
    return filtered.selectExpr(
        "least(set_id, other_id) AS set_id", "greatest(set_id, other_id) AS other_id"
    ).distinct()


def _pair_with_representatives(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair the sets that share a shingle with their representative, the set with the fewest rarer shingles."""
    representative = F.min(struct(expr("size - rest"), "set_id", "size", "rest")).alias(
        "leader"
    )
    representatives = (
        prefixes.groupBy("rank")
        .agg(representative)
        .select("rank", "leader.set_id", "leader.size", "leader.rest")
    )
    candidates = skew_join(
        prefixes,
        _add_other_prefix(representatives, "rank").hint("merge"),
        "rank",
        "inner",
    )
    return _filter_candidate_pairs(candidates.where("set_id != other_id"), similarity)


def _pair_across_components(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return all candidate pairs whose ``component`` differs.

    Members of a shingle's largest component are never joined to each other, and its sets are partitioned into tiles.
    """
    component_counts = prefixes.groupBy("rank", "component").count()
    shingle_stats = component_counts.groupBy("rank").agg(
        count("*").alias("components"),
        F.max(struct("count", "component"))["component"].alias("main"),
        ceil(F.sum("count") / SETS_PER_TILE).alias("tiles"),
    )
    cross_component_shingles = shingle_stats.where("components > 1").drop("components")
    entries = materialize(
        skew_join(prefixes, cross_component_shingles.hint("merge"), "rank", "inner")
    )

    def join_by_tile(left: DataFrame, right: DataFrame) -> DataFrame:
        replicated = left.withColumn("tile", explode(expr("sequence(0, tiles - 1)")))
        salted = _add_other_prefix(
            right.withColumn("tile", pmod("set_id", "tiles")), "rank", "tile"
        )
        return replicated.join(salted.hint("merge"), ["rank", "tile"]).where(
            "component != other_component"
        )

    is_main = col("component") == col("main")
    # The smaller set in a matching pair must also meet the threshold against a set of its own size.
    smaller = entries.where(
        similarity.is_reached(col("rest"), col("size"), col("size"))
    )
    candidates = join_by_tile(smaller.where(~is_main), entries).union(
        join_by_tile(entries.where(~is_main), smaller.where(is_main))
    )
    # Each differing parity bit implies at least one shingle that is in only one of the two sets.
    hamming_distance = sum_columns(
        expr(f"bit_count(parities[{i}] ^ other_parities[{i}])")
        for i in range(PARITY_WORDS)
    )
    max_overlap = shiftright(col("shared") + col("other_shared") - hamming_distance, 1)
    return _filter_candidate_pairs(
        candidates.where(similarity.is_reached(max_overlap, *_size_columns())),
        similarity,
    )


def _links(
    pairs: DataFrame, segments: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Sum each pair's per-fragment overlaps and return the pairs that meet the similarity threshold."""
    segment_ranks = with_join_hint(segments).select(
        "set_id", "size", "fragment", "ranks"
    )
    left_segments = skew_join(pairs, segment_ranks, "set_id", "inner")
    aligned = skew_join(
        left_segments,
        _add_other_prefix(segment_ranks, "fragment"),
        ["other_id", "fragment"],
        "inner",
    )
    partial_overlap = F.size(array_intersect("ranks", "other_ranks"))
    overlaps = aligned.groupBy("set_id", "other_id", "size", "other_size").agg(
        F.sum(partial_overlap).alias("overlap")
    )
    matches = overlaps.where(similarity.is_reached(col("overlap"), *_size_columns()))
    return materialize(
        matches.selectExpr(
            "set_id",
            "other_id",
            "overlap",
            "overlap / (size + other_size - overlap) AS similarity",
        )
    )
