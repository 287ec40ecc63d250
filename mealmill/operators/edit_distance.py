"""Exact Levenshtein distance joins, implemented as equi-joins on signatures that similar strings must share."""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    concat,
    count,
    explode,
    expr,
    length,
    levenshtein,
    lit,
    md5,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
)

from mealmill.operators.skew import (
    skew_join,
    materialize_with_join_hint,
    repartition_small_scan,
    top_k_per_group,
)
from mealmill.sources.scratch import materialize

MAX_EDITS = 2
NUM_SEGMENTS = 5


def _delete_char(text_col: str, position_col: str) -> Column:
    """Delete the code point at a 1-based position. Position 0 leaves the text unchanged."""
    return expr(
        f"concat(left({text_col}, {position_col} - 1), substr({text_col}, {position_col} + 1))"
    )


def build_single_edit_edges(texts: DataFrame) -> DataFrame:
    """Build edges between the ``id`` values of distinct texts, connecting all those reachable through single edits.

    Texts that differ at one position share a deletion variant. Rather than being linked pairwise, each is linked to
    one hub in its group, and to the text equal to the variant if there is one.
    """
    variants = (
        repartition_small_scan(texts)
        .withColumn("position", explode(sequence(lit(0), length("text"))))
        .select(
            "id",
            "position",
            unhex(md5(_delete_char("text", "position"))).alias("variant"),
        )
    )
    groups = variants.groupBy("variant", "position").agg(
        F.min("id").alias("hub"), count("*").alias("members")
    )
    hubs = groups.where("members > 1 OR position = 0").selectExpr(
        "variant", "position AS hub_position", "hub"
    )
    joined = skew_join(variants, materialize_with_join_hint(hubs), "variant", "inner")
    return joined.where("id != hub AND hub_position IN (0, position)").select(
        "id", "hub"
    )


def find_nearest_spellings(
    texts: DataFrame, words: DataFrame, max_bucket_size: int = 32
) -> DataFrame:
    """For each distinct ``text``, return the ``item`` and ``distance`` of the nearest ``word`` within two edits, if any.

    Ties are broken by the smallest item. Words are split into segments, of which two edits affect at most two. Each
    word is indexed in one bucket per segment pair, keyed by the remaining segments, and each text probes the buckets
    that could hold a match. Buckets of up to ``max_bucket_size`` words are compared exhaustively; larger buckets are
    searched by deletion variants.
    """
    segment_pairs = list(combinations(range(NUM_SEGMENTS), 2))
    word_index = _build_signatures(
        repartition_small_scan(words), "word", [(i, j, 0, 0) for i, j in segment_pairs]
    )
    word_index = word_index.select(
        "bucket", "damaged", struct("item", "word").alias("entry")
    )
    buckets = top_k_per_group(
        word_index, ["bucket"], ["damaged"], max_bucket_size + 1
    ).groupBy("bucket")
    buckets = buckets.agg(
        when(count("*") <= max_bucket_size, collect_list("entry")).alias("entries")
    )

    # For adjacent segments, only the sum of the two length deltas matters.
    edit_patterns = [
        (i, j, *length_deltas)
        for (i, j), length_deltas in product(
            segment_pairs, product((-1, 0, 1), repeat=2)
        )
        if j > i + 1 or length_deltas[1] in (0, length_deltas[0])
    ]
    probes = materialize(
        skew_join(
            _build_signatures(repartition_small_scan(texts), "text", edit_patterns),
            materialize_with_join_hint(buckets),
            "bucket",
            "inner",
        )
    )
    candidates = probes.select("text", explode("entries").alias("entry"))
    large_bucket_probes = probes.where("entries IS NULL").select(
        "text", "bucket", "damaged"
    )
    if not large_bucket_probes.isEmpty():
        candidates = candidates.unionByName(
            _search_by_deletions(large_bucket_probes, word_index)
        )

    distance = levenshtein("text", "entry.word", MAX_EDITS).alias("distance")
    matches = candidates.select("text", "entry.item", distance).where("distance >= 0")
    return top_k_per_group(matches, ["text"], ["distance", "item"], 1).drop("rank_no")


def _build_signatures(
    df: DataFrame, text_col: str, edit_patterns: list[tuple[int, int, int, int]]
) -> DataFrame:
    """Emit a row per edit pattern, hashing the unedited segments into ``bucket`` and keeping the rest in ``damaged``.

    An edit pattern holds two segment indices of the original word and each segment's length delta in code points.
    """
    patterns_sql = ", ".join(f"struct{pattern}" for pattern in edit_patterns)
    word_length = f"(length({text_col}) - growth_1 - growth_2)"
    bounds = df.select(
        "*",
        expr(
            f"inline(array({patterns_sql})) AS (segment_1, segment_2, growth_1, growth_2)"
        ),
    ).select(
        "*",
        expr(f"{word_length} AS word_size"),
        expr(f"int(segment_1 * {word_length} div {NUM_SEGMENTS}) AS start_1"),
        expr(
            f"int((segment_1 + 1) * {word_length} div {NUM_SEGMENTS}) + growth_1 AS end_1"
        ),
        expr(
            f"int(segment_2 * {word_length} div {NUM_SEGMENTS}) + growth_1 AS start_2"
        ),
        expr(
            f"int((segment_2 + 1) * {word_length} div {NUM_SEGMENTS}) + growth_1 + growth_2 AS end_2"
        ),
    )

    def slice_text(start: str, end: str) -> Column:
        return expr(f"substr(left({text_col}, {end}), greatest({start}, 0) + 1)")

    unedited = [
        slice_text("0", "start_1"),
        slice_text("end_1", "start_2"),
        slice_text("end_2", f"length({text_col})"),
    ]
    return bounds.select(
        *df.columns,
        xxhash64("word_size", "segment_1", "segment_2", *unedited).alias("bucket"),
        concat(slice_text("start_1", "end_1"), slice_text("start_2", "end_2")).alias(
            "damaged"
        ),
    )


def _search_by_deletions(probes: DataFrame, word_index: DataFrame) -> DataFrame:
    """Pair texts and words in the same bucket whose edited segments match after up to two deletions from each.

    Words that yield the same variant by deleting the same positions are reached by the same edits, so only the
    smallest entry is kept. This bounds the join fan-out per text, regardless of how many words are similar.
    """
    words = skew_join(
        word_index,
        materialize_with_join_hint(probes.select("bucket").distinct()),
        "bucket",
        "left_semi",
    )
    variant_index = (
        _generate_deletions(words)
        .groupBy("variant", "early", "late")
        .agg(F.min("entry").alias("entry"))
    )
    return (
        skew_join(
            _generate_deletions(repartition_small_scan(probes)),
            materialize_with_join_hint(variant_index),
            "variant",
            "inner",
        )
        .select("text", "entry")
        .distinct()
    )


def _generate_deletions(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("late", explode(expr("sequence(0, length(damaged))")))
        .withColumn("damaged", _delete_char("damaged", "late"))
        .withColumn("early", explode(expr("sequence(0, greatest(late - 1, 0))")))
        .withColumn("variant", xxhash64("bucket", _delete_char("damaged", "early")))
        .drop("bucket", "damaged")
    )
