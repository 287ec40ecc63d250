"""A "text contains key" join built from equi-joins, for when both sides are too large for a cross join.

A key's *anchor* is its longest prefix with one of a few fixed widths. Each text is exploded into n-grams of those
widths. Where an n-gram matches an anchor, a candidate substring is extracted at that position for each key length with
that anchor, and the candidates are joined to the keys. Both joins match at most one row per input row, so the work is
linear in the number of keys and texts, however many of them share words.

Most n-grams start at a position where no key does, such as inside a word. These are filtered out before the shuffle by
their *prefix hash*: the first few characters, hashed into a fixed number of buckets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    least,
    left,
    length,
    lit,
    pmod,
    substr,
    xxhash64,
)

from mealmill.operators.skew import (
    skew_join,
    materialize_with_join_hint,
    repartition_small_scan,
    with_join_hint,
)
from mealmill.sources.scratch import materialize
from mealmill.sources.sizing import join_hint

SHORT_WIDTHS = [0, 1, 2, 4]
LONG_WIDTHS = [8, 16]
PREFIX_VALUES = 1 << 16


def containment_join(df: DataFrame, text: Column, keys: DataFrame) -> DataFrame:
    """Join each row of ``df`` once to every distinct ``key`` in ``keys`` that is a substring of its ``text``.

    Matching is literal, and every text contains the empty key.
    """
    return join_stored_keys(
        df, text, materialize(keys.select("key").distinct()).dropna()
    )


def join_stored_keys(df: DataFrame, text: Column, keys: DataFrame) -> DataFrame:
    """Perform a :func:`containment_join` against a stored table whose only column, ``key``, is unique and non-null."""
    if join_hint(keys) == "broadcast":
        return _join_at_anchors(
            df, text, with_join_hint(keys), SHORT_WIDTHS + LONG_WIDTHS
        )

    # Short keys are few but account for most n-grams. If they can be broadcast, those n-grams need no shuffle.
    is_short = length("key") < LONG_WIDTHS[0]
    prefix_hashes = keys.select(
        _opening("key", lit(1), _anchor_width(SHORT_WIDTHS)).alias("_opening")
    ).distinct()
    short_key_matches = _join_at_anchors(
        df,
        text,
        materialize_with_join_hint(keys.where(is_short)),
        SHORT_WIDTHS,
        prefix_hashes,
    )
    long_key_matches = _join_at_anchors(
        df, text, with_join_hint(keys.where(~is_short)), LONG_WIDTHS, prefix_hashes
    )
    return short_key_matches.unionByName(long_key_matches)


def _anchor_width(widths: list[int]) -> Column:
    return array_max(F.filter(lit(widths), lambda width: width <= length("key")))


def _opening(text: str, start: Column | str, width: Column | str) -> Column:
    prefix = substr(text, start, least(width, lit(SHORT_WIDTHS[-1])))
    return pmod(xxhash64(prefix), PREFIX_VALUES)


def _join_at_anchors(
    df: DataFrame,
    text: Column,
    keys: DataFrame,
    anchor_widths: list[int],
    prefix_hashes: DataFrame | None = None,
) -> DataFrame:
    """Run the containment join for keys no shorter than ``anchor_widths[0]``.

    If given, ``prefix_hashes`` must include the prefix hash of every key.
    """
    widths = lit(anchor_widths)
    # There are no more anchors than keys, and they inherit the keys' join hint.
    anchors = keys.groupBy(
        xxhash64(left("key", _anchor_width(anchor_widths))).alias("_anchor")
    ).agg(collect_set(length("key")).alias("_lengths"))
    positions = (
        repartition_small_scan(df)
        .withColumn("_text", text)
        .withColumn(
            "_width", explode(F.filter(widths, lambda width: width <= length("_text")))
        )
        .withColumn(
            "_start",
            explode(expr("sequence(1, if(_width = 0, 1, length(_text) - _width + 1))")),
        )
    )
    if prefix_hashes is not None and join_hint(keys) == "merge":
        # Safe to broadcast: there are at most PREFIX_VALUES prefix hashes, regardless of the number of keys.
        matches_key_prefix = _opening("_text", "_start", "_width") == col("_opening")
        positions = positions.join(
            broadcast(prefix_hashes), matches_key_prefix, "left_semi"
        )
    ngrams = positions.select(
        *df.columns,
        "_start",
        xxhash64(substr("_text", "_start", "_width")).alias("_anchor")
    )
    candidates = (
        skew_join(ngrams, anchors, "_anchor", "inner")
        .withColumn("_text", text)
        .withColumn("_length", explode("_lengths"))
        .withColumn("key", substr("_text", "_start", "_length"))
        .where("_start + _length - 1 <= length(_text) AND instr(_text, key) = _start")
        .select(*df.columns, "key")
    )
    return skew_join(candidates, keys, "key", "left_semi")
