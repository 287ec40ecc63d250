"""Pairwise comparison of dishes from a user's history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    explode,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    nanvl,
    posexplode,
    struct,
    when,
)

from mealmill.functions.analysis import amount, score
from mealmill.functions.numbers import round_binary, parse_float
from mealmill.functions.text import or_default, normalize_term
from mealmill.operators.graphs import page_rank
from mealmill.operators.history import get_earliest_by_name
from mealmill.operators.skew import skew_join, top_k_per_group
from mealmill.vocabulary import NUTRIENTS

METRICS = (*NUTRIENTS, "health_score")


def _dish_struct() -> Column:
    """Build a struct of the fields to compare. A score the model omitted becomes '0'; an explicit null stays null."""
    has_score_key = array_contains("json_keys", "health_score")
    score_text = when(has_score_key, col("health_score")).otherwise(
        or_default("health_score", "0")
    )
    return struct(
        "analysis_id",
        "nutrients",
        *[amount(nutrient).alias(nutrient) for nutrient in NUTRIENTS],
        score().alias("health_score"),
        score_text.alias("score_text"),
    ).alias("dish")


def _difference(metric: str) -> Column:
    return round_binary(col(f"dish_2.{metric}") - col(f"dish_1.{metric}"))


def _verdict() -> Column:
    score_1 = parse_float(col("dish_1.score_text"))
    score_2 = parse_float(col("dish_2.score_text"))
    # The difference is NaN if either score is NaN or both are the same infinity. Treat that as a tie.
    score_diff = nanvl(score_1 - score_2, lit(0.0))
    verdict = (
        when(score_diff > 0, "first")
        .when(score_diff < 0, "second")
        .when(score_diff == 0, "equal")
    )
    return verdict.alias("verdict")


def filter_requested_entries(history: DataFrame, pairs: DataFrame) -> DataFrame:
    """Filter the history to the names in each user's pairs. Other entries cannot affect a comparison."""
    requested_names = pairs.select(
        "user_id", explode(array("name_1", "name_2")).alias("name")
    ).distinct()
    return skew_join(history, requested_names, ["user_id", "name"], "left_semi")


def resolve_pairs(pairs: DataFrame, history: DataFrame) -> DataFrame:
    """Add the earliest entry for each name as ``dish_1`` and ``dish_2``. Pairs with an unmatched name are dropped.

    Both names are resolved in a single join, so the history is scanned once.
    """
    sides = pairs.select(
        "*", posexplode(array("name_1", "name_2")).alias("side", "name")
    )
    earliest = get_earliest_by_name(
        history, keep=["nutrients", "nutrients_num", "health_score", "json_keys"]
    )
    matched = skew_join(sides, earliest, ["user_id", "name"], "inner").select(
        *pairs.columns, "side", _dish_struct()
    )
    dish_aggs = [
        expr(f"any_value(dish) FILTER (WHERE side = {side}) AS dish_{side + 1}")
        for side in (0, 1)
    ]
    return (
        matched.groupBy(*pairs.columns)
        .agg(*dish_aggs)
        .dropna(subset=["dish_1", "dish_2"])
    )


def compare_items(pairs: DataFrame, history: DataFrame) -> DataFrame:
    """Return five rows per pair (nutrients and score) with both values and their difference, second minus first."""
    metric_structs = [
        struct(
            lit(metric.replace("_", " ").title()).alias("nutrient"),
            lit(seq_no).alias("seq_no"),
            col(f"dish_1.{metric}").alias("value_1"),
            col(f"dish_2.{metric}").alias("value_2"),
            _difference(metric).alias("difference"),
        )
        for seq_no, metric in enumerate(METRICS, start=1)
    ]
    return resolve_pairs(pairs, history).select(
        *pairs.columns, inline(array(*metric_structs))
    )


def healthier_verdict(pairs: DataFrame, history: DataFrame) -> DataFrame:
    """Return both dishes' raw values and a verdict on which scores higher: 'first', 'second' or 'equal'.

    An unparseable score gives a null verdict. Defaulting it to 0, as the statistics do, could pick the wrong winner.
    """
    display_cols = []
    for side in (1, 2):
        display_cols += [
            or_default(f"dish_{side}.nutrients.{name}", "N/A").alias(f"{name}_{side}")
            for name in NUTRIENTS
        ]
        display_cols.append(col(f"dish_{side}.score_text").alias(f"score_{side}"))
    return resolve_pairs(pairs, history).select(
        *pairs.columns, *display_cols, _verdict()
    )


def _resolved_default_pairs(history: DataFrame) -> DataFrame:
    """Resolve default pairs without a join, as a user's first two entries include the earliest for both names."""
    earliest = top_k_per_group(history, ["user_id"], ["ts", "analysis_id"], 2)
    entry = struct("name", _dish_struct())
    pairs = earliest.groupBy("user_id").agg(
        min_by(entry, "rank_no").alias("a"), max_by(entry, "rank_no").alias("b")
    )
    return pairs.where("a.name != '' AND b.name != ''").selectExpr(
        "user_id",
        "a.name AS name_1",
        "b.name AS name_2",
        "a.dish AS dish_1",
        "if(a.name = b.name, a.dish, b.dish) AS dish_2",
    )


def default_pairs(history: DataFrame) -> DataFrame:
    """Pair the names of each user's first two entries. A single entry pairs with itself; unnamed ones give no pair."""
    return _resolved_default_pairs(history).select("user_id", "name_1", "name_2")


def compare_default_meals(history: DataFrame) -> DataFrame:
    """Compute the differences and verdict for each user's default pair. Equal names resolve to the earlier entry."""
    return _resolved_default_pairs(history).select(
        "user_id",
        "name_1",
        "name_2",
        col("dish_1.analysis_id").alias("analysis_id_1"),
        col("dish_2.analysis_id").alias("analysis_id_2"),
        *[_difference(nutrient).alias(f"{nutrient}_diff") for nutrient in NUTRIENTS],
        _difference("health_score").alias("score_diff"),
        _verdict(),
    )


def rank_dishes_by_verdicts(verdicts: DataFrame, iterations: int = 20) -> DataFrame:
    """Score dishes with PageRank, treating each decided comparison as an edge from the loser to the winner."""
    dish_1 = normalize_term("name_1")
    dish_2 = normalize_term("name_2")
    first_won = col("verdict") == "first"
    edges = verdicts.where((col("verdict") != "equal") & (dish_1 != dish_2)).select(
        when(first_won, dish_2).otherwise(dish_1).alias("source"),
        when(first_won, dish_1).otherwise(dish_2).alias("target"),
    )
    ranks = page_rank(edges, iterations)
    return ranks.selectExpr(
        "node AS dish", "in_degree AS wins", "out_degree AS losses", "score"
    )
