"""Frequent itemset mining over meal ingredients."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    explode,
    lit,
    posexplode,
    size,
)

from mealmill.functions.expressions import map_lookup
from mealmill.functions.text import term_set
from mealmill.operators.skew import skew_join, repartition_small_scan, with_join_hint
from mealmill.sources.scratch import materialize


def frequent_ingredient_sets(
    history: DataFrame, one_in: int = 200, min_meals: int = 5, max_size: int = 4
) -> DataFrame:
    """Return itemsets of 2 to ``max_size`` ingredients found in at least ``1 / one_in`` of meals, with support and lift.

    Itemsets grow by one ingredient per pass, as in Apriori. Only a basket's frequent itemsets are extended, and only
    with frequent ingredients, which avoids a combinatorial explosion on long recipes.
    """
    baskets = history.groupBy(term_set("ingredients").alias("options")).agg(
        count("*").alias("weight")
    )
    baskets = materialize(baskets).where("size(options) > 0")
    total_meals = baskets.agg(F.sum("weight")).first()[0] or 1

    def count_frequent(df: DataFrame, key: str) -> DataFrame:
        counts = df.groupBy(key).agg(F.sum("weight").alias("meals"))
        return counts.where(
            (col("meals") * one_in >= total_meals) & (col("meals") >= min_meals)
        )

    # Safe to collect: at most one_in times the mean basket size, regardless of the number of meals.
    frequent_items = count_frequent(
        baskets.withColumn("item", explode("options")), "item"
    ).collect()
    support_by_item = {
        item: meal_count / total_meals for item, meal_count in frequent_items
    }

    candidate_items = F.filter("options", lambda item: item.isin(*support_by_item))
    candidates = _extend_itemsets(
        repartition_small_scan(baskets).withColumns(
            {"options": candidate_items, "ingredients": array()}
        )
    )
    itemsets_by_size = []
    for _ in range(2, max_size + 1):
        candidates = _extend_itemsets(candidates)
        itemsets_by_size.append(materialize(count_frequent(candidates, "ingredients")))
        candidates = skew_join(
            candidates, with_join_hint(itemsets_by_size[-1]), "ingredients", "left_semi"
        )

    itemsets = reduce(DataFrame.unionByName, itemsets_by_size).withColumn(
        "support", col("meals") / total_meals
    )
    expected_support = aggregate(
        "ingredients",
        lit(1.0),
        lambda acc, item: acc * map_lookup(item, support_by_item),
    )
    lift = (col("support") / expected_support).alias("lift")
    return itemsets.select(
        "ingredients", size("ingredients").alias("set_size"), "meals", "support", lift
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset by each of its ``options``. Only later options remain, so each set is built once, sorted."""
    return itemsets.select("*", posexplode("options").alias("at", "item")).selectExpr(
        "concat(ingredients, array(item)) AS ingredients",
        "slice(options, at + 2, size(options)) AS options",
        "weight",
    )
