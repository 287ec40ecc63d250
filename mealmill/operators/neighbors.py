"""Exact k-nearest-neighbor search over foods by protein, carbs and fat."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    conv,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    shiftright,
    sort_array,
    struct,
)

from mealmill.operators.ordering import SLICE_COLUMN, with_range_slice
from mealmill.operators.skew import (
    skew_join,
    materialize_with_join_hint,
    repartition_small_scan,
    top_k_per_group,
)
from mealmill.sources.scratch import materialize
from mealmill.vocabulary import MACROS

# A Z-order key is an array of 64-bit words, each holding BITS_PER_WORD bits of every axis.
Z_ORDER_WORDS = 3
BITS_PER_WORD = 20
# Pad the curve by this multiple of the typical value range so that it also orders most outliers.
Z_ORDER_MARGIN = 500
# Number of preceding and following points on the curve used to derive a point's search radius.
Z_ORDER_NEIGHBORS = 16
# Cells with more points than this are salted into parts that separate tasks can search.
POINTS_PER_PART = 256


def _distance_sql(other: str) -> str:
    return (
        "sqrt("
        + " + ".join(f"pow({macro} - {other}.{macro}, 2)" for macro in MACROS)
        + ")"
    )


def find_nearest_foods(foods: DataFrame, k: int = 5) -> DataFrame:
    """Return each food's ``k`` nearest neighbors by Euclidean distance in grams, excluding itself.

    A point's neighbors on a Z-order curve give a search radius guaranteed to contain enough foods. That radius is then
    searched on a grid with cells of similar width, so the resolution adapts to dense and sparse regions.
    Foods with identical values are deduplicated into one point with up to ``k + 1`` representatives.
    """
    foods = foods.select(
        "food_name", *[(col(macro) + 0.0).alias(macro) for macro in MACROS]
    )
    representatives = top_k_per_group(foods, MACROS, ["food_name"], k + 1).groupBy(
        *MACROS
    )
    points = _with_radius(
        representatives.agg(collect_list("food_name").alias("names")),
        _z_order_key(foods),
        k,
    )

    candidates = _join_within_radius(points).withColumn(
        "neighbor_name", explode("other.names")
    )
    nearest = top_k_per_group(
        candidates, MACROS, ["distance", "neighbor_name"], k + 1
    ).groupBy(*MACROS)
    nearest = nearest.agg(
        sort_array(collect_list(struct("distance", "neighbor_name"))).alias("nearest")
    )
    neighbors = F.slice(
        F.filter(
            "nearest", lambda neighbor: neighbor["neighbor_name"] != col("food_name")
        ),
        1,
        k,
    )
    ranked = skew_join(foods, nearest, MACROS).select(
        "food_name", posexplode(neighbors).alias("at", "near")
    )
    return ranked.selectExpr(
        "food_name", "at + 1 AS rank_no", "near.neighbor_name", "near.distance"
    )


def _z_order_key(foods: DataFrame) -> Column:
    """Build the Z-order sort key. It affects only how tight the search radii are, never the results."""
    ranges = [
        bounds or [0.0, 0.0]
        for bounds in foods.approxQuantile(list(MACROS), [0.001, 0.999], 0.0005)
    ]
    width = max(high - low for low, high in ranges) or 1.0
    cells_per_axis = 2 ** (Z_ORDER_WORDS * BITS_PER_WORD)

    def quantize(macro: str, low: float) -> Column:
        normalized = ((col(macro) - low) / width + Z_ORDER_MARGIN) / (
            2 * Z_ORDER_MARGIN + 1
        )
        return least(
            greatest(floor(normalized * cells_per_axis), lit(0)),
            lit(cells_per_axis - 1),
        )

    def encode_word(cells: Column, word_index: int) -> Column:
        def interleave(acc: Column, axis_cell: Column) -> Column:
            axis_bits = (
                shiftright(axis_cell, word_index * BITS_PER_WORD) % 2**BITS_PER_WORD
            )
            # Parsing binary digits as octal leaves two zero bits beside each one for the other two axes.
            return acc * 2 + conv(F.bin(axis_bits), 8, 10).cast("bigint")

        return aggregate(cells, expr("0L"), interleave)

    cells = array(*[quantize(macro, low) for macro, (low, _) in zip(MACROS, ranges)])
    return array(
        *[
            encode_word(cells, word_index)
            for word_index in reversed(range(Z_ORDER_WORDS))
        ]
    )


def _with_radius(points: DataFrame, position: Column, k: int) -> DataFrame:
    """Add a ``radius`` covering at least ``k`` other points (or all of them) and the corresponding grid ``level``."""
    order = ["position", *MACROS]
    sliced = with_range_slice(points.withColumn("position", position), order)
    half_window = max(Z_ORDER_NEIGHBORS, k)
    neighbor_window = (
        Window.partitionBy(SLICE_COLUMN)
        .orderBy(*order)
        .rowsBetween(-half_window, half_window)
    )
    diameter = sliced.selectExpr(
        " + ".join(f"max({macro}) - min({macro})" for macro in MACROS)
    ).scalar()
    kth_distance = expr(
        f"get(sort_array(transform(nearby, other -> {_distance_sql('other')})), {k})"
    )
    # Add a small tolerance so rounding cannot push the farthest neighbor outside the searched cells.
    radius = coalesce(kth_distance, diameter) * (1 + 1e-9)
    radius_df = sliced.withColumn(
        "nearby", collect_list(struct(*MACROS)).over(neighbor_window)
    ).withColumn("radius", radius)
    level = coalesce(ceil(log2("radius")), lit(0)).alias("level")
    return materialize(radius_df.select(*points.columns, "radius", level))


def _join_within_radius(points: DataFrame) -> DataFrame:
    """Join each point to every ``other`` point within its radius, including itself."""
    queries, grid_index = _grid_sides(points)
    pairs = queries.join(grid_index.hint("merge"), ["cell", "part"])
    return pairs.withColumn("distance", expr(_distance_sql("other"))).where(
        "distance <= radius"
    )


def _grid_sides(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the query and index sides of the grid join, keyed by ``cell`` and the salt ``part``.

    The query side has a row for each cell and part a point searches. The index side lists each point as ``other`` in
    the queried cells containing it. Cells are ``2 ** level`` wide, so an outlier's coarse cell may hold most points.
    """
    # The number of levels is bounded by the exponent range of a double.
    levels = points.agg(collect_set("level")).scalar()
    cell = struct("level", *[f"{macro}_cell" for macro in MACROS]).alias("cell")
    queries = repartition_small_scan(points).drop("names")
    for macro in MACROS:
        cell_range = f"sequence(floor(({macro} - radius) / pow(2, level)), floor(({macro} + radius) / pow(2, level)))"
        queries = queries.withColumn(f"{macro}_cell", explode(expr(cell_range)))
    grid_index = repartition_small_scan(points).withColumn("level", explode(levels))
    grid_index = grid_index.select(
        "level",
        *[expr(f"floor({macro} / pow(2, level)) AS {macro}_cell") for macro in MACROS],
        struct(*MACROS, "names").alias("other"),
    )
    queries = queries.select(*MACROS, "radius", cell)
    grid_index = grid_index.select(cell, "other")
    part_counts = grid_index.groupBy("cell").agg(
        ceil(count("*") / POINTS_PER_PART).alias("parts")
    )
    queried_cells = materialize_with_join_hint(
        part_counts.join(
            queries.select("cell").distinct().hint("merge"), "cell", "left_semi"
        )
    )
    return (
        skew_join(queries, queried_cells, "cell", "inner").withColumn(
            "part", explode(expr("sequence(0, parts - 1)"))
        ),
        skew_join(grid_index, queried_cells, "cell", "inner").selectExpr(
            "cell", "pmod(xxhash64(other), parts) AS part", "other"
        ),
    )
