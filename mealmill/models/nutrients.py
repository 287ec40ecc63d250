"""Regression and clustering on the catalog's nutrient values."""

import warnings

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    get,
    lit,
    sqrt,
    stddev_pop,
)

from mealmill.functions.expressions import sum_columns
from mealmill.vocabulary import MACROS

# The normal equations are treated as singular if the ratio of smallest to largest singular value is below this.
RANK_TOLERANCE = 1e-13


def fit_calorie_factors(foods: DataFrame) -> DataFrame:
    """Fit the kcal per gram of each macro to the catalog by least squares; null if there is no unique solution.

    The first pass aggregates the 3 x 3 normal equations, and the second computes the RMSE.
    """
    products = [
        expr(f"coalesce(sum({row} * {column}), 0)")
        for row in MACROS
        for column in (*MACROS, "calories")
    ]
    system = np.array(foods.agg(*products).first(), dtype=float).reshape(
        len(MACROS), -1
    )
    factors = [
        lit(factor).cast("double")
        for factor in _solve_normal_equations(system[:, :-1], system[:, -1])
    ]
    residual = col("calories") - sum_columns(
        factor * col(macro) for macro, factor in zip(MACROS, factors)
    )
    return foods.agg(
        count("*").alias("food_count"),
        *[factor.alias(f"kcal_per_{macro}") for macro, factor in zip(MACROS, factors)],
        sqrt(avg(residual * residual)).alias("rms_error"),
    )


def _solve_normal_equations(
    gram: np.ndarray, moments: np.ndarray
) -> list[float | None]:
    scales = np.sqrt(np.diag(gram))
    if np.isfinite(gram).all() and scales.all():
        scaled_gram = gram / np.outer(scales, scales)
        if np.linalg.cond(scaled_gram) * RANK_TOLERANCE < 1:
            return (np.linalg.solve(scaled_gram, moments / scales) / scales).tolist()
    return [None] * len(moments)


def cluster_foods(foods: DataFrame, clusters: int = 8, seed: int = 7) -> DataFrame:
    """Cluster foods by k-means on standardized macros, and return each food's cluster and its center in grams."""
    max_abs = foods.agg(*[F.max(F.abs(macro)) for macro in MACROS]).first()
    if max_abs[0] is None:
        return foods.selectExpr(
            "food_name",
            "0 AS cluster_no",
            *[f"{macro} AS center_{macro}" for macro in MACROS],
        )

    # Apply max-abs scaling first so that an extreme outlier cannot overflow the variance.
    scaled = [col(macro) / (scale or 1.0) for macro, scale in zip(MACROS, max_abs)]
    means, stddevs = foods.agg(
        array(*map(avg, scaled)), array(*map(stddev_pop, scaled))
    ).first()
    standardized = [
        (column - mean) / (stddev or 1.0)
        for column, mean, stddev in zip(scaled, means, stddevs)
    ]
    features = foods.select(
        "food_name", array_to_vector(array(*standardized)).alias("features")
    )
    model = KMeans(
        k=clusters,
        seed=seed,
        maxIter=300,
        tol=0.02,
        solver="row",
        predictionCol="cluster_no",
    ).fit(features)
    if model.summary.numIter >= model.getMaxIter():
        warnings.warn("The clustering of foods stopped before it had converged.")
    centers = (np.array(model.clusterCenters()) * stddevs + means) * tuple(max_abs)
    center_cols = [
        get(lit(axis.tolist()), "cluster_no").alias(f"center_{m}")
        for m, axis in zip(MACROS, centers.T)
    ]
    return model.transform(features).select("food_name", "cluster_no", *center_cols)
