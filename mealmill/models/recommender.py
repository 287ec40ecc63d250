"""Dish recommendations based on clusters of users with similar preferences."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    explode,
    expr,
    lit,
    sequence,
)

from mealmill.functions.dates import utc_day
from mealmill.operators.dishes import with_dish
from mealmill.operators.ordering import with_row_numbers
from mealmill.operators.skew import (
    skew_join,
    materialize_with_join_hint,
    top_k_per_group,
    with_join_hint,
)
from mealmill.sources.scratch import materialize
from mealmill.sources.sizing import task_count

NUM_LATENT_FACTORS = 16
NUM_USER_CLUSTERS = 16
ALS_ITERATIONS = 5
# Each user who tried a dish adds this weight to its score, plus 1 if they are in the cluster being scored.
POPULARITY_WEIGHT = 0.02


def recommend_dishes(
    history: DataFrame, limit: int = 10, held_out_days: int = 14, seed: int = 7
) -> DataFrame:
    """Recommend the top ``limit`` dishes that each user has not tried, among those tried by at least two users.

    Users are clustered by preferences learned from their dish history. A dish's score is its user count in the cluster
    plus a small global popularity term, so dishes are ranked once per cluster, avoiding a user-dish cross join. The
    last ``held_out_days`` are held out for hit rate evaluation.
    """
    last_day = history.agg(F.max(utc_day())).scalar()
    train = with_dish(history).where(datediff(last_day, utc_day()) >= held_out_days)
    user_dishes = materialize(train.select("user_id", "dish").distinct())
    counts = (
        user_dishes.groupBy("dish").agg(count("*").alias("users")).where("users >= 2")
    )
    items = materialize(
        with_row_numbers(counts, [], ["dish"]).selectExpr(
            "dish", "users", "seq_no AS item"
        )
    )
    interactions = skew_join(user_dishes, items, "dish", "inner").select(
        "user_id", "item"
    )
    interactions = materialize(with_row_numbers(interactions, ["user_id"], ["item"]))

    # Users who share no dish with others go into a fallback cluster, ranked by popularity alone.
    all_users = user_dishes.select("user_id").distinct()
    user_clusters = materialize(
        all_users.join(_cluster_users(interactions, seed), "user_id", "left").fillna(
            {"group": NUM_USER_CLUSTERS}
        )
    )
    clustered_interactions = skew_join(interactions, user_clusters, "user_id", "inner")
    scored = (
        items.withColumn("group", explode(sequence(lit(0), lit(NUM_USER_CLUSTERS))))
        .join(
            clustered_interactions.groupBy("group", "item").count().hint("merge"),
            ["group", "item"],
            "left",
        )
        .selectExpr(
            "group",
            "item",
            "dish",
            f"coalesce(count, 0) + {POPULARITY_WEIGHT}d * users AS score",
        )
    )
    rankings = materialize_with_join_hint(
        with_row_numbers(scored, ["group"], [desc("score"), "item"])
    )

    # For a user who has tried n dishes, take the cluster's top limit + n so that at least limit untried ones remain.
    candidate_ranks = user_clusters.withColumn(
        "seq_no", explode(expr(f"sequence(1L, {limit})"))
    ).unionByName(
        clustered_interactions.selectExpr(
            "user_id", "group", f"seq_no + {limit} AS seq_no"
        )
    )
    candidates = skew_join(candidate_ranks, rankings, ["group", "seq_no"], "inner")
    unseen = candidates.join(
        with_join_hint(interactions), ["user_id", "item"], "left_anti"
    )
    return top_k_per_group(unseen, ["user_id"], ["seq_no"], limit).select(
        "user_id", "rank_no", "dish", "score"
    )


def _cluster_users(interactions: DataFrame, seed: int) -> DataFrame:
    """Assign each user a ``group`` by running k-means on L2-normalized user factors from implicit-feedback ALS."""
    if interactions.isEmpty():
        return interactions.select("user_id", lit(0).alias("group"))
    users = materialize(
        with_row_numbers(interactions.select("user_id").distinct(), [], ["user_id"])
    )
    users = users.selectExpr("user_id", "int(seq_no) AS id")
    num_blocks = task_count(interactions)
    als = ALS(
        userCol="id",
        rank=NUM_LATENT_FACTORS,
        maxIter=ALS_ITERATIONS,
        implicitPrefs=True,
        alpha=2.0,
        seed=seed,
    ).setNumBlocks(num_blocks)
    factors = als.fit(
        skew_join(interactions, users, "user_id").withColumn("rating", lit(1.0))
    ).userFactors
    embeddings = factors.select("id", array_to_vector(col("features")).alias("taste"))
    normalized = Normalizer(inputCol="taste", outputCol="features").transform(
        materialize(embeddings)
    )
    # The block solver fails if there are fewer distinct points than clusters.
    model = KMeans(
        k=NUM_USER_CLUSTERS, seed=seed, tol=0.02, solver="row", predictionCol="group"
    ).fit(normalized)
    return model.transform(normalized).join(users, "id").select("user_id", "group")
