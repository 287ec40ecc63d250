"""Predict analysis attributes that the vision model or the catalog does not provide.

Every fifth labeled analysis is held out: ``data_split`` is 'train', 'test' or 'unlabeled', and only 'train' rows are
used for fitting. Each model either has a fixed size, through feature hashing, or is itself a DataFrame.
"""

import warnings
from itertools import starmap

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    format_string,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log,
    log1p,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from mealmill.functions.analysis import amount, score
from mealmill.functions.text import normalize_term, term_set
from mealmill.operators.skew import (
    skew_join,
    materialize_with_join_hint,
    repartition_small_scan,
)
from mealmill.sources.scratch import materialize
from mealmill.vocabulary import NUTRIENTS

NUM_HASHED_FEATURES = 1 << 16
SMOOTHING = 0.01
LOWEST_SCORE, HIGHEST_SCORE = 1.0, 10.0
TARGET_ALLERGENS = ("gluten", "dairy", "egg", "fish", "nuts")

_IS_TRAIN = "data_split = 'train'"


def _build_examples(df: DataFrame, words: Column, label: Column) -> DataFrame:
    """Return ``analysis_id``, ``label``, ``data_split``, ``words`` and ``features`` for rows with at least one word."""
    examples = materialize(
        df.select("analysis_id", label.alias("label"), words.alias("words"))
    )
    split = (
        when(isnull("label"), "unlabeled")
        .when(col("analysis_id") % 5 == 0, "test")
        .otherwise("train")
    )
    hasher = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    )
    return hasher.transform(
        examples.where("size(words) > 0").withColumn("data_split", split)
    )


def _classify(examples: DataFrame) -> tuple[list[str], DataFrame]:
    """Fit multinomial naive Bayes; return the distinct training labels and examples with probabilities in ``chances``.

    Labels must have low cardinality, since the model stores a row of weights per label.
    """
    train = examples.where(_IS_TRAIN)
    labels = sorted(row.label for row in train.select("label").distinct().collect())
    if not labels:
        return labels, examples.withColumn("chances", array().cast("array<double>"))
    indexed = train.withColumn(
        "class_no", array_position(lit(labels), col("label")) - 1
    )
    model = NaiveBayes(labelCol="class_no", smoothing=SMOOTHING).fit(indexed)
    return labels, model.transform(examples).withColumn(
        "chances", vector_to_array(col("probability"))
    )


def _predict_labels(examples: DataFrame) -> DataFrame:
    """Predict the ``likeliest`` label using naive Bayes on a word count table, which scales to any number of labels.

    Candidate labels are those that share a word with the example. If there are none, the most frequent label is used.
    Ties resolve to the last label in code point order.
    """
    train = examples.where(_IS_TRAIN)
    counts = materialize(
        train.select("label", explode("words").alias("word"))
        .groupBy("label", "word")
        .count()
    )
    labels = materialize(
        train.groupBy("label").agg(
            count("*").alias("cases"), expr("sum(size(words)) AS total")
        )
    )
    majority_label = labels.agg(F.max(struct("cases", "label"))["label"]).first()[0]
    vocab_size = counts.select("word").distinct().count()
    weights = skew_join(counts, labels, "label").select(
        "word",
        "label",
        log("cases").alias("prior"),
        log(SMOOTHING / (col("total") + SMOOTHING * vocab_size)).alias("if_unseen"),
        log1p(col("count") / SMOOTHING).alias("gain"),
    )

    keyed = examples.withColumn("set_id", xxhash64(sort_array("words")))
    word_sets = keyed.select("set_id", sort_array("words").alias("words")).distinct()
    words = word_sets.select(
        "set_id", size("words").alias("size"), explode("words").alias("word")
    )
    candidates = skew_join(
        words, materialize_with_join_hint(weights), "word", "inner"
    ).groupBy("set_id", "label")
    scores = candidates.agg(expr("max(prior + size * if_unseen) + sum(gain) AS score"))
    predicted = scores.groupBy("set_id").agg(
        F.max(struct("score", "label"))["label"].alias("likeliest")
    )
    return skew_join(keyed, predicted, "set_id").withColumn(
        "likeliest", coalesce("likeliest", lit(majority_label))
    )


def predict_health_score(history: DataFrame) -> DataFrame:
    """Return a ``predicted_score`` for every analysis, using ridge regression on ingredients, cuisine and nutrients.

    Nutrients are binned on a log scale. This allows nonlinear effects and keeps outliers, such as '12,5' misread
    as '125', from distorting the fit.
    """
    bins = [
        format_string(f"{name}:%s", floor(log1p(amount(name)) * 4))
        for name in NUTRIENTS
    ]
    words = concat(
        term_set("ingredients"),
        array(concat_ws(":", lit("cuisine"), normalize_term("cuisine")), *bins),
    )
    examples = _build_examples(
        repartition_small_scan(history),
        words,
        when(score().between(LOWEST_SCORE, HIGHEST_SCORE), score()),
    )
    train = examples.where(_IS_TRAIN)
    if train.isEmpty():
        scored = examples.withColumn(
            "prediction", lit((LOWEST_SCORE + HIGHEST_SCORE) / 2)
        )
    else:
        model = LinearRegression(
            solver="l-bfgs", regParam=0.1, maxIter=200, tol=1e-4
        ).fit(train)
        if model.summary.totalIterations >= model.getMaxIter():
            warnings.warn(
                "The regression of health scores stopped before it had converged."
            )
        scored = model.transform(examples)
    predicted = F.round(
        least(greatest("prediction", lit(LOWEST_SCORE)), lit(HIGHEST_SCORE)), 2
    )
    return scored.select(
        "analysis_id", "label", "data_split", predicted.alias("predicted_score")
    )


def predict_cuisine(matched: DataFrame) -> DataFrame:
    """Return a ``predicted_cuisine`` for every analysis with ingredients, training on exact ``food`` matches."""
    label = when(col("match_type") == "exact", normalize_term("food.cuisine"))
    scored = _predict_labels(_build_examples(matched, term_set("ingredients"), label))
    return scored.selectExpr(
        "analysis_id", "label", "data_split", "likeliest AS predicted_cuisine"
    )


def predict_allergens(
    matched: DataFrame, allergens: tuple[str, ...] = TARGET_ALLERGENS
) -> DataFrame:
    """Predict the ``risk`` of each allergen for every analysis with ingredients, training on exact ``food`` matches.

    A single classifier predicts allergen combinations (label powerset), each encoded as a bit string. An allergen's
    risk is the total probability of the combinations that contain it.
    """
    verified = term_set("food.allergens")
    flags = concat(
        *[
            when(array_contains(verified, allergen), "1").otherwise("0")
            for allergen in allergens
        ]
    )
    label = when(expr("match_type = 'exact' AND food.allergens IS NOT NULL"), flags)
    combinations, scored = _classify(
        _build_examples(matched, term_set("ingredients"), label)
    )

    def build_risk_struct(index: int, allergen: str) -> Column:
        probabilities = [
            f"chances[{class_no}]"
            for class_no, flags in enumerate(combinations)
            if flags[index] == "1"
        ]
        return struct(
            lit(allergen).alias("allergen"),
            (substring("label", index + 1, 1) == "1").alias("label"),
            "data_split",
            expr(f"least({' + '.join(probabilities) or 0}, 1d) AS risk"),
        )

    return scored.select(
        "analysis_id", inline(array(*starmap(build_risk_struct, enumerate(allergens))))
    )
