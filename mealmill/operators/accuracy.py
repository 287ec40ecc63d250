"""Vision model metrics: accuracy against the catalog and consistency across duplicate photos."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    sha2,
    sqrt,
    struct,
    when,
)

from mealmill.functions.analysis import amount
from mealmill.functions.text import normalize_term, term_set
from mealmill.operators.profiles import with_settings
from mealmill.operators.skew import skew_join
from mealmill.vocabulary import NUTRIENTS


def compute_error_metrics(matched: DataFrame) -> DataFrame:
    """Compute bias, MAE and RMSE per match type and nutrient, given uncorrected analyses joined to their ``food``.

    Non-positive estimates are excluded because unparseable values are read as 0.
    """
    nutrient_structs = [
        struct(
            lit(name).alias("nutrient"),
            amount(name).alias("estimate"),
            col(f"food.{name}").alias("verified"),
        )
        for name in NUTRIENTS
    ]
    estimates = matched.where("food IS NOT NULL").select(
        "match_type", inline(array(*nutrient_structs))
    )
    error = col("estimate") - col("verified")
    return (
        estimates.where("estimate > 0")
        .groupBy("match_type", "nutrient")
        .agg(
            count("*").alias("estimates"),
            avg(error).alias("mean_error"),
            avg(F.abs(error)).alias("mean_abs_error"),
            sqrt(avg(error * error)).alias("rms_error"),
        )
    )


def allergen_confusion_counts(matched: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count the model's true positives, false negatives and false positives per allergen.

    Expects uncorrected analyses joined to their ``food``. Only exact matches for English-language users are counted,
    since other replies use translated allergen names.
    """
    exact_matches = matched.where("match_type = 'exact' AND food.allergens IS NOT NULL")
    english_matches = with_settings(exact_matches, profiles, "lang").where(
        "lang = 'English'"
    )
    sets = english_matches.select(
        term_set("food.allergens").alias("verified"),
        term_set("allergens").alias("claimed"),
    )
    mentions = sets.withColumn(
        "allergen", explode(array_union("verified", "claimed"))
    ).where("allergen != 'none'")
    is_verified, is_predicted = (
        array_contains(column, col("allergen")) for column in ("verified", "claimed")
    )
    counts = mentions.groupBy("allergen").agg(
        count_if(is_verified & is_predicted).alias("confirmed"),
        count_if(~is_predicted).alias("missed"),
        count_if(~is_verified).alias("invented"),
    )
    return counts.withColumn(
        "miss_rate", expr("try_divide(missed, confirmed + missed)")
    )


def duplicate_photo_consistency(analyses: DataFrame, uploads: DataFrame) -> DataFrame:
    """Summarize how predictions vary for each photo analyzed more than once. Photos are identified by content hash."""
    photos = uploads.where("length(content) > 0").select(
        "upload_id", sha2("content", 256).alias("photo")
    )
    predictions = analyses.select(
        "upload_id",
        normalize_term("name").alias("dish"),
        amount("calories").alias("calories"),
    )
    calories = when(col("calories") > 0, col("calories"))
    return (
        skew_join(predictions, photos, "upload_id", "inner")
        .groupBy("photo")
        .agg(
            F.min("upload_id").alias("upload_id"),
            count_distinct("upload_id").alias("upload_count"),
            count("*").alias("reply_count"),
            count_distinct("dish").alias("dishes"),
            F.min(calories).alias("min_calories"),
            F.max(calories).alias("max_calories"),
        )
        .where("reply_count >= 2")
        .drop("photo")
    )
