"""Update ingestion, statistics and data quality checks for the verified food catalog."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    desc,
    exists,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    map_entries,
    negative,
    row_number,
    size,
    struct,
    transform,
    when,
)

from mealmill.functions import loose_json
from mealmill.functions.energy import macro_calories
from mealmill.functions.expressions import let
from mealmill.functions.numbers import exact_mean, round_total, parse_decimal
from mealmill.functions.text import fold, normalize_term, term_set
from mealmill.operators.ordering import running_min
from mealmill.operators.skew import skew_join, repartition_small_scan, top_k_per_group
from mealmill.vocabulary import FOOD_VALUES, NUTRIENTS


def parse_catalog_files(files: DataFrame) -> DataFrame:
    """Parse each file into typed ``entries`` and set ``refusal_reason`` if the file is invalid.

    ``body`` must be a single JSON object keyed by food name. If any entry lacks a finite value for one of the four
    nutrients, the whole file is rejected to avoid a partial update.
    """
    members = map_entries(loose_json.parse_object(col("body")))
    defaults = {"path": lit(None).cast("string"), "wrong_type": lit(False)}
    with_defaults = files.withColumns(
        {name: value for name, value in defaults.items() if name not in files.columns}
    )
    parsed = repartition_small_scan(with_defaults).withColumn(
        "entries", transform(members, _parse_catalog_entry)
    )
    is_incomplete = exists(
        "entries",
        lambda entry: exists(entry["nutrients"], lambda value: value.isNull()),
    )
    return parsed.withColumn(
        "refusal_reason",
        when(col("wrong_type"), "wrong_type")
        .when(isnull("body") | (col("body") == ""), "no_content")
        .when(isnull("entries"), "not_a_json_object")
        .when(is_incomplete, "bad_nutrient"),
    )


def _parse_catalog_entry(member: Column) -> Column:
    """Parse one food into a struct. Defaults apply only to missing keys; explicit nulls are preserved."""

    def build_entry(fields: Column) -> Column:
        def parse_optional_field(key: str, parser, default: Column) -> Column:
            value = parser(loose_json.get_member(fields, key))
            return (
                when(loose_json.has_key(fields, key), value)
                .otherwise(default)
                .alias(key)
            )

        nutrients = array(
            *[loose_json.get_member(fields, nutrient) for nutrient in NUTRIENTS]
        )
        return struct(
            loose_json.key_text(member["key"]).alias("food_name"),
            transform(
                nutrients, lambda value: parse_decimal(loose_json.as_text(value))
            ).alias("nutrients"),
            parse_optional_field("allergens", loose_json.as_texts, array()),
            parse_optional_field("cuisine", loose_json.as_text, lit("")),
        )

    return let(loose_json.as_object(member["value"]), build_entry)


def get_accepted_entries(parsed_files: DataFrame) -> DataFrame:
    """Explode accepted files into one row per food, keeping the file metadata columns."""
    file_columns = parsed_files.drop(
        "path", "wrong_type", "body", "entries", "refusal_reason"
    ).columns
    entries = parsed_files.where("refusal_reason IS NULL").select(
        *file_columns, inline("entries")
    )
    nutrients = [
        get("nutrients", index).alias(nutrient)
        for index, nutrient in enumerate(NUTRIENTS)
    ]
    return entries.select(
        *file_columns, "food_name", *nutrients, "allergens", "cuisine"
    )


def get_rejected_files(parsed_files: DataFrame) -> DataFrame:
    """Return the files to quarantine, with their rejection reason and raw body."""
    return parsed_files.where("refusal_reason IS NOT NULL").select(
        "file_id", "path", "refusal_reason", "body"
    )


def get_entries_to_upsert(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each food's latest entry by ``(published_at, file_id)``, unless already applied or superseded."""
    latest = top_k_per_group(
        entries, ["food_name"], [desc("published_at"), desc("file_id")], 1
    )
    version = struct("published_at", "file_id")
    applied_versions = catalog.where("file_id IS NOT NULL").select(
        "food_name", version.alias("applied")
    )
    is_newer = isnull("applied") | (version > col("applied"))
    return (
        latest.join(applied_versions, "food_name", "left")
        .where(is_newer)
        .select(catalog.columns)
    )


def detect_catalog_changes(catalog: DataFrame, previous: DataFrame) -> DataFrame:
    """Add ``change_type`` ('inserted', 'updated' or 'unchanged') by comparing each food with the previous catalog."""
    values = struct(*FOOD_VALUES)
    joined = catalog.join(
        previous.select("food_name", values.alias("before")), "food_name", "left"
    )
    change = (
        when(isnull("before"), "inserted")
        .when(values != col("before"), "updated")
        .otherwise("unchanged")
    )
    return joined.select(*catalog.columns, change.alias("change_type"))


def catalog_overview(foods: DataFrame) -> DataFrame:
    """Return one row with the food count and the mean, maximum and minimum calories."""
    return foods.agg(
        count("*").alias("total_foods"),
        round_total(exact_mean("calories")).alias("avg_calories"),
        F.round(F.max("calories"), 1).alias("max_calories"),
        F.round(F.min("calories"), 1).alias("min_calories"),
    )


def cuisine_stats(foods: DataFrame) -> DataFrame:
    """Compute the food count and mean nutrients per raw ``cuisine`` value, ranked by food count."""
    stats = foods.groupBy("cuisine").agg(
        count("*").alias("food_count"),
        *[
            round_total(exact_mean(nutrient)).alias(f"avg_{nutrient}")
            for nutrient in NUTRIENTS
        ],
    )
    # An unpartitioned window is safe here: there is one row per cuisine, regardless of the verified catalog's size.
    return stats.withColumn(
        "rank_no", row_number().over(Window.orderBy(desc("food_count"), "cuisine"))
    )


def top_foods(
    foods: DataFrame, metrics: str | Sequence[str] = "calories", limit: int = 8
) -> DataFrame:
    """Return the top ``limit`` foods per metric in a single scan. Non-nutrient metrics fall back to calories."""
    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            col(metric if metric in NUTRIENTS else "calories").alias("amount"),
        )
        for metric in dict.fromkeys([metrics] if isinstance(metrics, str) else metrics)
    ]
    unpivoted = foods.select("food_name", "cuisine", inline(array(*metric_structs)))
    ranked = top_k_per_group(
        unpivoted, ["metric"], [desc("amount"), "food_name"], limit
    )
    return ranked.select("metric", "rank_no", "food_name", "cuisine", "amount")


def audit_catalog_entries(
    foods: DataFrame, energy_tolerance: float = 0.25
) -> DataFrame:
    """Run data quality checks and return one row per food and failed check."""
    normalized = foods.withColumns(
        {
            "key": fold("food_name"),
            "macro_calories": macro_calories(),
            "allergens": term_set("allergens"),
        }
    )
    duplicate_keys = (
        normalized.groupBy("key")
        .agg(count("*").alias("namesakes"))
        .where("namesakes > 1")
    )
    checks = {
        "name_clash": isnotnull("namesakes"),
        "negative_value": least(*NUTRIENTS) < 0,
        "energy_mismatch": expr("abs(calories - macro_calories)")
        > F.abs("macro_calories") * energy_tolerance,
        "no_cuisine": isnull(normalize_term("cuisine")),
        "allergen_conflict": array_contains("allergens", "none")
        & (size("allergens") > 1),
    }
    issues = array_compact(
        array(*[when(condition, issue) for issue, condition in checks.items()])
    )
    return skew_join(normalized, duplicate_keys, "key").select(
        "food_name", explode(issues).alias("issue"), "calories", "macro_calories"
    )


def find_lower_calorie_swaps(foods: DataFrame) -> DataFrame:
    """Find each food's lowest-calorie alternative in its cuisine with at least as much protein, if it saves calories.

    Uses a running minimum of calories per cuisine, ordered by descending protein, to avoid a self-join.
    """
    eligible = foods.where("calories > 0 AND cuisine != ''").select(
        "food_name", "cuisine", "calories", "protein"
    )
    sort_key = struct(
        "calories", negative("protein").alias("more_protein"), "food_name", "protein"
    )
    with_running_min = running_min(
        eligible, ["cuisine"], [desc("protein"), "calories", "food_name"], sort_key
    )
    return with_running_min.where("running.calories < calories").selectExpr(
        "food_name",
        "cuisine",
        "calories",
        "running.food_name AS swap_name",
        "running.calories AS swap_calories",
        "running.protein AS swap_protein",
        "calories - running.calories AS calories_saved",
    )
