"""Display-ready views of individual analyses. None of them requires a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    expr,
    forall,
    inline,
    lit,
    struct,
    when,
)

from mealmill.functions.analysis import (
    document,
    to_json_with_nulls,
    parse_strict_grams,
    nutrient_integer,
)
from mealmill.functions.text import or_default
from mealmill.vocabulary import LIST_FIELDS, MACROS, NUTRIENTS

# Default values for missing text fields in the report.
REPORT_DEFAULTS = {
    "name": "Unknown Food",
    "cuisine": "Unknown",
    "health_score": "N/A",
    "short_description": "",
    "how_its_made": "",
}


def build_nutrient_cards(history: DataFrame) -> DataFrame:
    """Return the four nutrients as integers and as labels such as '285 kcal'."""
    cards = history.select(
        "analysis_id",
        *[nutrient_integer(nutrient).alias(nutrient) for nutrient in NUTRIENTS],
    )
    units = {
        nutrient: " g" if nutrient in MACROS else " kcal" for nutrient in NUTRIENTS
    }
    return cards.withColumns(
        {
            f"{nutrient}_label": concat(col(nutrient).cast("string"), lit(unit))
            for nutrient, unit in units.items()
        }
    )


def build_macro_breakdown(history: DataFrame) -> DataFrame:
    """Return three chart rows per analysis, one per macronutrient.

    Analyses with any unparseable gram value are omitted, since a partial chart would be misleading.
    """
    bars = [
        struct(
            lit(macro.title()).alias("nutrient"),
            parse_strict_grams(macro).alias("grams"),
        )
        for macro in MACROS
    ]
    is_complete = forall("chart", lambda bar: bar["grams"].isNotNull())
    charts = history.select("analysis_id", array(*bars).alias("chart"))
    return charts.select("analysis_id", inline(when(is_complete, col("chart"))))


def build_analysis_report(history: DataFrame) -> DataFrame:
    """Return one flat row per analysis, with nulls replaced by defaults.

    Any listed allergen sets ``has_allergens``, even the placeholder 'None'.
    """
    return history.select(
        "analysis_id",
        *[
            or_default(field, default).alias(field)
            for field, default in REPORT_DEFAULTS.items()
        ],
        *[concat_ws(", ", field).alias(field) for field in LIST_FIELDS],
        expr("(array_size(allergens) > 0) IS TRUE AS has_allergens"),
        expr(
            "(array_size(health_benefits) > 0 OR array_size(health_concerns) > 0) IS TRUE AS has_insights"
        ),
    )


def build_share_texts(
    history: DataFrame, footer: str = "Shared from my meal diary."
) -> DataFrame:
    """Build a shareable message for each analysis, using the stored text values verbatim."""
    message_fields = history.select(
        "analysis_id",
        "user_id",
        "name",
        "nutrients.calories",
        or_default("health_score", "N/A").alias("health_score"),
    )
    lines = [
        concat(lit("Calories: "), "calories"),
        concat(lit("Health score: "), "health_score"),
    ]
    return message_fields.withColumn(
        "message", concat_ws("\n", "name", *lines, lit(footer))
    )


def build_export_rows(history: DataFrame) -> DataFrame:
    """Return each full analysis as a ``document`` struct."""
    return history.select("analysis_id", "user_id", document().alias("document"))


def serialize_exported_documents(export: DataFrame) -> DataFrame:
    """Serialize each ``document`` to JSON, alongside the fields most prone to corruption in a round trip."""
    decoded_fields = [
        f"document.{field}" for field in ("name", "ingredients", "how_its_made")
    ]
    return export.select(
        "analysis_id",
        "user_id",
        to_json_with_nulls("document").alias("document"),
        *decoded_fields,
    )
