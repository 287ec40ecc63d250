"""Column expressions for stored analyses.

The model may return a nutrient as a string ('12 g') or a JSON number. ``nutrients`` holds the string form of either.
``nutrients_num`` is populated only for JSON numbers, which are used without parsing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    nvl2,
    sha2,
    to_json,
    translate,
    unhex,
    when,
)

from mealmill.functions.numbers import (
    extract_first_decimal,
    extract_first_integer,
    truncate,
    parse_decimal,
)
from mealmill.vocabulary import ANALYSIS_FIELDS, NUTRIENTS


def nutrient_text(nutrient: str) -> Column:
    """Return the raw nutrient string from the model output."""
    return col(f"nutrients.{nutrient}")


def nutrient_number(nutrient: str) -> Column:
    """Return the nutrient value if it was a JSON number, otherwise null."""
    return col(f"nutrients_num.{nutrient}")


def amount(nutrient: str) -> Column:
    """Parse a nutrient leniently for statistics, taking the first number in the string and defaulting to 0."""
    return coalesce(
        nutrient_number(nutrient),
        extract_first_decimal(nutrient_text(nutrient)),
        lit(0.0),
    )


def nutrient_integer(nutrient: str) -> Column:
    """Parse the value shown on a nutrient card, taking the first integer in the string and defaulting to 0."""
    number = nutrient_number(nutrient)
    return coalesce(
        nvl2(number, truncate(number), extract_first_integer(nutrient_text(nutrient))),
        lit(0),
    )


def parse_strict_grams(nutrient: str) -> Column:
    """Parse grams for charts. Return 0 if missing, or null if the string is not numeric after removing 'g'."""
    text = translate(coalesce(nutrient_text(nutrient), lit("0")), "g", "")
    return coalesce(nutrient_number(nutrient), parse_decimal(text))


def logged_calories() -> Column:
    """Return the calories to log for a meal. String values are truncated; JSON numbers keep their fractional part."""
    return coalesce(
        nutrient_number("calories"),
        extract_first_integer(nutrient_text("calories"), "double"),
        lit(0.0),
    )


def score() -> Column:
    """Parse the health score, returning 0 if the string is not entirely numeric (e.g. '7/10')."""
    return coalesce(parse_decimal(col("health_score")), lit(0.0))


def document() -> Column:
    """Rebuild the model output as a struct, preserving each nutrient's original type (string or number)."""
    values = [
        coalesce(
            nutrient_number(name).cast("variant"), nutrient_text(name).cast("variant")
        ).alias(name)
        for name in NUTRIENTS
    ]
    nutrients = when(isnotnull("nutrients"), F.struct(*values)).alias("nutrients")
    return F.struct(
        *[nutrients if field == "nutrients" else field for field in ANALYSIS_FIELDS]
    )


def to_json_with_nulls(struct: Column | str) -> Column:
    """Serialize a struct to JSON, including null fields."""
    return to_json(struct, {"ignoreNullFields": "false"})


def fingerprint() -> Column:
    """Return a content hash of the analysis, used to avoid shuffling its long text fields."""
    # Adding zero normalizes -0.0 to 0.0; the two are equal but serialize to different JSON.
    numbers = F.struct(
        *[(nutrient_number(name) + 0.0).alias(name) for name in NUTRIENTS]
    )
    content = F.struct(
        *ANALYSIS_FIELDS,
        when(isnotnull("nutrients_num"), numbers).alias("nutrients_num"),
    )
    return unhex(sha2(to_json_with_nulls(content), 256))
