"""Parse the vision model's free-text replies into typed analyses."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    inline,
    isnotnull,
    lit,
    map_entries,
    regexp_extract,
    struct,
    transform,
    when,
)

from mealmill.functions import loose_json
from mealmill.operators.skew import repartition_small_scan
from mealmill.vocabulary import ANALYSIS_FIELDS, LIST_FIELDS, NUTRIENTS

REJECT_REASONS = ("no_json", "bad_json", "no_name")

_REPLY_COLUMNS = ("analysis_id", "user_id", "upload_id", "ts")


def _with_json_members(replies: DataFrame, spread_by: str | None = None) -> DataFrame:
    """Parse the ``span`` from the first '{' to the last '}', which skips code fences and prose around the object."""
    span = regexp_extract(coalesce("raw_text", lit("")), r"(?s)\A[^{]*+(\{.*\})", 1)
    return (
        repartition_small_scan(replies, spread_by)
        .withColumn("span", span)
        .withColumn("members", _parse_json_members())
    )


@cache
def _parse_json_members() -> Column:
    return loose_json.parse_object(col("span"))


@cache
def _analysis_columns() -> list[Column]:
    """Build the analysis column expressions. Cached because building them takes longer than parsing a small batch."""
    return [
        *[_read_field(field).alias(field) for field in ANALYSIS_FIELDS],
        _read_nutrients(loose_json.as_number).alias("nutrients_num"),
        loose_json.keys(col("members")).alias("json_keys"),
    ]


def _read_field(field: str) -> Column:
    if field == "nutrients":
        return _read_nutrients(loose_json.as_text)
    parse_value = loose_json.as_texts if field in LIST_FIELDS else loose_json.as_text
    return parse_value(loose_json.get_member(col("members"), field))


def _read_nutrients(parse_value) -> Column:
    members = col("nutrient_members")
    values = [
        parse_value(loose_json.get_member(members, nutrient)).alias(nutrient)
        for nutrient in NUTRIENTS
    ]
    return when(members.isNotNull(), struct(*values))


def parse_replies(replies: DataFrame, spread_by: str | None = None) -> DataFrame:
    """Parse each batch or streaming reply into either its analysis fields or a ``reject_reason``.

    A reply is rejected as 'no_json' if it has no braces, as 'bad_json' unless they enclose exactly one strict JSON
    object, and as 'no_name' if that object lacks the key ``name``. Only rejected replies keep their ``raw_text``.
    A list field or ``nutrients`` of the wrong type becomes null, and a non-string value in a text field becomes its
    JSON text. ``json_keys`` distinguishes missing fields from null ones. ``spread_by`` is passed to
    :func:`repartition_small_scan`.
    """
    members = col("members")
    has_name = loose_json.has_key(members, "name")
    reason = (
        when(col("span") == "", "no_json")
        .when(members.isNull(), "bad_json")
        .when(~has_name, "no_name")
    )
    validated = (
        _with_json_members(replies, spread_by)
        .withColumns({"reject_reason": reason, "members": when(has_name, members)})
        .withColumn(
            "nutrient_members",
            loose_json.as_object(loose_json.get_member(members, "nutrients")),
        )
    )
    return validated.select(
        *_REPLY_COLUMNS,
        "reject_reason",
        when(isnotnull("reject_reason"), col("raw_text")).alias("raw_text"),
        *_analysis_columns(),
    )


def parse_distinct_replies(
    replies: DataFrame, uses_all_fields: bool = False
) -> DataFrame:
    """Parse replies and deduplicate redelivered rows. Parsing first shuffles only the fields that a query uses.

    The full set of parsed fields is larger than the raw text, so ``uses_all_fields`` deduplicates first instead.
    This also reuses the shuffle of any immediately preceding join on ``analysis_id``.
    """
    if uses_all_fields:
        return parse_replies(
            replies.dropDuplicates(["analysis_id"]), spread_by="analysis_id"
        )
    return parse_replies(replies).dropDuplicates(["analysis_id"])


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the parsed replies that were accepted as analyses."""
    return parsed.where("reject_reason IS NULL").drop("reject_reason", "raw_text")


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """Return the rejected replies with their reject reason and raw text."""
    return parsed.where("reject_reason IS NOT NULL").select(
        *_REPLY_COLUMNS, "reject_reason", "raw_text"
    )


def flatten_nutrients(analyses: DataFrame) -> DataFrame:
    """Flatten both nutrient structs into the columns ``calories`` to ``fat`` and ``calories_num`` to ``fat_num``."""
    nutrient_exprs = [
        "nutrients.*",
        *[f"nutrients_num.{nutrient} AS {nutrient}_num" for nutrient in NUTRIENTS],
    ]
    columns = analyses.drop("nutrients_num").columns
    nutrients_index = columns.index("nutrients")
    return analyses.selectExpr(
        *columns[:nutrients_index], *nutrient_exprs, *columns[nutrients_index + 1 :]
    )


def audit_reply_fields(replies: DataFrame) -> DataFrame:
    """Count well-formed replies by field and JSON type, reporting absent expected fields as 'missing'.

    Replies are pre-aggregated by schema (their list of fields and types), since there are few distinct schemas.
    """

    def extract_schema(members: Column) -> Column:
        return transform(
            map_entries(members),
            lambda entry: struct(
                loose_json.key_text(entry["key"]).alias("field_name"),
                loose_json.type_name(entry["value"]).alias("json_type"),
            ),
        )

    def audit_schema(column: str, parent: str, expected: tuple[str, ...]) -> Column:
        present = coalesce(column, array())
        missing = transform(
            array_except(lit(list(expected)), present["field_name"]),
            lambda name: struct(
                name.alias("field_name"), lit("missing").alias("json_type")
            ),
        )
        return transform(
            concat(present, missing),
            lambda field: field.withField("parent", lit(parent)).withField(
                "is_expected", field["field_name"].isin(*expected)
            ),
        )

    members = col("members")
    nutrients = loose_json.as_object(loose_json.get_member(members, "nutrients"))
    schema_counts = (
        _with_json_members(replies)
        .select(
            "analysis_id",
            extract_schema(members).alias("top"),
            extract_schema(nutrients).alias("nested"),
        )
        .dropDuplicates(["analysis_id"])
        .where("top IS NOT NULL")
        .groupBy("top", "nested")
        .count()
    )
    fields = concat(
        audit_schema("top", "", ANALYSIS_FIELDS),
        audit_schema("nested", "nutrients", NUTRIENTS),
    )
    return (
        schema_counts.select(inline(fields), "count")
        .groupBy("parent", "field_name", "json_type", "is_expected")
        .agg(F.sum("count").alias("reply_count"))
    )
