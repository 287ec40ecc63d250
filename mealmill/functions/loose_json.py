"""Strict JSON parsing with dynamically typed values.

``from_json`` can read any object as a ``map<string, string>``, but this loses type information: ``5`` and ``"5"`` become
indistinguishable, as do an array and a string containing its JSON. To preserve types, every JSON string is prefixed
with a marker before parsing. In this module, a *value* is the resulting encoding: a marker-prefixed string, compact
JSON for any other type, or null. Its first character identifies its type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    equal_null,
    from_json,
    get,
    isnull,
    lit,
    map_contains_key,
    map_entries,
    map_from_arrays,
    map_keys,
    nvl2,
    regexp_replace,
    rlike,
    size,
    sort_array,
    startswith,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
)

from mealmill.functions.expressions import let, map_lookup
from mealmill.functions.numbers import format_plain_decimal

_STRING_MARKER = "'"
_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+"?)'
# The parser rewrites even ordinary numbers such as 0.0005 in scientific notation.
_REDUNDANT_EXPONENT_PATTERN = r"\A-?\d\.\d+E(?:-4|\d|1[0-5])\z"
_TYPE_BY_FIRST_CHARACTER = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def parse_object(text: Column) -> Column:
    """Parse ``text`` into a map, returning null unless it is exactly one strictly valid JSON object."""
    marked = regexp_replace(text, f'"{_STRING_TAIL_PATTERN}', f'"{_STRING_MARKER}$1')
    # from_json ignores trailing content. Finding the unmarked "end" sentinel as the second item proves there is none.
    wrapped = concat(lit('{"items":['), marked, lit(',{"end":0}]}'))

    def extract_single_object(parsed: Column) -> Column:
        items = parsed["items"]
        is_valid = isnull(parsed["malformed"]) & map_contains_key(get(items, 1), "end")
        return when(is_valid, _deduplicate_keys(get(items, 0)))

    return let(
        from_json(
            wrapped,
            "items array<map<string, string>>, malformed string",
            _STRICT_JSON_OPTIONS,
        ),
        extract_single_object,
    )


def _deduplicate_keys(members: Column) -> Column:
    keys = map_keys(members)
    indexed_entries = transform(
        map_entries(members), lambda entry, i: struct(entry["key"], i, entry["value"])
    )

    def keep_last_per_key(entries: Column) -> Column:
        deduplicated = F.filter(
            entries,
            lambda entry, i: ~equal_null(entry["key"], get(entries, i + 1)["key"]),
        )
        return map_from_arrays(deduplicated["key"], deduplicated["value"])

    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(
        has_duplicates, let(sort_array(indexed_entries), keep_last_per_key)
    ).otherwise(members)


def get_member(members: Column, key: str) -> Column:
    """Return the value for ``key``, or null if it is missing or JSON null."""
    return try_element_at(members, lit(_STRING_MARKER + key))


def has_key(members: Column, key: str) -> Column:
    """Check whether ``key`` exists, even if its value is null."""
    return map_contains_key(members, _STRING_MARKER + key)


def key_text(key: Column) -> Column:
    """Strip the string marker from a parsed object key."""
    return substr(key, lit(len(_STRING_MARKER) + 1))


def keys(members: Column) -> Column:
    """Return the keys of a parsed object without their string markers."""
    return transform(map_keys(members), key_text)


def type_name(value: Column) -> Column:
    """Return the JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    inferred_type = map_lookup(substring(value, 1, 1), _TYPE_BY_FIRST_CHARACTER)
    return nvl2(value, coalesce(inferred_type, lit("number")), lit("null"))


def as_text(value: Column) -> Column:
    """Return the contents of a JSON string, or compact JSON for other types."""
    return coalesce(
        when(startswith(value, lit(_STRING_MARKER)), key_text(value)),
        when(
            rlike(value, lit(_REDUNDANT_EXPONENT_PATTERN)),
            format_plain_decimal(value.try_cast("double")),
        ),
        regexp_replace(value, f'"{_STRING_MARKER}{_STRING_TAIL_PATTERN}', '"$1'),
    )


def as_number(value: Column) -> Column:
    """Cast a JSON number to double. Return null for other types, including quoted numbers."""
    return when(rlike(value, lit(r"\A[-\d]")), value).try_cast("double")


def as_texts(value: Column) -> Column:
    """Parse a JSON array into an array of strings. Return null for other types."""
    return transform(
        from_json(when(startswith(value, lit("[")), value), "array<string>"), as_text
    )


def as_object(value: Column) -> Column:
    """Parse a nested JSON object into a map. Return null for other types."""
    members = from_json(when(startswith(value, lit("{")), value), "map<string, string>")
    return let(members, _deduplicate_keys)
