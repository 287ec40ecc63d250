"""Normalize chat records with different layouts to a common turn schema.

A record's schema fingerprint is the hash of its nested field paths, such as ``messages[].role``. Each distinct
fingerprint is matched once against the declared layouts, and each record is then converted using the matching layout.
Typed rows all share the field paths of their schema and are converted directly from their columns.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    flatten,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    map_entries,
    md5,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NullType,
    StructType,
    VariantType,
)

from mealmill.functions.expressions import let, map_lookup
from mealmill.functions.text import or_default
from mealmill.operators.skew import skew_join, materialize_with_join_hint


@dataclass(frozen=True)
class _Parsed:
    """Accessor for a parsed JSON value whose schema may vary by row."""

    value: Column

    def each(self, path: str, convert: Callable[["_Parsed"], Column]) -> Column:
        return transform(
            coalesce(self._list(path), array()),
            lambda element: convert(_Parsed(element)),
        )

    def is_list(self, path: str) -> Column:
        return isnotnull(self._list(path))

    def text(self, path: str) -> Column:
        return try_variant_get(self.value, f"$.{path}", "string")

    def _list(self, path: str) -> Column:
        return try_variant_get(self.value, f"$.{path}", "array<variant>")


@dataclass(frozen=True)
class _Typed:
    """Accessor for a value with a known data type, ``kind``. Missing paths resolve to null."""

    value: Column
    kind: DataType

    def each(self, path: str, convert: Callable[["_Typed"], Column]) -> Column:
        value, data_type = self._at(path)
        if not isinstance(data_type, ArrayType):
            value, data_type = array(), ArrayType(NullType())
        return transform(
            coalesce(value, array()),
            lambda element: convert(_Typed(element, data_type.elementType)),
        )

    def is_list(self, path: str) -> Column:
        return lit(isinstance(self._at(path)[1], ArrayType))

    def text(self, path: str) -> Column:
        value, data_type = self._at(path)
        if isinstance(data_type, (ArrayType, StructType)):
            return to_json(value, {"ignoreNullFields": "false"})
        return make_valid_utf8(value.cast("string"))

    def _at(self, path: str) -> tuple[Column, DataType]:
        value, data_type = self.value, self.kind
        for name in path.split("."):
            if not (isinstance(data_type, StructType) and name in data_type.names):
                return lit(None), NullType()
            value = value[name]
            data_type = data_type[name].dataType
            if isinstance(
                getattr(data_type, "elementType", data_type), (MapType, VariantType)
            ):
                raise ValueError(
                    f"The schema does not tell the fields of {path}, so convert these rows as records"
                )
        return value, data_type


_Record = _Parsed | _Typed


@dataclass(frozen=True)
class Field:
    """A single turn with a fixed ``role``, built by joining the non-empty values at ``paths`` with blank lines.

    An ``optional`` turn is omitted if its text is empty. For a required turn, the record must contain the first path.
    """

    role: str
    paths: Sequence[str]
    optional: bool = False

    def required(self) -> list[str]:
        return [] if self.optional else [self.paths[0]]

    def turns(self, record: _Record) -> Column:
        turns = array(_build_turn(lit(self.role), _text(record, self.paths)))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class Messages:
    """One turn per message in the array at ``path``. If ``path`` is None, the record itself is the message.

    ``role`` and ``texts`` are paths relative to a message. ``renamed`` maps source roles to canonical names.
    """

    path: str | None
    role: str
    texts: Sequence[str]
    renamed: Mapping[str, str] = field(default_factory=dict)

    def required(self) -> list[str]:
        return [
            f"{self.path}[].{subpath}" if self.path else subpath
            for subpath in (self.role, self.texts[0])
        ]

    def turns(self, record: _Record) -> Column:
        def convert(message: _Record) -> Column:
            role = _text(message, [self.role])
            canonical_role = (
                coalesce(map_lookup(role, self.renamed), role) if self.renamed else role
            )
            return _build_turn(canonical_role, _text(message, self.texts))

        return record.each(self.path, convert) if self.path else array(convert(record))


Layouts = Mapping[str, Sequence[Field | Messages]]

_SYSTEM = Field("system", ["system", "system_prompt"], optional=True)

# Common chat and instruction dataset layouts, in priority order. The first match is used.
LAYOUTS: Layouts = {
    "messages": [_SYSTEM, Messages("messages", "role", ["content", "content[].text"])],
    "message_parts": [
        _SYSTEM,
        Messages("contents", "role", ["parts[].text"], {"model": "assistant"}),
    ],
    "speakers": [
        _SYSTEM,
        Messages(
            "conversations", "from", ["value"], {"human": "user", "gpt": "assistant"}
        ),
    ],
    "instruction_output": [
        _SYSTEM,
        Field("user", ["instruction", "input"]),
        Field("assistant", ["output"]),
    ],
    "instruction_response": [
        _SYSTEM,
        Field("user", ["instruction", "context"]),
        Field("assistant", ["response"]),
    ],
    "prompt_completion": [
        _SYSTEM,
        Field("user", ["prompt"]),
        Field("assistant", ["completion"]),
    ],
    "prompt_response": [
        _SYSTEM,
        Field("user", ["prompt"]),
        Field("assistant", ["response"]),
    ],
    "question_answer": [
        _SYSTEM,
        Field("user", ["question"]),
        Field("assistant", ["answer"]),
    ],
    "single_message": [Messages(None, "role", ["content", "content[].text"])],
    "single_turn": [Messages(None, "role", ["text"])],
}


def extract_typed_turns(
    df: DataFrame, position: str | None = None, layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Extract turns from typed rows in the :func:`normalize_turns` schema. ``position`` names the ordering column.

    The layout is inferred from the input schema, and ``ValueError`` is raised if none matches. Individual rows are
    never rejected, regardless of text length.
    """
    records = _to_struct_records(df, position)
    record = _Typed(col("record"), records.schema["record"].dataType)
    paths = _schema_paths(record.kind)
    for specs in layouts.values():
        if paths.issuperset(_required_paths(specs)):
            return _explode_turns(
                records, concat(*[spec.turns(record) for spec in specs])
            )
    raise ValueError(f"No layout fits the fields {sorted(paths)}")


def to_json_records(df: DataFrame, position: str | None = None) -> DataFrame:
    """Convert typed rows to ``conv_id``, ``position`` and a JSON ``record`` containing all other columns.

    The ``position`` argument names the ordering column. Use this to combine typed rows with JSON records; otherwise
    prefer :func:`extract_typed_turns`.
    """
    return _to_struct_records(df, position).withColumn(
        "record", to_json("record", {"ignoreNullFields": "false"})
    )


def profile_schemas(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Return each ``fingerprint`` with its sorted ``paths``, ``records`` count and ``layout`` (null if unmatched).

    Paths are traversed to the maximum depth the layouts require. Records that are not JSON objects have no paths.
    """
    schemas = records.groupBy(_record_paths(layouts).alias("paths")).agg(
        count("*").alias("records")
    )
    layout_matches = [
        when(size(array_except(lit(_required_paths(specs)), "paths")) == 0, name)
        for name, specs in layouts.items()
    ]
    return schemas.select(
        _schema_fingerprint(col("paths")),
        "paths",
        "records",
        coalesce(*layout_matches).alias("layout"),
    )


def normalize_turns(
    records: DataFrame, layouts: Layouts = LAYOUTS
) -> tuple[DataFrame, DataFrame]:
    """Convert rows of ``conv_id``, ``position`` and JSON ``record`` into ``(turns, unmatched_records)``.

    Each record holds a full conversation or a segment of one, ordered by ``position``. Each turn has ``conv_id``,
    ``position``, its ``index`` within the record, ``role`` and ``text``. A null role or text becomes an empty string.
    Duplicate records produce duplicate turns. Null, malformed and unrecognized records are returned unchanged in the
    second DataFrame with their ``fingerprint``, as are records that exceed the Spark JSON parser's string length limit
    of about 20 million characters.
    """
    layout_lookup = materialize_with_join_hint(
        profile_schemas(records, layouts).select("fingerprint", "layout")
    )
    fingerprinted = records.select(
        "conv_id", "position", "record", _schema_fingerprint(_record_paths(layouts))
    )
    records_with_layout = skew_join(fingerprinted, layout_lookup, "fingerprint")

    def extract_turns(parsed: Column) -> Column:
        record = _Parsed(parsed)
        turns_by_layout = {
            name: concat(*[spec.turns(record) for spec in specs])
            for name, specs in layouts.items()
        }
        return coalesce(
            *[
                when(col("layout") == name, turns)
                for name, turns in turns_by_layout.items()
            ]
        )

    turns = _explode_turns(
        records_with_layout, let(try_parse_json("record"), extract_turns)
    )
    return turns, records_with_layout.where("layout IS NULL").select(
        fingerprinted.columns
    )


def _to_struct_records(df: DataFrame, position: str | None) -> DataFrame:
    fields = [
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name not in ("conv_id", position)
    ]
    position_col = col(position) if position else lit(0)
    return df.select(
        "conv_id",
        position_col.cast("bigint").alias("position"),
        struct(*fields).alias("record"),
    )


def _explode_turns(records: DataFrame, turns: Column) -> DataFrame:
    exploded = records.select(
        "conv_id", "position", posexplode(turns).alias("index", "turn")
    )
    return exploded.select("conv_id", "position", "index", "turn.*")


def _schema_paths(data_type: DataType, prefix: str = "") -> set[str]:
    paths = set()
    for struct_field in data_type if isinstance(data_type, StructType) else []:
        path = prefix + struct_field.name
        child_type = struct_field.dataType
        child_type, separator = (
            (child_type.elementType, "[].")
            if isinstance(child_type, ArrayType)
            else (child_type, ".")
        )
        paths |= {path, *_schema_paths(child_type, path + separator)}
    return paths


def _required_paths(specs: Sequence[Field | Messages]) -> list[str]:
    return [path for spec in specs for path in spec.required()]


def _schema_fingerprint(paths: Column) -> Column:
    return md5(to_json(paths)).alias("fingerprint")


def _record_paths(layouts: Layouts) -> Column:
    depth = max(
        path.count(".") for specs in layouts.values() for path in _required_paths(specs)
    )
    return sort_array(_nested_paths(try_parse_json("record"), depth))


def _nested_paths(value: Column, depth: int) -> Column:
    """Return an object's distinct field paths, recursing up to ``depth`` levels."""

    def get_field_paths(entry: Column) -> Column:
        def get_child_paths(elements: Column) -> Column:
            prefix = concat(entry["key"], when(isnull(elements), ".").otherwise("[]."))
            children = coalesce(elements, array(entry["value"]))
            child_paths = flatten(
                transform(children, lambda child: _nested_paths(child, depth - 1))
            )
            return transform(
                array_distinct(child_paths), lambda path: concat(prefix, path)
            )

        field_path = array(entry["key"])
        return (
            concat(
                field_path,
                let(entry["value"].try_cast("array<variant>"), get_child_paths),
            )
            if depth
            else field_path
        )

    fields = map_entries(value.try_cast("map<string, variant>"))
    return coalesce(flatten(transform(fields, get_field_paths)), array())


def _extract_values(value: _Record, path: str, array_paths: set[str]) -> Column:
    """Extract the values at ``path`` as strings. Arrays at ``array_paths`` are read per element, not serialized."""
    head, _, rest = path.partition("[].")
    if rest:
        return flatten(
            value.each(head, lambda element: _extract_values(element, rest, set()))
        )
    return array(
        when(~value.is_list(path), value.text(path))
        if path in array_paths
        else value.text(path)
    )


def _text(value: _Record, paths: Sequence[str]) -> Column:
    array_paths = {path.partition("[].")[0] for path in paths if "[]." in path}
    parts = concat(*[_extract_values(value, path, array_paths) for path in paths])
    return or_default(array_join(array_remove(parts, ""), "\n\n"), "")


def _build_turn(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))
