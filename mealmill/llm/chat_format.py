"""Format normalized chat turns as training text with a loss mask, and parse that text back into turns."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    call_function,
    col,
    collect_list,
    concat,
    count,
    length,
    lit,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from mealmill.functions.expressions import let
from mealmill.functions.text import or_default

POSITIONS_PER_PART = 1000

_ESCAPE = "\\"
_LAST_POSITION = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``begin``, role, newline, text, ``end``, newline.

    Roles and text are escaped to prevent marker injection: a backslash becomes ``\\0``, ``begin`` becomes ``\\1`` and
    ``end`` becomes ``\\2``. In roles, a newline also becomes ``\\3``.
    """

    begin: str = "<turn>"
    end: str = "</turn>"

    def __post_init__(self) -> None:
        suffixes = self.begin[1:] + self.end[1:]
        for marker, other in (self.begin, self.end), (self.end, self.begin):
            if (
                not re.fullmatch(r"[^\\\n\d][^\\\n]*", marker)
                or marker[0] in suffixes
                or marker.startswith(other)
            ):
                raise ValueError(
                    f"{marker!r} could be confused with an escape, or overlap with a marker"
                )

    def header(self, role: Column) -> Column:
        return concat(lit(self.begin), self.escape(role, "\n"), lit("\n"))

    def escape(self, text: Column, *extra_tokens: str) -> Column:
        for token, escape_sequence in self._codes(*extra_tokens):
            text = replace(text, token, escape_sequence)
        return text

    def unescape(self, text: Column, *extra_tokens: str) -> Column:
        for token, escape_sequence in reversed(self._codes(*extra_tokens)):
            text = replace(text, escape_sequence, token)
        return text

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into turns, recovering each original ``role`` and ``text`` exactly."""

        def parse_turn(header_and_body: Column) -> Column:
            role = self.unescape(
                substr(header_and_body[0], lit(len(self.begin) + 1)), "\n"
            )
            return struct(
                role.alias("role"), self.unescape(header_and_body[1]).alias("text")
            )

        turns = array_remove(split(formatted, re.escape(f"{self.end}\n")), "")
        return transform(turns, lambda turn: let(split(turn, "\n", 2), parse_turn))

    def masked_texts(self, formatted: Column, spans: Column) -> Column:
        """Return the unescaped text covered by each loss mask span."""
        return transform(
            spans,
            lambda span: self.unescape(
                substr(formatted, span["start"] + 1, span["length"])
            ),
        )

    def _codes(self, *extra_tokens: str) -> list[tuple[Column, Column]]:
        reserved_tokens = [_ESCAPE, self.begin, self.end, *extra_tokens]
        return [
            (lit(token), lit(f"{_ESCAPE}{i}"))
            for i, token in enumerate(reserved_tokens)
        ]


def get_part_index(
    position: Column | str, positions_per_part: int = POSITIONS_PER_PART
) -> Column:
    """Return the index of the conversation part containing ``position``."""
    return call_function(
        "div", or_default(position, _LAST_POSITION), lit(positions_per_part)
    )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    learn_end: bool = False,
    positions_per_part: int = POSITIONS_PER_PART,
) -> DataFrame:
    """Format turns from ``normalize_turns`` as rows of ``conv_id``, ``part``, ``n_turns``, ``text`` and ``loss_spans``.

    Each span holds the zero-based ``start`` and the ``length``, in code points, of the text of a ``loss_roles`` turn,
    including the end marker if ``learn_end`` is set. Conversations are split into one row per ``positions_per_part``
    positions to distribute very long ones across tasks. Concatenating the parts in order yields the full text.

    Turns are ordered by ``position`` (nulls last), then ``index``, role and text. Duplicate turns are preserved, a null
    role or text becomes an empty string, and turns with a null ``conv_id`` are grouped into one conversation.
    """
    turns_with_part = turns.select(
        "conv_id",
        get_part_index("position", positions_per_part).alias("part"),
        "position",
        "index",
        or_default("role", "").alias("role"),
        or_default("text", "").alias("text"),
    )
    sort_keys = [asc_nulls_last("position"), "index", "role", "text"]
    preceding_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    header = template.header(col("role"))
    body = template.escape(col("text"))
    formatted_turn = concat(header, body, lit(f"{template.end}\n"))
    turns_with_offset = turns_with_part.withColumn(
        "offset", or_default(F.sum(length(formatted_turn)).over(preceding_window), 0)
    )

    span = struct(
        (col("offset") + length(header)).alias("start"),
        (length(body) + learn_end * len(template.end)).cast("bigint").alias("length"),
    )
    sorted_turns = sort_array(
        collect_list(struct("offset", formatted_turn.alias("written")))
    )
    return turns_with_offset.groupBy("conv_id", "part").agg(
        count("*").alias("n_turns"),
        array_join(sorted_turns["written"], "").alias("text"),
        sort_array(collect_list(when(col("role").isin(*loss_roles), span))).alias(
            "loss_spans"
        ),
    )
