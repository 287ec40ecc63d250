"""Small synthetic test corpora and pure-Python reference implementations of the operators."""

import random
import re
from collections.abc import Sequence
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mealmill import llm
from mealmill.llm.corpus import SCHEMAS

SQL_FOLDER = Path(llm.__file__).parent

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "\n\n",
    "one",
    "ONE",
    " Two\twords\n",
    "É é İ ß ǅ\u00a0no\u2028break\x85here\x1c 😀 e\u0301 \x00",
    "a a a a",
    "x" * 300_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row line position count rank_no _route kept epoch origin n_tokens a.b".split()
)


def make_df(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Build a DataFrame with at most three partitions. Missing trailing values in a row are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(3)


def documents(spark: SparkSession, rows: Sequence[Sequence]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, source])`` tuples."""
    return make_df(
        spark,
        SCHEMAS["documents"],
        [(doc_id, text, None, *source) for doc_id, text, *source in rows],
    )


def make_numbered_documents(
    spark: SparkSession, texts: Sequence[str | None]
) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 8))) for _ in range(count)
    ]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def build_shingles(text: str | None, width: int) -> frozenset[tuple[str, ...]]:
    words = words_of(lower_ascii(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
        if words
    )
