"""Helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mealmill.session import SESSION_SETTINGS
from mealmill.sources.tables import SCHEMAS

MONDAY = datetime(2025, 1, 6, tzinfo=timezone.utc)

# Disable automatic broadcast joins and partition coalescing so that small inputs execute like large ones.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

Rows = DataFrame | pa.Table | Sequence[dict]


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def start_session() -> SparkSession:
    """Start a local session with a large UTC offset to expose any dependence on the time zone."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sample_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def read_sample_rows(name: str, table: str) -> list[dict]:
    return pq.read_table(Path(sample_dir(name)) / f"{table}.parquet").to_pylist()


def at(**offset: float) -> datetime:
    """Return a timestamp offset from ``MONDAY`` (midnight UTC), e.g. ``at(days=1, hours=2)``."""
    return MONDAY + timedelta(**offset)


def make_arrow_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of the named input table.

    ``ts`` and ``published_at`` default to ``MONDAY``, and ``received_at`` to ``ts``. Other missing columns are null.
    """
    timestamped_rows = [
        {
            "ts": MONDAY,
            "published_at": MONDAY,
            "received_at": row.get("ts", MONDAY),
            **row,
        }
        for row in rows
    ]
    return pa.Table.from_pylist(
        timestamped_rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Tables that are not provided are written empty."""
    data_dir.mkdir(parents=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def food(name: str, calories=100.0, protein=5.0, carbs=10.0, fat=4.0, **fields) -> dict:
    return {
        "food_name": name,
        "calories": calories,
        "protein": protein,
        "carbs": carbs,
        "fat": fat,
        **fields,
    }


def make_analysis(
    analysis_id: int, name: str | None = "dish", user_id: int = 1, **fields
) -> dict:
    return {"analysis_id": analysis_id, "user_id": user_id, "name": name, **fields}


def make_action(
    action_id: int,
    action_type: str | None,
    analysis_id: int | None = None,
    user_id: int = 1,
    **fields,
) -> dict:
    return {
        "action_id": action_id,
        "user_id": user_id,
        "action_type": action_type,
        "analysis_id": analysis_id,
        **fields,
    }


def entry(entry_id: int, calories: float | None, user_id: int = 1, **fields) -> dict:
    return {"entry_id": entry_id, "user_id": user_id, "calories": calories, **fields}


def reply(analysis_id: int, raw_text: str | None, user_id: int = 1, **fields) -> dict:
    return {
        "analysis_id": analysis_id,
        "user_id": user_id,
        "raw_text": raw_text,
        **fields,
    }


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(sql)).to_pylist()


def records(rows: Rows) -> list[dict]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def values(rows: Rows, *columns: str) -> list:
    """Return the selected columns as sorted tuples, or as sorted values for a single column."""
    selected = sorted(
        (tuple(row[column] for column in columns) for row in records(rows)),
        key=_sort_key,
    )
    return selected if len(columns) > 1 else [value for (value,) in selected]


def max_shuffle_rows(rows: DataFrame) -> int:
    """Execute ``rows`` and return the record count of its largest shuffle. Adaptive execution must be disabled."""

    def max_records_written(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records_written = metric.get().value() if metric.isDefined() else 0
        return max(
            [
                records_written,
                *(
                    max_records_written(children.apply(i))
                    for i in range(children.size())
                ),
            ]
        )

    rows.collect()
    return max_records_written(rows._jdf.queryExecution().executedPlan())


def index_by_key(rows: Rows, key: str) -> dict:
    rows = records(rows)
    by_key = {row[key]: row for row in rows}
    assert len(by_key) == len(rows), f"{key} repeats"
    return by_key


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that columns and rows match, ignoring row order and comparing doubles with a tolerance."""
    actual, expected = (
        sorted(records(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert list(row) == list(
            expected_row
        ), f"columns {list(row)} should be {list(expected_row)}"
        differences = {
            name: (row[name], expected_row[name])
            for name in row
            if not _values_match(row[name], expected_row[name])
        }
        assert not differences, f"{differences} in {row}"
    assert len(actual) == len(expected), f"{len(actual)} rows should be {len(expected)}"


def _row_sort_key(row: dict) -> tuple:
    floats_last = sorted(row.values(), key=lambda value: isinstance(value, float))
    return _sort_key(floats_last)


def _sort_key(value) -> tuple:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return "list", [_sort_key(item) for item in value]
    return ("", 0) if value is None else (type(value).__name__, value)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
