"""The app's input tables. Each is a file or folder at ``<data_dir>/<name>.parquet``, read with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mealmill.sources.stored import StoredTable

_SETTINGS_SCHEMA = "weight double, height double, age int, gender string, activity string, lang string, diet string"
_EVENT_SCHEMA = "user_id bigint, ts timestamp, received_at timestamp"

SCHEMAS = {
    "foods": """
        food_name string, calories double, protein double, carbs double, fat double,
        allergens array<string>, cuisine string""",
    "catalog_files": "file_id bigint, published_at timestamp, body string",
    "user_profiles": f"user_id bigint, {_SETTINGS_SCHEMA}",
    "profile_edits": f"edit_id bigint, user_id bigint, ts timestamp, {_SETTINGS_SCHEMA}",
    "uploads": f"upload_id bigint, {_EVENT_SCHEMA}, file_name string, size_bytes bigint, content binary",
    "replies": f"analysis_id bigint, {_EVENT_SCHEMA}, upload_id bigint, raw_text string",
    "meal_history": """
        analysis_id bigint, user_id bigint, ts timestamp,
        name string, short_description string, cuisine string, ingredients array<string>,
        nutrients struct<calories: string, protein: string, carbs: string, fat: string>,
        nutrients_num struct<calories: double, protein: double, carbs: double, fat: double>,
        allergens array<string>, how_its_made string, health_score string, dietary_tags array<string>,
        health_benefits array<string>, health_concerns array<string>, json_keys array<string>""",
    "user_actions": f"action_id bigint, {_EVENT_SCHEMA}, action_type string, analysis_id bigint, amount bigint",
    "calorie_log": f"entry_id bigint, {_EVENT_SCHEMA}, calories double, entry_type string",
    "comparisons": "pair_id bigint, user_id bigint, name_1 string, name_2 string",
    "searches": "search_id bigint, user_id bigint, ts timestamp, search_text string",
    "summaries": "summary_id bigint, analysis_id bigint, ts timestamp, summary_text string, error_text string",
}

# Maps each input table that jobs update to the stored table holding its current version.
STORED_TABLE_NAMES = {
    "foods": "catalog",
    "meal_history": "history",
    "user_profiles": "profiles",
}


@dataclass(frozen=True)
class DataDirOverlay:
    """A data directory whose catalog, history and profiles are overridden by any stored tables in ``out_dir``."""

    data_dir: "DataDir"
    out_dir: str

    def __str__(self) -> str:
        return str(self.data_dir)


DataDir = str | DataDirOverlay


def table_path(data_dir: DataDir, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_raw_table(spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
    """Read an input table from its source files, ignoring any overlay."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
    """Read an input table, preferring the overlay's stored table if there is one."""
    if not isinstance(data_dir, DataDirOverlay) or name not in STORED_TABLE_NAMES:
        return read_raw_table(spark, data_dir, name)
    stored_table = StoredTable(spark, f"{data_dir.out_dir}/{STORED_TABLE_NAMES[name]}")
    if not stored_table.exists():
        return read_table(spark, data_dir.data_dir, name)
    return stored_table.read().select(StructType.fromDDL(SCHEMAS[name]).names)


def read_tables(spark: SparkSession, data_dir: DataDir, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]
