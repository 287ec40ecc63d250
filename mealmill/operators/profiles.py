"""User profile settings and the energy targets derived from them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    last,
    lit,
    max_by,
    struct,
    when,
)

from mealmill.functions.dates import utc_day
from mealmill.functions.energy import (
    total_daily_energy_expenditure,
    has_valid_measurements,
    resting_energy_expenditure,
    get_profile_setting,
)
from mealmill.functions.numbers import truncate
from mealmill.operators.skew import skew_join
from mealmill.vocabulary import DEFAULT_SETTINGS

SETTINGS = tuple(DEFAULT_SETTINGS)
BODY_SETTINGS = ("weight", "height", "age", "gender", "activity")


def with_settings(df: DataFrame, profiles: DataFrame, *setting_names: str) -> DataFrame:
    """Add the named settings for each row's user, using defaults for null settings and missing profiles."""
    joined = skew_join(df, profiles.select("user_id", *setting_names), "user_id")
    return joined.select(
        *df.columns, *[get_profile_setting(name).alias(name) for name in setting_names]
    )


def with_tdee(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``tdee``, the user's untruncated total daily energy expenditure, or null if their profile is invalid."""
    joined = skew_join(df, profiles.select("user_id", *BODY_SETTINGS), "user_id")
    return joined.select(*df.columns, total_daily_energy_expenditure().alias("tdee"))


def compute_energy_targets(profiles: DataFrame, margin: int = 500) -> DataFrame:
    """Compute BMR, TDEE and the weight loss and gain targets (TDEE minus and plus ``margin``), in whole kcal."""
    tdee = col("need")
    return profiles.withColumn("need", total_daily_energy_expenditure()).select(
        "user_id",
        truncate(resting_energy_expenditure()).alias("bmr"),
        truncate(tdee).alias("tdee"),
        truncate(tdee - margin).alias("lose_target"),
        truncate(tdee + margin).alias("gain_target"),
    )


def filter_valid_edits(edits: DataFrame) -> DataFrame:
    """Return the edits that do not set any measurement below 1."""
    return edits.where(has_valid_measurements())


def refused_edits(edits: DataFrame) -> DataFrame:
    """Return the edits that set a measurement below 1. One invalid measurement rejects the entire edit."""
    return edits.where(~has_valid_measurements()).withColumn(
        "refusal_reason", lit("measure_below_1")
    )


def _latest_setting_aggregates() -> list[Column]:
    """Build aggregate expressions that select the latest non-null value of each setting."""
    edit_order = struct("ts", "edit_id")
    return [
        max_by(name, when(isnotnull(name), edit_order)).alias(name) for name in SETTINGS
    ]


def apply_profile_edits(
    users: DataFrame, profiles: DataFrame, edits: DataFrame
) -> DataFrame:
    """Apply deduplicated, validated ``edits`` to the profiles of the given distinct ``users``.

    Each setting is resolved independently, so a diet edit never overwrites a weight edit.
    """
    changes = edits.groupBy("user_id").agg(
        *_latest_setting_aggregates(),
        count("*").alias("edits"),
        F.max("ts").alias("updated_at"),
    )
    joined = users.join(changes.alias("new"), "user_id", "left").join(
        profiles.alias("old"), "user_id", "left"
    )
    resolved = [
        coalesce(f"new.{name}", f"old.{name}", lit(DEFAULT_SETTINGS[name])).alias(name)
        for name in SETTINGS
    ]
    return joined.select(
        "user_id",
        *resolved,
        coalesce("new.edits", lit(0)).alias("edits"),
        "new.updated_at",
    )


def with_settings_on_day(
    days: DataFrame, profiles: DataFrame, edits: DataFrame
) -> DataFrame:
    """Add the settings for each ``user_id`` as of the end of each ``day``.

    Edits are pre-aggregated to one row per day, so the number of days bounds each user's window partition.
    """
    changes = (
        filter_valid_edits(edits)
        .groupBy("user_id", utc_day().alias("day"))
        .agg(*_latest_setting_aggregates())
    )
    timeline = days.withColumn("_is_asked", lit(True)).unionByName(
        changes, allowMissingColumns=True
    )
    window = Window.partitionBy("user_id").orderBy("day")
    forward_filled = struct(
        *[last(name, ignorenulls=True).over(window).alias(name) for name in SETTINGS]
    )
    as_of_edits = (
        timeline.withColumn("_edited", forward_filled)
        .where("_is_asked")
        .select(*days.columns, "_edited")
    )
    joined = with_settings(as_of_edits, profiles, *SETTINGS)
    return joined.select(
        *days.columns,
        *[coalesce(f"_edited.{name}", name).alias(name) for name in SETTINGS],
    )
