"""App usage metrics."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    hll_sketch_agg,
    lit,
    sequence,
    when,
)

from mealmill.functions.dates import (
    MICROS_PER_SECOND,
    micros_between,
    utc_day,
    week_start,
)
from mealmill.functions.numbers import exact_mean, exact_sum, round_total, truncate
from mealmill.functions.text import or_default, normalize_term
from mealmill.operators.actions import (
    get_all_latest_clears,
    join_user_analyses,
    filter_actions,
)
from mealmill.operators.calorie_log import deduplicate_entries
from mealmill.operators.favorites import get_active_favorites
from mealmill.operators.profiles import with_settings
from mealmill.operators.skew import skew_join
from mealmill.sources.scratch import materialize

# HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8% and take about 8 kB.
USER_SKETCH_BITS = 14

# Maps each funnel column to the action type it counts.
FUNNEL_STEPS = {"opened": "open", "favorited": "favorite", "logged": "log_meal"}


def _union_tables(tables: tuple[DataFrame, ...], *columns: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [table.select(*columns) for table in tables])


def get_distinct_users(*tables: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` values across the given tables."""
    return _union_tables(tables, "user_id").distinct()


def activity(*tables: DataFrame) -> DataFrame:
    """Union the ``user_id`` and ``ts`` columns of the given tables."""
    return _union_tables(tables, "user_id", "ts")


def compute_quick_stats(
    actions: DataFrame, history: DataFrame, profiles: DataFrame, log: DataFrame
) -> DataFrame:
    """Return history and favorite counts, truncated total calories and mean calories per entry for users in any table.

    All clear events are found in a single pass over the actions. Cleared rows are then ignored by the aggregates
    rather than filtered out, which keeps their users in the result without another scan.
    """
    clears = materialize(get_all_latest_clears(actions))
    analyses = skew_join(history, clears, "user_id").selectExpr(
        "user_id",
        "history_cleared_at IS NULL OR ts > history_cleared_at AS is_analysis",
    )
    active_favorites = get_active_favorites(
        actions, history, clears.selectExpr("user_id", "favorites_cleared AS cleared")
    )
    favorites = active_favorites.selectExpr("user_id", "true AS is_favorite")
    entries = skew_join(deduplicate_entries(log), clears, "user_id").selectExpr(
        "user_id",
        "if(log_cleared_at IS NULL OR ts > log_cleared_at, calories, NULL) AS calories",
    )
    combined = _union_tables((clears, profiles), "user_id")
    for df in analyses, favorites, entries:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined.groupBy("user_id").agg(
        count_if("is_analysis").alias("analyses"),
        count_if("is_favorite").alias("favorites"),
        truncate(or_default(round_total(exact_sum("calories")), 0.0)).alias(
            "calories_logged"
        ),
        round_total(exact_mean("calories")).alias("avg_entry"),
    )


def build_nutrition_cube(flat_history: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build a cube of mean calories, protein and health score by diet, gender and activity; null marks a rollup.

    The input is pre-aggregated to one row per user, so counting distinct users only takes a row count.
    """
    dimensions = ("diet", "gender", "activity")
    measures = ("calories", "protein", "health_score")
    user_totals = flat_history.groupBy("user_id").agg(
        count("*").alias("entries"), *[F.sum(name).alias(name) for name in measures]
    )
    return (
        with_settings(user_totals, profiles, *dimensions)
        .cube(*dimensions)
        .agg(
            F.sum("entries").alias("analyses"),
            count("*").alias("users"),
            *[
                (F.sum(name) / F.sum("entries")).alias(f"avg_{name}")
                for name in measures
            ],
        )
    )


def build_meal_funnel(
    history: DataFrame, actions: DataFrame, within_hours: int = 24
) -> DataFrame:
    """Count each day's analyses that their user later opened, favorited or logged, with the mean time to log."""
    analyses = history.select("analysis_id", "user_id", col("ts").alias("made_at"))
    follow_up_actions = (
        join_user_analyses(filter_actions(actions, *FUNNEL_STEPS.values()), analyses)
        .withColumn("delay", micros_between("made_at", "ts") / MICROS_PER_SECOND)
        .where(col("delay").between(0, within_hours * 3600))
        .select(*analyses.columns, "action_type", "delay")
    )
    min_delays = [
        F.min(when(col("action_type") == action_type, col("delay"))).alias(step)
        for step, action_type in FUNNEL_STEPS.items()
    ]
    events = analyses.unionByName(follow_up_actions, allowMissingColumns=True)
    return (
        events.groupBy("analysis_id", utc_day("made_at").alias("day"))
        .agg(*min_delays)
        .groupBy("day")
        .agg(
            count("*").alias("analyses"),
            *[count(step).alias(step) for step in FUNNEL_STEPS],
            avg("logged").alias("avg_seconds_to_log"),
        )
    )


def build_retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of users grouped by their first active week."""
    # Both windows have one row per week, so their partition sizes are bounded by the number of weeks.
    user_weeks = events.select("user_id", week_start().alias("week")).distinct()
    cohort_activity = (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(count("*").alias("active_users"))
    )
    cohorts = cohort_activity.withColumn(
        "cohort_users", F.max("active_users").over(Window.partitionBy("cohort_week"))
    )
    return cohorts.withColumn("retention", col("active_users") / col("cohort_users"))


def approx_active_users(
    events: DataFrame, window_days: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct users over rolling windows that end on each day with activity.

    The events are scanned once to build daily HyperLogLog sketches, which are then merged for each window.
    """
    sketches = events.groupBy(utc_day().alias("day")).agg(
        hll_sketch_agg("user_id", USER_SKETCH_BITS).alias("users")
    )
    exploded = sketches.withColumn(
        "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
    )
    estimates = [
        expr(
            f"hll_sketch_estimate(hll_union_agg(users) FILTER (WHERE age < {days})) AS users_{days}d"
        )
        for days in window_days
    ]
    counts = exploded.groupBy(date_add("day", "age").alias("day")).agg(
        *estimates, F.min("age").alias("idle_days")
    )
    return counts.where("idle_days = 0").drop("idle_days")


def approx_frequent_searches(searches: DataFrame, one_in: int = 200) -> DataFrame:
    """Find search keys with a relative frequency of at least ``1 / one_in``, using a frequent-items sketch.

    The sketch has a fixed size, so the long tail of rare searches is never shuffled. Its count error is below 10% of
    the threshold, so the cutoff is lowered by 10% to avoid false negatives.
    """
    keys = searches.select(normalize_term("search_text").alias("key")).dropna()
    sketch = keys.selectExpr(
        f"approx_top_k(key, {2 * one_in}, {30 * one_in}) AS top",
        "count(*) AS total_searches",
    )
    counts = sketch.selectExpr(
        "inline(top) AS (search_key, est_count)", "total_searches"
    )
    return counts.where(col("est_count") * one_in >= 0.9 * col("total_searches"))
