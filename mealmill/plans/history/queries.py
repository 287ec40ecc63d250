"""Views, statistics and maintenance of stored analyses. A user's *live* history is the entries since the last clear."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from mealmill.operators import actions, history, matching, reports, retention
from mealmill.operators.skew import skew_join
from mealmill.plans.catalog.queries import refresh_catalog
from mealmill.plans.inputs import read_live_history
from mealmill.sources.files import export_json
from mealmill.sources.scratch import materialize, output_folder
from mealmill.sources.sizing import task_count
from mealmill.sources.stored import StoredTable, history_table
from mealmill.sources.tables import read_raw_table, read_table, read_tables


def lookup_foods(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Look up every analysed name, or only ``name`` if given, in the catalog by exact or partial match."""
    if name is None:
        analyses = read_table(spark, data_dir, "meal_history")
    else:
        analyses = spark.sql(
            "SELECT bigint(NULL) AS analysis_id, ? AS name", [str(name)]
        )
    matched = matching.match_foods(analyses, read_table(spark, data_dir, "foods"))
    return matched.selectExpr(
        "analysis_id",
        "name",
        "match_type",
        "food.food_name AS matched_name",
        "food.calories",
    )


def enrich_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all analyses, enriched with catalog nutrients, allergens and cuisine where the dish has a match."""
    return matching.enrich_analyses(
        *read_tables(spark, data_dir, "meal_history", "foods")
    ).selectExpr(
        "analysis_id",
        "name",
        "health_score",
        "matched_name",
        "was_enriched",
        "nutrients.*",
        "nutrients_num.calories AS calories_num",
        "allergens",
        "cuisine",
    )


def flatten_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each analysis into a row of numeric values."""
    return history.flatten_history(read_table(spark, data_dir, "meal_history"))


def nutrient_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four nutrient cards for each analysis, with integer values."""
    return reports.build_nutrient_cards(read_table(spark, data_dir, "meal_history"))


def macro_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the protein, carbs and fat chart data for each analysis with valid gram values."""
    return reports.build_macro_breakdown(read_table(spark, data_dir, "meal_history"))


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each analysis as a flat report for display."""
    return reports.build_analysis_report(read_table(spark, data_dir, "meal_history"))


def share_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a shareable message for each analysis."""
    return reports.build_share_texts(read_table(spark, data_dir, "meal_history"))


def history_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each user's live history."""
    return history.history_stats(
        history.flatten_history(read_live_history(spark, data_dir))
    )


def history_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each user's live history entries in both chronological and reverse order."""
    return history.history_listing(read_live_history(spark, data_dir))


def first_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest live history entry per user and name, which represents that dish in comparisons."""
    return history.get_earliest_by_name(read_live_history(spark, data_dir))


def export_analyses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export every analysis in full and read the export back.

    Overwrites the plain directory ``export`` with UTF-8 JSON Lines records of the form
    ``{"analysis_id": 1, "user_id": 2, "document": {...}}``.
    """
    analyses = read_table(spark, data_dir, "meal_history")
    export_dir = f"{output_folder(spark, out_dir)}/export"
    return reports.serialize_exported_documents(
        export_json(
            reports.build_export_rows(analyses), export_dir, task_count(analyses)
        )
    )


def current_analysis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each user's most recently created or opened analysis into the ``current_analysis`` table.

    A row is only updated by a later event, so processing older events afterwards is a no-op.
    """
    latest_analyses = history.current_analysis(
        *read_tables(spark, data_dir, "meal_history", "user_actions")
    )
    table = StoredTable(
        spark, f"{output_folder(spark, out_dir)}/current_analysis", ["user_id"]
    )
    table.upsert(
        history.get_current_analysis_updates(
            latest_analyses, table.read_or_empty(latest_analyses.schema)
        )
    )
    return table.read().drop("event_id")


def since_last_clear(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply users' clear requests to their history and calorie log, and return the remaining entries.

    Overwrites the ``live_history`` and ``live_log`` tables with those entries. Cleared analyses remain in
    ``meal_history``, where favorites and logged meals can still reference them.
    """
    out_dir = output_folder(spark, out_dir)
    analyses, log, user_actions = read_tables(
        spark, data_dir, "meal_history", "calorie_log", "user_actions"
    )

    def write_live_table(
        list_name: str, id_column: str, live_entries: DataFrame
    ) -> DataFrame:
        table = StoredTable(spark, f"{out_dir}/live_{list_name}")
        table.replace(live_entries)
        item_id = col(id_column).alias("item_id")
        return table.read().select(
            lit(list_name).alias("list_name"), item_id, "user_id", "ts", "cleared_at"
        )

    return write_live_table(
        "history",
        "analysis_id",
        actions.filter_since_last_clear(analyses, user_actions, "clear_history"),
    ).unionByName(
        write_live_table(
            "log",
            "entry_id",
            actions.filter_since_last_clear(log, user_actions, "clear_log").distinct(),
        )
    )


def backfill_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the catalog, backfill its values into the stored history, and return the changed entries.

    The ``history`` table is seeded from ``meal_history``. Only changed entries are written, so a rerun returns no rows.
    """
    out_dir = output_folder(spark, out_dir)
    foods = materialize(refresh_catalog(spark, data_dir, out_dir))
    table = history_table(spark, out_dir)
    table.start_from(
        history.to_history_rows(
            read_raw_table(spark, data_dir, "meal_history"), "archive"
        )
    )
    updates = materialize(matching.get_outdated_analyses(table.read(), foods))
    table.upsert(history.to_history_rows(updates))
    return updates.select(
        "analysis_id",
        "user_id",
        "matched_name",
        "old_calories",
        "nutrients.*",
        "allergens",
        "cuisine",
    )


def purge_cleared_analyses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Purge cleared, unreferenced analyses and their summaries, and return each entry's retention outcome.

    Overwrites the ``retained_history`` and ``retained_summaries`` tables; purged rows are never written to them. Purged
    IDs are first recorded permanently in ``purged_analyses``, so a rerun completes an interrupted job. Copies written
    by earlier runs are listed in ``superseded_folders`` and must be deleted by their owner.
    """
    out_dir = output_folder(spark, out_dir)
    analyses, user_actions, summaries = read_tables(
        spark, data_dir, "meal_history", "user_actions", "summaries"
    )
    tombstones = StoredTable(spark, f"{out_dir}/purged_analyses", ["analysis_id"])
    outcomes = materialize(
        retention.classify_retention(
            analyses, user_actions, tombstones.read_or_empty("analysis_id bigint")
        )
    )
    tombstones.append(
        tombstones.unseen(outcomes.where("outcome = 'purged'").select("analysis_id"))
    )

    tables = [
        StoredTable(spark, f"{out_dir}/retained_{name}")
        for name in ("history", "summaries")
    ]
    for table, df in zip(tables, (analyses, summaries)):
        table.replace(
            skew_join(df, tombstones.read(), "analysis_id", "left_anti").select(
                df.columns
            )
        )
    superseded_dirs = lit(
        [folder for table in tables for folder in table.superseded_folders()]
    ).cast("array<string>")
    StoredTable(spark, f"{out_dir}/superseded_folders").replace(
        spark.tvf.explode(superseded_dirs).toDF("folder")
    )
    return retention.with_summary_counts(outcomes, summaries, tables[1].read())
