"""Load, refresh, search and validate the verified food catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull

from mealmill.models import nutrients
from mealmill.operators import catalog, catalog_upkeep, matching, neighbors
from mealmill.operators.skew import skew_join
from mealmill.sources.files import export_text, read_catalog_folder
from mealmill.sources.scratch import materialize, output_folder
from mealmill.sources.sizing import task_count
from mealmill.sources.stored import StoredTable
from mealmill.sources.tables import read_raw_table, read_table, read_tables
from mealmill.vocabulary import FOOD_VALUES, NUTRIENTS

DRAFTS_PER_FILE = 1000


def load_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Load JSON catalog files into a typed food table, setting refused files aside.

    The files are those in ``catalog_dir``, which may also name a single one, or else the rows of ``catalog_files``.
    Writes the tables ``catalog_entries`` and ``refused_catalog_files``.
    """
    out_dir = output_folder(spark, out_dir)
    files = (
        read_catalog_folder(spark, catalog_dir)
        if catalog_dir
        else read_table(spark, data_dir, "catalog_files")
    )
    table = StoredTable(spark, f"{out_dir}/catalog_entries")
    table.replace(_validate_entries(files.drop("published_at"), out_dir))
    return table.read()


def refresh_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert published catalog files into the verified catalog, and say how each food differs from ``foods``.

    The table ``catalog`` starts as ``foods`` and remembers which file each row came from. The latest file always wins,
    so files may be applied in any order, in batches, or twice. Refused ones go to ``refused_catalog_files``.
    """
    out_dir = output_folder(spark, out_dir)
    foods = read_raw_table(spark, data_dir, "foods")
    files = read_table(spark, data_dir, "catalog_files")
    table = StoredTable(spark, f"{out_dir}/catalog", ["food_name"])
    table.start_from(
        foods.selectExpr(
            "*", "bigint(NULL) AS file_id", "timestamp(NULL) AS published_at"
        )
    )
    table.upsert(
        catalog.get_entries_to_upsert(_validate_entries(files, out_dir), table.read())
    )
    return catalog.detect_catalog_changes(table.read(), foods).drop("published_at")


def catalog_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each food's version history with validity periods (SCD Type 2), to trace past corrections.

    Source entries are recorded in ``catalog_statements``. The ``catalog_versions`` rows of foods with new entries are
    recomputed, so late-arriving files are ordered correctly by ``published_at``.
    """
    out_dir = output_folder(spark, out_dir)
    foods = read_raw_table(spark, data_dir, "foods")
    files = read_table(spark, data_dir, "catalog_files")
    changelog = StoredTable(
        spark, f"{out_dir}/catalog_statements", ["food_name", "stated_by"]
    )
    table = StoredTable(
        spark, f"{out_dir}/catalog_versions", ["food_name", "version_no"]
    )
    entries = _validate_entries(files, out_dir).unionByName(
        foods, allowMissingColumns=True
    )
    new_entries = materialize(
        changelog.unseen(
            entries.withColumn("stated_by", expr("coalesce(string(file_id), 'foods')"))
        )
    )

    affected_foods = new_entries.select("food_name").distinct()
    existing_entries = skew_join(
        changelog.read_or_empty(new_entries.schema),
        affected_foods,
        "food_name",
        "left_semi",
    )
    versions = catalog_upkeep.build_food_versions(
        new_entries.unionByName(existing_entries)
    )
    existing_keys = skew_join(
        table.read_or_empty(versions.schema), affected_foods, "food_name", "left_semi"
    ).select(*table.key)
    table.upsert(
        versions.join(existing_keys, table.key, "full"), delete_when=isnull("calories")
    )
    # Mark entries as processed last, so they are reprocessed rather than lost if the job stops before this point.
    changelog.append(new_entries)
    return table.read()


def draft_catalog_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, min_votes: int = 3
) -> DataFrame:
    """Draft catalog files for the dishes that the catalog lacks, from what several users' analyses agree on.

    Replaces the files in ``catalog_drafts``, which ``load_catalog`` can take after a review, and returns what loading
    them gives. The verified catalog is not touched.
    """
    drafts_dir = f"{output_folder(spark, out_dir)}/catalog_drafts"
    history, foods = read_tables(spark, data_dir, "meal_history", "foods")
    drafts = materialize(catalog_upkeep.build_draft_entries(history, foods, min_votes))
    # A catalog file is parsed as a single value, so it must stay small.
    num_partitions = max(task_count(drafts), drafts.count() // DRAFTS_PER_FILE)
    export_text(
        catalog_upkeep.serialize_catalog_entries(drafts),
        drafts_dir,
        num_partitions,
        frame=("{\n", ",\n", "\n}\n"),
    )
    parsed = materialize(
        catalog.parse_catalog_files(read_catalog_folder(spark, drafts_dir))
    )
    if rejected := catalog.get_rejected_files(parsed).first():
        raise ValueError(
            f"{drafts_dir}/{rejected.path} is no valid catalog file: {rejected.refusal_reason}"
        )
    entries = catalog.get_accepted_entries(parsed).join(
        drafts.select("food_name", "votes"), "food_name"
    )
    return entries.select("food_name", "votes", *FOOD_VALUES)


def _validate_entries(files: DataFrame, out_dir: str) -> DataFrame:
    parsed = materialize(catalog.parse_catalog_files(files))
    quarantine = StoredTable(
        files.sparkSession, f"{out_dir}/refused_catalog_files", ["file_id"]
    )
    quarantine.append(quarantine.unseen(catalog.get_rejected_files(parsed)))
    return catalog.get_accepted_entries(parsed)


def catalog_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of catalog foods and their mean, maximum and minimum calories."""
    return catalog.catalog_overview(read_table(spark, data_dir, "foods"))


def cuisine_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalog's foods and average their nutrients by cuisine."""
    return catalog.cuisine_stats(read_table(spark, data_dir, "foods"))


def top_foods(
    spark: SparkSession,
    data_dir: str,
    metrics: str | Sequence[str] = (*NUTRIENTS, "sugar"),
    limit: int = 8,
) -> DataFrame:
    """List the top foods by each metric. Metrics missing from the catalog, such as sugar, fall back to calories."""
    return catalog.top_foods(read_table(spark, data_dir, "foods"), metrics, limit)


def search_foods(
    spark: SparkSession, data_dir: str, limit: int = 8, text: str | None = None
) -> DataFrame:
    """Return the first foods whose name contains the search text, for every search or only for ``text`` if given."""
    if text is None:
        searches = read_table(spark, data_dir, "searches")
    else:
        searches = spark.sql(
            "SELECT bigint(NULL) AS search_id, ? AS search_text", [str(text)]
        )
    return matching.search_foods(searches, read_table(spark, data_dir, "foods"), limit)


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag suspicious or ambiguous catalog entries, since an entry overrides every analysis it matches."""
    return catalog.audit_catalog_entries(read_table(spark, data_dir, "foods"))


def lighter_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each food's lowest-calorie alternative in the same cuisine with at least as much protein."""
    return catalog.find_lower_calorie_swaps(read_table(spark, data_dir, "foods"))


def nearest_foods(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Find each food's nearest neighbors by protein, carbs and fat."""
    return neighbors.find_nearest_foods(read_table(spark, data_dir, "foods"), limit)


def fit_calorie_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate kcal per gram of protein, carbs and fat from the catalog; expected values are about 4, 4 and 9."""
    return nutrients.fit_calorie_factors(read_table(spark, data_dir, "foods"))


def cluster_foods(spark: SparkSession, data_dir: str, clusters: int = 8) -> DataFrame:
    """Cluster catalog foods by their protein, carb and fat profile."""
    return nutrients.cluster_foods(read_table(spark, data_dir, "foods"), clusters)
