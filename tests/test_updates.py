"""Reports see what the jobs have written. The replies and catalog files are made up for the tests."""

import pytest

from mealmill.plans import discover_plans
from mealmill.plans.definitions import build_sql_definition
from mealmill.sources.tables import (
    STORED_TABLE_NAMES,
    SCHEMAS,
    DataDirOverlay,
    read_table,
)
from tests.support import (
    Stopped,
    make_analysis,
    assert_same_rows,
    at,
    entry,
    records,
    reply,
    run_sql,
    sample_dir,
    read_sample_rows,
    values,
)

PLANS = discover_plans()


def test_reports_include_new_foods_replies_and_edits_after_restart(
    spark, data, out_dir, stop_before_write
):
    tables = {
        "catalog_files": [
            {
                "file_id": 1,
                "body": '{"tofu": {"calories": 80, "protein": 8, "carbs": 2, "fat": 4}}',
            }
        ],
        "meal_history": [make_analysis(1, "tofu", nutrients={"calories": "5"})],
        "replies": [reply(2, '{"name": "Tofu", "health_score": 9}', ts=at(hours=1))],
        "calorie_log": [entry(1, 2000.0), entry(2, 1.0, user_id=2)],
    }
    stop_before_write(8)
    with pytest.raises(Stopped):
        PLANS["refresh_reports"](spark, data(**tables), out_dir)
    tables["replies"].append(reply(3, '{"name": "gruel"}', ts=at(hours=2)))
    data_dir = data(
        **tables, profile_edits=[{"edit_id": 1, "user_id": 1, "activity": "Sedentary"}]
    )

    reports_df = PLANS["refresh_reports"](spark, data_dir, out_dir)

    assert values(reports_df, *reports_df.columns) == [
        (1, 3, 2, 85.0, 28.3, 3.0, 3, "gruel", "second", 2000.0, 1941.0, "over", 59),
        (2, 0, 0, None, None, None, None, None, None, 1.0, 2507.125, "remaining", 2506),
    ]
    overlay = DataDirOverlay(data_dir, out_dir)
    assert values(PLANS["history_stats"](spark, overlay), "total_calories") == [85.0]
    assert values(PLANS["history_listing"](spark, overlay), "seq_no", "calories") == [
        (1, "5"),
        (2, "80"),
        (3, None),
    ]
    assert values(PLANS["calorie_budget"](spark, overlay), "tdee") == [1941.0, 2507.125]


def test_sample_reports_match_reference_sql_on_updated_tables(spark, data, out_dir):
    source_dir = sample_dir("sf0.001")
    reports_df = PLANS["refresh_reports"](spark, source_dir, out_dir)

    tables = {name: read_sample_rows("sf0.001", name) for name in SCHEMAS}
    data_dir = data(
        **tables
        | {
            name: records(read_table(spark, DataDirOverlay(source_dir, out_dir), name))
            for name in STORED_TABLE_NAMES
        }
    )
    reference_sql = f"""
        SELECT user_id, coalesce(analyses, 0) AS analyses, total_calories, avg_calories, avg_health_score,
               analysis_id AS latest_analysis_id, name AS latest_name, verdict,
               total AS logged_total, tdee, status, amount
        FROM (SELECT user_id FROM user_profiles UNION SELECT user_id FROM meal_history
              UNION SELECT user_id FROM calorie_log)
        LEFT JOIN ({build_sql_definition("history_stats")}) USING (user_id)
        LEFT JOIN (FROM ({build_sql_definition("history_listing")}) WHERE display_no = 1) USING (user_id)
        LEFT JOIN ({build_sql_definition("compare_default_meals")}) USING (user_id)
        LEFT JOIN ({build_sql_definition("calorie_budget")}) USING (user_id)"""
    assert_same_rows(reports_df.drop("new_analyses"), run_sql(reference_sql, data_dir))
