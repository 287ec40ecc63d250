"""Compare plans with their SQL definitions on sample and edge-case tables, and run every plan on empty tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from mealmill.plans import discover_plans
from mealmill.plans.definitions import build_sql_definition, find_sql_files
from mealmill.session import settings
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_rows,
    records,
    run_sql,
    sample_dir,
    write_tables,
)

PLANS = discover_plans()
PLANS_WITH_SQL = [name for name in PLANS if name in find_sql_files()]
SINGLE_ROW_PLANS = {"catalog_overview", "fit_calorie_factors", "publish_dashboard"}
FORBIDDEN_PLAN_NODES = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")


def is_required_keyword(param):
    return param.kind is param.KEYWORD_ONLY and param.default is param.empty


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    edge_case_dir = write_tables(root / "odd", **make_edge_case_tables(seed=1))
    empty_dir = write_tables(root / "empty")
    (root / "no_photos").mkdir()
    return {
        "sample": sample_dir("sf0.01"),
        "odd": edge_case_dir,
        "empty": empty_dir,
        "no_photos": str(root / "no_photos"),
    }


@pytest.fixture(scope="module")
def outcomes(spark, folders, request):
    """Run the plans for all selected tests concurrently, since query planning dominates run time on small tables."""

    def run_plan(tables, name):
        session = spark.newSession()
        parameters = inspect.signature(PLANS[name]).parameters.values()
        required_options = {"model": str, "photo_dir": folders["no_photos"]}
        options = {
            param.name: required_options[param.name]
            for param in parameters
            if is_required_keyword(param)
        }
        with settings(session, CLUSTER_LIKE_SETTINGS if tables == "odd" else {}):
            result_df = PLANS[name](session, folders[tables], **options)
            return (
                records(result_df),
                result_df._jdf.queryExecution().executedPlan().toString(),
            )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(run_plan, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_plan_matches_sql_definition(outcomes, folders, tables, name):
    rows, physical_plan = outcomes[tables, name].result()
    assert rows
    assert_same_rows(rows, run_sql(build_sql_definition(name), folders[tables]))
    assert not [
        operator for operator in FORBIDDEN_PLAN_NODES if operator in physical_plan
    ]


@pytest.mark.parametrize("name", PLANS)
@pytest.mark.parametrize("tables", ["empty"])
def test_plan_handles_empty_input(outcomes, tables, name):
    rows, _ = outcomes[tables, name].result()
    assert len(rows) == (name in SINGLE_ROW_PLANS)
