"""Tests for the command-line interface."""

import pytest

from mealmill import cli
from mealmill.plans import discover_plans
from tests.support import make_analysis, food, values


@pytest.fixture(autouse=True)
def use_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda name: spark)


def test_list_shows_every_plan_with_description(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(discover_plans())


def test_describe_shows_options(capsys):
    cli.main(["describe", "search_foods"])
    assert "limit=8" in capsys.readouterr().out
    cli.main(["describe", "stream_budget"])
    assert "max_lateness=None" in capsys.readouterr().out


def test_run_passes_options_and_saves_result(spark, data, out_dir):
    data_dir = data(foods=[food("lean", fat=1.0), food("rich", fat=9.0)])
    cli.main(
        [
            "run",
            "top_foods",
            "--data",
            data_dir,
            "--set",
            "limit=1",
            "--set",
            "metrics=fat",
            "--save",
            out_dir,
        ]
    )
    assert values(spark.read.parquet(out_dir), "metric", "food_name") == [
        ("fat", "rich")
    ]


def test_run_supports_single_name_lookup_search_and_catalog_updates(
    data, out_dir, capsys
):
    update = {
        "file_id": 1,
        "body": '{"pizza bianca": {"calories": 1, "protein": 2, "carbs": 3, "fat": 4}}',
    }
    data_dir = data(
        foods=[food("deep pan pizza"), food("7 grain bread")], catalog_files=[update]
    )

    def run_cli(*arguments):
        cli.main(["run", *arguments, "--data", data_dir])
        return capsys.readouterr().out

    assert "deep pan pizza" in run_cli("lookup_foods", "--set", "name=Pizza")
    assert "7 grain bread" in run_cli("search_foods", "--set", "text=7")
    run_cli("refresh_catalog", "--out", out_dir)
    assert "pizza bianca" in run_cli(
        "lookup_foods", "--set", "name=Pizza", "--updates", out_dir
    )


def test_run_imports_model(data, out_dir, capsys):
    data_dir = data(meal_history=[make_analysis(1)])
    cli.main(
        [
            "run",
            "generate_summaries",
            "--data",
            data_dir,
            "--out",
            out_dir,
            "--model",
            "builtins:str.upper",
        ]
    )
    assert "TELL A FRIEND" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        ["nothing"],
        ["top_foods", "--out", "x"],
        ["stream_budget", "--set", "inbx=x"],
        ["generate_summaries"],
        ["generate_summaries", "--model", "no_such:model"],
    ],
)
def test_invalid_arguments_fail_fast(arguments):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments, "--data", "nowhere"])
