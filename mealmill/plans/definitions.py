"""Reference implementations of the plans in DuckDB SQL.

A ``<name>.sql`` file next to a plan computes its expected result without optimizing for scale, and the tests compare
the plan against it. A first line of ``-- uses: a, b`` declares other SQL files as dependencies that can be queried as
tables. The placeholders ``:white_space``, ``:digits`` (the two ``translate`` arguments that map all digits to ASCII)
and ``:whole_number`` are replaced with constants.
"""

import re
from pathlib import Path

from mealmill.functions.numbers import digit_table
from mealmill.functions.text import WHITE_SPACE

_PLANS_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def find_sql_files(root_dir: Path = _PLANS_DIR) -> dict[str, Path]:
    """Recursively find the SQL files under ``root_dir``, keyed by file stem."""
    return {file.stem: file for file in sorted(root_dir.rglob("*.sql"))}


def build_sql_definition(name: str, files: dict[str, Path] | None = None) -> str:
    """Build a self-contained query over the input tables for the file ``name``, inlining dependencies as CTEs."""
    files = files or find_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = files[cte_name].read_text(encoding="utf-8")
            for dependencies in _USES_PATTERN.findall(sql):
                for dependency in dependencies.split(", "):
                    add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    statement = f"WITH {cte_definitions}\nSELECT * FROM {name}"
    for placeholder, constant in _sql_constants().items():
        statement = statement.replace(placeholder, constant)
    return statement


def _sql_constants() -> dict[str, str]:
    return {
        ":white_space": " || ".join(f"chr({ord(space)})" for space in WHITE_SPACE),
        ":digits": ", ".join(f"'{digits}'" for digits in digit_table()),
        ":whole_number": r"'^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'",
    }
