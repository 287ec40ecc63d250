"""Runnable queries and jobs: ``plan(spark, data_dir, ...)`` reads the input tables and returns a DataFrame.

A plan that takes ``out_dir`` is a job. It writes tables there, returns rows read back from them, and can be rerun on
the same directory. If ``out_dir`` is omitted, it writes to a scratch directory. To include the rows that jobs have
added to the catalog, history and profiles, pass a :class:`~mealmill.sources.tables.DataDirOverlay` as ``data_dir``.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

Plans = dict[str, Callable[..., DataFrame]]


def get_module_plans(*modules: ModuleType) -> Plans:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: plan
        for module in modules
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_plans() -> Plans:
    """Collect the plans from every ``queries`` module in this package."""
    subpackages = [
        module_info.name
        for module_info in pkgutil.iter_modules(__path__)
        if module_info.ispkg
    ]
    return get_module_plans(
        *[
            import_module(f"{__name__}.{subpackage}.queries")
            for subpackage in subpackages
        ]
    )
