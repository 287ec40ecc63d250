"""Command-line interface: ``python -m mealmill list`` and ``python -m mealmill run PLAN --data DIR``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from pkgutil import resolve_name

from mealmill.operators.model_calls import CallPolicy
from mealmill.plans import Plans, discover_plans
from mealmill.session import get_session
from mealmill.sources.tables import DataDirOverlay
from mealmill.streaming.context import StreamOptions

# The classes whose fields a plan accepts as ``**options`` or ``**policy``.
_OPTION_GROUPS = {"options": StreamOptions, "policy": CallPolicy}


def _parse_option(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _resolve_model(name: str) -> Callable:
    try:
        return resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(error) from error


def _get_options_signature(plan: Callable) -> inspect.Signature:
    """Return a keyword-only signature of the plan's options, excluding the session and data directory."""
    options = []
    for parameter in list(inspect.signature(plan).parameters.values())[2:]:
        group = _OPTION_GROUPS.get(parameter.name)
        options += (
            inspect.signature(group).parameters.values() if group else [parameter]
        )
    return inspect.Signature(
        [
            option.replace(kind=option.KEYWORD_ONLY, annotation=option.empty)
            for option in options
        ]
    )


def _build_parser(program: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run data jobs and queries on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name all plans and say what they do")
    subparsers.add_parser(
        "describe", help="explain one plan and its options"
    ).add_argument("plan")
    run_parser = subparsers.add_parser("run", help="run one plan")
    run_parser.add_argument("plan")
    run_parser.add_argument(
        "--data", required=True, metavar="DIR", help="folder with the input tables"
    )
    run_parser.add_argument(
        "--out", metavar="DIR", help="folder in which a job keeps its tables"
    )
    run_parser.add_argument(
        "--updates",
        metavar="DIR",
        help="folder with the current catalog, history and profiles [--out]",
    )
    run_parser.add_argument(
        "--save",
        metavar="DIR",
        help="new folder for the result as Parquet, instead of a preview",
    )
    run_parser.add_argument(
        "--model",
        type=_resolve_model,
        metavar="MODULE:FUNCTION",
        help="the model that a job calls",
    )
    run_parser.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a plan option",
    )
    return parser


def main(
    argv: Sequence[str] | None = None,
    plans: Plans | None = None,
    program: str = "mealmill",
) -> None:
    """Run the CLI. ``argv`` defaults to the process arguments and ``plans`` to the app's built-in plans."""
    parser = _build_parser(program)
    plans = plans or discover_plans()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, plan in plans.items():
            print(f"{name:26}{inspect.getdoc(plan).splitlines()[0]}")
        return

    if args.plan not in plans:
        parser.error(f"there is no plan {args.plan!r}; see '{program} list'")
    plan = plans[args.plan]
    signature = _get_options_signature(plan)
    if args.command == "describe":
        print(
            f"{inspect.getdoc(plan)}\n\nOptions: {', '.join(map(str, signature.parameters.values())) or 'none'}"
        )
        return

    flag_options = {"out_dir": args.out, "model": args.model}
    options = {name: value for name, value in flag_options.items() if value} | dict(
        args.set
    )
    try:
        signature.bind(**options)
    except TypeError as error:
        parser.error(f"{args.plan}: {error}")
    updates_dir = args.updates or args.out
    data_dir = DataDirOverlay(args.data, updates_dir) if updates_dir else args.data
    result = plan(get_session(f"mealmill {args.plan}"), data_dir, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)
