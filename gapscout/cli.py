"""Find mobile-coverage gaps and rank the builds that close them.

Every ready-made query is a command, and its keyword arguments are the command's options. Dates are
written 2025-03-10, durations in seconds, and "none" clears an optional value.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta
from enum import Enum
from types import ModuleType, NoneType
from typing import get_args, get_origin, get_type_hints

from gapscout.model.tuning import N_TRIALS, SearchSpace
from gapscout.plans import serving
from gapscout.plans.weekly import GateFailed
from gapscout.queries import (
    features,
    ingestion,
    modelling,
    planning,
    quality,
    radio,
    weekly,
)
from gapscout.session import build_session
from gapscout.streaming.live import run_streams

EXIT_BAD_INPUT = 2
EXIT_GATE_FAILED = 3

# Called from Python, the queries search briefly and answer a failed gate with no rows. A scheduled
# command searches in full, validates its model, and tells its scheduler about a failed gate.
_COMMAND_DEFAULTS = {
    "n_trials": N_TRIALS,
    "min_trees": SearchSpace().n_estimators[0],
    "max_trees": SearchSpace().n_estimators[1],
    "validate": True,
    "fail_on_gate": True,
}


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """The public functions that the modules define, by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_commands() -> dict[str, Callable]:
    """Every public function of the query modules, the published lookups and the streams, by name."""
    modules = (
        weekly,
        ingestion,
        radio,
        features,
        quality,
        modelling,
        planning,
        serving,
    )
    return {**get_public_functions(*modules), run_streams.__name__: run_streams}


def build_parser(
    available: Mapping[str, Callable] | None = None, about: str = __doc__
) -> argparse.ArgumentParser:
    """A parser with one subcommand per function, its options taken from the function's signature."""
    parser = argparse.ArgumentParser(prog="gapscout", description=about)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in (available or discover_commands()).items():
        description = inspect.getdoc(function).replace("``", "")
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, folder, *options = inspect.signature(function).parameters.values()
        command.add_argument(folder.name)
        for option in options:
            _add_option(command, option, get_type_hints(function)[option.name])
        command.add_argument(
            "--master", help="Spark master; leave out under spark-submit"
        )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_setting,
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        command.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print if not saving",
        )
    return parser


def _add_option(
    command: argparse.ArgumentParser, option: inspect.Parameter, kind: type
) -> None:
    default = _COMMAND_DEFAULTS.get(option.name, option.default)
    settings = (
        {"required": True}
        if default is option.empty
        else {"default": default, "help": _format_default(default)}
    )
    is_optional = NoneType in get_args(kind)
    if is_optional:
        kind = get_args(kind)[0]
    if get_origin(kind) is Sequence:
        kind, settings["nargs"], is_optional = get_args(kind)[0], "*", False
    if kind is bool:
        settings["action"] = argparse.BooleanOptionalAction
    else:
        settings["type"] = _make_arg_parser(kind, is_optional)
    if issubclass(kind, Enum):
        settings["choices"] = list(kind)
    command.add_argument(f"--{option.name.replace('_', '-')}", **settings)


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _format_default(default: object) -> str:
    return f"default: {' '.join(map(str, default)) if isinstance(default, tuple) else default}"


def _make_arg_parser(kind: type, is_optional: bool) -> Callable[[str], object]:
    convert = {
        date: date.fromisoformat,
        timedelta: lambda text: timedelta(seconds=float(text)),
    }.get(kind, kind)

    def read(text: str) -> object:
        return None if is_optional and text == "none" else convert(text)

    read.__name__ = kind.__name__
    return read


def main(
    argv: Sequence[str] | None = None,
    available: Mapping[str, Callable] | None = None,
    about: str = __doc__,
) -> int:
    """Run one of the ``available`` commands, by default :func:`commands`, and return its exit code."""
    available = available or discover_commands()
    arguments = vars(build_parser(available, about).parse_args(argv))
    function = available[arguments.pop("command")]
    master, settings, save, show = (
        arguments.pop(name) for name in ("master", "conf", "save", "show")
    )
    logging.basicConfig(
        level=logging.WARNING, format="%(asctime)s %(levelname)s %(name)s: %(message)s"
    )
    try:
        result = function(build_session(master, dict(settings)), **arguments)
    except (GateFailed, FileNotFoundError, LookupError, ValueError) as problem:
        print(f"gapscout: {problem}", file=sys.stderr)
        return EXIT_GATE_FAILED if isinstance(problem, GateFailed) else EXIT_BAD_INPUT
    if result is not None and save:
        result.write.parquet(save)
    elif result is not None:
        result.show(show, truncate=60)
    return 0
