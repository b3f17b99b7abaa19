"""Command-line interface. Each public function in a ``queries`` module is a command, with its parameters as options."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import re
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from importlib import import_module
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from tillwise.plans.audit import AuditFailedError
from tillwise.session import build_session
from tillwise.sources.outputs import replace_table
from tillwise.sources.tables import MissingColumnError, MissingTableError

Command = Callable[..., DataFrame | None]

PACKAGES = (
    "streaming",
    "service",
    "plans",
    "reports",
    "gold",
    "access",
    "monitoring",
    "ml",
)

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def discover_commands(packages: Sequence[str] = PACKAGES) -> dict[str, Command]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"tillwise.{package}.queries") for package in packages]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def duration(text: str) -> timedelta:
    """Parse a duration such as ``90s``, ``30m``, ``24h`` or ``7d``."""
    match = re.fullmatch(r"(\d+(?:\.\d+)?)([smhd])", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"{text!r} is no duration such as 90s, 30m, 24h or 7d"
        )
    return timedelta(**{_DURATION_UNITS[match[2]]: float(match[1])})


def build_parser(packages: Sequence[str] = PACKAGES) -> argparse.ArgumentParser:
    """Build the argument parser for all commands. Dataclass parameters expand to one option per field."""
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Sales analytics for a retail chain, on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, command in discover_commands(packages).items():
        description = _get_help_text(command)
        epilog = _get_help_text(inspect.getmodule(command)).partition("\n\n")[2]
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=description, epilog=epilog
        )
        for param_name, param_type, default in _get_parameters(command):
            if dataclasses.is_dataclass(param_type):
                group = subparser.add_argument_group(
                    param_name, _get_help_text(param_type)
                )
                for field, field_type in get_type_hints(param_type).items():
                    _add_option(
                        group,
                        field,
                        _unwrap_optional(field_type),
                        getattr(default or param_type, field, None),
                    )
            else:
                _add_option(subparser, param_name, param_type, default)
        session_group = subparser.add_argument_group("session and result")
        session_group.add_argument(
            "--master", help="Spark master, if not set by spark-submit"
        )
        session_group.add_argument(
            "--save-to", metavar="PATH", help="publish the result as a Parquet table"
        )
        session_group.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
    return parser


def main(argv: Sequence[str] | None = None, packages: Sequence[str] = PACKAGES) -> int:
    """Run a command and return its exit code: 0 on success, 1 if the input is missing or fails validation."""
    parser = build_parser(packages)
    options = parser.parse_args(argv)
    command = discover_commands(packages)[options.command]
    arguments = {
        name: _resolve_argument(parser, options, name, param_type, default)
        for name, param_type, default in _get_parameters(command)
    }
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    try:
        result = command(
            build_session(f"tillwise {options.command}", options.master), **arguments
        )
    except (MissingTableError, MissingColumnError, AuditFailedError) as error:
        print(f"tillwise: {error}", file=sys.stderr)
        return 1
    if result is not None and options.save_to:
        result = replace_table(result, options.save_to)
    if result is not None and options.show:
        result.show(options.show, truncate=False)
    return 0


def _get_help_text(obj: object) -> str:
    return inspect.getdoc(obj).replace("``", "")


def _get_parameters(command: Command) -> list[tuple[str, type, Any]]:
    """Return the name, type and default of each parameter after the SparkSession."""
    hints = get_type_hints(command)
    _, *parameters = inspect.signature(command).parameters.values()
    return [
        (parameter.name, _unwrap_optional(hints[parameter.name]), parameter.default)
        for parameter in parameters
    ]


def _unwrap_optional(annotation: Any) -> type:
    return (
        next(arg for arg in get_args(annotation) if arg is not NoneType)
        if isinstance(annotation, UnionType)
        else annotation
    )


def _add_option(
    parser: argparse.ArgumentParser, name: str, param_type: type, default: Any
) -> None:
    if param_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(param_type) is Sequence:
        kwargs = {"nargs": "+"}
    else:
        converters = {
            timedelta: duration,
            date: date.fromisoformat,
            datetime: datetime.fromisoformat,
        }
        kwargs = {"type": converters.get(param_type, param_type)}
    if default is inspect.Parameter.empty:
        parser.add_argument(name, **kwargs)
    else:
        help_text = None if default in (None, ()) else f"default: {default}"
        parser.add_argument(
            _format_flag(name), default=default, help=help_text, **kwargs
        )


def _resolve_argument(
    parser: argparse.ArgumentParser,
    options: argparse.Namespace,
    name: str,
    param_type: type,
    default: Any,
) -> Any:
    if not dataclasses.is_dataclass(param_type):
        return getattr(options, name)
    values = {
        field.name: getattr(options, field.name)
        for field in dataclasses.fields(param_type)
    }
    if default is None and all(
        value == getattr(param_type, field, None) for field, value in values.items()
    ):
        return None
    missing_flags = [
        _format_flag(field)
        for field, value in values.items()
        if value is None and not hasattr(param_type, field)
    ]
    if missing_flags:
        parser.error(f"the options given also need {' and '.join(missing_flags)}")
    return param_type(**values)


def _format_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"
