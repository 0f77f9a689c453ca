"""CLI: ``python -m tillhouse <name> [options]`` runs a job or query, exposing its parameters as options."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from tillhouse.catalog import JOBS, QUERIES
from tillhouse.session import build_session
from tillhouse.streaming.run import StreamJob, StreamRun


def _moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _pairs(text: str) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in text.split(",") if pair)


_TYPE_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: _moment,
}


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any] | None:
    """Return ``add_argument`` kwargs for a type annotation, or None if the type can't be parsed from a string."""
    if get_origin(annotation) is UnionType:
        (annotation,) = set(get_args(annotation)) - {NoneType}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(annotation) is Sequence:
        return {"nargs": "*", "type": _TYPE_PARSERS[get_args(annotation)[0]]}
    if get_origin(annotation) is Mapping:
        return {"type": _pairs, "metavar": "KEY=VALUE,..."}
    return {"type": _TYPE_PARSERS[annotation]} if annotation in _TYPE_PARSERS else None


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    type_hints = get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        if type_hints[name] is StreamRun:
            _add_options(parser, StreamRun)
        elif (argparse_kwargs := _get_argparse_kwargs(type_hints[name])) is not None:
            if parameter.default is parameter.empty:
                argparse_kwargs["required"] = True
            else:
                argparse_kwargs |= {
                    "default": parameter.default,
                    "help": "default: %(default)s",
                }
            parser.add_argument(f"--{name.replace('_', '-')}", **argparse_kwargs)


def _call_with_options(function: Callable, options: Mapping[str, Any]) -> Any:
    parameters = inspect.signature(function).parameters
    if "run" in parameters:
        options = {**options, "run": _call_with_options(StreamRun, options)}
    return function(**{name: options[name] for name in parameters if name in options})


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Run a job or query of the shop's warehouse."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; repeatable",
    )
    subparsers = parser.add_subparsers(
        title="jobs and queries", metavar="NAME", required=True
    )
    for function in (*JOBS, *QUERIES):
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            function.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=function)
        _add_options(subparser, function)
        if function in QUERIES:
            subparser.add_argument(
                "--save-to",
                help="a new folder for all rows, as Parquet; otherwise a few are shown",
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected job or query and wait for it to finish."""
    options = build_parser().parse_args(argv)
    spark_conf = dict(setting.split("=", 1) for setting in options.conf)
    spark = spark or build_session(
        f"tillhouse {options.function.__name__}", settings=spark_conf
    )
    result = _call_with_options(options.function, {**vars(options), "spark": spark})
    if isinstance(result, StreamJob):
        result.wait()
    elif getattr(options, "save_to", None):
        result.write.parquet(options.save_to)
    else:
        result.show(truncate=40)
