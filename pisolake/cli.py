"""Run a job on a lake and show or save its result."""

import argparse
import dataclasses
import inspect
import json
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from pisolake.plans import (
    cards,
    crawls,
    estimates,
    ingest,
    investing,
    market,
    site,
    timeline,
    towns,
)
from pisolake.session import build_session
from pisolake.streaming import jobs as streams

_JOB_MODULES = (
    ingest,
    streams,
    towns,
    cards,
    crawls,
    investing,
    site,
    market,
    timeline,
    estimates,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser(
    available: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(prog="pisolake", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in (available or get_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("lake", help="the folder of tables to read")
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    required=parameter.default is parameter.empty,
                    default=argparse.SUPPRESS,
                    **_get_argument_options(parameter),
                )
    return parser


def main(
    argv: Sequence[str] | None = None, available: Mapping[str, Callable] | None = None
) -> None:
    options = vars(build_parser(available).parse_args(argv))
    job = (available or get_jobs())[options.pop("job")]
    output_path = options.pop("save")
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    """Return the `add_argument` options for the parameter's type annotation."""
    param_type = parameter.annotation
    if isinstance(param_type, types.UnionType):
        param_type = typing.get_args(param_type)[0]
    if dataclasses.is_dataclass(param_type):
        field_names = ", ".join(field.name for field in dataclasses.fields(param_type))
        return {
            "type": partial(_settings, param_type),
            "help": f"JSON with any of {field_names}",
        }
    if typing.get_origin(param_type) is Mapping:
        return {
            "type": lambda path: json.loads(Path(path).read_text()),
            "help": "a JSON file",
        }
    has_default = parameter.default not in (None, (), parameter.empty)
    help_kwargs = {"help": f"default: {parameter.default}"} if has_default else {}
    if typing.get_origin(param_type) is tuple:
        return {"type": typing.get_args(param_type)[0], "nargs": "+", **help_kwargs}
    return {"type": param_type, **help_kwargs}


def _settings(kind: type, text: str) -> object:
    try:
        return kind(**json.loads(text))
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
