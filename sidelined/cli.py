"""Command-line interface with one subcommand per job and options generated from the job's parameters."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass, replace
from datetime import datetime
from pathlib import Path
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sidelined.plans import (
    evaluation,
    exploration,
    forecasting,
    ingestion,
    preparation,
    quality,
    refresh,
    serving,
    study,
    training,
)
from sidelined.runtime.folders import resolve_output_dir
from sidelined.session import build_session
from sidelined.sources.tables import overwrite_table
from sidelined.streaming import deliveries, profiles, scoring, totals

_JOB_MODULES = {
    DataFrame: (
        ingestion,
        quality,
        preparation,
        refresh,
        exploration,
        training,
        evaluation,
        forecasting,
        serving,
        study,
    ),
    StreamingQuery: (deliveries, profiles, totals, scoring),
}


def discover_jobs() -> dict[str, Callable]:
    """Find the public functions in the job modules that take ``spark`` and return a DataFrame or StreamingQuery."""
    jobs = {}
    for return_type, modules in _JOB_MODULES.items():
        for module in modules:
            for name, member in vars(module).items():
                if (
                    inspect.isfunction(member)
                    and member.__module__ == module.__name__
                    and not name.startswith("_")
                ):
                    signature = inspect.signature(member)
                    if (
                        "spark" in signature.parameters
                        and signature.return_annotation is return_type
                    ):
                        jobs[name] = member
    return jobs


def parse_arguments(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> argparse.Namespace:
    """Parse command-line arguments for one of the ``offered`` jobs, which default to ``discover_jobs()``."""
    parser = argparse.ArgumentParser(
        prog="sidelined", description="Injury-absence analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (offered or discover_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=job)
        parameters = inspect.signature(job).parameters
        for parameter in list(parameters.values())[1:]:
            _add_option(subparser, parameter)
        if "output_dir" not in parameters:
            subparser.add_argument(
                "--output-dir", help="also write the result to this folder"
            )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
        )
    return parser.parse_args(argv)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if is_dataclass(default):
        help_text = f"JSON, or a JSON file, with the fields of {type(default).__name__} to change"
        parser.add_argument(
            flag,
            type=lambda arg: _apply_overrides(default, _load_json_argument(arg)),
            default=default,
            help=help_text,
        )
        return
    param_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    converter = datetime.fromisoformat if param_type is datetime else param_type
    parser.add_argument(
        flag, type=converter, default=default, required=default is parameter.empty
    )


def _load_json_argument(arg: str) -> Any:
    return json.loads(
        arg if arg.lstrip().startswith("{") else Path(arg).read_text(encoding="utf-8")
    )


def _apply_overrides(default: Any, overrides: Any) -> Any:
    """Recursively apply JSON overrides to a config.

    A list replaces a parameter grid, with each entry applied on top of the default grid's first candidate.
    """
    if is_dataclass(default):
        return replace(
            default,
            **{
                name: _apply_overrides(getattr(default, name, None), value)
                for name, value in overrides.items()
            },
        )
    if isinstance(default, tuple):
        return tuple(_apply_overrides(default[0], entry) for entry in overrides)
    return overrides


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job to completion and, for batch jobs, show the first rows of the result."""
    job = args.function
    param_names = list(inspect.signature(job).parameters)[1:]
    result = job(spark, **{name: getattr(args, name) for name in param_names})
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
        return
    if args.output_dir and "output_dir" not in param_names:
        result = overwrite_table(
            result, resolve_output_dir(spark, args.output_dir, args.data_dir), args.job
        )
    result.show(args.show, truncate=False)


def main(offered: Mapping[str, Callable] | None = None) -> None:
    """Run the job specified on the command line."""
    args = parse_arguments(offered=offered)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    with build_session(f"sidelined {args.job}") as spark:
        run_job(spark, args)
