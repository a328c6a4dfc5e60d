"""CLI that exposes each plan and streaming job as a subcommand, with its parameters as options."""

import argparse
import dataclasses
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans import (
    backtesting,
    dashboard,
    delivery,
    detection,
    ingestion,
    investigation,
    labelling,
    live,
    modelling,
    preparation,
    proximity,
    serving,
    traffic,
)
from tillwatch.session import build_session
from tillwatch.sources.feeds import preview, read_training_csv
from tillwatch.sources.merge_table import superseded_parts
from tillwatch.sources.tables import save_table
from tillwatch.streaming import contest, ingest, replay, scoring
from tillwatch.streaming.watch import read_batch_log

PLAN_MODULES = (
    preparation,
    proximity,
    labelling,
    delivery,
    ingestion,
    modelling,
    live,
    serving,
    dashboard,
    detection,
    backtesting,
    investigation,
    traffic,
)

# Jobs that take explicit source and sink locations instead of a data directory.
LOCATION_JOBS = (
    read_training_csv,
    ingest.ingest_payloads,
    ingest.ingest_feed,
    ingest.publish_staged,
    ingest.audit_staged,
    replay.replay_quarantined,
    replay.still_quarantined,
    scoring.archive_topic,
    scoring.train_and_score,
    scoring.score_with_saved_model,
    contest.score_side_by_side,
    read_batch_log,
    superseded_parts,
)


def discover_plans(module: types.ModuleType) -> list[Callable]:
    """Return public functions defined in the module whose return type is DataFrame or None."""
    return [
        function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation in (DataFrame, None)
    ]


def get_commands(jobs: Sequence[Callable] | None = None) -> dict[str, Callable]:
    """Map command names to jobs, defaulting to all card payment jobs."""
    jobs = jobs or [
        *LOCATION_JOBS,
        *(plan for module in PLAN_MODULES for plan in discover_plans(module)),
    ]
    return {job.__name__.replace("_", "-"): job for job in jobs}


def build_parser(jobs: Sequence[Callable] | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tillwatch", description="Analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for name, job in get_commands(jobs).items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result, not show it"
        )
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the selected job, then save or preview the result if it is a DataFrame."""
    result = options.job(spark, **_build_arguments(options.job, options))
    if isinstance(result, DataFrame) and options.save:
        save_table(result, options.save)
    elif isinstance(result, DataFrame):
        preview(result)


def main(
    argv: Sequence[str] | None = None, jobs: Sequence[Callable] | None = None
) -> None:
    """Parse the command line, then start Spark and run the command."""
    options = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    run(build_session(), options)


def _get_parameters(target: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(target).parameters
    return [parameter for name, parameter in parameters.items() if name != "spark"]


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for parameter in _get_parameters(target):
        param_type = _unwrap_optional(parameter.annotation)
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
            continue
        flag = f"--{parameter.name.replace('_', '-')}"
        if param_type is bool:
            parser.add_argument(flag, action="store_true")
            continue
        is_list = typing.get_origin(param_type) is Sequence
        required = parameter.default is inspect.Parameter.empty
        parser.add_argument(
            flag,
            type=_get_converter(
                typing.get_args(param_type)[0] if is_list else param_type
            ),
            nargs="+" if is_list else None,
            required=required,
            default=None if required else parameter.default,
            help=None if required else "default: %(default)s",
        )


def _build_arguments(
    target: Callable, options: argparse.Namespace
) -> dict[str, object]:
    def resolve_value(parameter: inspect.Parameter) -> object:
        param_type = parameter.annotation
        if dataclasses.is_dataclass(param_type):
            return param_type(**_build_arguments(param_type, options))
        return getattr(options, parameter.name)

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_parameters(target)
    }


def _unwrap_optional(param_type: type) -> type:
    return (
        typing.get_args(param_type)[0]
        if isinstance(param_type, types.UnionType)
        else param_type
    )


def _get_converter(param_type: type) -> Callable[[str], object]:
    if isinstance(param_type, types.UnionType):
        return lambda text: (
            None if text == "none" else _unwrap_optional(param_type)(text)
        )
    return date.fromisoformat if param_type is date else param_type
