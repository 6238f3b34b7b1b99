"""Command-line interface: ``grovecast <subject> <command> <paths> [options]``.

Each job and report is exposed as a subcommand, with arguments, options and help text generated
from its function's signature and docstring.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from grovecast.models.forecast import JobResult
from grovecast.plans.inputs import reports as input_reports
from grovecast.plans.sales import jobs as sales_jobs
from grovecast.plans.sales import models as sales_models
from grovecast.plans.sales import reports as sales_reports
from grovecast.plans.sales import steps as sales_steps
from grovecast.plans.sensor import channels, recordings, uploads
from grovecast.plans.sensor import jobs as sensor_jobs
from grovecast.plans.sensor import models as sensor_models
from grovecast.plans.traffic import jobs as traffic_jobs
from grovecast.plans.traffic import models as traffic_models
from grovecast.plans.traffic import reports as traffic_reports
from grovecast.plans.traffic import steps as traffic_steps
from grovecast.sources.quarantine import Ingested
from grovecast.streaming import retraining
from grovecast.streaming import sales as sales_streams
from grovecast.streaming import sensor as sensor_streams
from grovecast.streaming import traffic as traffic_streams

COMMAND_GROUPS = {
    "inputs": (input_reports,),
    "traffic": (
        traffic_jobs,
        traffic_reports,
        traffic_models,
        traffic_streams,
        retraining,
        traffic_steps,
    ),
    "sales": (sales_jobs, sales_reports, sales_models, sales_streams, sales_steps),
    "sensor": (
        sensor_jobs,
        uploads,
        recordings,
        channels,
        sensor_models,
        sensor_streams,
    ),
}

_OPTION_TYPES = {int: int, float: float, str: str, str | None: str}
_MAX_DISPLAY_ROWS = 100


def _discover_commands(module: ModuleType) -> Iterator[Callable]:
    """Yield the module's public functions that take ``spark`` and have a supported return type."""
    for name, function in vars(module).items():
        if inspect.isfunction(function) and function.__module__ == module.__name__:
            hints = inspect.get_annotations(function)
            has_supported_return = hints.get("return") in (
                DataFrame,
                Ingested,
                JobResult,
                None,
            )
            if not name.startswith("_") and "spark" in hints and has_supported_return:
                yield function


def _add_command(subparsers, function: Callable) -> None:
    description = inspect.getdoc(function).replace("``", "")
    parser = subparsers.add_parser(
        function.__name__.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
    )
    parser.set_defaults(function=function, save_to=None)
    signature = inspect.signature(function)
    for name, parameter in list(signature.parameters.items())[1:]:
        option = f"--{name.replace('_', '-')}"
        default = parameter.default
        if default is parameter.empty:
            parser.add_argument(name)
        elif parameter.annotation is bool:
            parser.add_argument(
                option, default=default, action=argparse.BooleanOptionalAction
            )
        elif parameter.annotation == Sequence[str]:
            parser.add_argument(option, default=default, nargs="+")
        elif parameter.annotation in _OPTION_TYPES:
            parser.add_argument(
                option, default=default, type=_OPTION_TYPES[parameter.annotation]
            )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--save-to", help="write the whole result as Parquet into a new folder"
        )


def build_parser(
    command_groups: Mapping[str, Sequence[ModuleType]],
) -> argparse.ArgumentParser:
    """Build the argument parser for all command groups and their subcommands."""
    parser = argparse.ArgumentParser(prog="grovecast")
    groups = parser.add_subparsers(required=True)
    for group_name, modules in command_groups.items():
        subparsers = groups.add_parser(group_name).add_subparsers(
            required=True, metavar="command"
        )
        for module in modules:
            for function in _discover_commands(module):
                _add_command(subparsers, function)
    return parser


def main(
    argv: Sequence[str] | None = None,
    subjects: Mapping[str, Sequence[ModuleType]] = COMMAND_GROUPS,
) -> None:
    """Run a command in the Spark session configured by ``spark-submit`` or the environment."""
    arguments = vars(build_parser(subjects).parse_args(argv))
    function = arguments.pop("function")
    save_to = arguments.pop("save_to")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("grovecast").setLevel(logging.INFO)

    result = function(
        SparkSession.builder.appName("grovecast").getOrCreate(), **arguments
    )
    if isinstance(result, JobResult):
        print(result.export_path)
    elif isinstance(result, Ingested):
        print(result.counts("rows"))
    elif save_to:
        result.write.parquet(save_to)
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)
