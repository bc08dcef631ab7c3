"""Command-line interface. Run ``python -m suntally <command> --help`` for usage."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from suntally.cli import reports, storage, streams
from suntally.cli.options import OPTIONS
from suntally.session import build_session
from suntally.streaming.runner import Schedule

COMMANDS = (*storage.COMMANDS, *reports.COMMANDS, *streams.COMMANDS)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per function in ``COMMANDS`` and an option per parameter after ``spark``."""
    parser = argparse.ArgumentParser(
        "suntally", description="Solar and smart-meter analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            if name == "schedule":
                subparser.add_argument(
                    "--progress", **OPTIONS["progress"], required=True
                )
                subparser.add_argument(
                    "--every", **OPTIONS["every"], default=Schedule.every
                )
                subparser.add_argument("--once", **OPTIONS["once"], dest="every")
                subparser.add_argument(
                    "--max-files", **OPTIONS["max_files"], default=Schedule.max_files
                )
            else:
                kwargs = (
                    {"required": True}
                    if parameter.default is parameter.empty
                    else {"default": parameter.default}
                )
                subparser.add_argument(
                    f"--{name.replace('_', '-')}", **OPTIONS[name], **kwargs
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    spark = SparkSession.getActiveSession() or build_session()
    if command in streams.COMMANDS:
        schedule = Schedule(
            options.pop("progress"), options.pop("every"), options.pop("max_files")
        )
        command(spark, **options, schedule=schedule).awaitTermination()
    else:
        command(spark, **options)
