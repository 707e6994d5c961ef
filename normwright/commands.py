"""Expose jobs as CLI subcommands, with an option for each parameter after the Spark session."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable
from typing import get_args

from pyspark.sql import SparkSession

from normwright.errors import InputError
from normwright.session import build_session
from normwright.sources.scratch import scratch_scope


class JobCli:
    """A CLI with one subcommand per registered job."""

    def __init__(self, program: str, description: str):
        self._parser = argparse.ArgumentParser(program, description=description)
        self._commands = self._parser.add_subparsers(
            dest="command", required=True, metavar="command"
        )

    def add(self, name: str, job: Callable) -> argparse.ArgumentParser:
        """Register `job` as subcommand `name`, using its docstring as help text, and return the subparser."""
        subparser = self._commands.add_parser(
            name, help=summary(job), description=inspect.getdoc(job)
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        return subparser

    def parse(self, argv: list[str] | None) -> tuple[str, dict]:
        """Parse the arguments and return the subcommand name and its options."""
        options = vars(self._parser.parse_args(argv))
        return options.pop("command"), options


def run_command(name: str, job: Callable[[SparkSession], object]) -> int:
    """Run `job` and clean up its intermediate results. Returns exit code 2 if the inputs are invalid."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("normwright").setLevel(logging.INFO)
    spark = build_session()
    try:
        with scratch_scope(spark):
            job(spark)
    except InputError as error:
        print(f"{name}: {error}", file=sys.stderr)
        return 2
    return 0


def summary(func: Callable) -> str:
    """Return the first line of a callable's docstring."""
    return inspect.getdoc(func).splitlines()[0]


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    accepted_types = (parameter.annotation, *get_args(parameter.annotation))
    arg_type = next(
        (
            numeric_type
            for numeric_type in (int, float)
            if numeric_type in accepted_types
        ),
        str,
    )
    if parameter.annotation is bool:
        command.add_argument(flag, action="store_true")
    elif parameter.default is parameter.empty:
        command.add_argument(flag, type=arg_type, required=True)
    else:
        command.add_argument(
            flag, type=arg_type, default=parameter.default, help="default: %(default)s"
        )
