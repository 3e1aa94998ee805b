"""CLI that exposes each :mod:`wattyard.jobs` function as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal
from types import UnionType
from typing import get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from wattyard.catalog import discover_queries
from wattyard.errors import JobError
from wattyard.jobs import JOBS
from wattyard.session import build_session

_ARG_PARSERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    # Parse as float first: it raises ValueError, which argparse reports as an invalid option value.
    Decimal: lambda text: Decimal(str(float(text))),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if the job rejects its data or arguments."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30}{_get_doc_summary(query)}")
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("wattyard").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"wattyard {command}")
    try:
        JOBS[command](spark, **options)
    except (JobError, ValueError, AnalysisException) as error:
        print(f"{command}: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wattyard", description="Charging-network analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(job), description=inspect.getdoc(job)
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter)
    return parser


def _get_doc_summary(function: object) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    arg_type = parameter.annotation
    if isinstance(arg_type, UnionType):
        arg_type = get_args(arg_type)[0]
    if arg_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    is_list = get_origin(arg_type) is Sequence
    if is_list:
        arg_type = get_args(arg_type)[0]
    is_required = parameter.default is parameter.empty
    parser.add_argument(
        flag,
        type=_ARG_PARSERS.get(arg_type, arg_type),
        nargs="+" if is_list else None,
        required=is_required,
        default=parameter.default,
        help=(
            None if is_required or parameter.default is None else "default: %(default)s"
        ),
    )
