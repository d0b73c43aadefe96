"""Command-line interface: ``python -m modelyard <command> --help``.

An input path is either Parquet or a table that another command has written.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from modelyard.cli import classifiers, data, forecasting, streams, tracking
from modelyard.cli.options import Command, option
from modelyard.runtime.session import build_session

SHOW_OPTION = option("--show", "the number of rows to print", type=int, default=20)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    parser = argparse.ArgumentParser(prog="modelyard", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    modules = (data, forecasting, classifiers, tracking, streams)
    for handler, options in (
        value
        for module in modules
        for value in vars(module).values()
        if isinstance(value, Command)
    ):
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for flag, kwargs in (*options, SHOW_OPTION):
            subparser.add_argument(flag, **kwargs)
    args = parser.parse_args(argv)
    args.run(SparkSession.getActiveSession() or build_session(), args).show(
        args.show, truncate=False
    )
