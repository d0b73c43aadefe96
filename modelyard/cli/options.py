"""Helpers for declaring CLI commands and their shared options."""

from argparse import Namespace
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from modelyard.storage.table import Table

CommandHandler = Callable[[SparkSession, Namespace], DataFrame]
Option = tuple[str, dict]


class Command(NamedTuple):
    run: CommandHandler
    options: tuple[Option, ...]


def option(flag: str, help_text: str, **kwargs) -> Option:
    """Define a command option, which is required unless it has a default."""
    return flag, {"help": help_text, "required": "default" not in kwargs, **kwargs}


def command(*options: Option) -> Callable[[CommandHandler], Command]:
    """Declare a function as a subcommand, using its name as the command name and its docstring as the help text."""
    return lambda handler: Command(handler, options)


def read_input(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``Table`` at ``path`` if one exists, falling back to plain Parquet."""
    table = Table(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)


def read_inputs(spark: SparkSession, *paths: str) -> list[DataFrame]:
    return [read_input(spark, path) for path in paths]


OUTPUT_OPTION = option("--output", "the folder that the job writes to")
CYCLE_OPTION = option(
    "--cycle", "names this execution; repeat it to restart after a stop"
)
MODELS_OPTION = option("--models", "the table of logged models")
VERSIONS_OPTION = option("--versions", "the model registry")
