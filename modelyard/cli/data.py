"""Commands for running predefined queries and ingesting external data."""

import json
import pkgutil
from argparse import Namespace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from modelyard.cli.options import OUTPUT_OPTION, command, option, read_input
from modelyard.jobs import ingest
from modelyard.plans.catalog import EXCLUDED_MEASURE
from modelyard.sources.folder_tree import list_files
from modelyard.sources.run_store import RunStore, StoreNames
from modelyard.storage.table import Table

STORE_NAME_OPTIONS = [
    option(
        f"--{field.replace('_', '-')}",
        f"the store's {field.replace('_', ' ')}",
        default=default,
    )
    for field, default in StoreNames._field_defaults.items()
]
STORE_OPTIONS = (
    option("--store", "the root of a run store, or a table of its files"),
    option(
        "--layout",
        "which of the two it is",
        choices=["folder", "table"],
        default="folder",
    ),
)


@command(
    option("--name", "a query of modelyard.plans, such as series.gap_report"),
    option("--data-dir", "the folder of the standard tables"),
    option("--output", "a table to replace with the result", default=None),
)
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query."""
    result = pkgutil.resolve_name(f"modelyard.plans.{args.name}")(spark, args.data_dir)
    if args.output:
        Table(spark, args.output).replace(result)
        return read_input(spark, args.output)
    return result


@command(
    option("--url", "the JDBC address"),
    option("--table", "the table to read"),
    option(
        "--exclude", "columns to leave unread", nargs="*", default=[EXCLUDED_MEASURE]
    ),
    option("--time", "the time column by which the read is divided", default="dt"),
    option("--ranges", "the number of parallel reads", type=int, default=None),
    option(
        "--properties",
        "a JSON file of connection properties, such as user and password",
        type=Path,
        default=None,
    ),
    OUTPUT_OPTION,
)
def extract_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy a database table to files."""
    properties = json.loads(args.properties.read_text()) if args.properties else None
    return ingest.extract_sql_table(
        spark,
        args.url,
        args.table,
        args.output,
        args.exclude,
        args.time,
        args.ranges,
        properties,
    )


@command(*STORE_OPTIONS)
def list_artifacts(spark: SparkSession, args: Namespace) -> DataFrame:
    """List a store's artifacts without opening any file."""
    files = (
        list_files(spark, args.store)
        if args.layout == "folder"
        else read_input(spark, args.store)
    )
    return RunStore(files).artifacts()


@command(*STORE_OPTIONS, *STORE_NAME_OPTIONS, OUTPUT_OPTION)
def ingest_store(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest a file-based run store into run-history tables."""
    return ingest.ingest_store(_load_run_store(spark, args), args.output)


@command(
    *STORE_OPTIONS,
    *STORE_NAME_OPTIONS,
    option("--runs", "the table of runs to start from"),
    OUTPUT_OPTION,
)
def merge_store_runs(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert the runs of a file-based store into a run table."""
    return ingest.merge_store_runs(
        _load_run_store(spark, args), read_input(spark, args.runs), args.output
    )


@command(*STORE_OPTIONS, *STORE_NAME_OPTIONS)
def audit_store(spark: SparkSession, args: Namespace) -> DataFrame:
    """Trace a store's models to their training data and versions, and check their signatures."""
    return ingest.audit_store(_load_run_store(spark, args))


def _load_run_store(spark: SparkSession, args: Namespace) -> RunStore:
    store_names = StoreNames(*(getattr(args, field) for field in StoreNames._fields))
    if args.layout == "folder":
        return RunStore.from_folder(spark, args.store, store_names)
    return RunStore(read_input(spark, args.store), store_names)
