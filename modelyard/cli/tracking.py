"""Commands for querying and updating runs and the model registry."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from modelyard.cli.options import (
    MODELS_OPTION,
    OUTPUT_OPTION,
    VERSIONS_OPTION,
    command,
    option,
    read_input,
    read_inputs,
)
from modelyard.jobs import tracking
from modelyard.operators import registry
from modelyard.plans.catalog import METERS

RUNS_OPTION = option("--runs", "the table of runs")
EXPERIMENTS_OPTION = option("--experiments", "the table of experiments")
REQUESTS_OPTION = option("--requests", "the table of tracking requests")


@command(
    RUNS_OPTION,
    EXPERIMENTS_OPTION,
    option("--name", "list only the experiment with exactly this name", default=None),
)
def list_runs(spark: SparkSession, args: Namespace) -> DataFrame:
    """List active runs, newest first."""
    active_runs = tracking.list_experiment_runs(
        *read_inputs(spark, args.runs, args.experiments), args.name
    )
    return active_runs.orderBy("experiment_name", "place")


@command(EXPERIMENTS_OPTION, REQUESTS_OPTION, OUTPUT_OPTION)
def ensure_experiments(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create the requested experiments that do not exist yet."""
    return tracking.ensure_experiments(
        *read_inputs(spark, args.experiments, args.requests), args.output
    )


@command(
    RUNS_OPTION, option("--metrics", "the table of logged metric points"), OUTPUT_OPTION
)
def update_baselines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Set each meter's baseline to the metrics of its latest retraining."""
    return tracking.update_baselines(
        *read_inputs(spark, args.runs, args.metrics), METERS.keys, args.output
    )


@command(VERSIONS_OPTION, MODELS_OPTION, option("--name", "the registered name"))
def search_versions(spark: SparkSession, args: Namespace) -> DataFrame:
    """List every version of a registered model."""
    versions = registry.search_versions(
        *read_inputs(spark, args.versions, args.models), args.name
    )
    return versions.orderBy("version_no", ascending=False)


@command(VERSIONS_OPTION, REQUESTS_OPTION, MODELS_OPTION, OUTPUT_OPTION)
def register_versions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Register each model as the next version under its registered name."""
    return tracking.register_versions(
        *read_inputs(spark, args.versions, args.requests, args.models), args.output
    )


@command(VERSIONS_OPTION, REQUESTS_OPTION, OUTPUT_OPTION)
def apply_transitions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply pending stage transitions to the registry."""
    return tracking.apply_transitions(
        *read_inputs(spark, args.versions, args.requests), args.output
    )


@command(
    VERSIONS_OPTION,
    option("--name", "the registered name"),
    option("--version", "the version number", type=int),
    option("--stage", "None, Staging, Production or Archived", default="Production"),
    OUTPUT_OPTION,
)
def promote(spark: SparkSession, args: Namespace) -> DataFrame:
    """Transition a model version to the given stage."""
    versions = read_input(spark, args.versions)
    return tracking.transition_version(
        versions, args.name, args.version, args.stage, args.output
    )
