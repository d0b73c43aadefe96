"""Queries over experiments, runs and their logged metrics."""

from pyspark.sql import DataFrame, SparkSession

from modelyard.jobs import tracking
from modelyard.operators import ancestry, logged_metrics, runs
from modelyard.plans.catalog import METERS
from modelyard.runtime.scratch import new_scratch_path
from modelyard.sources.tables import read_table, read_tables

LEADERBOARD_METRICS = {
    "accuracy": "accuracy",
    "f1_score": "f1_score",
    "training_accuracy": "training_accuracy_score",
}


def list_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each experiment's active runs with their names, newest first."""
    return tracking.list_experiment_runs(
        *read_tables(spark, data_dir, "training_runs", "experiments")
    )


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent active runs per experiment, with their logged metrics."""
    return runs.recent_runs(
        *read_tables(spark, data_dir, "training_runs", "run_metrics")
    )


def parse_run_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the version number from each run name that follows its experiment's naming scheme."""
    versions = runs.run_versions(
        *read_tables(spark, data_dir, "training_runs", "experiments")
    )
    return versions.select("run_id", "experiment_id", "run_name", "version_no")


def next_run_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next version number and run name for each experiment."""
    return runs.next_versions(
        *read_tables(spark, data_dir, "training_runs", "experiments")
    )


def version_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate version numbers caused by concurrent writers or an insufficient lookback window."""
    return runs.version_collisions(
        *read_tables(spark, data_dir, "training_runs", "experiments")
    )


def ensure_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create any requested experiments that do not exist and return all experiments."""
    experiments, requests = read_tables(
        spark, data_dir, "experiments", "tracking_requests"
    )
    merged = tracking.ensure_experiments(
        experiments, requests, new_scratch_path(spark, "experiments")
    )
    return merged.select(
        "experiment_name",
        "experiment_id",
        "artifact_location",
        "lifecycle_stage",
        "created",
    )


def latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each metric per run."""
    return logged_metrics.latest_metrics(read_table(spark, data_dir, "run_metrics"))


def best_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply early stopping to each logged validation curve and return its stop step and best step."""
    return logged_metrics.early_stopping(read_table(spark, data_dir, "run_metrics"))


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's top ten classifier runs by accuracy."""
    training_runs, run_metrics = read_tables(
        spark, data_dir, "training_runs", "run_metrics"
    )
    return runs.leaderboard(
        training_runs, run_metrics, LEADERBOARD_METRICS, params=["n_estimators"]
    )


def param_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate accuracy by experiment and hyperparameter value."""
    return runs.param_effects(
        *read_tables(spark, data_dir, "training_runs", "run_metrics")
    )


def retrain_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each meter's retraining runs and how many of them made its model worse."""
    return runs.retrain_outcomes(
        *read_tables(spark, data_dir, "training_runs", "run_metrics"), METERS.keys
    )


def update_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each meter's latest retraining metrics into the baseline table and return the updated table."""
    training_runs, run_metrics = read_tables(
        spark, data_dir, "training_runs", "run_metrics"
    )
    return tracking.update_baselines(
        training_runs, run_metrics, METERS.keys, new_scratch_path(spark, "baselines")
    )


def run_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's root run, depth and descendant count."""
    return ancestry.run_ancestry(read_table(spark, data_dir, "training_runs"))
