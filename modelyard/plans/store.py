"""Queries over a file-based run store."""

from pyspark.sql import DataFrame, SparkSession

from modelyard.jobs import ingest
from modelyard.operators import store_reports
from modelyard.runtime.scratch import new_scratch_path
from modelyard.sources.run_store import RunStore
from modelyard.sources.tables import read_table


def read_store(spark: SparkSession, data_dir: str) -> RunStore:
    return RunStore(read_table(spark, data_dir, "store_files"))


def artifact_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each stored artifact with its size and the run or model that owns it."""
    return read_store(spark, data_dir).artifacts()


def artifact_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report artifact storage per experiment, including how much belongs to deleted or unknown runs."""
    return store_reports.artifact_usage(read_store(spark, data_dir))


def ingest_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole store into run-history tables and summarize what was ingested for each run."""
    return ingest.ingest_store(
        read_store(spark, data_dir), new_scratch_path(spark, "history")
    )


def ingest_metric_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load run and model metric files into a single typed, deduplicated table."""
    return ingest.ingest_metrics(
        read_store(spark, data_dir), new_scratch_path(spark, "metrics")
    )


def ingest_params_and_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parameters and tags of runs and models."""
    return read_store(spark, data_dir).params_and_tags()


def ingest_model_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model with its source run, size and input names."""
    return read_store(spark, data_dir).models().drop("artifact_location", "updated_at")


def dataset_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schemas and profiles of logged datasets, one row per column."""
    return store_reports.dataset_columns(read_store(spark, data_dir))


def run_dataset_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's training and evaluation datasets, flagging runs that used the same dataset for both."""
    return store_reports.dataset_lineage(read_store(spark, data_dir))


def reconcile_version_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the store's registry with the version links recorded on its models."""
    return store_reports.reconcile_version_links(read_store(spark, data_dir))


def audit_store_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored model's training data and versions, and whether its signature matches that data."""
    return ingest.audit_store(read_store(spark, data_dir))


def merge_store_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the server's run table with the store's runs upserted into it."""
    runs = read_table(spark, data_dir, "training_runs")
    merged = ingest.merge_store_runs(
        read_store(spark, data_dir), runs, new_scratch_path(spark, "runs")
    )
    return merged.select("run_id", *ingest.MERGED_COLUMNS, "change")
