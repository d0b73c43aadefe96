"""Queries that read and update the model registry."""

from pyspark.sql import DataFrame, SparkSession

from modelyard.jobs import tracking
from modelyard.operators import registry
from modelyard.plans.catalog import REGISTERED_CLASSIFIER
from modelyard.runtime.scratch import new_scratch_path
from modelyard.sources.tables import read_tables


def search_model_versions(
    spark: SparkSession, data_dir: str, name: str = REGISTERED_CLASSIFIER
) -> DataFrame:
    """Return all versions of a registered model with their artifact locations."""
    return registry.search_versions(
        *read_tables(spark, data_dir, "model_versions", "logged_models"), name
    )


def promote_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending stage transitions and return the updated registry."""
    versions, requests = read_tables(
        spark, data_dir, "model_versions", "tracking_requests"
    )
    return tracking.apply_transitions(
        versions, requests, new_scratch_path(spark, "registry")
    ).selectExpr(
        *registry.VERSION_KEY,
        "coalesce(moved_from, stage) AS previous_stage",
        "stage",
        "updated_at",
        "moved_by AS request_id",
    )


def register_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending registration requests and return the new model versions."""
    tables = read_tables(
        spark, data_dir, "model_versions", "tracking_requests", "logged_models"
    )
    added = tracking.register_versions(
        *tables, new_scratch_path(spark, "registry")
    ).where("registered_by IS NOT NULL")
    return added.selectExpr(
        *registry.VERSION_KEY,
        "registered_by AS request_id",
        "model_id",
        "run_id",
        "stage",
        "created_at",
    )


def stage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model version's stage history as validity intervals."""
    return registry.stage_history(
        *read_tables(spark, data_dir, "model_versions", "tracking_requests")
    )


def production_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each Production version back to its experiment and flag broken lineage."""
    tables = read_tables(
        spark,
        data_dir,
        "model_versions",
        "logged_models",
        "training_runs",
        "experiments",
    )
    return registry.production_lineage(*tables)


def promotion_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which registered classifiers have a version that outperforms the one in Production."""
    return registry.promotion_candidates(
        *read_tables(spark, data_dir, "model_versions", "run_metrics")
    )
