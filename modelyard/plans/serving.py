"""Model serving queries for saved classifiers."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from modelyard.jobs import classifiers, releases, scoring
from modelyard.operators import serving
from modelyard.operators.external_models import fit_nearest_mean
from modelyard.plans.catalog import (
    CLASSIFIER_EXPERIMENT,
    REGISTERED_CLASSIFIER,
    REQUEST_FEATURES,
    SPECIMENS,
)
from modelyard.runtime.scratch import new_scratch_path
from modelyard.sources.tables import read_table, read_tables
from modelyard.storage.run_log import RunLog


def resolve_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each requested model URI to a logged model and its registered version."""
    tables = read_tables(
        spark, data_dir, "scoring_requests", "logged_models", "model_versions"
    )
    return serving.resolve_model_uris(*tables)


def conform_to_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each scoring record against its model's input signature and report any violations."""
    return serving.validate_records(
        *read_tables(spark, data_dir, "scoring_requests", "logged_models")
    )


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the saved classifier it references."""
    requests, models = read_tables(spark, data_dir, "scoring_requests", "logged_models")
    return scoring.score_requests(
        requests, models, REQUEST_FEATURES, new_scratch_path(spark, "scoring")
    ).drop("reason")


def score_production_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all specimens with the Production version of the registered classifier."""
    df, versions, models = read_tables(
        spark, data_dir, "specimens", "model_versions", "logged_models"
    )
    return scoring.score_table(
        df,
        SPECIMENS,
        versions,
        models,
        REGISTERED_CLASSIFIER,
        new_scratch_path(spark, "scoring"),
    )


def score_external_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all specimens with a nearest-mean model, passing only its URI to the scoring job."""
    df = read_table(spark, data_dir, "specimens").drop("site")
    output_path = new_scratch_path(spark, "scoring")
    model = fit_nearest_mean(SPECIMENS.trainable(df), SPECIMENS.features)
    run_log = RunLog(spark, output_path)
    model_uri = classifiers.log_pretrained_model(
        run_log, model, SPECIMENS.features, "bigint", "first", "Nearest Mean"
    )
    scored = scoring.score_by_model_uri(
        run_log, model_uri, df if len(model.labels) else df.where("false"), output_path
    )
    return scored.selectExpr("specimen_id", "outcome", "predicted AS prediction")


def train_register_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, register and promote a random forest, then score all specimens with it via the registry.

    Training uses the same feature names as scoring requests, so the model can serve those too.
    """
    specimens, experiments, versions = read_tables(
        spark, data_dir, "specimens", "experiments", "model_versions"
    )
    df = specimens.withColumnsRenamed(dict(zip(SPECIMENS.features, REQUEST_FEATURES)))
    layout = replace(SPECIMENS, features=REQUEST_FEATURES)
    output_path = new_scratch_path(spark, "release")
    RunLog(spark, output_path).experiments.read_or_create(experiments)
    tags = {"estimator_name": "RandomForestClassifier", "source_table": "specimens"}
    return releases.train_and_release(
        df,
        layout,
        versions,
        output_path,
        "first",
        CLASSIFIER_EXPERIMENT,
        REGISTERED_CLASSIFIER,
        tags=tags,
    )


def validate_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the Production classifier and its newer versions on labeled specimens, and promote the best."""
    df, versions, models = read_tables(
        spark, data_dir, "specimens", "model_versions", "logged_models"
    )
    output_path = new_scratch_path(spark, "release")
    return releases.validate_and_promote(
        df, SPECIMENS, versions, models, REGISTERED_CLASSIFIER, output_path, "first"
    )
