"""Commands for training classifiers and scoring with saved models."""

import json
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from modelyard.cli.options import (
    CYCLE_OPTION,
    MODELS_OPTION,
    OUTPUT_OPTION,
    VERSIONS_OPTION,
    command,
    option,
    read_input,
    read_inputs,
)
from modelyard.jobs import classifiers, releases, scoring
from modelyard.operators.forests import ForestParams
from modelyard.operators.labeled import LabeledLayout
from modelyard.plans.catalog import CLASSIFIER_EXPERIMENT, REQUEST_FEATURES, SPECIMENS
from modelyard.sources.records import create_records_df
from modelyard.storage.model_store import load_model
from modelyard.storage.run_log import RunLog

FEATURE_TABLE_OPTIONS = (
    option("--table", "the table of features"),
    option(
        "--features",
        "its feature columns, in order",
        nargs="+",
        default=SPECIMENS.features,
    ),
    option("--row-id", "its unique id column", default=SPECIMENS.row_id),
)
LABELED_TABLE_OPTIONS = (
    *FEATURE_TABLE_OPTIONS,
    option("--label", "its label column", default=SPECIMENS.label),
)
FOREST_OPTIONS = (
    option(
        "--experiment",
        "the experiment, created if absent",
        default=CLASSIFIER_EXPERIMENT,
    ),
    option(
        "--trees",
        "the size of the forest",
        type=int,
        default=ForestParams().n_estimators,
    ),
    option(
        "--bins",
        "the number of quantile bins per feature",
        type=int,
        default=ForestParams().max_bins,
    ),
    option(
        "--tags", "a JSON object of tags for the run", type=json.loads, default=None
    ),
)
SAVED_MODEL_OPTIONS = (
    option("--log", "the folder of the run log"),
    option("--model-uri", "runs:/<run_id>/model"),
)
NAME_OPTION = option("--name", "the registered name")


@command(
    *LABELED_TABLE_OPTIONS,
    *FOREST_OPTIONS,
    option(
        "--artifact-location",
        "where a new experiment keeps models; by default in the output",
        default=None,
    ),
    OUTPUT_OPTION,
    CYCLE_OPTION,
)
def train_classifier(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train, evaluate and log a random forest as its experiment's next numbered run."""
    labeled_df = read_input(spark, args.table)
    forest_params = ForestParams(args.trees, max_bins=args.bins)
    return classifiers.train_versioned_models(
        labeled_df,
        _layout_from_args(args),
        args.output,
        args.cycle,
        args.experiment,
        [forest_params],
        args.artifact_location,
        args.tags,
    )


@command(
    *LABELED_TABLE_OPTIONS,
    *FOREST_OPTIONS,
    VERSIONS_OPTION,
    NAME_OPTION,
    OUTPUT_OPTION,
    CYCLE_OPTION,
)
def release_classifier(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a random forest, register it, promote it to Production and classify the table with it."""
    (labeled_df, versions), forest_params = read_inputs(
        spark, args.table, args.versions
    ), ForestParams(args.trees, max_bins=args.bins)
    return releases.train_and_release(
        labeled_df,
        _layout_from_args(args),
        versions,
        args.output,
        args.cycle,
        args.experiment,
        args.name,
        forest_params,
        args.tags,
    )


@command(
    *LABELED_TABLE_OPTIONS,
    VERSIONS_OPTION,
    MODELS_OPTION,
    NAME_OPTION,
    OUTPUT_OPTION,
    CYCLE_OPTION,
)
def validate_versions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate the Production version and newer versions on a labeled table, and promote the best."""
    labeled_df, versions, models = read_inputs(
        spark, args.table, args.versions, args.models
    )
    return releases.validate_and_promote(
        labeled_df,
        _layout_from_args(args),
        versions,
        models,
        args.name,
        args.output,
        args.cycle,
    )


@command(
    *SAVED_MODEL_OPTIONS,
    option("--records", "a JSON array of records", type=json.loads),
)
def classify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a saved classifier and predict the classes of a few records."""
    return load_model(RunLog(spark, args.log), args.model_uri).classify(
        create_records_df(spark, args.records)
    )


@command(*SAVED_MODEL_OPTIONS, option("--table", "the rows to classify"), OUTPUT_OPTION)
def classify_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a saved model of any kind and write its predictions for a whole table."""
    return scoring.score_by_model_uri(
        RunLog(spark, args.log),
        args.model_uri,
        read_input(spark, args.table),
        args.output,
    )


@command(
    option("--requests", "the table of scoring requests"),
    MODELS_OPTION,
    option(
        "--features",
        "what records call the features, in order",
        nargs="+",
        default=REQUEST_FEATURES,
    ),
    OUTPUT_OPTION,
)
def score_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score each request with the saved classifier it references."""
    return scoring.score_requests(
        *read_inputs(spark, args.requests, args.models), args.features, args.output
    )


@command(
    *FEATURE_TABLE_OPTIONS, VERSIONS_OPTION, MODELS_OPTION, NAME_OPTION, OUTPUT_OPTION
)
def score_production(spark: SparkSession, args: Namespace) -> DataFrame:
    """Classify a table with the Production version of a registered model."""
    features_df, versions, models = read_inputs(
        spark, args.table, args.versions, args.models
    )
    layout = LabeledLayout(tuple(args.features), args.row_id)
    return scoring.score_table(
        features_df, layout, versions, models, args.name, args.output
    )


def _layout_from_args(args: Namespace) -> LabeledLayout:
    return LabeledLayout(tuple(args.features), args.row_id, args.label)
