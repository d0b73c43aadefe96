"""Jobs that prepare labeled data, train and log classifiers, and write evaluation reports."""

import json
import uuid
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from modelyard.functions.signatures import build_signature
from modelyard.functions.tracking import model_uri
from modelyard.operators.classification import classification_metrics, confusion_matrix
from modelyard.operators.external_models import Predictor
from modelyard.operators.forests import ForestParams, classify, fit_forest
from modelyard.operators.labeled import (
    DUPLICATE_COUNT_COL,
    LabeledLayout,
    deduplicate_with_counts,
    profile_datasets,
    validate_labeled_rows,
)
from modelyard.operators.probabilities import log_loss, roc_auc
from modelyard.operators.runs import next_versions, with_run_name
from modelyard.operators.splitting import split_at_random
from modelyard.runtime.parallel import run_concurrently
from modelyard.runtime.scratch import materialize
from modelyard.storage.model_store import (
    MODEL_NAME,
    load_model,
    save_model,
    save_predictor,
)
from modelyard.storage.run_log import RunLog, build_run_records, metric_points
from modelyard.storage.table import Table

# Logged metric names mapped to their source columns, for the test and training splits.
TEST_METRICS = {
    "accuracy": "accuracy",
    "precision": "weighted_precision",
    "recall": "weighted_recall",
    "f1_score": "weighted_f1",
}
TRAINING_METRICS = {
    "training_accuracy_score": "accuracy",
    "training_precision_score": "weighted_precision",
    "training_recall_score": "weighted_recall",
    "training_f1_score": "weighted_f1",
    "training_score": "accuracy",
    "training_log_loss": "log_loss",
    "training_roc_auc": "roc_auc",
}


def load_labeled_table(
    rows: DataFrame, layout: LabeledLayout, output: str
) -> DataFrame:
    """Write valid rows to ``<output>/training`` and the rest to ``<output>/quarantine``, and return their union."""
    spark = rows.sparkSession
    validated_df = validate_labeled_rows(rows, layout)
    training_table = Table(spark, f"{output}/training")
    quarantine_table = Table(spark, f"{output}/quarantine")
    run_concurrently(
        spark,
        lambda: training_table.replace(validated_df.where("outcome = 'ready'")),
        lambda: quarantine_table.replace(validated_df.where("outcome <> 'ready'")),
    )
    return training_table.read().unionByName(quarantine_table.read())


def write_confusion_reports(labeled_scores: DataFrame, output: str) -> DataFrame:
    """Upsert confusion matrices partitioned by ``model_id``, leaving other models' reports unchanged."""
    reports_table = _confusion_reports_table(labeled_scores.sparkSession, output)
    reports_table.upsert(confusion_matrix(labeled_scores, ["model_id", "context"]))
    return reports_table.read()


def read_confusion_report(spark: SparkSession, output: str, model_id: str) -> DataFrame:
    """Read one model's confusion matrices, scanning only its partition."""
    return (
        _confusion_reports_table(spark, output)
        .read()
        .where(col("model_id") == model_id)
    )


def import_history(experiments: DataFrame, runs: DataFrame, output: str) -> None:
    """Initialize the run log in ``output`` from existing experiments and runs so version numbering continues."""
    run_log = RunLog(runs.sparkSession, output)
    run_concurrently(
        run_log.spark,
        lambda: run_log.experiments.read_or_create(experiments),
        lambda: run_log.runs.read_or_create(with_run_name(runs).drop("params", "tags")),
    )


def train_versioned_models(
    rows: DataFrame,
    layout: LabeledLayout,
    output: str,
    cycle_id: str,
    experiment: str,
    forest_params: Sequence[ForestParams] = (ForestParams(),),
    artifact_location: str | None = None,
    tags: Mapping[str, str] | None = None,
) -> DataFrame:
    """Train a random forest per parameter set on a random 70% split and log each as the next versioned run.

    Each run logs its hyperparameters, tags, test and training metrics, a profile of both splits, the test
    confusion matrix and the saved model. Models are trained concurrently and versioned in the order given.
    They are saved under the experiment's location; ``artifact_location`` applies only to a new experiment.
    Run IDs are derived from ``cycle_id``, so restarting with the same value skips runs already logged.
    Returns a summary of each run, including its ``model_uri``.
    """
    run_log = RunLog(rows.sparkSession, output)
    experiment_id = run_log.ensure_experiment(
        experiment, artifact_location or f"{output}/artifacts"
    )
    artifacts = run_log.artifact_folder(experiment_id)
    params_by_run_id = {
        _derive_run_id(experiment_id, cycle_id, index): forest
        for index, forest in enumerate(forest_params)
    }
    trainable_df = layout.trainable(rows)
    pending_tasks = [
        partial(_train_and_evaluate, trainable_df, layout, forest, run_id, artifacts)
        for run_id, forest in params_by_run_id.items()
        if not run_log.has_run(run_id)
    ]
    for run in run_concurrently(run_log.spark, *pending_tasks):
        _record_as_next_version(run_log, experiment_id, run, tags)
    return _summarize_runs(run_log, list(params_by_run_id))


def train_on_full_dataset(
    rows: DataFrame,
    layout: LabeledLayout,
    output: str,
    cycle_id: str,
    experiment: str,
    forest: ForestParams = ForestParams(),
) -> tuple[PipelineModel, str]:
    """Fit a random forest on all trainable rows, log it under a run, and return the model and its ``runs:/`` URI.

    Rerunning with the same ``cycle_id`` returns the previously logged model.
    """
    run_log = RunLog(rows.sparkSession, output)
    experiment_id = run_log.ensure_experiment(experiment, f"{output}/artifacts")
    run_id = _derive_run_id(experiment_id, cycle_id, "all rows")
    if run_log.has_run(run_id):
        return load_model(run_log, _build_model_uri(run_id)).model, _build_model_uri(
            run_id
        )
    model = fit_forest(layout.trainable(rows), layout.features, forest)
    model_df = save_model(
        run_log.spark,
        model,
        layout.features,
        run_log.artifact_folder(experiment_id),
        run_id,
    )
    run_df = build_run_records(
        model_df, col("run_id"), f"{experiment} on all rows", params=forest._asdict()
    )
    run_log.record(experiment_id, run_df, models=model_df)
    return model, _build_model_uri(run_id)


def log_pretrained_model(
    run_log: RunLog,
    model: Predictor,
    features: Sequence[str],
    output_type: str,
    cycle_id: str,
    experiment: str,
) -> str:
    """Log an externally trained model under its own run, once per ``cycle_id``, and return its URI."""
    experiment_id = run_log.ensure_experiment(experiment, f"{run_log.folder}/artifacts")
    run_id = _derive_run_id(experiment_id, cycle_id, "predictor")
    if not run_log.has_run(run_id):
        model_df = save_predictor(
            run_log.spark,
            model,
            features,
            output_type,
            run_log.artifact_folder(experiment_id),
            run_id,
        )
        run_log.record(
            experiment_id,
            build_run_records(model_df, col("run_id"), type(model).__name__),
            models=model_df,
        )
    return _build_model_uri(run_id)


def _build_model_uri(run_id: str) -> str:
    return f"runs:/{run_id}/{MODEL_NAME}"


def _confusion_reports_table(spark: SparkSession, output: str) -> Table:
    return Table(
        spark, f"{output}/confusion_reports", key=["model_id"], partition_by="model_id"
    )


def _derive_run_id(*parts: str | int) -> str:
    return uuid.uuid5(uuid.NAMESPACE_OID, json.dumps(parts)).hex


class _EvaluatedRun(NamedTuple):
    forest: ForestParams
    metrics: DataFrame
    details: dict[str, DataFrame]


def _train_and_evaluate(
    rows: DataFrame,
    layout: LabeledLayout,
    forest: ForestParams,
    run_id: str,
    artifacts: str,
) -> _EvaluatedRun:
    split_df = split_at_random(rows, layout.row_id, seed=forest.seed)
    inputs_df = split_df.withColumn("run_id", lit(run_id))
    model, profiles_df, deduplicated_df = run_concurrently(
        rows.sparkSession,
        lambda: fit_forest(split_df.where("split = 'train'"), layout.features, forest),
        lambda: materialize(
            profile_datasets(inputs_df, ["run_id", "split"], layout.features)
        ),
        lambda: materialize(
            deduplicate_with_counts(inputs_df, ["run_id", "split"], layout.features)
        ),
    )
    scored_df = materialize(classify(deduplicated_df, model))
    model_df, metrics_df = run_concurrently(
        rows.sparkSession,
        lambda: save_model(
            rows.sparkSession, model, layout.features, artifacts, run_id
        ),
        lambda: materialize(_metrics_by_split(scored_df)),
    )
    details = {
        "models": model_df,
        "datasets": profiles_df.withColumn(
            "schema", lit(build_signature(layout.features))
        ),
        "confusion_matrices": confusion_matrix(
            scored_df.where("split = 'test'"), ["run_id"], DUPLICATE_COUNT_COL
        ),
    }
    return _EvaluatedRun(forest, metrics_df, details)


def _record_as_next_version(
    run_log: RunLog,
    experiment_id: str,
    run: _EvaluatedRun,
    tags: Mapping[str, str] | None,
) -> None:
    in_experiment = col("experiment_id") == experiment_id
    next_version_df = next_versions(
        run_log.listed_runs().where(in_experiment),
        run_log.experiments.read().where(in_experiment),
    )
    version, run_name = next_version_df.select("next_version", "next_run_name").first()
    row_counts = {"train_rows": col("train.pairs"), "test_rows": col("test.pairs")}
    params = {"version": version, **run.forest._asdict(), **row_counts}
    metric_cols = {metric: f"test.{column}" for metric, column in TEST_METRICS.items()}
    metric_cols |= {
        metric: f"train.{column}" for metric, column in TRAINING_METRICS.items()
    }
    points = [metric_points(metric_cols)]
    run_df = build_run_records(
        run.metrics, col("run_id"), run_name, params=params, metrics=points, tags=tags
    )
    run_log.record(experiment_id, run_df, **run.details)


def _metrics_by_split(scored_df: DataFrame) -> DataFrame:
    """Return one row per run, with ``train`` and ``test`` metric structs."""
    keys = ["run_id", "split"]
    train_df = scored_df.where("split = 'train'")
    metrics_df = (
        classification_metrics(scored_df, keys, DUPLICATE_COUNT_COL)
        .join(
            log_loss(train_df, keys, DUPLICATE_COUNT_COL).drop("scored_rows"),
            keys,
            "left",
        )
        .join(roc_auc(train_df, keys, DUPLICATE_COUNT_COL), keys, "left")
    )
    split_aggs = [
        expr(f"first(struct(*)) FILTER (WHERE split = '{split}') AS {split}")
        for split in ("train", "test")
    ]
    return metrics_df.groupBy("run_id").agg(*split_aggs)


def _summarize_runs(run_log: RunLog, run_ids: list[str]) -> DataFrame:
    def pivot_entry(key: str, value_col: str) -> str:
        return f"max({value_col}) FILTER (WHERE entry_key = '{key}')"

    agg_exprs = [
        f"int({pivot_entry('n_estimators', 'text_value')}) AS n_estimators",
        f"bigint({pivot_entry('version', 'text_value')}) AS version_no",
        f"{pivot_entry('run_name', 'text_value')} AS run_name",
        *[
            f"bigint({pivot_entry(name, 'text_value')}) AS {name}"
            for name in ("train_rows", "test_rows")
        ],
        *[
            f"{pivot_entry(name, 'metric_value')} AS {column}"
            for name, column in TEST_METRICS.items()
        ],
    ]
    summary_df = (
        run_log.entries()
        .where(col("run_id").isin(run_ids))
        .groupBy("run_id")
        .agg(*map(expr, agg_exprs))
    )
    return summary_df.withColumn(
        "model_uri", model_uri("run_id", lit(MODEL_NAME))
    ).drop("run_id")
