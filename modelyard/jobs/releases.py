"""Jobs that promote a newly trained classifier or the best registered version to Production."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, when, xxhash64

from modelyard.jobs import scoring, tracking
from modelyard.jobs.classifiers import train_versioned_models
from modelyard.operators import registry, serving
from modelyard.operators.classification import classification_metrics, confusion_matrix
from modelyard.operators.forests import ForestParams
from modelyard.operators.labeled import LabeledLayout
from modelyard.operators.splitting import split_at_random
from modelyard.runtime.parallel import run_concurrently
from modelyard.sources.records import create_tracking_request
from modelyard.storage.run_log import RunLog
from modelyard.storage.table import Table


def train_and_release(
    df: DataFrame,
    layout: LabeledLayout,
    versions: DataFrame,
    output: str,
    cycle_id: str,
    experiment: str,
    registered_name: str,
    forest: ForestParams = ForestParams(),
    tags: Mapping[str, str] | None = None,
) -> DataFrame:
    """Train and log a random forest, register and promote it as the next version, and score all rows.

    The run is logged in ``output`` and the version is added to ``<output>/registry``, which is initialized
    from ``versions``. Scoring resolves the model from the run log and registry only. Restarting with the
    same ``cycle_id`` reuses the logged model and skips completed steps. Returns each row's ``label``,
    ``split`` (null for non-trainable rows) and prediction.
    """
    spark = df.sparkSession
    run_log = RunLog(df.sparkSession, output)
    run = train_versioned_models(
        df, layout, output, cycle_id, experiment, [forest], tags=tags
    ).first()
    models_df = run_log.read("models")
    model_id = (
        serving.latest_models_by_uri(models_df, [])
        .where(col("model_uri") == run["model_uri"])
        .first()["model_id"]
    )

    # Derive the request ID from the model so that registration is idempotent.
    request_id = xxhash64(lit(registered_name), lit(model_id))
    request_df = create_tracking_request(
        spark, "register", registered_name, model_id=model_id
    ).withColumn("request_id", request_id)
    registered_df = tracking.register_versions(
        versions, request_df, models_df, output
    ).where(col("registered_by") == request_id)
    if pending_version := registered_df.where("moved_by IS NULL").first():
        tracking.transition_version(
            versions,
            registered_name,
            pending_version["version_no"],
            "Production",
            output,
        )

    predictions_df = scoring.score_table(
        df,
        layout,
        tracking.read_registry(versions, output),
        models_df,
        registered_name,
        output,
    )
    splits_df = split_at_random(
        layout.trainable(df), layout.row_id, seed=forest.seed
    ).select(layout.row_id, "split")
    labels_df = layout.checked(df).select(layout.row_id, "label")
    return labels_df.join(splits_df, layout.row_id, "left").join(
        predictions_df, layout.row_id
    )


def validate_and_promote(
    df: DataFrame,
    layout: LabeledLayout,
    versions: DataFrame,
    models: DataFrame,
    registered_name: str,
    output: str,
    cycle_id: str,
) -> DataFrame:
    """Evaluate the Production version and its newer challengers on all labeled rows, and promote the best.

    Versions are ranked by accuracy with ties going to the lowest version, so promotion requires an improvement.
    Metrics and confusion matrices are checkpointed in ``<output>/cycles/<cycle_id>`` for restarts, and the
    promotion is written to ``<output>/registry``. Returns each evaluated version's metrics and final ``stage``.
    """

    def checkpoint_step(step_name: str, result_df: DataFrame) -> DataFrame:
        return Table(
            df.sparkSession, f"{output}/cycles/{cycle_id}/{step_name}"
        ).read_or_create(result_df)

    candidates_df = checkpoint_step(
        "versions",
        registry.select_champion_and_challengers(
            tracking.read_registry(versions, output), models, registered_name
        ),
    )
    candidate_models_df = models.join(candidates_df, "model_id", "left_semi")
    prediction_counts_df = checkpoint_step(
        "answers",
        serving.count_predictions(
            layout.trainable(df), layout.features, candidate_models_df
        ),
    )
    counts_by_version_df = prediction_counts_df.join(candidates_df, "model_id")
    metrics_df, _ = run_concurrently(
        df.sparkSession,
        lambda: checkpoint_step(
            "metrics",
            classification_metrics(
                counts_by_version_df, candidates_df.columns, weight="pairs"
            ),
        ),
        lambda: checkpoint_step(
            "confusion_matrices",
            confusion_matrix(counts_by_version_df, ["version_no"], weight="pairs"),
        ),
    )
    best_version = metrics_df.orderBy(desc("accuracy"), "version_no").first()
    is_best = col("version_no") == (best_version and best_version["version_no"])
    registry_entry = (
        tracking.read_registry(versions, output)
        .where((col("registered_name") == registered_name) & is_best)
        .first()
    )
    if (
        registry_entry
        and registry_entry["stage"] == best_version["stage"] != "Production"
    ):
        tracking.transition_version(
            versions, registered_name, best_version["version_no"], "Production", output
        )
    return metrics_df.select(
        "version_no",
        "model_id",
        col("pairs").alias("scored_rows"),
        "accuracy",
        "weighted_f1",
        when(is_best, "Production").otherwise(col("stage")).alias("stage"),
        (is_best & (col("stage") != "Production")).alias("promoted"),
    )
