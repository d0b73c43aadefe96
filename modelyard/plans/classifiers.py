"""Queries that train classifiers on the specimens and evaluate previously trained classifiers."""

from pyspark.sql import DataFrame, SparkSession

from modelyard.jobs import classifiers
from modelyard.operators import classification, forests, probabilities
from modelyard.operators.forests import ForestParams
from modelyard.operators.joins import skew_safe_join
from modelyard.operators.labeled import profile_datasets
from modelyard.operators.splitting import SEED, split_at_random
from modelyard.plans.catalog import CLASSIFIER_EXPERIMENT, SPECIMENS
from modelyard.runtime.scratch import new_scratch_path
from modelyard.runtime.sizing import repartition_if_small
from modelyard.sources.tables import (
    read_table_with_inferred_schema,
    read_table,
    read_tables,
)
from modelyard.storage.model_store import load_model
from modelyard.storage.run_log import RunLog

SCORE_KEYS = ("model_id", "context")
FOREST_SIZES = (80, 100)


def labeled_scores(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Join one column of the logged scores to the specimen labels."""
    scores, specimens = read_tables(spark, data_dir, "class_scores", "specimens")
    return classification.with_labels(
        scores, specimens, SPECIMENS.row_id, [*SCORE_KEYS, column]
    )


def labeled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the specimens as feature arrays and labels, quarantining rows that are unusable for training."""
    specimens = read_table_with_inferred_schema(spark, data_dir, "specimens")
    return classifiers.load_labeled_table(
        specimens, SPECIMENS, new_scratch_path(spark, "labeled")
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the trainable specimens into exactly 70% training and 30% test rows."""
    trainable = SPECIMENS.trainable(read_table(spark, data_dir, "specimens"))
    return split_at_random(trainable, SPECIMENS.row_id).select(
        "specimen_id", "label", "split"
    )


def align_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join logged predictions to their labels and flag unmatched rows."""
    return classification.align_labels(
        *read_tables(spark, data_dir, "class_scores", "specimens"), SPECIMENS.row_id
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted precision, recall and F1 per classifier and context."""
    return classification.classification_metrics(
        labeled_scores(spark, data_dir, "predicted"), SCORE_KEYS
    )


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each classifier's precision, recall, F1 and most frequent misclassification per class."""
    return classification.per_class_report(
        labeled_scores(spark, data_dir, "predicted"), SCORE_KEYS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each classifier's confusion matrices as a report and read them back."""
    scores = labeled_scores(spark, data_dir, "predicted")
    return classifiers.write_confusion_reports(
        scores, new_scratch_path(spark, "reports")
    )


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss per classifier and context."""
    return probabilities.log_loss(
        labeled_scores(spark, data_dir, "probabilities"), SCORE_KEYS
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact one-vs-one ROC AUC per classifier and context."""
    return probabilities.roc_auc(
        labeled_scores(spark, data_dir, "probabilities"), SCORE_KEYS
    ).drop("scored_rows")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate one-vs-one ROC AUC to within 0.005 by binning scores instead of sorting them."""
    return probabilities.approx_roc_auc(
        labeled_scores(spark, data_dir, "probabilities"), SCORE_KEYS
    ).drop("classes")


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, columns and content digest of each classifier's training and evaluation datasets."""
    scores, specimens = read_tables(spark, data_dir, "class_scores", "specimens")
    scored_ids = scores.select(*SCORE_KEYS, SPECIMENS.row_id).distinct()
    features = specimens.select(SPECIMENS.row_id, *SPECIMENS.features)
    dataset_rows = skew_safe_join(
        scored_ids, features, [SPECIMENS.row_id], SCORE_KEYS, "inner"
    )
    return profile_datasets(dataset_rows, SCORE_KEYS, SPECIMENS.features)


def forest_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict class and probabilities for all trainable specimens, using 80 trees fitted on a random 70% of them."""
    split_df = split_at_random(
        SPECIMENS.trainable(read_table(spark, data_dir, "specimens")), SPECIMENS.row_id
    )
    model = forests.fit_forest(
        split_df.where("split = 'train'"),
        SPECIMENS.features,
        ForestParams(n_estimators=80),
    )
    scored = forests.classify(repartition_if_small(split_df), model)
    return scored.selectExpr(
        "specimen_id", "label", "split", "predicted AS prediction", "probabilities"
    )


def forest_save_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the unlabeled specimens with both a fitted forest and its saved and reloaded copy."""
    specimens = read_table_with_inferred_schema(spark, data_dir, "specimens")
    output_dir = new_scratch_path(spark, "forest")
    fitted_model, model_uri = classifiers.train_on_full_dataset(
        specimens, SPECIMENS, output_dir, "first", CLASSIFIER_EXPERIMENT
    )
    fitted_predictions = forests.classify(
        SPECIMENS.unlabeled(specimens), fitted_model
    ).drop("probabilities")
    loaded_model = load_model(RunLog(spark, output_dir), model_uri)
    predictions = loaded_model.classify(
        fitted_predictions.withColumnRenamed("predicted", "fitted_prediction")
    )
    return predictions.selectExpr(
        "specimen_id", "predicted AS prediction", "fitted_prediction"
    )


def forest_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate forests of 80 and 100 trees on the same three folds."""
    trainable = SPECIMENS.trainable(read_table(spark, data_dir, "specimens"))
    return forests.cross_validate(
        trainable, SPECIMENS.features, SPECIMENS.row_id, FOREST_SIZES, folds=3
    )


def versioned_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train two consecutive versioned runs of the classifier experiment, with 80 and then 100 trees."""
    specimens, experiments, runs = read_tables(
        spark, data_dir, "specimens", "experiments", "training_runs"
    )
    output_dir = new_scratch_path(spark, "versions")
    classifiers.import_history(experiments, runs, output_dir)
    param_sets = [
        ForestParams(num_trees, seed=SEED + num_trees) for num_trees in FOREST_SIZES
    ]
    summaries = classifiers.train_versioned_models(
        specimens, SPECIMENS, output_dir, "first", CLASSIFIER_EXPERIMENT, param_sets
    )
    return summaries.drop("model_uri")
