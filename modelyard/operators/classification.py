"""Classification metrics for many models at once.

Rows are first aggregated to a count per (label, predicted) pair. All metrics are derived
from this aggregate, whose size depends on the number of classes rather than the row count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit

from modelyard.functions.numeric import ratio_or_zero
from modelyard.operators.joins import skew_safe_join


def with_labels(
    scores: DataFrame, labeled_df: DataFrame, row_id: str, columns: Sequence[str]
) -> DataFrame:
    """Select ``columns`` from the logged scores, deduplicate redeliveries and join each score to its label.

    Scores for unknown or unlabeled rows are dropped.
    """
    labels = labeled_df.select(row_id, "label").dropna()
    return skew_safe_join(
        scores.select("score_id", row_id, *columns).distinct(),
        labels,
        [row_id],
        ["score_id"],
        "inner",
    )


def align_labels(scores: DataFrame, labeled_df: DataFrame, row_id: str) -> DataFrame:
    """Join each logged prediction to its label on ``row_id`` and record the match status in ``outcome``."""
    outcome_sql = """
        CASE WHEN known IS NULL THEN 'no_specimen'
             WHEN label IS NULL THEN 'no_label'
             WHEN predicted IS NULL THEN 'no_prediction'
             WHEN predicted = label THEN 'correct'
             ELSE 'wrong' END AS outcome"""
    deduped_df = scores.select("score_id", "model_id", row_id, "predicted").distinct()
    joined_df = skew_safe_join(
        deduped_df,
        labeled_df.select(row_id, "label", lit(True).alias("known")),
        [row_id],
        ["score_id"],
    )
    return joined_df.select(
        "score_id", "model_id", row_id, "label", "predicted", expr(outcome_sql)
    )


def confusion_matrix(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Build each group's confusion matrix over its observed classes. ``pairs`` holds the counts, including zeros."""
    matrices = (
        _count_label_prediction_pairs(df, keys, weight)
        .groupBy(*keys)
        .agg(
            expr("array_union(collect_set(label), collect_set(predicted)) AS classes"),
            expr("collect_list(struct(label, predicted, pairs)) AS cells"),
        )
    )
    entries_sql = "transform(filter(cells, cell -> cell.label = label), cell -> struct(cell.predicted, cell.pairs))"
    return (
        matrices.withColumn("label", explode("classes"))
        .select(
            *keys,
            "label",
            "classes",
            expr(f"map_from_entries({entries_sql}) AS counts"),
        )
        .withColumn("predicted", explode("classes"))
        .select(
            *keys,
            "label",
            "predicted",
            expr("coalesce(try_element_at(counts, predicted), 0) AS pairs"),
        )
    )


def per_class_report(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute precision, recall, F1 and the most frequent misclassification per group and class.

    Ratios with a zero denominator are reported as 0.
    """
    unpivot = expr("stack(2, label, true, predicted, false) AS (class_id, actual)")
    agg_exprs = (
        "sum(IF(actual, pairs, 0)) AS support",
        "sum(IF(actual, 0, pairs)) AS predicted_count",
        "sum(IF(actual AND label = predicted, pairs, 0)) AS correct",
        "min_by(predicted, struct(-pairs, predicted)) FILTER (WHERE actual AND label <> predicted) AS mistaken_for",
    )
    class_stats = (
        _count_label_prediction_pairs(df, keys, weight)
        .select("*", unpivot)
        .groupBy(*keys, "class_id")
        .agg(*map(expr, agg_exprs))
    )
    return class_stats.select(
        *keys,
        "class_id",
        "support",
        "predicted_count",
        ratio_or_zero("correct", "predicted_count").alias("class_precision"),
        ratio_or_zero("correct", "support").alias("class_recall"),
        expr("2 * correct / (support + predicted_count) AS class_f1"),
        "mistaken_for",
    )


def classification_metrics(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1 per group."""
    # Rounding recovers integer counts so that equally accurate groups tie exactly.
    weighted_terms = {
        "accuracy": "round(support * class_recall)",
        "weighted_precision": "support * class_precision",
        "weighted_recall": "round(support * class_recall)",
        "weighted_f1": "support * class_f1",
    }
    metric_exprs = [
        expr(f"sum({term}) / sum(support) AS {name}")
        for name, term in weighted_terms.items()
    ]
    return (
        per_class_report(df, keys, weight)
        .groupBy(*keys)
        .agg(F.sum("support").alias("pairs"), *metric_exprs)
    )


def _count_label_prediction_pairs(
    df: DataFrame, keys: Sequence[str], weight: str | None
) -> DataFrame:
    """Count rows per group, label and prediction as ``pairs``, or sum the ``weight`` column if one is given."""
    valid_df = df.where("label IS NOT NULL AND predicted IS NOT NULL")
    return valid_df.groupBy(*keys, "label", "predicted").agg(
        (F.sum(weight) if weight else count("*")).alias("pairs")
    )
