"""Streaming aggregates that are upserted into output tables.

No job sets a watermark: late rows are always included, so results match the batch results
regardless of arrival order. State holds one entry per output row or distinct id, so it belongs
in the RocksDB state store that ``build_session`` configures.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from modelyard.functions.times import week_start
from modelyard.operators.joins import skew_safe_join
from modelyard.operators.logged_metrics import latest_metrics_with_min_max
from modelyard.operators.resampling import hourly_means
from modelyard.operators.series import SeriesLayout
from modelyard.storage.table import (
    DEFAULT_NUM_BUCKETS,
    Table,
    partition_by_hash,
    partition_by_week,
)
from modelyard.streaming.sinks import LAST_BATCH, run_on_first_deliveries, upsert_stream


def keep_hourly_means(
    readings: DataFrame, layout: SeriesLayout, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain ``<output>/hourly_means`` from streamed readings, rewriting only the affected weekly partitions."""
    table = Table(
        readings.sparkSession,
        f"{output}/hourly_means",
        [*layout.keys, "hour_start"],
        partition_by_week("hour_start"),
    )
    return upsert_stream(hourly_means(readings, layout), table, interval)


def maintain_latest_metrics(
    metric_points: DataFrame,
    output: str,
    interval: str | None = None,
    num_buckets: int = DEFAULT_NUM_BUCKETS,
) -> DataFrame:
    """Maintain the latest, minimum and maximum value of each run's metrics in ``<output>/latest_metrics``.

    A micro-batch rewrites the buckets of its runs, so set ``num_buckets`` well above the number of concurrent runs.
    """
    table = Table(
        metric_points.sparkSession,
        f"{output}/latest_metrics",
        ["run_id", "metric"],
        partition_by_hash("run_id", num_buckets),
    )
    return upsert_stream(latest_metrics_with_min_max(metric_points), table, interval)


def maintain_weekly_accuracy(
    scores: DataFrame,
    labels: DataFrame,
    id_column: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each model's accuracy on evaluation rows, by scoring week, in ``<output>/weekly_accuracy``.

    Labels are joined per micro-batch, because a join in the streaming plan could not mitigate key skew.
    """
    week_key = ["model_id", "week_start"]
    table = Table(
        scores.sparkSession,
        f"{output}/weekly_accuracy",
        key=week_key,
        partition_by="week_start",
    )

    def process_batch(new_scores: DataFrame, batch_id: int) -> None:
        labeled_scores = skew_safe_join(
            new_scores,
            labels.select(id_column, "label").dropna(),
            [id_column],
            ["score_id"],
            "inner",
        )
        counts = labeled_scores.selectExpr(
            *week_key, "1L AS pairs", "bigint(predicted = label) AS correct"
        )
        if table.exists():
            existing_rows = table.read_partitions_of(new_scores)
            affected_rows = existing_rows.join(
                new_scores.select(week_key).distinct(), week_key, "left_semi"
            )
            counts = counts.unionByName(affected_rows.drop("accuracy"))
        weekly_counts = counts.groupBy(week_key).agg(
            F.sum("pairs").alias("pairs"), F.sum("correct").alias("correct")
        )
        table.upsert(
            weekly_counts.withColumn("accuracy", expr("correct / pairs")),
            {LAST_BATCH: batch_id},
        )

    eval_scores = scores.where("context = 'eval' AND predicted IS NOT NULL").select(
        "score_id",
        "model_id",
        id_column,
        "predicted",
        week_start("scored_at").alias("week_start"),
    )
    return run_on_first_deliveries(
        eval_scores, "score_id", process_batch, table, interval
    )
