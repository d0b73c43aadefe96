"""Queries over the metric points logged by runs, most of which are logged more than once."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, regexp_replace, struct, when

from modelyard.functions.numeric import finite_or_null, is_finite
from modelyard.operators.joins import skew_safe_join
from modelyard.operators.ordering import (
    max_row_per_group,
    running_min,
    running_sum,
    with_running_aggregates,
)
from modelyard.operators.regression import LOGGED_NAMES

# A metric's latest point is the maximum in this ordering; Spark sorts NaN above infinity.
POINT_ORDER = ("step", "logged_at", "metric_value")
# Number of steps without a lower loss before early stopping triggers.
PATIENCE = 10


def latest_metrics(points: DataFrame) -> DataFrame:
    """Return the latest point and the number of distinct ``points`` per run and metric."""
    return (
        points.select("run_id", "metric", *POINT_ORDER)
        .distinct()
        .groupBy("run_id", "metric")
        .agg(F.max(struct(*POINT_ORDER)).alias("current"), count("*").alias("points"))
        .select("run_id", "metric", "current.*", "points")
    )


def latest_metrics_with_min_max(points: DataFrame) -> DataFrame:
    """Return the latest point and the min and max finite values per run and metric. Supports streaming."""
    finite_value = finite_or_null("metric_value")
    return (
        points.groupBy("run_id", "metric")
        .agg(
            F.max(struct(*POINT_ORDER)).alias("current"),
            F.min(finite_value).alias("lowest_value"),
            F.max(finite_value).alias("highest_value"),
        )
        .select("run_id", "metric", "current.*", "lowest_value", "highest_value")
    )


def pivot_latest_metrics(points: DataFrame, metrics: Mapping[str, str]) -> DataFrame:
    """Pivot the latest values of ``metrics`` (``{column: metric}``) to one row per run that logged any of them.

    A column is null if the metric is missing or its latest value is not finite.
    """
    point = struct(*POINT_ORDER)
    metric = col("metric")
    latest_values = {
        name: F.max(when(metric == metric_name, point))["metric_value"]
        for name, metric_name in metrics.items()
    }
    runs = points.where(metric.isin(*metrics.values())).groupBy("run_id")
    return runs.agg(
        *[finite_or_null(value).alias(name) for name, value in latest_values.items()]
    )


def recorded_baselines(models: DataFrame, points: DataFrame) -> DataFrame:
    """Return the latest finite ``rmse``, ``r2`` and ``mae`` each model's run logged in training or retraining."""
    metric_names = [
        prefix + name
        for prefix in ("initial_", "new_")
        for name in LOGGED_NAMES.values()
    ]
    finite_points = points.where(
        col("metric").isin(metric_names) & is_finite("metric_value")
    )
    unprefixed_points = finite_points.withColumn(
        "metric", regexp_replace("metric", "^(initial|new)_", "")
    )
    baselines = pivot_latest_metrics(unprefixed_points, LOGGED_NAMES)
    return skew_safe_join(
        models.select("model_id", "run_id"),
        baselines,
        ["run_id"],
        ["model_id"],
        "inner",
    ).drop("run_id")


def early_stopping(
    points: DataFrame, metric: str = "val_loss", patience: int = PATIENCE
) -> DataFrame:
    """Apply early stopping to each run's loss curve, returning the stop step and the best step up to it.

    A step is an improvement if its loss is lower than all previous losses. Training stops after
    ``patience`` consecutive steps without improvement.
    """
    loss_curves = max_row_per_group(
        points.where(col("metric") == metric),
        ["run_id", "step"],
        ["logged_at", "metric_value"],
    )
    numbered_df = with_running_aggregates(
        loss_curves,
        ["run_id"],
        ["step"],
        earlier=running_sum(lit(1)),
        best=running_min("metric_value"),
    )
    steps = numbered_df.selectExpr(
        "run_id",
        "step",
        "metric_value",
        "earlier + 1 AS n",
        "metric_value < least(best, double('inf')) AS gains",
    )
    # Stopping depends only on the last `patience` steps. Evaluate blocks of that size, each together
    # with the previous block, so that no task has to hold an entire curve.
    blocks = (
        steps.withColumn(
            "block", expr(f"explode(array(n DIV {patience}, n DIV {patience} + 1))")
        )
        .groupBy("run_id", "block")
        .agg(
            expr(
                "sort_array(collect_list(struct(n, step, gains, metric_value))) AS steps"
            )
        )
    )
    stop_condition = f"""
        s.n DIV {patience} = block AND s.n >= {patience}
        AND NOT exists(gains, g -> g.n > s.n - {patience} AND g.n <= s.n)"""
    block_summaries = (
        blocks.selectExpr("*", "filter(steps, s -> s.gains) AS gains")
        .selectExpr("*", f"get(filter(steps, s -> {stop_condition}), 0) AS stop")
        .selectExpr(
            "*", "array_max(filter(gains, g -> stop IS NULL OR g.n < stop.n)) AS best"
        )
    )
    runs = block_summaries.groupBy("run_id").agg(
        expr("count(stop) > 0 AS stopped_early"),
        expr("coalesce(min(stop.step), max(array_max(steps.step))) AS stop_step"),
        expr("IF(count(stop) > 0, min_by(best, stop.step), max(best)) AS best"),
    )
    return runs.selectExpr(
        "* EXCEPT (best)", "best.step AS best_step", "best.metric_value AS best_loss"
    )
