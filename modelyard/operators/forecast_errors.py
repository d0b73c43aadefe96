"""Evaluate forecasts from deployed models against actuals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    avg,
    col,
    collect_list,
    count,
    expr,
    percentile_approx,
    unix_date,
)

from modelyard.functions.numeric import is_finite
from modelyard.functions.times import hour_start
from modelyard.operators.ordering import max_row_per_group
from modelyard.operators.regression import (
    error_totals,
    merge_totals,
    metrics_from_totals,
)
from modelyard.operators.series import SeriesLayout

# Two models are tied if their RMSE differs by less than this.
RMSE_TIE_TOLERANCE = 1e-9
# Quantile rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 1_000


def latest_forecasts(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently issued finite ``prediction`` per ``keys`` and ``hour_start``."""
    finite_df = forecasts.where(is_finite("predicted")).select(
        *keys,
        hour_start("target_hour").alias("hour_start"),
        "issued_at",
        "forecast_id",
        "predicted",
    )
    latest_df = max_row_per_group(
        finite_df, [*keys, "hour_start"], ["issued_at", "forecast_id"], ["predicted"]
    )
    return latest_df.select(*keys, "hour_start", col("predicted").alias("prediction"))


def hourly_actuals(readings: DataFrame, layout: SeriesLayout) -> DataFrame:
    """Return the hourly mean of the forecast measure's finite values as ``target``. Gaps are not filled."""
    measure = layout.measures[0]
    by_hour = readings.where(is_finite(measure)).groupBy(
        *layout.keys, hour_start(layout.time).alias("hour_start")
    )
    return by_hour.agg(avg(measure).alias("target"))


def join_forecasts_to_actuals(
    forecasts: DataFrame, readings: DataFrame, layout: SeriesLayout
) -> DataFrame:
    """Join each model's latest forecasts to the hourly actuals.

    Both sides are aggregated by hour first, so a high-volume series does not skew the join.
    """
    latest_df = latest_forecasts(forecasts, [*layout.keys, "model_id"])
    return latest_df.join(
        hourly_actuals(readings, layout), [*layout.keys, "hour_start"]
    )


def rolling_metrics(
    scored_df: DataFrame, keys: Sequence[str], window_days: int = 7
) -> DataFrame:
    """Compute metrics for each ``target_day`` with data, over the ``window_days`` calendar days ending on it."""
    daily_totals = error_totals(
        scored_df, [*keys, col("hour_start").cast("date").alias("target_day")]
    )
    trailing_window = (
        Window.partitionBy(*keys)
        .orderBy(unix_date("target_day"))
        .rangeBetween(1 - window_days, 0)
    )
    return metrics_from_totals(
        merge_totals(daily_totals, [*keys, "target_day"], trailing_window),
        [*keys, "target_day"],
    )


def compare_models(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare the models of each series pairwise, on the hours that both have forecast.

    To avoid a self-join of individual forecasts, errors are first aggregated per ``line_up``
    (the set of models that forecast an hour), and only those totals are joined.
    """
    model_ids = array_sort(
        collect_list("model_id").over(Window.partitionBy(*keys, "hour_start"))
    )
    totals = error_totals(
        scored_df.withColumn("line_up", model_ids), [*keys, "line_up", "model_id"]
    )

    def alias_totals(suffix: str) -> DataFrame:
        aliases = [
            f"{name}_{suffix}" for name in ("model", "hours", "squared", "absolute")
        ]
        selected_df = totals.select(
            *keys, "line_up", "model_id", "pairs", "squared_error", "absolute_error"
        )
        return selected_df.toDF(*keys, "line_up", *aliases)

    metric_exprs = (
        "sum(least(hours_a, hours_b)) AS shared_hours",
        "sqrt(sum(squared_a) / sum(hours_a)) AS rmse_a",
        "sqrt(sum(squared_b) / sum(hours_b)) AS rmse_b",
        "sum(absolute_a) / sum(hours_a) AS mae_a",
        "sum(absolute_b) / sum(hours_b) AS mae_b",
    )
    better_model_sql = f"IF(abs(rmse_a - rmse_b) < {RMSE_TIE_TOLERANCE}, NULL, IF(rmse_a < rmse_b, model_a, model_b))"
    return (
        alias_totals("a")
        .join(alias_totals("b"), [*keys, "line_up"])
        .where("model_a < model_b")
        .groupBy(*keys, "model_a", "model_b")
        .agg(*map(expr, metric_exprs))
        .withColumn("better_model", expr(better_model_sql))
    )


def error_quantiles(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the exact maximum of the absolute error."""
    abs_error = expr("abs(target - prediction)")
    error_stats = scored_df.groupBy(*keys).agg(
        count("*").alias("pairs"),
        percentile_approx(abs_error, [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
        F.max(abs_error).alias("max_error"),
    )
    quantile_cols = [
        col("quantiles")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))
    ]
    return error_stats.select(*keys, "pairs", *quantile_cols, "max_error")
