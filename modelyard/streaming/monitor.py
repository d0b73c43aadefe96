"""Streaming model monitoring that matches forecasts to readings and maintains error metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from modelyard.functions.numeric import is_finite
from modelyard.functions.times import hour_start, week_start
from modelyard.operators.regression import (
    BASELINE,
    TOLERANCE,
    Scores,
    error_totals,
    is_degraded,
    merge_totals,
    metrics_from_totals,
)
from modelyard.operators.series import SeriesLayout
from modelyard.runtime.scratch import materialize
from modelyard.runtime.sizing import fits_broadcast
from modelyard.storage.table import WEEK, Table, partition_by_week
from modelyard.streaming.sinks import append_once, run_stream


def monitor_degradation(
    forecasts: DataFrame,
    readings: DataFrame,
    layout: SeriesLayout,
    output: str,
    baseline: Scores = BASELINE,
    tolerance: Scores = TOLERANCE,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each model's metrics and ``degraded`` flag in ``<output>/model_status``.

    A stream-stream join cannot update a target/prediction pair when a late reading or reissued forecast arrives.
    Instead, each micro-batch of both streams is stored as hourly partial aggregates. Pairs are recomputed
    only for the affected days, and a model's status is aggregated from its daily totals.
    Weekly partitions before the first day of the affected models are pruned.
    """
    (forecasts, _), (readings, layout) = layout.keyed(forecasts), layout.keyed(readings)
    spark = readings.sparkSession
    keys = list(layout.keys)
    day_key = [*keys, "day"]
    model_key = [*keys, "model_id"]
    partials_table = Table(
        spark,
        f"{output}/hourly_parts",
        key=day_key,
        partition_by=partition_by_week("day"),
    )
    daily_errors_table = Table(
        spark,
        f"{output}/daily_errors",
        key=day_key,
        partition_by=partition_by_week("day"),
    )
    status_table = Table(spark, f"{output}/model_status", key=model_key)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        new_partials = materialize(
            _aggregate_by_hour(events, keys).selectExpr("*", "date(hour_start) AS day")
        )
        append_once(partials_table, new_partials, batch_id)
        pairs = _build_pairs_for_affected_days(
            partials_table.read_partitions_of(new_partials),
            new_partials.select(day_key).distinct(),
        )
        daily_totals = materialize(error_totals(pairs, [*day_key, "model_id"]))
        daily_errors_table.upsert(daily_totals)

        start_days = daily_totals.selectExpr(*model_key, "day AS first_day")
        if status_table.exists():
            start_days = start_days.union(
                status_table.read()
                .join(start_days, model_key, "left_semi")
                .select(start_days.columns)
            )
        affected_models = materialize(
            start_days.groupBy(model_key).agg(F.min("first_day").alias("first_day"))
        )
        first_week = affected_models.agg(week_start(F.min("first_day"))).first()[0]
        history = (
            daily_errors_table.scan()
            .where(col(WEEK) >= first_week)
            .join(affected_models, model_key)
        )
        status_key = affected_models.columns
        metrics = metrics_from_totals(merge_totals(history, status_key), status_key)
        status_table.upsert(
            metrics.withColumn("degraded", is_degraded(baseline, tolerance))
        )

    return run_stream(
        _union_event_streams(forecasts, readings, layout),
        process_batch,
        status_table,
        interval,
    ).drop("first_day")


def _union_event_streams(
    forecasts: DataFrame, readings: DataFrame, layout: SeriesLayout
) -> DataFrame:
    """Union both streams: readings set ``total`` and ``readings``; forecasts set ``model_id`` and ``forecast``."""
    measure = layout.measures[0]
    forecast_struct = struct("issued_at", "forecast_id", "predicted")
    reading_events = readings.where(is_finite(measure)).select(
        *layout.keys,
        hour_start(layout.time).alias("hour_start"),
        col(measure).alias("total"),
        expr("1L AS readings"),
    )
    forecast_events = forecasts.where(is_finite("predicted")).select(
        *layout.keys,
        hour_start("target_hour").alias("hour_start"),
        "model_id",
        forecast_struct.alias("forecast"),
    )
    return reading_events.unionByName(forecast_events, allowMissingColumns=True)


def _aggregate_by_hour(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate events or partial aggregates by key and hour into one row for the readings and one per model."""
    agg_exprs = (
        "sum(total) AS total",
        "sum(readings) AS readings",
        "max(forecast) AS forecast",
    )
    return events.groupBy(*keys, "hour_start", "model_id").agg(*map(expr, agg_exprs))


def _build_pairs_for_affected_days(
    partials: DataFrame, affected_days: DataFrame
) -> DataFrame:
    """Return the target/prediction pairs for the ``affected_days`` of each series.

    Merging partial aggregates, pairing and summing errors are all local to a series and day, so they share one shuffle.
    """
    day_key = affected_days.columns

    def build_pairs(df: DataFrame) -> DataFrame:
        return _pair_targets_with_predictions(
            _aggregate_by_hour(df.repartition(*day_key), day_key), day_key
        )

    if fits_broadcast(affected_days):
        return build_pairs(partials.join(affected_days, day_key, "left_semi"))
    # A sort-merge join only preserves ordering on its join keys, so joining before pairing would add a second sort.
    return build_pairs(partials).join(affected_days, day_key, "left_semi")


def _pair_targets_with_predictions(
    hourly_aggregates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    actual = expr("max(total / readings)").over(Window.partitionBy(*keys, "hour_start"))
    pairs = hourly_aggregates.withColumns(
        {"target": actual, "prediction": col("forecast.predicted")}
    )
    return pairs.where("target IS NOT NULL AND prediction IS NOT NULL")
