"""Tests for regression metrics, degradation and the evaluation of logged forecasts."""

import math

import numpy as np
import pytest

from modelyard.operators import forecast_errors
from modelyard.sources.schemas import FORECAST_LOG
from tests.readings import LAYOUT, SCHEMA, add_reading_ids
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    at,
    make_table,
    collect_sorted_tuples,
)

PAIRS_SCHEMA = "meter_id bigint, model_id string, hour_start timestamp_ntz, target double, prediction double"
SCORES_SCHEMA = "name string, rmse double, r2 double, mae double"


def test_joins_latest_finite_forecast_to_mean_of_finite_readings(spark):
    forecast_specs = [
        (1, 5.0, 0),
        (3, 7.0, 1),
        (3, 7.0, 1),
        (2, 6.0, 1),
        (4, NAN, 2),
        (5, None, 2),
    ]
    forecasts = [
        (forecast_id, 1, "m", at(2), value, at(hour))
        for forecast_id, value, hour in forecast_specs
    ]
    forecasts.append((6, 1, "m", at(5), 1.0, at(4)))
    points = [(2, 1.0), (2.5, 3.0), (2.6, INF), (2.7, NAN), (3, 9.0), (5, None)]
    readings = make_table(
        spark,
        SCHEMA,
        add_reading_ids((1, at(hour), value, None) for hour, value in points),
    )
    pairs = forecast_errors.join_forecasts_to_actuals(
        make_table(spark, FORECAST_LOG, forecasts), readings, LAYOUT
    )
    assert collect_sorted_tuples(pairs, "hour_start", "target", "prediction") == [
        (at(2), 2.0, 7.0)
    ]


def test_rolling_metrics_use_calendar_days_and_are_numerically_stable(spark):
    offset = 1e9
    rows = [
        (1, "m", at(24 * day), offset + day, offset + day + 1) for day in (0, 6, 7, 20)
    ]
    weekly_metrics = forecast_errors.rolling_metrics(
        make_table(spark, PAIRS_SCHEMA, rows), ["model_id"]
    )
    expected = [(0, 1, None), (6, 2, 1 - 2 / 18), (7, 2, -3.0), (20, 1, None)]
    assert_same_rows(
        weekly_metrics.select("target_day", "pairs", "r2"),
        [(at(24 * d).date(), *rest) for d, *rest in expected],
    )


def test_models_are_compared_on_shared_hours_only(spark):
    errors = {"a": {0: 1, 1: 1, 2: 9}, "b": {0: 2, 1: 2}, "c": {1: 2}, "d": {7: 0}}
    rows = [
        (1, model, at(hour), 0.0, float(error))
        for model, hourly_errors in errors.items()
        for hour, error in hourly_errors.items()
    ]
    comparison = forecast_errors.compare_models(
        make_table(spark, PAIRS_SCHEMA, rows), ["meter_id"]
    )
    assert collect_sorted_tuples(
        comparison,
        "model_a",
        "model_b",
        "shared_hours",
        "rmse_a",
        "rmse_b",
        "better_model",
    ) == [
        ("a", "b", 2, 1.0, 2.0, "a"),
        ("a", "c", 1, 1.0, 2.0, "a"),
        ("b", "c", 1, 2.0, 2.0, None),
    ]


@pytest.mark.parametrize("count", [1, 7, 300_000])
def test_error_quantiles_are_within_half_a_percent_in_rank(spark, count):
    permuted_rank_expr = f"double(id * 7919 % {count} + 1) AS target"
    pairs = spark.range(count, numPartitions=16).selectExpr(
        permuted_rank_expr, "0D AS prediction"
    )
    result = forecast_errors.error_quantiles(pairs, []).first()
    assert (result.pairs, result.max_error) == (count, count)
    for quantile, rank in ((0.5, result.p50), (0.9, result.p90), (0.99, result.p99)):
        assert (
            np.floor((quantile - 0.005) * count)
            <= rank
            <= np.ceil((quantile + 0.005) * count)
        )
