"""DuckDB reference SQL for the deterministic forecasting queries."""

from modelyard.plans.series_sql import (
    HAS_INFINITE_FEATURES,
    FRAME_CTES,
    SPLIT_CTES,
    time_split,
)

_RMSE = "sqrt(avg((target - prediction) ^ 2))"
_MAE = "avg(abs(target - prediction))"
_METRICS = f"""
    {_RMSE} AS rmse,
    CASE WHEN count(*) < 2 THEN NULL
         WHEN min(target) = max(target) THEN bool_and(target = prediction)::DOUBLE
         ELSE 1 - avg((target - prediction) ^ 2) / var_pop(target) END AS r2,
    {_MAE} AS mae"""
DEGRADED = "coalesce(rmse > 0.6 OR r2 < 0.75 OR mae > 0.35, false)"

_SLOPE = "CASE WHEN min(var1_lag1) = max(var1_lag1) THEN 0 ELSE regr_slope(target, var1_lag1) END"
_LINEAR_COEFFICIENTS = (
    f"avg(target) - {_SLOPE} * avg(var1_lag1) AS intercept, {_SLOPE} AS slope"
)

_PAIRS_CTE = """
paired AS (
    SELECT meter_id, model_id, target_hour, predicted AS prediction, target
    FROM (SELECT * FROM forecast_log WHERE isfinite(predicted)
          QUALIFY row_number() OVER (
              PARTITION BY meter_id, model_id, target_hour ORDER BY issued_at DESC, forecast_id DESC) = 1)
    JOIN (SELECT meter_id, date_trunc('hour', dt) AS target_hour, avg(m1) AS target
          FROM meter_readings WHERE isfinite(m1) GROUP BY ALL) USING (meter_id, target_hour))"""

REGRESSION_METRICS = f"""
WITH {_PAIRS_CTE} SELECT meter_id, model_id, count(*) AS pairs, {_METRICS} FROM paired GROUP BY meter_id, model_id"""


def _recorded(metric: str, default: float) -> str:
    return f"""coalesce((
        SELECT metric_value FROM run_metrics p JOIN logged_models m USING (run_id)
        WHERE m.model_id = scores.model_id AND metric IN ('initial_{metric}', 'new_{metric}') AND isfinite(metric_value)
        ORDER BY step DESC, logged_at DESC, metric_value DESC LIMIT 1), {default})"""


DEGRADATION_CHECK = f"""
SELECT *, coalesce(rmse > baseline_rmse + 0.1 OR r2 < baseline_r2 - 0.05
                   OR mae > baseline_mae + 0.05, false) AS degraded
FROM (SELECT * EXCLUDE (pairs), {_recorded("rmse", 0.5)} AS baseline_rmse,
             {_recorded("r2_score", 0.8)} AS baseline_r2, {_recorded("mae", 0.3)} AS baseline_mae
      FROM ({REGRESSION_METRICS}) scores)"""

PERSISTENCE_DEGRADATION = f"""
WITH {SPLIT_CTES}
SELECT *, {DEGRADED} AS degraded
FROM (SELECT meter_id, count(*) AS test_rows, {_METRICS}
      FROM (SELECT *, var1_lag1 AS prediction FROM split_frame WHERE split = 'test') GROUP BY meter_id)"""

ROLLING_FORECAST_ERROR = f"""
WITH {_PAIRS_CTE}
SELECT *, {DEGRADED} AS degraded
FROM (SELECT meter_id, model_id, target_day, count(*) AS pairs, {_METRICS}
      FROM (SELECT DISTINCT meter_id, model_id, target_hour::DATE AS target_day FROM paired)
      JOIN paired USING (meter_id, model_id)
      WHERE target_hour::DATE BETWEEN target_day - 6 AND target_day
      GROUP BY meter_id, model_id, target_day)"""

COMPARE_FORECAST_MODELS = f"""
WITH {_PAIRS_CTE}
SELECT meter_id, a.model_id AS model_a, b.model_id AS model_b, count(*) AS shared_hours,
       sqrt(avg((a.target - a.prediction) ^ 2)) AS rmse_a, sqrt(avg((b.target - b.prediction) ^ 2)) AS rmse_b,
       avg(abs(a.target - a.prediction)) AS mae_a, avg(abs(b.target - b.prediction)) AS mae_b,
       CASE WHEN abs(rmse_a - rmse_b) < 1e-9 THEN NULL
            WHEN rmse_a < rmse_b THEN model_a ELSE model_b END AS better_model
FROM paired a JOIN paired b USING (meter_id, target_hour)
WHERE a.model_id < b.model_id GROUP BY meter_id, a.model_id, b.model_id"""

FORECAST_PER_SERIES = f"""
WITH {SPLIT_CTES}
SELECT meter_id, hour_start, intercept, slope, target, intercept + slope * var1_lag1 AS prediction
FROM split_frame
JOIN (SELECT meter_id, {_LINEAR_COEFFICIENTS} FROM split_frame WHERE split = 'train' GROUP BY meter_id) USING (meter_id)
WHERE split = 'test'"""

TRAINING_LENGTH_SEARCH = f"""
WITH {SPLIT_CTES},
fitted AS (
    SELECT meter_id, train_days, count(*) AS rows_used, {_LINEAR_COEFFICIENTS}
    FROM (SELECT *, unnest([2, 7, 30, 100, 500]) AS train_days FROM split_frame WHERE split = 'train')
    WHERE train_rows - row_no < 24 * train_days GROUP BY meter_id, train_days)
SELECT meter_id, train_days, rows_used, {_RMSE} AS rmse, {_MAE} AS mae
FROM (SELECT *, intercept + slope * var1_lag1 AS prediction FROM split_frame JOIN fitted USING (meter_id))
WHERE split = 'test' GROUP BY meter_id, train_days, rows_used"""

RECURSIVE_FORECAST = f"""
WITH RECURSIVE {SPLIT_CTES},
steps AS (
    SELECT meter_id, {_LINEAR_COEFFICIENTS}, 0 AS horizon, max(hour_start) AS last_hour, arg_max(target, hour_start) AS prediction
    FROM finite_frame GROUP BY meter_id
    UNION ALL
    SELECT meter_id, intercept, slope, horizon + 1, last_hour + INTERVAL 1 HOUR, intercept + slope * prediction
    FROM steps WHERE horizon < 24)
SELECT meter_id, horizon, last_hour AS hour_start, prediction FROM steps WHERE horizon > 0"""

EVALUATE_AND_RETRAIN = f"""
WITH {FRAME_CTES},
usable AS (
    SELECT * FROM ({time_split("frame")})
    WHERE train_rows > 0 AND meter_id NOT IN (SELECT meter_id FROM frame WHERE {HAS_INFINITE_FEATURES} OR isinf(target))),
issued AS (
    SELECT meter_id, target_hour AS hour_start, predicted AS prediction FROM forecast_log WHERE isfinite(predicted)
    QUALIFY row_number() OVER (PARTITION BY meter_id, target_hour ORDER BY issued_at DESC, forecast_id DESC) = 1),
checked AS (
    SELECT *, {DEGRADED} AS retrained
    FROM (SELECT meter_id, {_METRICS} FROM usable JOIN issued USING (meter_id, hour_start)
          WHERE split = 'test' GROUP BY meter_id)),
refitted AS (
    SELECT meter_id, {_METRICS}
    FROM (SELECT *, intercept + slope * var1_lag1 AS prediction FROM usable
          JOIN (SELECT meter_id, {_LINEAR_COEFFICIENTS} FROM usable WHERE split = 'train' GROUP BY meter_id) USING (meter_id))
    WHERE split = 'test' GROUP BY meter_id)
SELECT checked.*, if(retrained, refitted.rmse, 0.5) AS baseline_rmse, if(retrained, refitted.r2, 0.8) AS baseline_r2,
       if(retrained, refitted.mae, 0.3) AS baseline_mae
FROM checked JOIN refitted USING (meter_id)"""
