"""DuckDB SQL for the expected final results of the streaming queries."""

from modelyard.plans.classifiers_sql import SCORE_CTES
from modelyard.plans.forecasting_sql import DEGRADED, REGRESSION_METRICS
from modelyard.plans.history_sql import CURRENT_POINTS_CTE
from modelyard.plans.series_sql import PREPARE_SERIES, RESAMPLE_HOURLY
from modelyard.plans.serving_sql import RECORD_PREDICTIONS_CTES

STREAM_RESAMPLE_HOURLY = RESAMPLE_HOURLY

STREAM_PREPARE_SERIES = PREPARE_SERIES

STREAM_DEGRADATION_MONITOR = (
    f"SELECT *, {DEGRADED} AS degraded FROM ({REGRESSION_METRICS})"
)

STREAM_SCORE_REQUESTS = (
    f"WITH RECURSIVE {RECORD_PREDICTIONS_CTES} SELECT * FROM predicted"
)

STREAM_LATEST_METRICS = f"""
WITH {CURRENT_POINTS_CTE}
SELECT * FROM current_points
LEFT JOIN (SELECT run_id, metric, min(metric_value) AS lowest_value, max(metric_value) AS highest_value
           FROM run_metrics WHERE isfinite(metric_value) GROUP BY ALL) USING (run_id, metric)"""

STREAM_CLASS_ACCURACY = f"""
WITH {SCORE_CTES}
SELECT model_id, date_trunc('week', scored_at)::DATE AS week_start, count(*) AS pairs,
       count(*) FILTER (WHERE label = predicted) AS correct, avg((label = predicted)::INT) AS accuracy
FROM paired WHERE context = 'eval' GROUP BY ALL"""
