"""DuckDB reference SQL for the run-history queries."""

NEWEST_FIRST = "start_time DESC NULLS LAST, run_id"

CURRENT_POINTS_CTE = """
current_points AS (
    SELECT run_id, metric, step, logged_at, metric_value FROM run_metrics
    QUALIFY row_number() OVER (
        PARTITION BY run_id, metric ORDER BY step DESC, logged_at DESC, metric_value DESC) = 1)"""


def finite_metric_subquery(metric: str, alias: str) -> str:
    """Build a subquery selecting the runs whose latest value of ``metric`` is finite."""
    return f"""(SELECT run_id, metric_value AS {alias} FROM current_points
                WHERE metric = '{metric}' AND isfinite(metric_value))"""


def _last_entry(entries: str, key: str) -> str:
    return f"list_filter({entries}, lambda e: e.key = '{key}')[-1].value"


_NAMED_RUNS_CTE = f"""
named AS (
    SELECT r.*, experiment_name, {_last_entry("tags", "run_name")} AS run_name,
           starts_with(run_name, experiment_name) AND contains(run_name, ' v') AS in_scheme,
           regexp_replace(string_split(run_name, ' v')[-1], '^ +| +$', '', 'g') AS suffix,
           CASE WHEN in_scheme AND regexp_full_match(suffix, '[+-]?[0-9]{{1,18}}') THEN suffix::BIGINT END AS version_no
    FROM training_runs r JOIN experiments USING (experiment_id)),
listed AS (
    SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY {NEWEST_FIRST}) AS place
    FROM named WHERE lifecycle_stage = 'active')"""

LIST_RUNS = f"""
WITH {_NAMED_RUNS_CTE}
SELECT run_id, experiment_id, experiment_name, coalesce(run_name, '[Unnamed]') AS run_name, start_time, place
FROM listed"""

PARSE_RUN_VERSIONS = f"WITH {_NAMED_RUNS_CTE} SELECT run_id, experiment_id, run_name, version_no FROM named WHERE in_scheme"

NEXT_RUN_VERSION = f"""
WITH {_NAMED_RUNS_CTE}
SELECT experiment_id, 1 + greatest(0, max(version_no) FILTER (WHERE place <= 100)) AS next_version,
       e.experiment_name || ' v' || next_version AS next_run_name, 1 + greatest(0, max(version_no)) AS next_version_all
FROM experiments e LEFT JOIN listed USING (experiment_id) GROUP BY experiment_id, e.experiment_name"""

VERSION_COLLISIONS = f"""
WITH {_NAMED_RUNS_CTE}
SELECT experiment_id, version_no, count(*) AS run_count, list(run_id ORDER BY start_time NULLS LAST, run_id) AS run_ids
FROM listed WHERE version_no IS NOT NULL GROUP BY experiment_id, version_no HAVING count(*) > 1"""

RECENT_RUNS = f"""
WITH {CURRENT_POINTS_CTE}
SELECT experiment_id, (row_number() OVER (PARTITION BY experiment_id ORDER BY {NEWEST_FIRST}))::INT AS place,
       run_id, status, start_time, coalesce(logged, []) AS metric_names, accuracy
FROM training_runs
LEFT JOIN (SELECT run_id, list(metric ORDER BY metric) AS logged FROM current_points GROUP BY run_id) USING (run_id)
LEFT JOIN {finite_metric_subquery("accuracy", "accuracy")} USING (run_id)
WHERE lifecycle_stage = 'active' QUALIFY place <= 100"""

LATEST_METRICS = f"""
WITH {CURRENT_POINTS_CTE}
SELECT * FROM current_points
JOIN (SELECT run_id, metric, count(DISTINCT (step, logged_at, metric_value)) AS points FROM run_metrics GROUP BY ALL)
USING (run_id, metric)"""

BEST_ITERATION = """
WITH curve AS (
    SELECT run_id, step, metric_value AS loss FROM run_metrics WHERE metric = 'val_loss'
    QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY logged_at DESC, metric_value DESC) = 1),
judged AS (
    SELECT *, loss < least('inf'::DOUBLE, min(loss) OVER (
        PARTITION BY run_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS gains
    FROM curve),
waited AS (
    SELECT *, count(*) FILTER (WHERE NOT gains) OVER (PARTITION BY run_id ORDER BY step ROWS 9 PRECEDING) = 10 AS stops
    FROM judged),
ended AS (
    SELECT run_id, bool_or(stops) AS stopped_early, coalesce(min(step) FILTER (WHERE stops), max(step)) AS stop_step
    FROM waited GROUP BY run_id)
SELECT run_id, stopped_early, stop_step, max(step) FILTER (WHERE gains AND step <= stop_step) AS best_step,
       min(loss) FILTER (WHERE gains AND step <= stop_step) AS best_loss
FROM ended JOIN judged USING (run_id) GROUP BY run_id, stopped_early, stop_step"""

_RUNS_WITH_ACCURACY_CTE = f"""
rated AS (
    SELECT * FROM training_runs JOIN {finite_metric_subquery("accuracy", "accuracy")} USING (run_id)
    WHERE lifecycle_stage = 'active' AND status = 3)"""

RUN_LEADERBOARD = f"""
WITH {CURRENT_POINTS_CTE}, {_RUNS_WITH_ACCURACY_CTE}
SELECT experiment_id,
       (row_number() OVER (PARTITION BY experiment_id ORDER BY accuracy DESC, {NEWEST_FIRST}))::INT AS place,
       run_id, {_last_entry("tags", "run_name")} AS run_name, {_last_entry("params", "n_estimators")} AS n_estimators,
       accuracy, f1_score, training_accuracy
FROM rated LEFT JOIN {finite_metric_subquery("f1_score", "f1_score")} USING (run_id)
LEFT JOIN {finite_metric_subquery("training_accuracy_score", "training_accuracy")} USING (run_id)
QUALIFY place <= 10"""

PARAM_EFFECTS = f"""
WITH {CURRENT_POINTS_CTE}, {_RUNS_WITH_ACCURACY_CTE},
chosen AS (
    SELECT experiment_id, accuracy, entry.key AS param_key, entry.value AS param_value
    FROM (SELECT *, unnest(params) AS entry, generate_subscripts(params, 1) AS n FROM rated)
    QUALIFY n = max(n) OVER (PARTITION BY run_id, entry.key))
SELECT experiment_id, param_key, param_value, count(*) AS run_count, avg(accuracy) AS mean_accuracy,
       max(accuracy) AS best_accuracy
FROM chosen WHERE param_key IS NOT NULL AND param_value IS NOT NULL GROUP BY ALL"""

RETRAIN_OUTCOMES = f"""
WITH {CURRENT_POINTS_CTE},
active AS (SELECT * FROM training_runs WHERE lifecycle_stage = 'active'),
nested AS (
    SELECT parent_run_id AS checked_by, new_rmse FROM active JOIN {finite_metric_subquery("new_rmse", "new_rmse")} USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY parent_run_id ORDER BY {NEWEST_FIRST}) = 1)
SELECT meter_id, count(*) AS checks, count(new_rmse) AS retrained,
       count(*) FILTER (WHERE new_rmse > initial_rmse) AS worse,
       avg(initial_rmse) FILTER (WHERE new_rmse IS NOT NULL) AS mean_initial_rmse, avg(new_rmse) AS mean_new_rmse
FROM active JOIN {finite_metric_subquery("initial_rmse", "initial_rmse")} USING (run_id) LEFT JOIN nested ON checked_by = run_id
WHERE meter_id IS NOT NULL GROUP BY meter_id"""

UPDATE_BASELINES = f"""
WITH {CURRENT_POINTS_CTE},
newest AS (
    SELECT *, count(*) OVER (PARTITION BY meter_id) AS n
    FROM training_runs JOIN {finite_metric_subquery("new_rmse", "rmse")} USING (run_id)
    JOIN {finite_metric_subquery("new_r2_score", "r2")} USING (run_id) JOIN {finite_metric_subquery("new_mae", "mae")} USING (run_id)
    WHERE lifecycle_stage = 'active' AND status = 3
    QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY {NEWEST_FIRST}) = 1)
SELECT meter_id, coalesce(rmse, 0.5) AS rmse, coalesce(r2, 0.8) AS r2, coalesce(mae, 0.3) AS mae,
       run_id AS source_run_id, coalesce(n, 0) AS retrainings
FROM (SELECT DISTINCT meter_id FROM training_runs WHERE meter_id IS NOT NULL) LEFT JOIN newest USING (meter_id)"""

RUN_ANCESTRY = """
WITH RECURSIVE paths AS (
    SELECT run_id, [run_id] AS path FROM training_runs r
    WHERE NOT EXISTS (SELECT 1 FROM training_runs p WHERE p.run_id = r.parent_run_id)
    UNION ALL
    SELECT r.run_id, list_append(path, r.run_id) FROM training_runs r JOIN paths ON r.parent_run_id = paths.run_id),
below AS (SELECT run_id, count(*) - 1 AS descendants FROM (SELECT unnest(path) AS run_id FROM paths) GROUP BY run_id)
SELECT run_id, path[1] AS root_run_id, (len(path) - 1)::INT AS depth, descendants
FROM training_runs LEFT JOIN paths USING (run_id) LEFT JOIN below USING (run_id)"""
