"""DuckDB SQL equivalents of the registry queries."""

from modelyard.plans.history_sql import CURRENT_POINTS_CTE, finite_metric_subquery

_TRANSITIONS_CTE = """
transitions AS (
    SELECT DISTINCT registered_name, v.version_no, request_id, requested_at, spelled
    FROM tracking_requests t
    JOIN model_versions v ON target_name = registered_name AND t.version_no = v.version_no
    JOIN (SELECT unnest(['None', 'Staging', 'Production', 'Archived']) AS spelled) ON lower(spelled) = lower(t.stage)
    WHERE kind = 'transition')"""

SEARCH_MODEL_VERSIONS = """
SELECT v.*, artifact_location FROM model_versions v LEFT JOIN logged_models USING (model_id)
WHERE registered_name = 'BloomClassifier'"""

PROMOTE_MODEL_VERSIONS = f"""
WITH {_TRANSITIONS_CTE}
SELECT registered_name, version_no, v.stage AS previous_stage, coalesce(spelled, v.stage) AS stage,
       coalesce(requested_at, updated_at) AS updated_at, request_id
FROM model_versions v LEFT JOIN transitions USING (registered_name, version_no)
QUALIFY row_number() OVER (PARTITION BY registered_name, version_no ORDER BY requested_at DESC, request_id DESC) = 1"""

REGISTER_VERSIONS = """
SELECT target_name AS registered_name,
       coalesce((SELECT max(version_no) FROM model_versions v WHERE v.registered_name = target_name), 0)
           + row_number() OVER (PARTITION BY target_name ORDER BY requested_at, request_id) AS version_no,
       request_id, model_id, run_id, 'None' AS stage, requested_at AS created_at
FROM (SELECT DISTINCT request_id, target_name, model_id, requested_at FROM tracking_requests WHERE kind = 'register')
JOIN logged_models USING (model_id)
WHERE target_name <> '' AND status = 2"""

STAGE_HISTORY = f"""
WITH {_TRANSITIONS_CTE},
entries AS (
    SELECT registered_name, version_no, 0 AS source, updated_at AS valid_from, 0 AS request_id, stage
    FROM model_versions
    UNION ALL
    SELECT registered_name, version_no, 1, requested_at, request_id, spelled FROM transitions),
changes AS (
    SELECT * FROM entries
    QUALIFY stage IS DISTINCT FROM lag(stage) OVER (
        PARTITION BY registered_name, version_no ORDER BY source, valid_from, request_id))
SELECT registered_name, version_no, (row_number() OVER w)::INT AS period_no, stage, valid_from,
       lead(valid_from) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY registered_name, version_no ORDER BY source, valid_from, request_id)"""

PRODUCTION_LINEAGE = """
SELECT registered_name, version_no, v.model_id, m.run_id, experiment_name,
       CASE WHEN m.model_id IS NULL THEN 'model_missing' WHEN m.status <> 2 THEN 'model_not_ready'
            WHEN r.run_id IS NULL THEN 'run_missing' WHEN r.lifecycle_stage = 'deleted' THEN 'run_deleted'
            WHEN r.status <> 3 THEN 'run_unfinished' ELSE 'ok' END AS finding,
       count(*) OVER (PARTITION BY registered_name) AS production_versions
FROM model_versions v LEFT JOIN logged_models m ON m.model_id = v.model_id
LEFT JOIN training_runs r ON r.run_id = m.run_id LEFT JOIN experiments e ON e.experiment_id = r.experiment_id
WHERE stage = 'Production'"""

PROMOTION_CANDIDATES = f"""
WITH {CURRENT_POINTS_CTE},
best AS (
    SELECT *, stage = 'Production' AS serving
    FROM model_versions JOIN {finite_metric_subquery("accuracy", "accuracy")} USING (run_id)
    WHERE status = 'READY' AND stage IN ('None', 'Staging', 'Production')
    QUALIFY row_number() OVER (PARTITION BY registered_name, serving ORDER BY accuracy DESC, version_no DESC) = 1)
SELECT c.registered_name, c.version_no AS candidate_version, c.accuracy AS candidate_accuracy,
       i.version_no AS incumbent_version, i.accuracy AS incumbent_accuracy,
       coalesce(c.accuracy > i.accuracy, true) AS promote
FROM best c LEFT JOIN best i ON i.registered_name = c.registered_name AND i.serving
WHERE NOT c.serving"""
