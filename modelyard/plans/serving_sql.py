"""DuckDB SQL equivalents of the serving queries."""

_MODELS_BY_URI_CTE = """
addressed AS (
    SELECT 'runs:/' || run_id || '/' || model_name AS model_uri, model_id, artifact_location, forest,
           from_json(signature, '[{"type": "VARCHAR", "name": "VARCHAR", "required": "BOOLEAN"}]') AS inputs
    FROM logged_models WHERE status = 2
    QUALIFY row_number() OVER (PARTITION BY model_uri ORDER BY created_at DESC, model_id DESC) = 1)"""

_NUMERIC_JSON_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_FEATURE_NAMES = (
    "['sepal length (cm)', 'sepal width (cm)', 'petal length (cm)', 'petal width (cm)']"
)


def _json_field_type(name: str) -> str:
    return f"coalesce(json_type(record, '/' || {name}), 'NULL')"


_RECORD_CTES = f"""{_MODELS_BY_URI_CTE},
asked AS (
    SELECT *, CASE WHEN json_valid(payload) THEN
                  CASE WHEN json_type(payload) = 'ARRAY' THEN json_extract(payload, '$[*]') END END AS items
    FROM (SELECT DISTINCT request_id, model_uri, payload FROM scoring_requests) LEFT JOIN addressed USING (model_uri)),
records AS (
    SELECT *, [i.name FOR i IN inputs IF i.required AND {_json_field_type("i.name")} = 'NULL'] AS missing_names
    FROM (SELECT request_id, model_id, inputs, generate_subscripts(items, 1)::INT AS record_no, unnest(items) AS record
          FROM asked WHERE len([item FOR item IN items IF json_type(item) IS DISTINCT FROM 'OBJECT']) = 0))"""

_VOTE_CTES = """
nodes AS (
    SELECT model_id, tree_no, generate_subscripts(tree, 1) - 1 AS node_no, unnest(tree) AS node
    FROM (SELECT model_id, generate_subscripts(forest, 1) AS tree_no, unnest(forest) AS tree FROM logged_models)),
walk AS (
    SELECT sample_id, features, model_id, tree_no, node FROM samples JOIN nodes USING (model_id) WHERE node_no = 0
    UNION ALL
    SELECT sample_id, features, model_id, tree_no, n.node FROM walk w JOIN nodes n USING (model_id, tree_no)
    WHERE w.node.label IS NULL
      AND node_no = if(features[w.node.feature + 1] <= w.node.threshold, w.node.lo, w.node.hi)),
votes AS (
    SELECT sample_id, node.label AS prediction, count(*) / sum(count(*)) OVER (PARTITION BY sample_id) AS vote_share
    FROM walk WHERE node.label IS NOT NULL GROUP BY sample_id, node.label
    QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY count(*) DESC, prediction) = 1)"""

RECORD_PREDICTIONS_CTES = f"""{_RECORD_CTES},
samples AS (
    SELECT [request_id, record_no] AS sample_id, request_id, record_no, model_id,
           [try_cast(record ->> ('/' || name) AS DOUBLE)
            FOR name IN {_FEATURE_NAMES} IF {_json_field_type("name")} IN {_NUMERIC_JSON_TYPES}] AS features
    FROM records
    QUALIFY bool_and(len(features) = 4 AND coalesce(len(missing_names), 0) = 0) OVER (PARTITION BY request_id)),
{_VOTE_CTES},
predicted AS (SELECT request_id, record_no, model_id, prediction FROM samples JOIN votes USING (sample_id))"""

RESOLVE_MODELS = f"""
WITH {_MODELS_BY_URI_CTE}
SELECT model_uri, requests,
       CASE WHEN model_id IS NOT NULL THEN 'resolved'
            WHEN regexp_full_match(model_uri, 'runs:/[^/]+/.+', 's') THEN 'not_found' ELSE 'malformed' END AS outcome,
       model_id, artifact_location, registered_name, version_no
FROM (SELECT model_uri, count(DISTINCT request_id) AS requests FROM scoring_requests
      WHERE model_uri IS NOT NULL GROUP BY model_uri)
LEFT JOIN addressed USING (model_uri) LEFT JOIN model_versions USING (model_id)
QUALIFY row_number() OVER (PARTITION BY model_uri ORDER BY created_at DESC, registered_name, version_no DESC) = 1"""

CONFORM_TO_SIGNATURE = f"""
WITH {_RECORD_CTES}
SELECT request_id, record_no, model_id, missing_names,
       [i.name FOR i IN inputs IF {_json_field_type("i.name")} <> 'NULL' AND NOT if(
            i.type = 'double', {_json_field_type("i.name")} IN {_NUMERIC_JSON_TYPES}, {_json_field_type("i.name")} = 'VARCHAR')] AS mistyped_names,
       list_sort([k FOR k IN json_keys(record) IF k NOT IN [i.name FOR i IN inputs]]) AS extra_names,
       len(missing_names) + len(mistyped_names) = 0 AS conforms
FROM records WHERE inputs IS NOT NULL"""

SCORE_SAVED_MODEL = f"""
WITH RECURSIVE {RECORD_PREDICTIONS_CTES}
SELECT request_id, model_id,
       CASE WHEN predictions IS NOT NULL THEN 'ok' WHEN len(forest) > 0 THEN 'bad_input' ELSE 'no_model' END AS outcome,
       predictions
FROM asked
LEFT JOIN (SELECT request_id, list(prediction ORDER BY record_no) AS predictions FROM predicted GROUP BY request_id)
USING (request_id)"""

SCORE_PRODUCTION_MODEL = f"""
WITH RECURSIVE chosen AS (
    SELECT version_no, model_id FROM model_versions v JOIN logged_models m USING (model_id)
    WHERE registered_name = 'BloomClassifier' AND stage = 'Production' AND v.status = 'READY'
      AND m.status = 2 AND len(forest) > 0
    QUALIFY version_no = max(version_no) OVER ()),
samples AS (
    SELECT specimen_id AS sample_id, [sepal_length, sepal_width, petal_length, petal_width] AS features,
           (SELECT model_id FROM chosen) AS model_id
    FROM specimens WHERE len([x FOR x IN features IF isfinite(x)]) = 4),
{_VOTE_CTES}
SELECT specimen_id, (SELECT version_no FROM chosen) AS version_no, prediction, vote_share
FROM specimens LEFT JOIN votes ON sample_id = specimen_id WHERE EXISTS (SELECT 1 FROM chosen)"""

_USABLE_SPECIMENS_CTE = """usable AS (
    SELECT specimen_id, label, [sepal_length, sepal_width, petal_length, petal_width] AS features
    FROM specimens WHERE len([x FOR x IN features IF isfinite(x)]) = 4)"""

SCORE_EXTERNAL_MODEL = f"""
WITH {_USABLE_SPECIMENS_CTE},
means AS (
    SELECT label, [avg(features[1]), avg(features[2]), avg(features[3]), avg(features[4])] AS mean
    FROM usable WHERE label IS NOT NULL GROUP BY label),
nearest AS (
    SELECT specimen_id, first(means.label ORDER BY list_distance(features, mean), means.label) AS prediction
    FROM usable, means GROUP BY specimen_id)
SELECT specimen_id, if(prediction IS NULL, 'bad_input', 'ok') AS outcome, prediction
FROM specimens LEFT JOIN nearest USING (specimen_id) WHERE EXISTS (SELECT 1 FROM means)"""

VALIDATE_AND_PROMOTE = f"""
WITH RECURSIVE {_USABLE_SPECIMENS_CTE},
ready AS (
    SELECT version_no, model_id, stage FROM model_versions v JOIN logged_models m USING (model_id)
    WHERE registered_name = 'BloomClassifier' AND v.status = 'READY' AND m.status = 2 AND len(forest) > 0),
tested AS (
    SELECT * FROM ready WHERE stage IN ('None', 'Staging', 'Production')
    QUALIFY version_no >= coalesce(max(version_no) FILTER (stage = 'Production') OVER (), version_no)),
samples AS (
    SELECT [version_no, specimen_id] AS sample_id, features, model_id FROM usable, tested WHERE label IS NOT NULL),
{_VOTE_CTES},
answers AS (
    SELECT sample_id[1] AS version_no, label, prediction FROM votes JOIN usable ON specimen_id = sample_id[2]),
classes AS (
    SELECT version_no, label, count(*) AS support, count(*) FILTER (prediction = label) AS correct
    FROM answers GROUP BY ALL),
scores AS (
    SELECT version_no, sum(support)::BIGINT AS scored_rows, sum(correct) / sum(support) AS accuracy,
           sum(support * 2 * correct / (support + coalesce(given, 0))) / sum(support) AS weighted_f1
    FROM classes LEFT JOIN (SELECT version_no, prediction AS label, count(*) AS given FROM answers GROUP BY 1, 2)
    USING (version_no, label) GROUP BY version_no)
SELECT version_no, model_id, scored_rows, accuracy, weighted_f1,
       if(place = 1, 'Production', tested.stage) AS stage, place = 1 AND tested.stage <> 'Production' AS promoted
FROM tested JOIN (SELECT *, row_number() OVER (ORDER BY accuracy DESC, version_no) AS place FROM scores)
USING (version_no)"""
