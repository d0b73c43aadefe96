"""DuckDB reference SQL for the deterministic classifier queries."""

SCORE_CTES = """
labeled AS (
    SELECT * FROM class_scores JOIN specimens USING (specimen_id) WHERE label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY score_id) = 1),
paired AS (SELECT * FROM labeled WHERE predicted IS NOT NULL),
scored AS (
    SELECT * FROM labeled
    WHERE len(probabilities) > 0 AND len([p FOR p IN probabilities IF isfinite(p)]) = len(probabilities)),
classes AS (SELECT DISTINCT model_id, context, unnest([label, predicted]) AS class_id FROM paired)"""

LABELED_TABLE = """
SELECT specimen_id,
       CASE WHEN bad IS NULL THEN [sepal_length, sepal_width, petal_length, petal_width] END AS features, label,
       CASE WHEN bad IS NOT NULL THEN 'bad_features' WHEN label IS NULL THEN 'unlabeled' ELSE 'ready' END AS outcome,
       bad AS bad_feature
FROM (SELECT *, CASE WHEN isfinite(sepal_length) IS NOT TRUE THEN 'sepal_length'
                     WHEN isfinite(sepal_width) IS NOT TRUE THEN 'sepal_width'
                     WHEN isfinite(petal_length) IS NOT TRUE THEN 'petal_length'
                     WHEN isfinite(petal_width) IS NOT TRUE THEN 'petal_width' END AS bad
      FROM specimens)"""

ALIGN_LABELS = """
SELECT DISTINCT score_id, model_id, c.specimen_id, label, predicted,
       CASE WHEN s.specimen_id IS NULL THEN 'no_specimen' WHEN label IS NULL THEN 'no_label'
            WHEN predicted IS NULL THEN 'no_prediction' WHEN predicted = label THEN 'correct'
            ELSE 'wrong' END AS outcome
FROM class_scores c LEFT JOIN specimens s ON s.specimen_id = c.specimen_id"""

CONFUSION_MATRIX = f"""
WITH {SCORE_CTES}
SELECT a.model_id, a.context, a.class_id AS label, b.class_id AS predicted, count(score_id) AS pairs
FROM classes a JOIN classes b USING (model_id, context)
LEFT JOIN paired p
  ON p.model_id = a.model_id AND p.context = a.context AND p.label = a.class_id AND p.predicted = b.class_id
GROUP BY ALL"""

PER_CLASS_REPORT = f"""
WITH {SCORE_CTES},
counted AS (
    SELECT model_id, context, class_id, count(*) FILTER (WHERE label = class_id) AS support,
           count(*) FILTER (WHERE predicted = class_id) AS predicted_count,
           count(*) FILTER (WHERE label = class_id AND predicted = class_id) AS correct
    FROM classes JOIN paired USING (model_id, context) GROUP BY ALL),
mistakes AS (
    SELECT model_id, context, label AS class_id, predicted AS mistaken_for FROM paired WHERE label <> predicted
    GROUP BY model_id, context, label, predicted
    QUALIFY row_number() OVER (PARTITION BY model_id, context, label ORDER BY count(*) DESC, predicted) = 1)
SELECT model_id, context, class_id, support, predicted_count,
       if(correct = 0, 0, correct / predicted_count) AS class_precision,
       if(correct = 0, 0, correct / support) AS class_recall,
       if(correct = 0, 0, 2 * class_precision * class_recall / (class_precision + class_recall)) AS class_f1,
       mistaken_for
FROM counted LEFT JOIN mistakes USING (model_id, context, class_id)"""

CLASSIFICATION_METRICS = f"""
WITH {SCORE_CTES}
SELECT * FROM (SELECT model_id, context, count(*) AS pairs, avg((label = predicted)::INT) AS accuracy
               FROM paired GROUP BY ALL)
JOIN (SELECT model_id, context, weighted_avg(class_precision, support) AS weighted_precision,
             weighted_avg(class_recall, support) AS weighted_recall, weighted_avg(class_f1, support) AS weighted_f1
      FROM ({PER_CLASS_REPORT}) GROUP BY model_id, context) USING (model_id, context)"""


def _probability(table_alias: str, class_id: str) -> str:
    return f"coalesce(CASE WHEN {class_id} >= 0 THEN {table_alias}.probabilities[{class_id} + 1] END, 0)"


LOG_LOSS = f"""
WITH {SCORE_CTES}
SELECT model_id, context, count(*) AS scored_rows,
       avg(-ln(least(greatest({_probability("scored", "label")}, pow(2, -52)), 1 - pow(2, -52)))) AS log_loss
FROM scored GROUP BY ALL"""

ROC_AUC = f"""
WITH {SCORE_CTES},
directed AS (
    SELECT model_id, context, count(DISTINCT a.score_id) + count(DISTINCT b.score_id) AS weight,
           avg((1 + sign({_probability("a", "a.label")} - {_probability("b", "a.label")})) / 2) AS share
    FROM scored a JOIN scored b USING (model_id, context) WHERE a.label <> b.label
    GROUP BY model_id, context, a.label, b.label)
SELECT * FROM (SELECT model_id, context, count(DISTINCT label) AS classes FROM scored GROUP BY ALL)
LEFT JOIN (SELECT model_id, context, sum(share * weight) / sum(weight) AS roc_auc FROM directed GROUP BY ALL)
USING (model_id, context)"""
