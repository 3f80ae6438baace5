"""DuckDB SQL for the accuracy and error reports."""

from driftmark.queries.intake_sql import LOG_WITH_LATE_LABELS
from driftmark.queries.rules_sql import (
    DAY,
    NUMERIC,
    REGRESSOR_NUMERIC,
    baseline,
    bucket,
    drift,
    edges,
    log,
    values,
)

_FINITE = "isfinite(prediction) AND isfinite(label)"

_ACCURACIES = """count(*) AS prediction_count, count(prediction = label) AS labelled_count,
    avg(coalesce(prediction = label, false)::INT) AS accuracy, avg((prediction = label)::INT) AS labelled_accuracy"""

DAILY_ACCURACY = f"SELECT agent_name, metric_time, {_ACCURACIES} FROM {log('classifier_log')} GROUP BY ALL"

RESTATED_ACCURACY = f"""
SELECT agent_name, {DAY} AS metric_time, {_ACCURACIES}
FROM ({LOG_WITH_LATE_LABELS}) WHERE event_ts IS NOT NULL GROUP BY ALL"""

PER_CLASS_PERFORMANCE = f"""
SELECT agent_name, metric_time, class_name, count(*) FILTER (prediction = class_name) AS predicted_count,
       count(*) FILTER (label = class_name) AS actual_count, count(*) FILTER (prediction = label) AS correct_count,
       correct_count / nullif(predicted_count, 0) AS class_precision,
       correct_count / nullif(actual_count, 0) AS class_recall
FROM (SELECT *, unnest(list_distinct([prediction, label])) AS class_name FROM {log("classifier_log")}
      WHERE prediction IS NOT NULL AND label IS NOT NULL)
GROUP BY agent_name, metric_time, class_name"""

DAILY_ERROR = f"""
SELECT agent_name, metric_time, count(*) AS prediction_count, count(prediction - label) AS labelled_count,
       avg(abs(prediction - label)) AS mae, baseline_mae
FROM {log("regressor_log")}
LEFT JOIN (SELECT agent_name AS model, avg(abs(prediction - label)) AS baseline_mae
           FROM regressor_baseline GROUP BY ALL)
    ON model IS NOT DISTINCT FROM agent_name
GROUP BY ALL"""

ERROR_BY_BIN = f"""
WITH scored AS (
    SELECT *, abs(prediction - label) AS miss
    FROM (SELECT *, true AS is_log FROM regressor_log UNION ALL SELECT *, false FROM regressor_baseline)
    WHERE {_FINITE})
SELECT feature_name, bucket, count(*) FILTER (is_log) AS log_count, avg(miss) FILTER (is_log) AS log_mae,
       count(*) FILTER (NOT is_log) AS baseline_count, avg(miss) FILTER (NOT is_log) AS baseline_mae
FROM (SELECT *, {bucket()} AS bucket FROM {values("scored", NUMERIC)}
      JOIN {edges(values(baseline("regressor_baseline"), NUMERIC))} USING (feature_name) WHERE len(edges) >= 3)
GROUP BY ALL"""

_REGRESSORS = baseline("regressor_baseline", "agent_name"), log(
    "regressor_log", "agent_name"
)
DRIFT_ERROR_CORRELATION = f"""{drift(*_REGRESSORS, REGRESSOR_NUMERIC, ())}
SELECT model_name AS agent_name, feature_name, count(*) AS day_count,
       if(count(*) >= 3 AND max(psi) - min(psi) >= 1e-9 AND max(miss) - min(miss) >= 1e-9, corr(psi, miss), NULL)
           AS correlation
FROM scores
JOIN (SELECT model_name, metric_time, avg(abs(prediction - label)) AS miss FROM log WHERE {_FINITE} GROUP BY ALL)
    USING (model_name, metric_time)
GROUP BY model_name, feature_name"""
