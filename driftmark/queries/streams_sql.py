"""DuckDB SQL for the expected output of the streaming jobs after all input has been processed."""

from driftmark.queries.quality_sql import QUALITY_RATES
from driftmark.queries.rules_sql import (
    CATEGORICAL,
    DRIFT_STATUS,
    HOUR,
    METRICS_COLUMNS,
    all_measures,
    baseline,
    drift,
    with_quality_flags,
    log,
    metrics,
    utc,
)

METRICS_OF_WHOLE_LOG = f"""{drift(baseline("agent_baseline"), log("agent_log"))}{metrics("agent")}
SELECT {METRICS_COLUMNS} FROM metrics"""

_CLASSIFIERS = baseline("classifier_baseline", "agent_name"), log(
    "classifier_log", "agent_name"
)
CLASSIFIER_FEATURE_DRIFT = f"""{drift(*_CLASSIFIERS)}
SELECT model_name AS agent_name, metric_time, feature_name, value_count, psi, {DRIFT_STATUS} AS drift_status
FROM scores"""

CLASSIFIER_DRIFT_DETAIL = f"""{drift(*_CLASSIFIERS, categorical=[*CATEGORICAL, "prediction"])}{all_measures()}
SELECT * FROM measures"""

ON_TIME_HOURLY_QUALITY = f"""
SELECT agent_name, metric_time, {QUALITY_RATES}
FROM {with_quality_flags(log("agent_log", keep="ingest_ts <= event_ts + INTERVAL 6 HOUR", period=HOUR))} GROUP BY ALL"""

SLIDING_ALERTS = f"""
SELECT agent_name, window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS request_count,
       avg(ungrounded::INT) AS hallucination_rate_proxy,
       if(10 * count(*) FILTER (ungrounded) >= count(*), 'critical', 'warning') AS severity
FROM (SELECT agent_name, ungrounded, metric_time - to_hours(unnest(range(24))) AS window_start
      FROM {with_quality_flags(log("agent_log", "agent_name", period=HOUR))})
GROUP BY agent_name, window_start HAVING 20 * count(*) FILTER (ungrounded) >= count(*)"""

ACCURACY_FROM_LATE_LABELS = f"""
WITH predictions AS MATERIALIZED (
    SELECT row_number() OVER () AS line, request_id, event_ts, agent_name, metric_time, prediction
    FROM {log("classifier_log")}),
taken AS (
    SELECT agent_name, metric_time, prediction, label
    FROM predictions p
    LEFT JOIN late_labels l ON l.request_id = p.request_id AND label IS NOT NULL
        AND {utc("labeled_ts")} BETWEEN event_ts AND event_ts + INTERVAL 72 HOUR
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY labeled_ts DESC, label_id DESC) = 1)
SELECT agent_name, metric_time, count(*) AS prediction_count, count(label) AS matched_count,
       count(*) FILTER (prediction = label) AS correct_count, correct_count / nullif(matched_count, 0) AS accuracy
FROM taken GROUP BY agent_name, metric_time"""
