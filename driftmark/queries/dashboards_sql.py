"""DuckDB SQL for the views, dashboard datasets and alerts."""

from driftmark.queries.monitors_sql import FLEET_METRICS, PER_AGENT_METRICS
from driftmark.queries.rules_sql import (
    DETAIL_COLUMNS,
    HOURLY_GROUNDING,
    METRICS_COLUMNS,
    run,
)

_IS_LATEST = "QUALIFY metric_time = max(metric_time) OVER (PARTITION BY model_name)"

SUMMARY_OF_ALL_MODELS = " UNION ALL ".join(
    f"({run(model_kind, repr(model_kind + 's'))} SELECT {METRICS_COLUMNS}, accuracy, mae FROM metrics)"
    for model_kind in ("agent", "classifier", "regressor")
)

PER_AGENT_FEATURE_DRIFT = (
    f"{run('agent', 'agent_name')} SELECT {DETAIL_COLUMNS} FROM scores"
)

LATEST_METRICS = f"{PER_AGENT_METRICS} {_IS_LATEST}"

KPI_TILES = f"""
SELECT model_name, metric_time, overall_status, max_feature_psi, hallucination_rate_proxy, accuracy, mae
FROM ({FLEET_METRICS}) {_IS_LATEST}"""

TIME_SERIES = f"""
SELECT model_name, metric_time,
       unnest(['max_feature_psi', 'hallucination_rate_proxy', 'request_count']) AS metric_name,
       unnest([max_feature_psi, hallucination_rate_proxy, request_count::DOUBLE]) AS metric_value
FROM ({PER_AGENT_METRICS})"""

LATEST_FEATURE_BARS = f"SELECT model_name, metric_time, feature_name, psi FROM ({PER_AGENT_FEATURE_DRIFT}) {_IS_LATEST}"

FEATURE_TABLE = f"""
WITH detail AS MATERIALIZED ({PER_AGENT_FEATURE_DRIFT}),
streaks AS (
    SELECT *, min(drift_status) OVER onward = max(drift_status) OVER onward AS lasts
    FROM detail WINDOW onward AS (PARTITION BY model_name, feature_name ORDER BY metric_time DESC))
SELECT model_name, feature_name, feature_type, metric_time, psi, drift_status,
       min(metric_time) FILTER (lasts) OVER feature AS status_since
FROM streaks WINDOW feature AS (PARTITION BY model_name, feature_name)
QUALIFY metric_time = max(metric_time) OVER feature"""


def _alerts(
    metrics_sql: str,
    warn_thresholds: str = "0.10, 0.05",
    crit_thresholds: str = "0.25, 0.10",
) -> str:
    return f"""
SELECT model_name, metric_time, metric_name, metric_value,
       if(metric_value >= crit, 'critical', 'warning') AS severity,
       if(metric_value >= crit, crit, warn)::DOUBLE AS threshold
FROM (SELECT model_name, metric_time, unnest(['max_feature_psi', 'hallucination_rate_proxy']) AS metric_name,
             unnest([max_feature_psi, hallucination_rate_proxy]) AS metric_value,
             unnest([{warn_thresholds}]) AS warn, unnest([{crit_thresholds}]) AS crit
      FROM {metrics_sql})
WHERE metric_value >= warn OR metric_value >= crit"""


def _alerts_for_run(run_date: str) -> str:
    run_ctes = run(
        "agent", "agent_name", run_date, landed=f"ingest_ts < DATE '{run_date}' + 1"
    )
    return _alerts(f"({run_ctes} SELECT * FROM metrics)")


THRESHOLD_ALERTS = _alerts(f"({PER_AGENT_METRICS})")

NEW_ALERTS = f"""
SELECT * FROM ({_alerts_for_run("2025-03-31")}) latest
ANTI JOIN ({_alerts_for_run("2025-03-28")}) earlier
    ON latest.model_name = earlier.model_name AND latest.metric_time = earlier.metric_time
    AND latest.metric_name = earlier.metric_name AND latest.threshold <= earlier.threshold"""

FLEET_ALERTS = _alerts(
    f"({FLEET_METRICS}) JOIN monitor_config USING (model_name)",
    "psi_warn, hallucination_warn",
    "psi_crit, hallucination_crit",
)

ALERT_EPISODES = f"""
WITH breaches AS (
    SELECT *, ungrounded_count / request_count AS rate,
           lag(metric_time) OVER (PARTITION BY agent_name ORDER BY metric_time)
               IS DISTINCT FROM metric_time - INTERVAL 1 HOUR AS begins
    FROM {HOURLY_GROUNDING} WHERE 20 * ungrounded_count >= request_count),
dated AS (
    SELECT *, max(metric_time) FILTER (begins) OVER (PARTITION BY agent_name ORDER BY metric_time) AS episode_start
    FROM breaches)
SELECT agent_name, episode_start, max(metric_time) + INTERVAL 1 HOUR AS episode_end,
       sum(request_count)::BIGINT AS request_count, sum(ungrounded_count)::BIGINT AS ungrounded_count,
       max(rate) AS peak_rate, if(max(rate) >= 0.10, 'critical', 'warning') AS severity
FROM dated GROUP BY agent_name, episode_start"""
