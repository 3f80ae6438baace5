"""DuckDB reference queries for baseline profiles and coverage reports."""

from driftmark.queries.rules_sql import (
    HOUR,
    NUMERIC,
    REGRESSOR_NUMERIC,
    baseline,
    drift,
    edges,
    log,
    rows,
    run,
    values,
)

_PER_AGENT_BASELINE = baseline("agent_baseline", "agent_name")

AGENT_PROFILES = f"""{drift(_PER_AGENT_BASELINE, log("agent_log", "agent_name"))}
SELECT model_name AS agent_name, feature_name, feature_type, bucket,
       edges[try_cast(bucket[5:] AS INT)] AS lower_edge, edges[try_cast(bucket[5:] AS INT) + 1] AS upper_edge,
       row_count, share
FROM expected LEFT JOIN usable USING (model_name, feature_name)"""

REFRESHED_BASELINE = f"""{run("agent")}
SELECT 'baseline' AS origin, request_id, event_ts, agent_name FROM base
UNION ALL
SELECT 'log', request_id, event_ts, agent_name FROM log
WHERE metric_time IN (SELECT metric_time FROM metrics WHERE overall_status = 'normal')"""

DECILE_EDGES = f"""
SELECT feature_name, generate_subscripts(edges, 1)::INT AS edge_number, unnest(edges) AS edge, value_count,
       len(edges) >= 3 AS usable
FROM {edges(values(baseline("regressor_baseline"), REGRESSOR_NUMERIC))}"""

LOOKBACK_COVERAGE = f"""
SELECT *, CASE WHEN scoring_rows = 0 THEN 'no_traffic' WHEN baseline_rows = 0 THEN 'no_baseline' ELSE 'ready' END
              AS readiness
FROM (SELECT agent_name,
             count(*) FILTER (NOT is_log AND event_ts >= '2025-03-01') AS baseline_rows,
             count(*) FILTER (NOT is_log AND event_ts < '2025-03-01') AS baseline_expired,
             count(*) FILTER (is_log AND event_ts >= '2025-03-24') AS scoring_rows,
             count(*) FILTER (is_log AND event_ts < '2025-03-24') AS scoring_expired,
             count(*) FILTER (is_log AND event_ts >= '2025-04-01') AS future_rows,
             count(*) FILTER (event_ts IS NULL) AS undated_rows
      FROM (SELECT agent_name, event_ts, false AS is_log FROM {rows("agent_baseline")}
            UNION ALL SELECT agent_name, event_ts, true FROM {rows("agent_log")})
      GROUP BY agent_name)"""

SKIPPED_FEATURES = f"""
SELECT model_name AS agent_name, feature_name, coalesce(value_count, 0) AS value_count,
       coalesce(len(edges), 0)::INT AS edge_count
FROM (SELECT DISTINCT model_name, unnest({list(NUMERIC)}) AS feature_name FROM {baseline("agent_log", "agent_name")})
LEFT JOIN {edges(values(_PER_AGENT_BASELINE, NUMERIC))} USING (model_name, feature_name)
WHERE edge_count < 3"""

_IS_MISSING_BY_FEATURE = {
    name: f"coalesce(isnan({name}), true)" for name in NUMERIC
} | {f"feature_cat_{number}": f"feature_cat_{number} IS NULL" for number in (1, 2, 3)}
_UNPIVOT_FEATURES = f"unnest({list(_IS_MISSING_BY_FEATURE)}) AS feature_name, unnest([{', '.join(_IS_MISSING_BY_FEATURE.values())}]) AS missing"
MISSING_RATES = f"""
SELECT metric_time, feature_name, count(*) AS request_count, count(*) FILTER (missing) AS missing_count,
       avg(missing::INT) AS missing_rate, baseline_missing_rate
FROM (SELECT metric_time, {_UNPIVOT_FEATURES} FROM {log("agent_log")})
LEFT JOIN (SELECT feature_name, avg(missing::INT) AS baseline_missing_rate
           FROM (SELECT {_UNPIVOT_FEATURES} FROM agent_baseline) GROUP BY ALL) USING (feature_name)
GROUP BY ALL"""

TRAFFIC_GAPS = f"""
SELECT *, date_diff('hour', gap_start, gap_end) AS silent_hours
FROM (SELECT agent_name, metric_time + INTERVAL 1 HOUR AS gap_start,
             lead(metric_time) OVER (PARTITION BY agent_name ORDER BY metric_time) AS gap_end
      FROM (SELECT DISTINCT agent_name, metric_time FROM {log("agent_log", "agent_name", period=HOUR)}))
WHERE gap_end > gap_start"""
