"""DuckDB SQL for the results of the monitoring runs."""

from driftmark.queries.rules_sql import (
    CATEGORICAL,
    DAY,
    DETAIL_COLUMNS,
    HOUR,
    METRICS_COLUMNS,
    NUMERIC,
    POOLED,
    WEIGHT_READER,
    all_measures,
    baseline,
    drift,
    with_quality_flags,
    ks,
    log,
    metrics,
    rows,
    run,
    tokens,
)

AGENT_DAILY_METRICS = f"{run('agent')} SELECT {METRICS_COLUMNS} FROM metrics"

CLASSIFIER_DAILY_METRICS = (
    f"{run('classifier')} SELECT {METRICS_COLUMNS}, accuracy FROM metrics"
)

REGRESSOR_DAILY_METRICS = (
    f"{run('regressor')} SELECT {METRICS_COLUMNS}, mae FROM metrics"
)

AGENT_HOURLY_METRICS = (
    f"{run('agent', period=HOUR)} SELECT {METRICS_COLUMNS} FROM metrics"
)

PER_AGENT_METRICS = (
    f"{run('agent', 'agent_name')} SELECT {METRICS_COLUMNS} FROM metrics"
)

ONE_AGENT_METRICS = f"{PER_AGENT_METRICS} WHERE model_name = 'helpdesk_agent_v3'"

AGENT_FEATURE_DETAIL = f"{run('agent')} SELECT {DETAIL_COLUMNS} FROM scores"

DETAIL_WITH_KS = f"{run('agent', 'agent_name')}{all_measures()} SELECT {DETAIL_COLUMNS}, ks FROM measures"

METRICS_WITH_ANSWER_OVERLAP = f"""{run("agent")},
answers AS (
    SELECT metric_time, avg((len(own) > 0 AND 5 * len(list_intersect(own, known)) >= len(own))::INT) AS rate
    FROM (SELECT metric_time, {tokens("response")} AS own, {tokens("expected_answer")} AS known
          FROM log WHERE expected_answer IS NOT NULL)
    GROUP BY ALL)
SELECT {METRICS_COLUMNS}, rate AS answer_overlap_rate FROM metrics LEFT JOIN answers USING (metric_time)"""

METRICS_WITHOUT_CONTEXT = f"""
SELECT * REPLACE (
    NULL::DOUBLE AS hallucination_rate_proxy,
    CASE WHEN max_feature_psi >= 0.25 THEN 'critical' WHEN max_feature_psi >= 0.10 THEN 'warning' ELSE 'normal' END
        AS overall_status)
FROM ({AGENT_DAILY_METRICS})"""

_EVENTS = f"SELECT *, {POOLED} AS model_name, date_trunc('day', ts)::TIMESTAMP AS metric_time FROM events"
_EVENT_DRIFT = drift(
    f"({_EVENTS} WHERE ts >= '2023-12-31' AND ts < '2024-01-23')",
    f"({_EVENTS} WHERE ts >= '2024-01-23')",
    ["value"],
    ["event_type", "user_id"],
)
EVENT_DRIFT_METRICS = (
    f"{_EVENT_DRIFT}{metrics('other')} SELECT {METRICS_COLUMNS} FROM metrics"
)

_BERLIN_LOCAL_TIME = "timezone('Europe/Berlin', timezone('UTC', event_ts))"
_BERLIN_DAY = f"timezone('UTC', timezone('Europe/Berlin', date_trunc('day', {_BERLIN_LOCAL_TIME})::TIMESTAMP))"
_BERLIN_DRIFT = drift(
    baseline("classifier_baseline", keep=f"{_BERLIN_LOCAL_TIME} >= '2025-03-01'"),
    log(
        "classifier_log",
        keep=f"{_BERLIN_LOCAL_TIME} >= '2025-03-24'",
        period=_BERLIN_DAY,
    ),
)
LOCAL_DAY_METRICS = f"{_BERLIN_DRIFT}{metrics('classifier')} SELECT {METRICS_COLUMNS}, accuracy FROM metrics"

DETAIL_WITH_METRICS = f"""{run("classifier")}
SELECT {DETAIL_COLUMNS}, overall_status, max_feature_psi, request_count
FROM scores JOIN metrics USING (model_name, metric_time)"""

_CLASSIFIER_DRIFT = drift(
    baseline("classifier_baseline", "agent_name", "event_ts >= '2025-03-01'"),
    log("classifier_log", "agent_name", "event_ts >= '2025-03-24'"),
    categorical=[*CATEGORICAL, "prediction"],
)
DETAIL_WITH_PREDICTION_DRIFT = f"""{_CLASSIFIER_DRIFT}
SELECT * REPLACE (if(feature_name = 'prediction', 'prediction', feature_type) AS feature_type)
FROM (SELECT {DETAIL_COLUMNS} FROM scores)"""


def _scheduled_run(kind: str, run_date: str) -> str:
    run_ctes = run(
        kind, f"'{kind}s'", run_date, landed=f"ingest_ts < DATE '{run_date}' + 1"
    )
    return f"({run_ctes} SELECT {METRICS_COLUMNS}, accuracy, DATE '{run_date}' AS run_date FROM metrics)"


_SCHEDULED_RUNS = [
    _scheduled_run(kind, run_date)
    for kind in ("agent", "classifier")
    for run_date in ("2025-03-28", "2025-03-31")
]
METRICS_HISTORY = f"""
SELECT * FROM ({" UNION ALL ".join(_SCHEDULED_RUNS)})
QUALIFY run_date = max(run_date) OVER (PARTITION BY model_name, metric_time)"""

_LOG_BY_DAY = log("regressor_log", model=DAY)
_BASELINE_BY_DAY = f"""(
    SELECT * FROM {rows("regressor_baseline")}
    JOIN (SELECT DISTINCT model_name FROM {_LOG_BY_DAY}) ON event_ts >= model_name - INTERVAL 30 DAY)"""
BACKFILLED_DETAIL = f"""{drift(_BASELINE_BY_DAY, _LOG_BY_DAY)}
SELECT * REPLACE ({POOLED} AS model_name)
FROM (SELECT {DETAIL_COLUMNS}, coalesce(size, 0) AS baseline_rows
      FROM scores LEFT JOIN (SELECT model_name, count(*) AS size FROM base GROUP BY ALL) USING (model_name))"""

_WITH_PREDICTION = [*NUMERIC, "prediction"]
DRIFT_HISTORY = f"""{drift(_BASELINE_BY_DAY, _LOG_BY_DAY, _WITH_PREDICTION)}{all_measures(_WITH_PREDICTION)},
runs AS (
    SELECT metric_time,
           max(CASE WHEN ingest_ts < '2025-03-28 12:00:00' THEN 1 WHEN ingest_ts < '2025-03-31' THEN 2 ELSE 3 END)
               AS last_run
    FROM log GROUP BY ALL)
SELECT * REPLACE ({POOLED} AS model_name) FROM measures JOIN runs USING (metric_time)"""


def _reading(after_run: int, metrics_date: str, detail_date: str) -> str:
    return f"""
SELECT {after_run} AS after_run, model_name, metric_time, overall_status, max_feature_psi, request_count, mae,
       detail_max_psi
FROM ({run("regressor", day=metrics_date)} SELECT * FROM metrics)
LEFT JOIN ({run("regressor", day=detail_date)} SELECT metric_time, max(psi) AS detail_max_psi FROM scores GROUP BY ALL)
    USING (metric_time)"""


_OLD, _NEW = "2025-03-28", "2025-03-31"
SNAPSHOTS_AFTER_FAILED_WRITES = " UNION ALL ".join(
    map(_reading, (2, 3, 4), (_OLD, _OLD, _NEW), (_OLD, _NEW, _NEW))
)

_HOURLY_REGRESSOR_DRIFT = drift(
    baseline("regressor_baseline"), log("regressor_log", period=HOUR)
)
INCREMENTAL_METRICS = f"""{_HOURLY_REGRESSOR_DRIFT}{metrics("regressor")}
SELECT metric_time, request_count, max_feature_psi, mae, last_run
FROM metrics JOIN (SELECT metric_time, max(if(ingest_ts < '2025-03-30', 1, 2)) AS last_run FROM log GROUP BY ALL)
    USING (metric_time)"""


def _monitored_rows(table_suffix: str, lookback_col: str) -> str:
    common_columns = "event_ts, agent_name, feature_1, feature_2, feature_3, feature_cat_1, feature_cat_2"
    return f"""(
    SELECT *, if(time_grain = 'hour', {HOUR}, {DAY}) AS metric_time
    FROM (SELECT 'other' AS source, {common_columns}, length(response) AS length, ungrounded, overconfident
          FROM {with_quality_flags(rows(f"agent_{table_suffix}"))}
          UNION ALL BY NAME
          SELECT 'classification' AS source, {common_columns}, coalesce(prediction = label, false) AS correct,
                 prediction AS predicted_class
          FROM {rows(f"classifier_{table_suffix}")}
          UNION ALL BY NAME
          SELECT 'regression' AS source, {common_columns}, abs(prediction - label) AS miss, prediction AS predicted_value
          FROM {rows(f"regressor_{table_suffix}")})
    JOIN monitor_config ON source = if(model_type IN ('classification', 'regression'), model_type, 'other')
    WHERE (agent_filter IS NULL OR agent_filter = agent_name) AND event_ts >= DATE '2025-03-31' - {lookback_col})"""


def _fleet_metrics(drift_ctes: str, config_table: str) -> str:
    return f"""{drift_ctes},
summary AS (
    SELECT model_name, metric_time, avg(psi) AS avg_feature_psi, max(psi) AS max_feature_psi,
           count(*) FILTER (psi >= psi_crit) AS critical_feature_count,
           count(*) FILTER (psi >= psi_warn AND NOT psi >= psi_crit) AS warning_feature_count
    FROM scores JOIN {config_table} USING (model_name)
    WHERE list_contains(if(feature_type = 'numeric', numeric_features, categorical_features), feature_name)
    GROUP BY ALL),
traffic AS (
    SELECT model_name, metric_time, count(*) AS request_count, count(*) AS prediction_count,
           avg(length) FILTER (model_type = 'llm_agent') AS avg_response_length,
           avg(ungrounded::INT) FILTER (model_type = 'llm_agent' AND use_context) AS hallucination_rate_proxy,
           avg(overconfident::INT) FILTER (model_type = 'llm_agent') AS overconfidence_rate,
           avg(correct::INT) AS accuracy, avg(miss) AS mae
    FROM log GROUP BY ALL),
metrics AS (
    SELECT *, CASE WHEN max_feature_psi >= psi_crit OR hallucination_rate_proxy >= hallucination_crit THEN 'critical'
                   WHEN max_feature_psi >= psi_warn OR hallucination_rate_proxy >= hallucination_warn THEN 'warning'
                   ELSE 'normal' END AS overall_status
    FROM traffic LEFT JOIN summary USING (model_name, metric_time) JOIN {config_table} USING (model_name))
SELECT {METRICS_COLUMNS}, accuracy, mae FROM metrics"""


_MONITORED_ROWS = _monitored_rows(
    "baseline", "baseline_lookback_days"
), _monitored_rows("log", "scoring_lookback_days")
FLEET_METRICS = _fleet_metrics(drift(*_MONITORED_ROWS), "monitor_config")

_FLEET_NUMERIC = [*NUMERIC, "predicted_value"]
_FLEET_DRIFT = drift(
    f"(SELECT * EXCLUDE metric_time FROM {_MONITORED_ROWS[0]})",
    _MONITORED_ROWS[1],
    _FLEET_NUMERIC,
    [*CATEGORICAL, "predicted_class"],
)
FLEET_DETAIL = f"""{_FLEET_DRIFT}{all_measures(_FLEET_NUMERIC)}
SELECT model_name, metric_time, if(is_output, 'prediction', feature_name) AS feature_name,
       if(is_output, 'prediction', feature_type) AS feature_type, psi, ks,
       CASE WHEN psi >= psi_crit THEN 'critical' WHEN psi >= psi_warn THEN 'warning' ELSE 'normal' END AS drift_status
FROM (SELECT *, (model_type = 'regression' AND feature_name = 'predicted_value')
                OR (model_type = 'classification' AND feature_name = 'predicted_class') AS is_output
      FROM measures JOIN monitor_config USING (model_name)) AS scored
WHERE is_output
   OR list_contains(if(scored.feature_type = 'numeric', numeric_features, categorical_features), scored.feature_name)"""

_WIDE_NUMERIC = [f"feature_{n}" for n in range(1, 25)]
_WIDE_CATEGORICAL = [f"feature_cat_{n}" for n in range(1, 5)]
_COMMON_TEXT_COLUMNS = ["agent_name", *CATEGORICAL]
_TEXT_COLUMNS = {
    "agent": [
        *_COMMON_TEXT_COLUMNS,
        "feature_cat_3",
        "prompt",
        "response",
        "retrieved_context",
        "expected_answer",
    ],
    "classifier": [*_COMMON_TEXT_COLUMNS, "prediction", "label"],
    "regressor": [*_COMMON_TEXT_COLUMNS, "feature_23"],
}


def _draft_monitor_rows(kind: str, table_suffix: str, lookback_col: str) -> str:
    """Build SQL that selects each valid draft monitor's rows from one table and applies its column mappings."""
    text_columns = _TEXT_COLUMNS[kind]
    outcome_columns = (
        text_columns
        if kind == "classifier"
        else [*_WIDE_NUMERIC[:18], "prediction", "label"]
    )
    column_specs = [
        ("timestamp_col", "event_ts", ["event_ts", "ingest_ts"], "true"),
        ("agent_name_col", "agent_name", text_columns, "agent_filter IS NOT NULL"),
    ]
    if kind == "agent":
        column_specs.append(
            ("response_col", "response", text_columns, "model_type = 'llm_agent'")
        )
        column_specs.append(
            (
                "context_col",
                "retrieved_context",
                text_columns,
                "model_type = 'llm_agent' AND use_context",
            )
        )
    else:
        column_specs += [
            ("prediction_col", "prediction", outcome_columns, "true"),
            ("label_col", "label", outcome_columns, "true"),
        ]
    projections, validity_checks = [], []
    for setting, default_col, allowed_columns, required_when in column_specs:
        name_expr = f"coalesce(if({required_when}, {setting}, NULL), '{default_col}')"
        projections.append(
            f"CASE {name_expr} {' '.join(f"WHEN '{col}' THEN {col}" for col in allowed_columns)} END AS {default_col}"
        )
        validity_checks.append(f"{name_expr} IN {tuple(allowed_columns)}")
    kind_expr = "if(model_type = 'classification', 'classifier', if(model_type = 'regression', 'regressor', 'agent'))"
    return f"""(
    SELECT * FROM (SELECT * REPLACE ({", ".join(projections)})
                   FROM {rows(f"{kind}_{table_suffix}")}, monitor_drafts WHERE {kind_expr} = '{kind}' AND {" AND ".join(validity_checks)})
    WHERE (agent_filter IS NULL OR agent_filter = agent_name) AND event_ts >= DATE '2025-03-31' - {lookback_col})"""


def _all_draft_monitor_rows(table_suffix: str, lookback_col: str) -> str:
    agents, classifiers, regressors = (
        _draft_monitor_rows(kind, table_suffix, lookback_col) for kind in _TEXT_COLUMNS
    )
    common_columns = "model_name, model_type, use_context, time_grain, event_ts, COLUMNS('^feature_')"
    return f"""(
    SELECT *, if(time_grain = 'hour', {HOUR}, {DAY}) AS metric_time
    FROM (SELECT {common_columns}, length(response) AS length, ungrounded, overconfident FROM {with_quality_flags(agents)}
          UNION ALL BY NAME SELECT {common_columns}, coalesce(prediction = label, false) AS correct FROM {classifiers}
          UNION ALL BY NAME SELECT {common_columns}, abs(prediction - label) AS miss FROM {regressors}))"""


_DRAFT_MONITOR_ROWS = _all_draft_monitor_rows(
    "baseline", "baseline_lookback_days"
), _all_draft_monitor_rows("log", "scoring_lookback_days")
_DRAFTS_WITHOUT_ABSENT_CATEGORIES = """(
    SELECT * REPLACE ([name FOR name IN categorical_features IF name <= CASE model_type
        WHEN 'classification' THEN 'feature_cat_2' WHEN 'regression' THEN 'feature_cat_4' ELSE 'feature_cat_3' END]
        AS categorical_features)
    FROM monitor_drafts)"""
DRAFT_FLEET_METRICS = _fleet_metrics(
    drift(*_DRAFT_MONITOR_ROWS, _WIDE_NUMERIC, _WIDE_CATEGORICAL, WEIGHT_READER),
    _DRAFTS_WITHOUT_ABSENT_CATEGORIES,
)


def _is_window_empty(table_suffix: str, lookback_col: str) -> str:
    return f"model_name NOT IN (SELECT model_name FROM {_monitored_rows(table_suffix, lookback_col)})"


def _unknown_entries(setting: str, known_features: tuple[str, ...]) -> str:
    return f"""
SELECT DISTINCT model_name, 'unknown_feature' AS finding, '{setting}' AS setting, value
FROM (SELECT model_name, unnest({setting}) AS value FROM monitor_config) WHERE value IS NULL OR value NOT IN {known_features}"""


_CONFIG_CHECKS = [
    (
        "unknown_model_type",
        "model_type",
        "model_type NOT IN ('llm_agent', 'classification', 'regression')",
    ),
    ("unknown_grain", "time_grain", "time_grain NOT IN ('day', 'hour')"),
    ("warning_unreachable", "psi_warn", "psi_warn >= psi_crit"),
    (
        "warning_unreachable",
        "hallucination_warn",
        "hallucination_warn >= hallucination_crit",
    ),
    ("no_traffic", "agent_filter", _is_window_empty("log", "scoring_lookback_days")),
    (
        "no_baseline",
        "agent_filter",
        _is_window_empty("baseline", "baseline_lookback_days"),
    ),
]
CONFIG_FINDINGS = " UNION ALL ".join(
    [
        _unknown_entries("numeric_features", NUMERIC),
        _unknown_entries("categorical_features", CATEGORICAL),
        *(
            f"SELECT model_name, '{finding}', '{setting}', {setting}::VARCHAR FROM monitor_config WHERE {predicate}"
            for finding, setting, predicate in _CONFIG_CHECKS
        ),
    ]
)
