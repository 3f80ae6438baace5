"""DuckDB SQL for the drift reports."""

from driftmark.queries.rules_sql import (
    DRIFT_STATUS,
    HOUR,
    NUMERIC,
    WEIGHT_READER,
    baseline,
    bucket,
    drift,
    ks,
    log,
    psi_term,
    rows,
)

_AGENTS = baseline("agent_baseline"), log("agent_log")
_SCORES = "SELECT metric_time, feature_name, value_count, psi FROM scores"
_PAIRS = "SELECT metric_time, feature_name, bucket, day_count, day_share, baseline_count, baseline_share FROM pairs"

NUMERIC_PSI = f"{drift(*_AGENTS, categorical=())} {_SCORES}"

CATEGORICAL_PSI = f"{drift(*_AGENTS, numeric=())} {_SCORES}"

NUMERIC_DISTRIBUTION = f"{drift(*_AGENTS, categorical=())} {_PAIRS}"

CATEGORICAL_DISTRIBUTION = f"{drift(*_AGENTS, numeric=())} {_PAIRS}"

HOURLY_ACCOUNT_PSI = f"""{drift(baseline("agent_baseline"), log("agent_log", period=HOUR), (), ["feature_cat_3"])}
SELECT metric_time, sum(day_count)::BIGINT AS request_count, count(*) FILTER (day_count > 0) AS category_count,
       count(*) FILTER (baseline_count = 0) AS new_categories, count(*) FILTER (day_count = 0) AS absent_categories,
       sum({psi_term("day_share", "baseline_share")}) AS psi
FROM pairs GROUP BY ALL"""

_WIDE_DRIFT = drift(
    baseline("regressor_baseline"),
    log("regressor_log"),
    [f"feature_{n}" for n in range(1, 25)],
    [f"feature_cat_{n}" for n in range(1, 5)],
    WEIGHT_READER,
)
WIDE_FEATURE_PSI = f"""{_WIDE_DRIFT}
SELECT metric_time, feature_name, feature_type, psi, {DRIFT_STATUS} AS drift_status FROM scores"""

_EDGE_LISTS = ", ".join(
    f"(SELECT edges FROM usable WHERE feature_name = '{name}') AS {name}_edges"
    for name in NUMERIC
)
_BUCKETS = ", ".join(
    f"if(NOT isnan({name}) AND {name}_edges IS NOT NULL, {bucket(name, name + '_edges')}, NULL) AS {name}_bucket"
    for name in NUMERIC
)
REQUEST_BUCKETS = f"""{drift(*_AGENTS)}
SELECT request_id, event_ts, {_BUCKETS} FROM (SELECT *, {_EDGE_LISTS} FROM {rows("agent_log")})"""

TOP_CONTRIBUTORS = f"""{drift(*_AGENTS)}
SELECT metric_time, feature_name,
       row_number() OVER (PARTITION BY metric_time, feature_name ORDER BY round(contribution, 9) DESC, bucket)::INT
           AS place,
       bucket, day_share, baseline_share, contribution, psi
FROM (SELECT *, {psi_term("day_share", "baseline_share")} AS contribution FROM pairs)
JOIN scores USING (metric_time, feature_name)
WHERE psi >= 0.10 QUALIFY place <= 3"""

DAY_OVER_DAY_PSI = f"""{drift(baseline("classifier_baseline"), log("classifier_log"))}
SELECT metric_time, feature_name, sum({psi_term("today.share", "yesterday.share")}) AS psi
FROM actual today
FULL JOIN (SELECT * REPLACE (metric_time + INTERVAL 1 DAY AS metric_time) FROM actual) yesterday
    USING (metric_time, feature_name, bucket)
GROUP BY ALL HAVING count(today.share) > 0 AND count(yesterday.share) > 0"""


def ks_distances(kind: str, features: tuple[str, ...]) -> str:
    """Build SQL for the exact daily KS distance between a model kind's pooled log and its baseline."""
    return f"SELECT * EXCLUDE model_name FROM {ks(baseline(f'{kind}_baseline'), log(f'{kind}_log'), features)}"


KS_DISTANCES = ks_distances("agent", NUMERIC)

_CLASSIFIERS = baseline("classifier_baseline", "agent_name"), log(
    "classifier_log", "agent_name"
)
PREDICTED_CLASS_DRIFT = f"""{drift(*_CLASSIFIERS, (), ["prediction"])}
SELECT model_name AS agent_name, metric_time, value_count AS prediction_count, psi, {DRIFT_STATUS} AS drift_status
FROM scores"""

_REGRESSORS = baseline("regressor_baseline", "agent_name"), log(
    "regressor_log", "agent_name"
)
PREDICTED_VALUE_DRIFT = f"""{drift(*_REGRESSORS, ["prediction"], ())}
SELECT model_name AS agent_name, metric_time, value_count, psi, {DRIFT_STATUS} AS drift_status FROM scores"""
