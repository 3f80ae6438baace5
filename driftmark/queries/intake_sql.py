"""DuckDB SQL for log validation, deduplication and late-arriving labels."""

from driftmark.queries.rules_sql import rows


def _is_blank(column: str) -> str:
    return f"coalesce(trim({column}, ' ' || chr(9) || chr(10) || chr(13)), '') = ''"


_IS_OUTPUT_MISSING = {
    "agent_log": _is_blank("response"),
    "classifier_log": _is_blank("prediction"),
    "regressor_log": "coalesce(isnan(prediction), true)",
}
QUARANTINED_ROWS = " UNION ALL ".join(
    f"""SELECT '{table}' AS log_name, request_id, ingest_ts, event_ts IS NULL AS missing_time,
               {_is_blank("agent_name")} AS missing_agent, {missing_output_expr} AS missing_output
        FROM {rows(table)} WHERE missing_time OR missing_agent OR missing_output"""
    for table, missing_output_expr in _IS_OUTPUT_MISSING.items()
)

LAST_ROW_PER_REQUEST = f"""
SELECT request_id, ingest_ts, event_ts, agent_name, response, count(*) OVER (PARTITION BY request_id) AS copies
FROM {rows("agent_log")}
QUALIFY row_number() OVER (
    PARTITION BY request_id
    ORDER BY ingest_ts DESC, event_ts DESC NULLS LAST, agent_name DESC NULLS LAST, response DESC NULLS LAST) = 1"""

LOG_WITH_LATE_LABELS = f"""
WITH winners AS (
    SELECT request_id, label AS late FROM late_labels WHERE label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY labeled_ts DESC, label_id DESC) = 1)
SELECT request_id, event_ts, agent_name, prediction, coalesce(late, logged.label) AS label,
       CASE WHEN late IS NOT NULL THEN 'late' WHEN logged.label IS NOT NULL THEN 'log' ELSE 'none' END AS label_source
FROM {rows("classifier_log")} logged LEFT JOIN winners USING (request_id)"""
