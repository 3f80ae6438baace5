"""DuckDB SQL equivalents of the response quality queries."""

from driftmark.queries.rules_sql import (
    OVERCONFIDENT,
    with_quality_flags,
    log,
    psi_term,
    rows,
    tokens,
)

_DAILY = with_quality_flags(log("agent_log"))

QUALITY_RATES = """count(*) AS request_count, avg(length(response)) AS avg_response_length,
    avg(ungrounded::INT) AS hallucination_rate_proxy, avg(overconfident::INT) AS overconfidence_rate"""

GROUNDING_FLAGS = f"""
SELECT request_id, event_ts, response_tokens, shared_tokens, (NOT ungrounded)::INT AS is_grounded_proxy,
       ungrounded::INT AS hallucination_proxy
FROM {with_quality_flags(rows("agent_log"))}"""

OVERCONFIDENCE_FLAGS = f"""
SELECT request_id, event_ts, length(response)::INT AS response_length,
       {OVERCONFIDENT}::INT AS overconfident_language_flag
FROM {rows("agent_log")}"""

DAILY_QUALITY = (
    f"SELECT agent_name, metric_time, {QUALITY_RATES} FROM {_DAILY} GROUP BY ALL"
)

QUALITY_CUBE = f"""
SELECT grouping(agent_name, feature_cat_1, metric_time)::INT AS rolled_up, agent_name, feature_cat_1, metric_time,
       count(*) AS request_count, count(DISTINCT request_id) AS distinct_requests,
       avg(ungrounded::INT) AS hallucination_rate_proxy, avg(overconfident::INT) AS overconfidence_rate
FROM {_DAILY} GROUP BY CUBE (agent_name, feature_cat_1, metric_time) HAVING count(*) > 0"""

ANSWER_OVERLAP = f"""
SELECT agent_name, metric_time, count(*) AS request_count, count(expected_answer) AS expected_count,
       count(*) FILTER (len(own) > 0 AND 5 * len(list_intersect(own, expected)) >= len(own)) AS matched_count,
       matched_count / nullif(expected_count, 0) AS answer_overlap_rate
FROM (SELECT *, {tokens("response")} AS own, {tokens("expected_answer")} AS expected FROM {log("agent_log")})
GROUP BY agent_name, metric_time"""

VOCABULARY_DRIFT = f"""
WITH actual AS (
    SELECT metric_time, token, count(*) / sum(count(*)) OVER (PARTITION BY metric_time) AS share
    FROM (SELECT metric_time, unnest({tokens("response")}) AS token FROM {log("agent_log")})
    GROUP BY metric_time, token),
expected AS (
    SELECT token, count(*) / sum(count(*)) OVER () AS share
    FROM (SELECT unnest({tokens("response")}) AS token FROM agent_baseline) GROUP BY token)
SELECT metric_time, count(a.share) AS distinct_tokens, count(*) FILTER (e.share IS NULL) AS new_tokens,
       sum({psi_term("a.share", "e.share")}) AS psi
FROM actual a
FULL JOIN (SELECT *, unnest((SELECT list(DISTINCT metric_time) FROM actual)) AS metric_time FROM expected) e
    USING (metric_time, token)
GROUP BY ALL"""

THRESHOLD_SWEEP = f"""
WITH verdicts AS (
    SELECT request_id, hallucinated AS verdict FROM response_reviews WHERE hallucinated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY reviewed_ts DESC, review_id DESC) = 1),
cases AS (
    SELECT *, response_tokens = 0 OR 100 * shared_tokens < threshold_percent * response_tokens AS suspect
    FROM (SELECT verdict, response_tokens, shared_tokens, unnest(range(5, 101, 5)) AS threshold_percent
          FROM {with_quality_flags("agent_log")} JOIN verdicts USING (request_id)))
SELECT threshold_percent::INT AS threshold_percent,
       count(*) FILTER (suspect AND verdict) AS true_positives,
       count(*) FILTER (suspect AND NOT verdict) AS false_positives,
       count(*) FILTER (NOT suspect AND verdict) AS false_negatives,
       count(*) FILTER (NOT suspect AND NOT verdict) AS true_negatives,
       avg(verdict::INT) FILTER (suspect) AS proxy_precision, avg(suspect::INT) FILTER (verdict) AS proxy_recall
FROM range(5, 101, 5) thresholds(threshold_percent) LEFT JOIN cases USING (threshold_percent) GROUP BY ALL"""

REVIEW_QUEUE = f"""
SELECT agent_name, metric_time,
       row_number() OVER (PARTITION BY agent_name, metric_time
                          ORDER BY overconfident DESC, overlap, response_tokens DESC, request_id)::INT AS place,
       request_id, overconfident, overlap, response_tokens
FROM (SELECT *, shared_tokens / response_tokens AS overlap FROM {_DAILY}
      WHERE agent_name IS NOT NULL AND ungrounded AND response_tokens > 0)
QUALIFY place <= 10"""

UNSUPPORTED_TERMS = f"""
WITH texts AS (
    SELECT agent_name, {tokens("response")} AS own, list_intersect(own, {tokens("retrieved_context")}) AS supported
    FROM agent_log WHERE agent_name IS NOT NULL AND retrieved_context IS NOT NULL),
counts AS (
    SELECT agent_name, token, count(*) FILTER (NOT list_contains(supported, token)) AS unsupported_count,
           count(*) AS response_count
    FROM (SELECT agent_name, supported, unnest(own) AS token FROM texts) GROUP BY ALL)
SELECT agent_name, row_number() OVER (PARTITION BY agent_name ORDER BY unsupported_count DESC, token)::INT AS place,
       token, unsupported_count, response_count
FROM counts WHERE unsupported_count > 0 QUALIFY place <= 20"""
