"""Reference implementation of the monitoring rules as DuckDB SQL fragments.

The fragments favour simplicity, using full sorts and dense bucket grids, and share no code with the Spark
implementation. Timestamps are timezone-naive UTC. Baselines are keyed by `model_name` throughout.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

NUMERIC = ("feature_1", "feature_2", "feature_3")
CATEGORICAL = ("feature_cat_1", "feature_cat_2")
REGRESSOR_NUMERIC = tuple(f"feature_{i}" for i in range(1, 19))

POOLED = "'my_model_or_agent'"
DAY = "date_trunc('day', event_ts)::TIMESTAMP"
HOUR = "date_trunc('hour', event_ts)"

DRIFT_STATUS = "CASE WHEN psi >= 0.25 THEN 'critical' WHEN psi >= 0.10 THEN 'warning' ELSE 'normal' END"
OVERCONFIDENT = (
    r"coalesce(regexp_matches(response, '(?i)(^|[^\pL\p{Nd}\pM_])\pM*"
    r"(always|never|guaranteed|definitely|certainly|proven|without a doubt)($|[^\pL\p{Nd}\pM_])'), false)"
)

# A capital sigma is word-final if preceded but not followed by a cased letter, skipping case-ignorable characters.
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_PASSED_OVER = r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:"
_FINAL_SIGMA = (
    rf"([{_CASED}][{_PASSED_OVER}]*)Σ([{_PASSED_OVER}]*(?:[^{_CASED}{_PASSED_OVER}]|$))"
)

# The regressor tables store one numeric feature as a string.
_IS_NUMBER = r"regexp_full_match(feature_23, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
WEIGHT_READER = {
    "feature_23": f"if({_IS_NUMBER}, try_cast(feature_23 AS DOUBLE), NULL)"
}

METRICS_COLUMNS = """model_name, metric_time, overall_status, avg_feature_psi, max_feature_psi, critical_feature_count,
    warning_feature_count, request_count, prediction_count, avg_response_length, hallucination_rate_proxy,
    overconfidence_rate"""
DETAIL_COLUMNS = f"model_name, metric_time, feature_name, feature_type, psi, {DRIFT_STATUS} AS drift_status"


def utc(column: str) -> str:
    """Convert a timestamp column to naive UTC, regardless of the session time zone."""
    return f"make_timestamp(epoch_us({column}))"


def rows(table: str) -> str:
    """Select from a log or baseline table with its timestamps converted to UTC."""
    return f"(SELECT * REPLACE ({utc('event_ts')} AS event_ts, {utc('ingest_ts')} AS ingest_ts) FROM {table})"


def baseline(table: str, model: str = POOLED, keep: str = "true") -> str:
    """Select baseline rows that have a non-null model and match the `keep` predicate, adding `model_name`."""
    return f"(SELECT *, {model} AS model_name FROM {rows(table)} WHERE {model} IS NOT NULL AND {keep})"


def log(table: str, model: str = POOLED, keep: str = "true", period: str = DAY) -> str:
    """Select log rows that have a model and event time and match `keep`, adding `model_name` and `metric_time`."""
    return f"(SELECT *, {period} AS metric_time FROM {baseline(table, model, keep)} WHERE event_ts IS NOT NULL)"


def tokens(text: str) -> str:
    """Extract distinct tokens. Final sigma and dotted I are special-cased, as DuckDB's `lower` does not handle them."""
    stripped = """trim(piece, '.,!?;:()[]{}"''')"""
    lowercased = rf"lower(regexp_replace(replace({stripped}, 'İ', 'i' || chr(775)), '{_FINAL_SIGMA}', '\1ς\2', 'g'))"
    raw_tokens = (
        rf"regexp_split_to_array(coalesce({text}, ''), '[\t-\r\x1c-\x1f\x{{85}}\pZ]')"
    )
    return (
        f"list_distinct([{lowercased} FOR piece IN {raw_tokens} IF length(piece) > 3])"
    )


def with_quality_flags(source: str) -> str:
    """Add token counts and the `ungrounded` and `overconfident` flags to agent log rows."""
    return f"""(
    SELECT *, NOT (response_tokens > 0 AND 5 * shared_tokens >= response_tokens) AS ungrounded
    FROM (SELECT *, len({tokens("response")})::INT AS response_tokens,
                 len(list_intersect({tokens("response")}, {tokens("retrieved_context")}))::INT AS shared_tokens,
                 {OVERCONFIDENT} AS overconfident
          FROM {source}))"""


def psi_term(actual: str, expected: str) -> str:
    """Compute one bucket's contribution to the population stability index (PSI)."""
    actual = f"greatest({actual}, 1e-6)"
    expected = f"greatest({expected}, 1e-6)"
    return f"({actual} - {expected}) * ln({actual} / {expected})"


def values(
    source: str, features: Sequence[str], parse_exprs: Mapping[str, str] | None = None
) -> str:
    """Unpivot numeric features to `feature_name` and `x`, dropping nulls and NaNs.

    `parse_exprs` maps string columns to the SQL expressions that parse them as numbers.
    """
    parse_exprs = parse_exprs or {}
    selects = [
        f"SELECT *, '{name}' AS feature_name, {parse_exprs.get(name, name)}::DOUBLE AS x FROM {source}"
        for name in features
    ]
    union_sql = (
        " UNION ALL ".join(selects)
        or f"SELECT *, '' AS feature_name, NULL::DOUBLE AS x FROM {source}"
    )
    return f"(SELECT * FROM ({union_sql}) WHERE NOT isnan(x))"


def edges(unpivoted_sql: str) -> str:
    """Compute `value_count` and exact decile `edges` per model and feature."""
    return f"""(
    SELECT model_name, feature_name, n AS value_count, list_sort(list(DISTINCT x)) AS edges
    FROM (SELECT model_name, feature_name, x, count(*) OVER (PARTITION BY model_name, feature_name) AS n,
                 row_number() OVER (PARTITION BY model_name, feature_name ORDER BY x) AS rank
          FROM {unpivoted_sql})
    WHERE list_contains([greatest(1, (k * n + 9) // 10) FOR k IN range(11)], rank)
    GROUP BY ALL)"""


def bucket(value: str = "x", bin_edges: str = "edges") -> str:
    """Map a value to its bucket label, or 'unknown' if it falls outside the bin edges."""
    return f"""CASE WHEN {value} < {bin_edges}[1] OR {value} > {bin_edges}[-1] THEN 'unknown'
        ELSE 'bin_' || least(len([e FOR e IN {bin_edges} IF e <= {value}]), len({bin_edges}) - 1) END"""


def drift(
    baseline_sql: str,
    log_sql: str,
    numeric: Sequence[str] = NUMERIC,
    categorical: Sequence[str] = CATEGORICAL,
    parse_exprs: Mapping[str, str] | None = None,
) -> str:
    """Build the WITH clause that computes PSI per model, period and feature.

    The CTEs are `base`, `log`, `usable` (bin edges), `expected` and `actual` (bucket proportions), `grid`, `pairs`
    and `scores`.
    """

    def build_distribution_sql(source: str, group_cols: str) -> str:
        selects = [
            f"""SELECT {group_cols}, feature_name, 'numeric' AS feature_type, {bucket()} AS bucket
                FROM {values(source, numeric, parse_exprs)} JOIN usable USING (model_name, feature_name)""",
        ]
        for name in categorical:
            selects.append(
                f"SELECT {group_cols}, '{name}', 'categorical', coalesce({name}::VARCHAR, 'NULL') FROM {source}"
            )
        return f"""SELECT *, row_count / sum(row_count) OVER (PARTITION BY {group_cols}, feature_name) AS share
            FROM (SELECT *, count(*) AS row_count FROM ({" UNION ALL ".join(selects)}) GROUP BY ALL)"""

    return f"""
WITH base AS MATERIALIZED {baseline_sql},
log AS MATERIALIZED {log_sql},
usable AS (SELECT * FROM {edges(values("base", numeric, parse_exprs))} WHERE len(edges) >= 3),
expected AS ({build_distribution_sql("base", "model_name")}),
actual AS ({build_distribution_sql("log", "model_name, metric_time")}),
grid AS (
    SELECT model_name, metric_time, feature_name, feature_type, bucket FROM actual
    UNION
    SELECT model_name, metric_time, feature_name, feature_type, bucket
    FROM expected
    JOIN (SELECT DISTINCT model_name, metric_time, feature_name FROM actual) USING (model_name, feature_name)),
pairs AS (
    SELECT grid.*, coalesce(a.row_count, 0) AS day_count, coalesce(a.share, 0) AS day_share,
           coalesce(e.row_count, 0) AS baseline_count, coalesce(e.share, 0) AS baseline_share
    FROM grid LEFT JOIN actual a USING (model_name, metric_time, feature_name, bucket)
              LEFT JOIN expected e USING (model_name, feature_name, bucket)),
scores AS (
    SELECT model_name, metric_time, feature_name, feature_type, sum(day_count)::BIGINT AS value_count,
           sum({psi_term("day_share", "baseline_share")}) AS psi
    FROM pairs GROUP BY ALL)"""


def ks(baseline_sql: str, log_sql: str, features: Sequence[str] = NUMERIC) -> str:
    """Compute each period's Kolmogorov-Smirnov distance from its baseline, replicating the baseline per period."""
    group_cols = "model_name, metric_time, feature_name"
    return f"""(
WITH periods AS (SELECT {group_cols}, x FROM {values(log_sql, features)}),
pooled AS (
    SELECT *, 1 AS own FROM periods
    UNION ALL
    SELECT {group_cols}, x, 0 FROM {values(baseline_sql, features)}
    JOIN (SELECT DISTINCT {group_cols} FROM periods) USING (model_name, feature_name)),
running AS (
    SELECT {group_cols}, sum(own) OVER upto AS period_upto, sum(1 - own) OVER upto AS baseline_upto,
           (sum(own) OVER whole)::BIGINT AS value_count, (sum(1 - own) OVER whole)::BIGINT AS baseline_count
    FROM pooled WINDOW whole AS (PARTITION BY {group_cols}), upto AS (PARTITION BY {group_cols} ORDER BY x))
SELECT {group_cols}, value_count, baseline_count, max(abs(period_upto / value_count - baseline_upto / baseline_count)) AS ks
FROM running WHERE baseline_count > 0 GROUP BY ALL)"""


def all_measures(numeric: Sequence[str] = NUMERIC) -> str:
    """Build the `measures` CTE, a full outer join of the `psi` and `ks` scores, to append after `drift`."""
    return f""",
measures AS (
    SELECT model_name, metric_time, feature_name,
           if(feature_name = 'prediction', 'prediction', coalesce(feature_type, 'numeric')) AS feature_type,
           psi, ks, {DRIFT_STATUS} AS drift_status
    FROM scores FULL JOIN {ks("base", "log", numeric)} USING (model_name, metric_time, feature_name))"""


def metrics(model_type: str) -> str:
    """Build the `metrics` CTE to append after `drift`, for 'agent', 'classifier', 'regressor' or any other type."""
    null_double = "NULL::DOUBLE"
    length, ungrounded, overconfident = (
        ("length(response)", "ungrounded::INT", "overconfident::INT")
        if model_type == "agent"
        else (null_double, null_double, null_double)
    )
    return f""",
traffic AS (
    SELECT model_name, metric_time, count(*) AS request_count, count(*) AS prediction_count,
           avg({length}) AS avg_response_length, avg({ungrounded}) AS hallucination_rate_proxy,
           avg({overconfident}) AS overconfidence_rate,
           avg({"coalesce(prediction = label, false)::INT" if model_type == "classifier" else null_double}) AS accuracy,
           avg({"abs(prediction - label)" if model_type == "regressor" else null_double}) AS mae
    FROM {with_quality_flags("log") if model_type == "agent" else "log"} GROUP BY ALL),
summary AS (
    SELECT model_name, metric_time, avg(psi) AS avg_feature_psi, max(psi) AS max_feature_psi,
           count(*) FILTER (psi >= 0.25) AS critical_feature_count,
           count(*) FILTER (psi >= 0.10 AND psi < 0.25) AS warning_feature_count
    FROM scores GROUP BY ALL),
metrics AS (
    SELECT *, CASE WHEN max_feature_psi >= 0.25 OR hallucination_rate_proxy >= 0.10 THEN 'critical'
                   WHEN max_feature_psi >= 0.10 OR hallucination_rate_proxy >= 0.05 THEN 'warning'
                   ELSE 'normal' END AS overall_status
    FROM traffic LEFT JOIN summary USING (model_name, metric_time))"""


def run(
    model_type: str,
    model: str = POOLED,
    day: str = "2025-03-31",
    period: str = DAY,
    keep: str = "true",
    landed: str = "true",
) -> str:
    """Build the WITH clause for a monitoring run on `day` over one model type's tables, with default lookbacks."""
    baseline_sql = baseline(
        f"{model_type}_baseline", model, f"event_ts >= DATE '{day}' - 30 AND {keep}"
    )
    log_sql = log(
        f"{model_type}_log",
        model,
        f"event_ts >= DATE '{day}' - 7 AND {keep} AND {landed}",
        period,
    )
    return drift(baseline_sql, log_sql) + metrics(model_type)


HOURLY_GROUNDING = f"""(
    SELECT agent_name, metric_time, count(*) AS request_count, count(*) FILTER (ungrounded) AS ungrounded_count
    FROM {with_quality_flags(log("agent_log", "agent_name", period=HOUR))} GROUP BY ALL)"""
