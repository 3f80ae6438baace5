"""Test reports on small inputs against hand-computed results. All responses and contexts are synthetic."""

import math
from datetime import timedelta

from driftmark.operators import performance, psi, quality
from driftmark.operators.alerts import alert_episodes
from driftmark.operators.coverage import traffic_gaps
from tests.support import assert_same_rows, collect_rows, utc

MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (
    utc(f"2025-03-{day}") for day in (24, 25, 26, 27)
)
FEATURE = ["feature_name"]


def hour(offset: int):
    return MONDAY + timedelta(hours=offset)


def shares(spark, counts_by_period: dict):
    """Compute one feature's bucket shares from its bucket counts per period. The baseline's period is None."""
    rows = [
        (period, "zone", *bucket)
        for period, buckets in counts_by_period.items()
        for bucket in buckets.items()
    ]
    schema = "metric_time timestamp, feature_name string, bucket string, row_count long"
    return psi.with_shares(spark.createDataFrame(rows, schema), FEATURE)


def test_alert_episode_ends_at_below_threshold_or_missing_hour(spark):
    rows = [
        ("a", hour(0), 20, 1),
        ("a", hour(1), 10, 1),
        ("a", hour(2), 21, 1),
        ("a", hour(3), 20, 1),
    ]
    schema = "agent_name string, metric_time timestamp, request_count long, ungrounded_count long"
    episodes = alert_episodes(
        spark.createDataFrame(
            [*rows, ("a", hour(5), 2, 2), ("b", hour(4), 16, 1)], schema
        )
    )
    expected = [
        ("a", hour(0), hour(2), 30, 2, 0.1, "critical"),
        ("a", hour(3), hour(4), 20, 1, 0.05, "warning"),
        ("a", hour(5), hour(6), 2, 2, 1.0, "critical"),
        ("b", hour(4), hour(5), 16, 1, 0.0625, "warning"),
    ]
    assert_same_rows(episodes, expected)


def test_traffic_gaps_are_bounded_by_active_hours(spark):
    rows = [
        ("a", utc("2025-03-24T00:59:59")),
        ("a", hour(1)),
        ("a", hour(5)),
        ("a", None),
        ("b", hour(3)),
    ]
    log_df = spark.createDataFrame(
        [*rows, (None, hour(0)), (None, hour(9))],
        "agent_name string, event_ts timestamp",
    )
    assert_same_rows(traffic_gaps(log_df), [("a", hour(2), hour(5), 3)])


def test_top_contributors_aligns_only_drifting_days_with_baseline(spark, monkeypatch):
    baseline_counts = {"a": 2, "b": 2, "c": 2, "d": 2}
    shares_df = shares(
        spark,
        {
            None: baseline_counts,
            MONDAY: baseline_counts,
            TUESDAY: {"a": 5, "b": 1, "c": 1, "d": 1},
        },
    )
    captured_dfs = []
    original_side_by_side = psi.side_by_side
    monkeypatch.setattr(
        psi,
        "side_by_side",
        lambda df, keys: captured_dfs.append(df) or original_side_by_side(df, keys),
    )
    contributors = psi.top_contributors(shares_df, FEATURE, 0.1).select(
        "metric_time", "place", "bucket", "contribution", "psi"
    )
    increase_psi = 3 / 8 * math.log(2.5)
    decrease_psi = math.log(2) / 8
    ranked_buckets = [
        (1, "a", increase_psi),
        (2, "b", decrease_psi),
        (3, "c", decrease_psi),
    ]
    assert_same_rows(
        contributors,
        [
            (TUESDAY, *bucket, increase_psi + 3 * decrease_psi)
            for bucket in ranked_buckets
        ],
    )
    assert set(collect_rows(captured_dfs[0].select("metric_time"))) == {
        (None,),
        (TUESDAY,),
    }


def test_day_over_day_psi_compares_only_consecutive_calendar_days(spark):
    daily_shares = shares(
        spark, {MONDAY: {"a": 1, "b": 1}, TUESDAY: {"a": 3, "b": 1}, THURSDAY: {"a": 1}}
    )
    assert_same_rows(
        psi.compute_day_over_day_psi(daily_shares, FEATURE).select(
            "metric_time", "psi"
        ),
        [(TUESDAY, math.log(3) / 4)],
    )


def test_subtotals_count_distinct_requests_and_weight_rates_by_row_count(spark):
    rows = [
        (1, "a", "parcel", "parcel"),
        (1, "b", "never", "parcel"),
        *[(2, "b", "parcel", "parcel")] * 2,
    ]
    log_df = spark.createDataFrame(
        rows,
        "request_id long, agent_name string, response string, retrieved_context string",
    )
    expected = [
        (0, "a", 1, 1, 0.0, 0.0),
        (0, "b", 3, 2, 1 / 3, 1 / 3),
        (1, None, 4, 2, 0.25, 0.25),
    ]
    assert_same_rows(quality.quality_cube(log_df, ["agent_name"]), expected)


def test_overlap_equal_to_threshold_is_not_flagged(spark):
    rows = [
        ("", "text", True),
        ("alpha beta gamma delta", "alpha", True),
        ("alpha beta", "alpha", False),
    ]
    cases = spark.createDataFrame(
        rows, "response string, retrieved_context string, verdict boolean"
    )
    expected = [
        (25, 1, 0, 1, 1, 1.0, 0.5),
        (50, 2, 0, 0, 1, 1.0, 1.0),
        (55, 2, 1, 0, 0, 2 / 3, 1.0),
    ]
    assert_same_rows(quality.sweep_thresholds(cases, [25, 50, 55]), expected)


def test_unsupported_terms_count_responses_with_non_null_context(spark):
    rows = [
        ("Refund refund today", "today"),
        ("refund today", "refund"),
        ("refund cheap", ""),
        ("voucher", None),
    ]
    log_df = spark.createDataFrame(
        rows, "response string, retrieved_context string"
    ).selectExpr("*", "'a' AS agent")
    terms = quality.find_unsupported_terms(log_df, ["agent"], 2).select(
        "place", "token", "unsupported_count", "response_count"
    )
    assert_same_rows(terms, [(1, "refund", 2, 3), (2, "cheap", 1, 1)])


def test_per_class_precision_and_recall(spark):
    pairs = [
        ("yes", "yes"),
        ("yes", "yes"),
        ("yes", "no"),
        ("maybe", "yes"),
        ("no", None),
        (None, "no"),
    ]
    log_df = spark.createDataFrame(pairs, "prediction string, label string")
    expected = [
        ("yes", 3, 3, 2, 2 / 3, 2 / 3),
        ("no", 0, 1, 0, None, 0.0),
        ("maybe", 1, 0, 0, 0.0, None),
    ]
    assert_same_rows(performance.compute_class_metrics(log_df, []), expected)


def test_drift_error_correlation_requires_three_days_and_nonzero_variance(spark):
    days = [MONDAY, TUESDAY, WEDNESDAY]
    psi_by_feature = {
        "partly": [0.1, 0.3, 0.2],
        "against": [0.3, 0.2, 0.1],
        "flat": [0.1] * 3,
        "short": [0.1, 0.2],
    }
    rows = [
        (day, name, value)
        for name, values in psi_by_feature.items()
        for day, value in zip(days, values)
    ]
    psi_df = spark.createDataFrame(
        rows, "metric_time timestamp, feature_name string, psi double"
    )
    log_rows = [
        (MONDAY, 1.0, 0.0),
        (MONDAY, math.inf, 0.0),
        (TUESDAY, 0.0, 2.0),
        (WEDNESDAY, 4.0, 1.0),
    ]
    log_df = spark.createDataFrame(
        log_rows, "metric_time timestamp, prediction double, label double"
    )
    expected = [
        ("partly", 3, 0.5),
        ("against", 3, -1.0),
        ("flat", 3, None),
        ("short", 2, None),
    ]
    assert_same_rows(
        performance.correlate_drift_with_error(psi_df, log_df, []), expected
    )
