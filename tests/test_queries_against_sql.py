"""Check each built-in query that can be expressed in SQL against its reference SQL."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from driftmark.queries import (
    baselines,
    baselines_sql,
    dashboards,
    dashboards_sql,
    drift,
    drift_sql,
    monitors,
    monitors_sql,
    performance,
    performance_sql,
    quality,
    quality_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql

SQL = {
    monitors.monitor_llm_agent_daily: monitors_sql.AGENT_DAILY_METRICS,
    monitors.monitor_classifier_daily: monitors_sql.CLASSIFIER_DAILY_METRICS,
    monitors.monitor_regressor_daily: monitors_sql.REGRESSOR_DAILY_METRICS,
    monitors.monitor_llm_agent_hourly: monitors_sql.AGENT_HOURLY_METRICS,
    monitors.monitor_one_agent: monitors_sql.ONE_AGENT_METRICS,
    monitors.monitor_without_context: monitors_sql.METRICS_WITHOUT_CONTEXT,
    monitors.monitor_per_agent: monitors_sql.PER_AGENT_METRICS,
    monitors.monitor_local_days: monitors_sql.LOCAL_DAY_METRICS,
    monitors.monitor_drift_only: monitors_sql.EVENT_DRIFT_METRICS,
    monitors.feature_detail_table: monitors_sql.AGENT_FEATURE_DETAIL,
    monitors.monitor_prediction_drift: monitors_sql.DETAIL_WITH_PREDICTION_DRIFT,
    monitors.feature_detail_with_ks: monitors_sql.DETAIL_WITH_KS,
    monitors.monitor_expected_answers: monitors_sql.METRICS_WITH_ANSWER_OVERLAP,
    monitors.monitor_fleet: monitors_sql.FLEET_METRICS,
    monitors.fleet_own_columns: monitors_sql.DRAFT_FLEET_METRICS,
    monitors.fleet_drift_detail: monitors_sql.FLEET_DETAIL,
    monitors.monitor_config_audit: monitors_sql.CONFIG_FINDINGS,
    monitors.monitor_backfill: monitors_sql.BACKFILLED_DETAIL,
    monitors.incremental_drift_history: monitors_sql.DRIFT_HISTORY,
    monitors.monitor_history_upsert: monitors_sql.METRICS_HISTORY,
    monitors.monitor_rerun_after_stop: monitors_sql.DETAIL_WITH_METRICS,
    monitors.monitor_failed_write: monitors_sql.SNAPSHOTS_AFTER_FAILED_WRITES,
    monitors.incremental_refresh: monitors_sql.INCREMENTAL_METRICS,
    dashboards.view_summary: dashboards_sql.SUMMARY_OF_ALL_MODELS,
    dashboards.view_feature_drift: dashboards_sql.PER_AGENT_FEATURE_DRIFT,
    dashboards.view_latest: dashboards_sql.LATEST_METRICS,
    dashboards.dashboard_kpi_tiles: dashboards_sql.KPI_TILES,
    dashboards.dashboard_time_series: dashboards_sql.TIME_SERIES,
    dashboards.dashboard_latest_feature_bars: dashboards_sql.LATEST_FEATURE_BARS,
    dashboards.dashboard_feature_table: dashboards_sql.FEATURE_TABLE,
    dashboards.threshold_alerts: dashboards_sql.THRESHOLD_ALERTS,
    dashboards.new_alerts: dashboards_sql.NEW_ALERTS,
    dashboards.fleet_alerts: dashboards_sql.FLEET_ALERTS,
    dashboards.alert_episodes: dashboards_sql.ALERT_EPISODES,
    baselines.baseline_profile: baselines_sql.AGENT_PROFILES,
    baselines.baseline_refresh: baselines_sql.REFRESHED_BASELINE,
    baselines.decile_edges: baselines_sql.DECILE_EDGES,
    baselines.lookback_coverage: baselines_sql.LOOKBACK_COVERAGE,
    baselines.skipped_features: baselines_sql.SKIPPED_FEATURES,
    baselines.feature_missing_rates: baselines_sql.MISSING_RATES,
    baselines.traffic_gaps: baselines_sql.TRAFFIC_GAPS,
    drift.numeric_psi: drift_sql.NUMERIC_PSI,
    drift.categorical_psi: drift_sql.CATEGORICAL_PSI,
    drift.high_cardinality_psi: drift_sql.HOURLY_ACCOUNT_PSI,
    drift.wide_feature_psi: drift_sql.WIDE_FEATURE_PSI,
    drift.numeric_bins: drift_sql.REQUEST_BUCKETS,
    drift.numeric_distribution: drift_sql.NUMERIC_DISTRIBUTION,
    drift.categorical_distribution: drift_sql.CATEGORICAL_DISTRIBUTION,
    drift.psi_top_contributors: drift_sql.TOP_CONTRIBUTORS,
    drift.day_over_day_psi: drift_sql.DAY_OVER_DAY_PSI,
    drift.ks_statistic: drift_sql.KS_DISTANCES,
    drift.prediction_drift_classes: drift_sql.PREDICTED_CLASS_DRIFT,
    drift.prediction_drift_values: drift_sql.PREDICTED_VALUE_DRIFT,
    quality.grounding_flags: quality_sql.GROUNDING_FLAGS,
    quality.overconfidence_flags: quality_sql.OVERCONFIDENCE_FLAGS,
    quality.quality_metrics: quality_sql.DAILY_QUALITY,
    quality.quality_by_segment: quality_sql.QUALITY_CUBE,
    quality.answer_overlap: quality_sql.ANSWER_OVERLAP,
    quality.response_vocabulary_drift: quality_sql.VOCABULARY_DRIFT,
    quality.grounding_threshold_sweep: quality_sql.THRESHOLD_SWEEP,
    quality.review_queue: quality_sql.REVIEW_QUEUE,
    quality.unsupported_terms: quality_sql.UNSUPPORTED_TERMS,
    performance.classification_accuracy: performance_sql.DAILY_ACCURACY,
    performance.restated_accuracy: performance_sql.RESTATED_ACCURACY,
    performance.per_class_performance: performance_sql.PER_CLASS_PERFORMANCE,
    performance.regression_error: performance_sql.DAILY_ERROR,
    performance.error_by_feature_bin: performance_sql.ERROR_BY_BIN,
    performance.drift_error_correlation: performance_sql.DRIFT_ERROR_CORRELATION,
    streams.stream_monitor_metrics: streams_sql.METRICS_OF_WHOLE_LOG,
    streams.stream_drift_detail: streams_sql.CLASSIFIER_DRIFT_DETAIL,
    streams.stream_feature_psi: streams_sql.CLASSIFIER_FEATURE_DRIFT,
    streams.stream_quality_hourly: streams_sql.ON_TIME_HOURLY_QUALITY,
    streams.stream_sliding_alerts: streams_sql.SLIDING_ALERTS,
    streams.stream_label_accuracy: streams_sql.ACCURACY_FROM_LATE_LABELS,
}

# Queries that create tables, iterate, or must return rows even for empty input.
EMPTY_INPUT_QUERIES = [
    monitors.monitor_llm_agent_daily,
    monitors.feature_detail_table,
    monitors.monitor_fleet,
    monitors.fleet_own_columns,
    monitors.fleet_drift_detail,
    monitors.monitor_backfill,
    monitors.incremental_refresh,
    drift.ks_statistic,
    drift.numeric_bins,
    quality.quality_by_segment,
    quality.grounding_threshold_sweep,
    streams.stream_sliding_alerts,
    streams.stream_drift_detail,
]

CASES = [(query, tables) for tables in ("odd_dir", "given_dir") for query in SQL]
CASES += [(query, "empty_dir") for query in EMPTY_INPUT_QUERIES]


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple, Future]]:
    """Run the selected comparisons concurrently, since each is a series of small jobs that leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)

    def submit_comparison(query, tables: str) -> Future:
        data_dir = request.getfixturevalue(tables)
        return pool.submit(
            lambda: assert_matches_sql(query(spark, data_dir), data_dir, SQL[query])
        )

    yield {
        (case["query"], case["tables"]): submit_comparison(**case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "tables"), CASES)
def test_query_matches_reference_sql(comparisons, query, tables):
    comparisons[query, tables].result()
