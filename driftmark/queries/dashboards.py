"""Queries for dashboards and alerting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftmark.operators import alerts, dashboards
from driftmark.operators.metrics import MonitorResult
from driftmark.operators.quality import hourly_grounding
from driftmark.plans.concurrency import run_concurrently
from driftmark.plans.fleet import Fleet
from driftmark.plans.monitor import Monitor, run_monitor, run_monitors
from driftmark.plans.outbox import AlertOutbox
from driftmark.plans.outputs import (
    FEATURE_DRIFT_VIEW,
    LATEST_VIEW,
    SUMMARY_VIEW,
    MonitorTables,
)
from driftmark.queries.standard import (
    EARLIER_RUN_DATE,
    RUN_DATE,
    load_agent_texts,
    fleet_settings,
    per_agent_settings,
    standard_settings,
)
from driftmark.settings import CLASSIFICATION, LLM_AGENT, REGRESSION
from driftmark.sources.store import Store

_POOLED_MONITORS = {
    "agents": LLM_AGENT,
    "classifiers": CLASSIFICATION,
    "regressors": REGRESSION,
}


def view_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary view, newest first, over the pooled daily runs of agents, classifiers and regressors."""
    runs = [
        standard_settings(spark, data_dir, kind).but(model_name=name)
        for name, kind in _POOLED_MONITORS.items()
    ]
    results = run_concurrently(
        spark, *(Monitor(spark, settings).evaluate for settings in runs)
    )
    tables = MonitorTables(Store.scratch(spark, "summary"))
    tables.replace(MonitorResult.combined(results))
    tables.create_views()
    return tables.store.read(SUMMARY_VIEW)


def view_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature drift view for all agents, ordered by period and then PSI, both descending."""
    settings = per_agent_settings(spark, data_dir)
    tables = MonitorTables(Store(spark, settings.output))
    tables.store.overwrite(
        tables.detail_table, Monitor(spark, settings).feature_detail()
    )
    tables.create_feature_drift_view()
    return tables.store.read(FEATURE_DRIFT_VIEW)


def view_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest view, which holds each agent's most recent metrics row."""
    settings = per_agent_settings(spark, data_dir)
    run_monitor(spark, settings)
    return Store(spark, settings.output).read(LATEST_VIEW)


def dashboard_kpi_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI tiles for every configured monitor."""
    return dashboards.kpi_tiles(
        Fleet(spark, fleet_settings(spark, data_dir)).evaluate().metrics
    )


def dashboard_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's maximum drift, hallucination rate and volume over time, for line charts."""
    return dashboards.time_series(
        Monitor(spark, per_agent_settings(spark, data_dir)).evaluate().metrics
    )


def dashboard_latest_feature_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-feature drift for each agent's most recent day, for bar charts."""
    return dashboards.latest_feature_bars(
        Monitor(spark, per_agent_settings(spark, data_dir)).feature_detail()
    )


def dashboard_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest drift status and its duration per agent and feature, to separate new from ongoing drift."""
    return dashboards.feature_table(
        Monitor(spark, per_agent_settings(spark, data_dir)).feature_detail()
    )


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for every agent and day whose maximum drift or hallucination rate reaches a threshold."""
    return alerts.threshold_alerts(
        Monitor(spark, per_agent_settings(spark, data_dir)).evaluate().metrics
    )


def new_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a scheduled per-agent run's alerts, deduplicated against the previous run so that none is sent twice."""
    settings = per_agent_settings(spark, data_dir).but(
        landed_by_run_date=True, post_alerts=True
    )
    run_monitors(
        spark, [settings.but(run_date=day) for day in (EARLIER_RUN_DATE, RUN_DATE)]
    )
    posted = AlertOutbox(Store(spark, settings.output), settings.model_name).posted()
    return posted.filter(posted["run_date"] == RUN_DATE).drop("run_date", "posting")


def fleet_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for every configured monitor and period that reaches one of that monitor's thresholds."""
    fleet = Fleet(spark, fleet_settings(spark, data_dir))
    return fleet.alerts(fleet.evaluate().metrics)


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each agent's hours with a high hallucination rate into episodes, so one incident raises one alert."""
    return alerts.alert_episodes(hourly_grounding(load_agent_texts(spark, data_dir)))
