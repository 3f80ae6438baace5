"""End-to-end monitoring runs."""

from __future__ import annotations

import logging
import re
from dataclasses import replace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from driftmark.operators.metrics import DETAIL_COLUMNS, PERIOD_KEY, drop_unused_metrics
from driftmark.operators.reshape import union_all
from driftmark.operators.traffic import ANSWER_METRIC
from driftmark.plans.audit import audit_fleet
from driftmark.plans.backfill import run_backfill
from driftmark.plans.fleet import run_fleet
from driftmark.plans.incremental import run_incremental
from driftmark.plans.monitor import Monitor, run_monitor, run_monitors
from driftmark.plans.outputs import (
    FEATURE_DRIFT_VIEW,
    SUMMARY_VIEW,
    IncompleteRunError,
    MonitorTables,
)
from driftmark.queries.standard import (
    ALL_MEASURES,
    EARLIER_RUN_DATE,
    RUN_DATE,
    fleet_settings,
    per_agent_settings,
    standard_settings,
    without_lookbacks,
)
from driftmark.settings import (
    CLASSIFICATION,
    LLM_AGENT,
    REGRESSION,
    Columns,
    Features,
    MonitorSettings,
    Output,
    Source,
)
from driftmark.sources.scratch import checkpoint
from driftmark.sources.store import Store, scratch_output
from driftmark.sources.tables import read_table, table_path

_LOG = logging.getLogger(__name__)


def monitor_llm_agent_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily drift, response quality and status pooled across agents, writing two tables and three views."""
    return run_monitor(spark, standard_settings(spark, data_dir))


def monitor_classifier_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily drift, accuracy and status pooled across classifiers."""
    return run_monitor(spark, standard_settings(spark, data_dir, CLASSIFICATION))


def monitor_regressor_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily drift, mean absolute error and status pooled across regressors."""
    return run_monitor(spark, standard_settings(spark, data_dir, REGRESSION))


def monitor_llm_agent_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the agent monitor at hourly grain, for traffic with enough volume to give reliable hourly metrics."""
    return run_monitor(spark, standard_settings(spark, data_dir).but(grain="hour"))


def monitor_one_agent(
    spark: SparkSession, data_dir: str, agent: str = "helpdesk_agent_v3"
) -> DataFrame:
    """Run the daily monitor with the shared input tables filtered to a single agent."""
    return run_monitor(
        spark, standard_settings(spark, data_dir).but(agent=agent, model_name=agent)
    )


def monitor_without_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily monitor for agents that log no retrieved context and therefore have no hallucination rate."""
    return run_monitor(
        spark, standard_settings(spark, data_dir).but(columns=Columns(context=None))
    )


def monitor_per_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every agent against its own baseline in a single run."""
    return run_monitor(spark, per_agent_settings(spark, data_dir))


def monitor_local_days(
    spark: SparkSession, data_dir: str, time_zone: str = "Europe/Berlin"
) -> DataFrame:
    """Run the classifier monitor by calendar day in `time_zone`, accounting for daylight saving transitions."""
    return run_monitor(
        spark,
        standard_settings(spark, data_dir, CLASSIFICATION).but(time_zone=time_zone),
    )


def monitor_drift_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor drift and volume of an event table with custom column names, comparing its last week to prior weeks."""
    events_path = table_path(data_dir, "events")
    settings = MonitorSettings(
        baseline_table=events_path,
        log_table=events_path,
        model_type="other",
        columns=Columns(event_time="ts"),
        features=Features(numeric=["value"], categorical=["event_type", "user_id"]),
        run_date=date(2024, 1, 30),
        baseline_before=date(2024, 1, 23),
        output=scratch_output(spark, "events"),
    )
    return run_monitor(spark, settings)


def feature_detail_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the feature detail table of the daily agent run, without reading free-text columns."""
    settings = standard_settings(spark, data_dir)
    detail = Monitor(spark, settings).feature_detail()
    return Store(spark, settings.output).overwrite(settings.output.detail_table, detail)


def feature_detail_with_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each agent's feature detail with both PSI and the Kolmogorov-Smirnov distance, which needs no binning."""
    settings = per_agent_settings(spark, data_dir).but(ks_distance=True)
    detail = Monitor(spark, settings).feature_detail()
    return Store(spark, settings.output).overwrite(settings.output.detail_table, detail)


def monitor_expected_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily agent monitor, adding the answer overlap rate for requests that logged an expected answer."""
    columns = Columns(expected_answer="expected_answer")
    return run_monitor(spark, standard_settings(spark, data_dir).but(columns=columns))


def monitor_prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor per classifier with prediction drift enabled and return the detail table."""
    settings = standard_settings(spark, data_dir, CLASSIFICATION).but(
        per_agent=True, prediction_drift=True
    )
    run_monitor(spark, settings)
    return MonitorTables(Store(spark, settings.output)).detail()


def monitor_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every monitor in the `monitor_config` table, writing to shared metrics and detail tables."""
    return run_fleet(spark, fleet_settings(spark, data_dir))


def fleet_own_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitors in `monitor_drafts`, which can use custom column mappings and any numbered log feature.

    A monitor that references an unreadable column is reported and skipped; the others still run.
    """

    def with_all_features(source: Source) -> Source:
        column_names = read_table(spark, source.log_table).columns
        numeric = [
            name for name in column_names if re.fullmatch("feature_[0-9]+", name)
        ]
        categorical = [
            name for name in column_names if re.fullmatch("feature_cat_[0-9]+", name)
        ]
        return replace(source, features=Features(numeric, categorical))

    settings = fleet_settings(spark, data_dir)
    sources = {
        model_type: with_all_features(source)
        for model_type, source in settings.sources.items()
    }
    return run_fleet(
        spark,
        replace(
            settings,
            config_table=table_path(data_dir, "monitor_drafts"),
            sources=sources,
        ),
    )


def fleet_drift_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every monitor in `monitor_config` with PSI, KS distance and prediction drift; return the detail table."""
    settings = replace(
        fleet_settings(spark, data_dir), prediction_drift=True, ks_distance=True
    )
    run_fleet(spark, settings)
    return MonitorTables(Store(spark, settings.output)).detail().select(*ALL_MEASURES)


def monitor_config_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report settings in `monitor_config` that are misspelt, conflict with each other or match no rows."""
    return audit_fleet(spark, fleet_settings(spark, data_dir))


def monitor_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill regressor drift for every day in the log, scoring each day against its own baseline window."""
    return run_backfill(spark, standard_settings(spark, data_dir, REGRESSION)).select(
        *DETAIL_COLUMNS, "baseline_rows"
    )


def incremental_drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history of all drift measures up to a midday cutoff, then update it incrementally.

    Each scheduled run recomputes only the days with new rows. The final run is a no-op.
    """
    settings = standard_settings(spark, data_dir, REGRESSION).but(
        prediction_drift=True, ks_distance=True
    )
    backfill_cutoff = datetime(2025, 3, 28, 12, tzinfo=timezone.utc)
    scheduled_cutoff = datetime(2025, 3, 31, tzinfo=timezone.utc)
    for ingest_cutoff in (backfill_cutoff, scheduled_cutoff, None):
        run_backfill(spark, settings, landed_before=ingest_cutoff)
    return run_backfill(spark, settings).select(*ALL_MEASURES, "last_run")


def monitor_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two monitors' results into shared history tables for two run dates, then repeat the last run."""
    store = Store.scratch(spark, "history")
    shared_settings = {
        "output": store.output,
        "keep_history": True,
        "landed_by_run_date": True,
    }
    monitors = [
        standard_settings(spark, data_dir, LLM_AGENT).but(
            model_name="agents", **shared_settings
        ),
        standard_settings(spark, data_dir, CLASSIFICATION).but(
            model_name="classifiers", **shared_settings
        ),
    ]
    schedule = [
        monitor.but(run_date=run_date)
        for run_date in (EARLIER_RUN_DATE, RUN_DATE)
        for monitor in monitors
    ]
    run_monitors(spark, [*schedule, schedule[-1]])
    return drop_unused_metrics(
        MonitorTables(store).metrics(), LLM_AGENT, CLASSIFICATION
    ).drop(ANSWER_METRIC, "last_run")


class _MetricsWriteFailingStore(Store):
    """Store that fails when overwriting the metrics table, used to test recovery."""

    def overwrite(self, table: str, df: DataFrame) -> DataFrame:
        if table == self.output.metrics_table:
            raise OSError(f"{table} is unavailable for a recovery drill")
        return super().overwrite(table, df)


def monitor_rerun_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure between the detail and metrics writes, then rerun to recover.

    Returns the stored detail rows joined to their stored metrics. After recovery, both come from the same run.
    """
    settings = standard_settings(spark, data_dir, CLASSIFICATION)
    run_monitor(spark, settings.but(run_date=EARLIER_RUN_DATE))
    try:
        run_monitor(spark, settings, _MetricsWriteFailingStore(spark, settings.output))
    except IncompleteRunError as exc:
        _LOG.warning(
            "The run of %s failed and is started again: %s", settings.run_date, exc
        )
    metrics = run_monitor(spark, settings).select(
        *PERIOD_KEY, "overall_status", "max_feature_psi", "request_count"
    )
    return (
        MonitorTables(Store(spark, settings.output))
        .detail()
        .join(metrics, PERIOD_KEY, "left")
    )


class _PartialWriteFailingStore(Store):
    """Store that fails partway through writing a given table, used to test recovery."""

    def __init__(
        self, spark: SparkSession, output: Output, failing_table: str | None
    ) -> None:
        super().__init__(spark, output)
        self._failing_table = failing_table

    def overwrite(self, table: str, df: DataFrame) -> DataFrame:
        if table == self._failing_table:
            error_expr = raise_error(
                lit(f"the write of {table} is cut off for a recovery drill")
            ).cast("string")
            df = union_all(
                [
                    df,
                    self.spark.range(1, numPartitions=1).select(
                        error_expr.alias("model_name")
                    ),
                ]
            )
        return super().overwrite(table, df)


def monitor_failed_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery over four runs: a success, a failed detail write, a failed metrics write and a success.

    Returns a snapshot of the dashboard views after each of the last three runs, numbered 2 to 4 in `after_run`.
    """
    settings = standard_settings(spark, data_dir, REGRESSION)
    run_monitor(spark, settings.but(run_date=EARLIER_RUN_DATE))
    snapshots = []
    for run_number, failing_table in enumerate(
        [settings.output.detail_table, settings.output.metrics_table, None], 2
    ):
        store = _PartialWriteFailingStore(spark, settings.output, failing_table)
        try:
            run_monitor(spark, settings, store)
        except IncompleteRunError as exc:
            _LOG.warning("Run %d failed: %s", run_number, exc)
        max_psi = (
            store.read(FEATURE_DRIFT_VIEW)
            .groupBy(*PERIOD_KEY)
            .agg(F.max("psi").alias("detail_max_psi"))
        )
        output_columns = [
            *PERIOD_KEY,
            "overall_status",
            "max_feature_psi",
            "request_count",
            "mae",
            "detail_max_psi",
        ]
        snapshot = store.read(SUMMARY_VIEW).join(max_psi, PERIOD_KEY, "left")
        snapshots.append(
            checkpoint(
                snapshot.select(lit(run_number).alias("after_run"), *output_columns)
            )
        )
    return union_all(snapshots)


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh hourly regressor metrics in three runs: an initial load up to a cutoff, a catch-up and a no-op."""
    settings = without_lookbacks(standard_settings(spark, data_dir, REGRESSION)).but(
        grain="hour"
    )
    run_incremental(
        spark, settings, landed_before=datetime(2025, 3, 30, tzinfo=timezone.utc)
    )
    run_incremental(spark, settings)
    metrics = run_incremental(spark, settings)
    return metrics.select(
        "metric_time", "request_count", "max_feature_psi", "mae", "last_run"
    )
