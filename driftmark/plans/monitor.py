"""Monitoring runs that compute drift, quality, performance and status for one model or for each agent in a log.

The number of Spark jobs does not depend on the number of features, periods or agents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from driftmark.functions.periods import start_of_day, period_start
from driftmark.functions.values import column
from driftmark.operators.measures import (
    PREDICTION_COLUMNS,
    rename_prediction_scores,
    with_ks,
    with_prediction_feature,
)
from driftmark.operators.metrics import (
    MonitorResult,
    build_monitor_result,
    feature_detail,
    drop_unused_metrics,
)
from driftmark.operators.profile import BaselineProfile
from driftmark.operators.records import deduplicate_by_key
from driftmark.operators.reshape import column_as_instant, column_at_or_after
from driftmark.operators.traffic import (
    get_measured_columns,
    row_measures,
    compute_traffic_means,
    aggregate_traffic,
)
from driftmark.plans.concurrency import run_concurrently
from driftmark.plans.outbox import post_alerts_if_wanted
from driftmark.plans.outputs import MonitorTables
from driftmark.settings import MonitorSettings
from driftmark.sources.scratch import checkpoint
from driftmark.sources.store import Store
from driftmark.sources.tables import read_table, require_columns

_AGENT_KEY = "monitored_agent"


class EmptyBaselineError(ValueError):
    """Raised when the settings require a baseline but its window contains no rows."""


def run_monitor(
    spark: SparkSession, settings: MonitorSettings, store: Store | None = None
) -> DataFrame:
    """Run a monitor, write its two tables, refresh the three views and return the stored metrics.

    Results are written to `settings.output` unless a `store` is given.
    """
    return _write_results(
        Monitor(spark, settings).evaluate(),
        settings,
        store or Store(spark, settings.output),
    )


def run_monitors(spark: SparkSession, runs: Sequence[MonitorSettings]) -> None:
    """Execute several runs, e.g. for multiple models or a backfill, with the same result as running them sequentially.

    No run reads another's output, so they are evaluated concurrently and only their writes are ordered.
    """
    results = run_concurrently(
        spark, *(Monitor(spark, settings).evaluate for settings in runs)
    )
    for result, settings in zip(results, runs):
        _write_results(result, settings, Store(spark, settings.output))


def _write_results(
    result: MonitorResult, settings: MonitorSettings, store: Store
) -> DataFrame:
    tables = MonitorTables(store)
    if settings.keep_history:
        tables.add_to_history(result, settings.model_name, settings.run_date)
    else:
        tables.replace(
            MonitorResult(
                result.detail, drop_unused_metrics(result.metrics, settings.model_type)
            )
        )
    tables.create_views()
    post_alerts_if_wanted(store, settings, result.metrics)
    return tables.metrics()


class Monitor:
    """The steps of a monitoring run, for callers that compute results incrementally or without persisting them."""

    def __init__(self, spark: SparkSession, settings: MonitorSettings) -> None:
        self.spark = spark
        self.settings = settings
        self.keys = [_AGENT_KEY] if settings.per_agent else []
        self.period_key = [*self.keys, "metric_time"]
        self.features = settings.features
        if settings.prediction_drift:
            self.features = with_prediction_feature(
                settings.features, settings.model_type
            )

    def evaluate(self) -> MonitorResult:
        """Compute the rows of the feature detail and metrics tables."""
        log, baseline = self.log(), self.baseline()
        scores, traffic = run_concurrently(
            self.spark, lambda: self._scores(baseline, log), lambda: self._traffic(log)
        )
        return build_monitor_result(scores, traffic, self.settings.thresholds)

    def feature_detail(self) -> DataFrame:
        """Compute only the feature detail rows, without reading the text columns."""
        log, baseline = self.log(), self.baseline()
        return feature_detail(self._scores(baseline, log), self.settings.thresholds)

    def baseline(self) -> DataFrame:
        """Return the baseline rows that pass the run's filters."""
        settings = self.settings
        df = read_table(self.spark, settings.baseline_table)
        df = self._kept(
            df, settings.baseline_table, settings.baseline_lookback_days, []
        )
        if settings.baseline_before:
            end = start_of_day(settings.baseline_before, settings.time_zone)
            df = df.filter(~column_at_or_after(df, settings.columns.event_time, end))
        if settings.require_baseline and df.isEmpty():
            raise EmptyBaselineError(
                f"no row of {settings.baseline_table} is kept on {settings.run_date}"
            )
        return self._with_prediction(self._deduplicated(df, []))

    def log(self, df: DataFrame | None = None) -> DataFrame:
        """Return the filtered log rows with their period. A batch or streaming `df` is used instead of the table."""
        settings = self.settings
        columns = self.settings.columns
        df = read_table(self.spark, settings.log_table) if df is None else df
        measured_columns = get_measured_columns(settings.model_type, columns)
        ingest_columns = [columns.ingest_time] if settings.landed_by_run_date else []
        df = self._kept(
            df,
            settings.log_table,
            settings.scoring_lookback_days,
            measured_columns + ingest_columns,
        )
        if settings.landed_by_run_date:
            end_of_run_date = start_of_day(
                settings.run_date, settings.time_zone, days_back=-1
            )
            df = df.filter(
                ~column_at_or_after(df, columns.ingest_time, end_of_run_date)
            )
        valid_df = self._deduplicated(
            df.filter(column_as_instant(df, columns.event_time).isNotNull()),
            measured_columns,
        )
        return self._with_prediction(valid_df).withColumn(
            "metric_time", self.period(df)
        )

    def period(self, df: DataFrame) -> Column:
        """Return the start of the period that each log or baseline row falls in."""
        settings = self.settings
        return period_start(
            column_as_instant(df, settings.columns.event_time),
            settings.grain,
            settings.time_zone,
        )

    def measures(self) -> dict[str, Column]:
        """Return the per-row expression for each metric of this model type."""
        settings = self.settings
        return row_measures(
            settings.model_type,
            settings.columns,
            settings.ignore_unlabelled,
            settings.certainty_phrases,
        )

    def named(self, df: DataFrame) -> DataFrame:
        """Add `model_name` to aggregated rows."""
        if self.settings.per_agent:
            return df.withColumnRenamed(_AGENT_KEY, "model_name")
        return df.withColumn("model_name", lit(self.settings.model_name))

    def named_scores(self, scores: DataFrame) -> DataFrame:
        """Add `model_name` to drift scores, and set the feature name and type of prediction drift scores."""
        if self.settings.prediction_drift:
            scores = rename_prediction_scores(
                scores, lit(self.settings.columns.prediction)
            )
        return self.named(scores)

    def _scores(self, baseline: DataFrame, log: DataFrame) -> DataFrame:
        scores = BaselineProfile.build(
            baseline, self.features, self.keys, self.settings.approximate_edges
        ).score(log)
        if self.settings.ks_distance:
            scores = with_ks(scores, baseline, log, self.features, self.keys)
        return self.named_scores(scores)

    def _with_prediction(self, df: DataFrame) -> DataFrame:
        settings = self.settings
        if not settings.prediction_drift:
            return df
        return df.withColumn(
            PREDICTION_COLUMNS[settings.model_type], column(settings.columns.prediction)
        )

    def _traffic(self, log: DataFrame) -> DataFrame:
        return self.named(
            compute_traffic_means(
                checkpoint(aggregate_traffic(log, self.period_key, self.measures()))
            )
        )

    def _shared_columns(self) -> list[str]:
        """Return the columns required in both the baseline and the log."""
        settings = self.settings
        columns = self.settings.columns
        names = [columns.event_time, *settings.features.names]
        if settings.agent is not None or settings.per_agent:
            names.append(columns.agent)
        if settings.prediction_drift:
            names.append(columns.prediction)
        if settings.dedupe_requests:
            names += [columns.request_id, columns.ingest_time]
        return names

    def _kept(
        self,
        df: DataFrame,
        table: str,
        lookback_days: int | None,
        extra_columns: list[str],
    ) -> DataFrame:
        settings = self.settings
        require_columns(df, self._shared_columns() + extra_columns, table)
        agent = column(settings.columns.agent)
        if settings.agent is not None:
            df = df.filter(agent == settings.agent)
        if settings.per_agent:
            df = df.filter(agent.isNotNull()).withColumn(
                _AGENT_KEY, agent.cast("string")
            )
        if lookback_days is None:
            return df
        start = start_of_day(settings.run_date, settings.time_zone, lookback_days)
        return df.filter(column_at_or_after(df, settings.columns.event_time, start))

    def _deduplicated(self, df: DataFrame, extra_columns: list[str]) -> DataFrame:
        """Keep the last ingested row per request, if enabled. Checkpointed so that later scans see the same rows."""
        if not self.settings.dedupe_requests:
            return df
        columns = self.settings.columns
        pruned = df.select(
            *map(
                column,
                dict.fromkeys(self._shared_columns() + extra_columns + self.keys),
            )
        )
        return checkpoint(
            deduplicate_by_key(
                pruned, [columns.request_id], [columns.ingest_time, columns.event_time]
            )
        )
