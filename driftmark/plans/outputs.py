"""The two output tables and three views that monitoring runs publish for dashboards."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from driftmark.operators.lookup import Lookup
from driftmark.operators.metrics import PERIOD_KEY, MonitorResult
from driftmark.operators.traffic import ANSWER_METRIC, METRICS
from driftmark.plans.concurrency import run_concurrently
from driftmark.sources.store import (
    DAY,
    DayPartitionedTable,
    Store,
    TableKindError,
    collect_days,
    empty_dataframe,
)

SUMMARY_VIEW = "vw_model_monitoring_summary"
FEATURE_DRIFT_VIEW = "vw_model_monitoring_feature_drift"
LATEST_VIEW = "vw_model_monitoring_latest"

# History tables are partitioned by day and by the monitor that wrote the rows. Both columns are hidden from readers.
_STORAGE_COLUMNS = (DAY, "monitor")

# History tables have the same schema for every job. Columns that a job does not populate are null in its rows.
_DETAIL_HISTORY = (
    "model_name string, metric_time timestamp, feature_name string, feature_type string, psi double, ks double, "
    "drift_status string, baseline_rows bigint, last_run int"
)
_METRICS_HISTORY = (
    "model_name string, metric_time timestamp, overall_status string, avg_feature_psi double, max_feature_psi double, "
    "critical_feature_count bigint, warning_feature_count bigint, request_count bigint, prediction_count bigint, "
    f"{', '.join(f'{metric} double' for metric in (*METRICS, ANSWER_METRIC))}, run_date date, last_run int"
)


class IncompleteRunError(RuntimeError):
    """Raised when a run fails to overwrite one of the two tables. Rerunning it is enough to recover."""


class MonitorTables:
    """The feature detail table, the metrics table and their views in one store."""

    def __init__(self, store: Store) -> None:
        self.store = store
        self.detail_table = store.output.detail_table
        self.metrics_table = store.output.metrics_table

    def detail(self) -> DataFrame:
        """Return the stored feature detail rows."""
        return self.store.read(self.detail_table).drop(*_STORAGE_COLUMNS)

    def metrics(self) -> DataFrame:
        """Return the stored metrics rows."""
        return self.store.read(self.metrics_table).drop(*_STORAGE_COLUMNS)

    def replace(self, result: MonitorResult) -> None:
        """Overwrite both tables with a run's result. A table whose write fails is left unchanged."""
        for table, df in (
            (self.detail_table, result.detail),
            (self.metrics_table, result.metrics),
        ):
            try:
                self.store.overwrite(table, df)
            except TableKindError:
                raise
            except Exception as cause:
                raise IncompleteRunError(
                    f"the run stopped while writing {table}, which was not replaced"
                ) from cause

    def declare_history(self) -> None:
        """Create both tables as partitioned history tables if they do not exist."""
        for table, schema in (
            (self.detail_table, _DETAIL_HISTORY),
            (self.metrics_table, _METRICS_HISTORY),
        ):
            DayPartitionedTable(self.store, table).declare(
                empty_dataframe(self.store.spark, schema), monitor=""
            )

    def add_to_history(
        self, result: MonitorResult, monitor: str, run_date: date
    ) -> None:
        """Upsert a full run's result, tagging each metrics row with `run_date`."""
        metrics = result.metrics.withColumn("run_date", lit(run_date))
        self.upsert(
            MonitorResult(result.detail, metrics), monitor, collect_days(metrics)
        )

    def upsert(
        self, result: MonitorResult, monitor: str, days: Collection[int]
    ) -> None:
        """Upsert a result by model and period, keeping all other rows. Its periods must fall within `days`.

        Each monitor writes to its own partitions. It rewrites another monitor's partitions only to remove rows with
        the same model and period, so no key is ever duplicated across monitors.
        """
        # Check the size once up front; otherwise each join would shuffle both sides only to find that they are small.
        period_lookup = Lookup(result.metrics.select(*PERIOD_KEY))
        periods = (
            broadcast(period_lookup.rows)
            if period_lookup.is_small
            else period_lookup.rows
        )
        run_concurrently(
            self.store.spark,
            lambda: self._upsert(
                self.detail_table,
                _DETAIL_HISTORY,
                result.detail,
                periods,
                monitor,
                days,
            ),
            lambda: self._upsert(
                self.metrics_table,
                _METRICS_HISTORY,
                result.metrics,
                periods,
                monitor,
                days,
            ),
        )

    def upsert_detail(
        self, detail: DataFrame, monitor: str, days: Collection[int]
    ) -> None:
        """Upsert just the detail table, for jobs that only score drift."""
        self._upsert(
            self.detail_table,
            _DETAIL_HISTORY,
            detail,
            detail.select(*PERIOD_KEY),
            monitor,
            days,
        )

    def create_views(self) -> None:
        """Create or replace the summary, feature drift and latest views."""
        self.create_feature_drift_view()
        columns = ", ".join(self.metrics().columns)
        table = self.store.name(self.metrics_table)
        self.store.create_view(
            SUMMARY_VIEW, f"SELECT {columns} FROM {table} ORDER BY metric_time DESC"
        )
        ranked = f"SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY metric_time DESC) AS age FROM {table}"
        self.store.create_view(
            LATEST_VIEW, f"SELECT {columns} FROM ({ranked}) WHERE age = 1"
        )

    def create_feature_drift_view(self) -> None:
        """Create or replace the feature drift view, which depends only on the detail table."""
        columns = ", ".join(self.detail().columns)
        table = self.store.name(self.detail_table)
        self.store.create_view(
            FEATURE_DRIFT_VIEW,
            f"SELECT {columns} FROM {table} ORDER BY metric_time DESC, psi DESC",
        )

    def _upsert(
        self,
        name: str,
        schema: str,
        df: DataFrame,
        periods: DataFrame,
        monitor: str,
        days: Collection[int],
    ) -> None:
        table = DayPartitionedTable(self.store, name)
        empty_df = empty_dataframe(self.store.spark, schema)
        df = df.unionByName(empty_df, allowMissingColumns=True).select(
            *empty_df.columns
        )
        table.upsert(days, df, periods, monitor=monitor)
        other_monitors_df = table.read(days).filter(col("monitor") != monitor)
        # This check triggers no Spark job unless another monitor has partitions for these days.
        if other_monitors_df.select("monitor").first() is None:
            return
        superseded_df = other_monitors_df.join(periods, PERIOD_KEY, "left_semi")
        for (other_monitor,) in superseded_df.select("monitor").distinct().collect():
            table.upsert(days, empty_df, periods, monitor=other_monitor)
