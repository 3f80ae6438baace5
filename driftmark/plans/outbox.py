"""An outbox that deduplicates alerts, since every scheduled run re-evaluates the same recent periods."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit

from driftmark.functions.scores import WARNING
from driftmark.operators.alerts import threshold_alerts
from driftmark.operators.metrics import PERIOD_KEY
from driftmark.settings import MonitorSettings
from driftmark.sources.store import (
    DayPartitionedTable,
    Store,
    collect_days,
    empty_dataframe,
)

OUTBOX_TABLE = "model_monitoring_alerts"
POSTINGS_TABLE = "model_monitoring_last_posting"

_ALERT_KEY = [*PERIOD_KEY, "metric_name"]


class AlertOutbox:
    """One monitor's partitions of the alerts table. A notifier only needs to track the last `posting` it sent."""

    def __init__(self, store: Store, monitor: str) -> None:
        self._store = store
        self._alerts = DayPartitionedTable(store, OUTBOX_TABLE)
        self._monitor = monitor

    def post(self, alerts: DataFrame, run_date: date) -> None:
        """Write the new or escalated `threshold_alerts` under the next posting number."""
        alerts = alerts.withColumn("run_date", lit(run_date))
        self._alerts.declare(alerts, monitor=self._monitor, posting=0)
        self._alerts.write(
            self.unposted(alerts), monitor=self._monitor, posting=self._next_posting()
        )

    def unposted(self, alerts: DataFrame) -> DataFrame:
        """Return the alerts not yet posted at the same or higher severity, reading only their day partitions."""
        # A posted alert of either severity suppresses a later warning.
        suppressed_severity = explode(array("severity", lit(WARNING))).alias("severity")
        posted_keys = self.posted(collect_days(alerts)).select(
            *_ALERT_KEY, suppressed_severity
        )
        return alerts.join(posted_keys, [*_ALERT_KEY, "severity"], "left_anti")

    def posted(self, days: Collection[int] | None = None) -> DataFrame:
        """Return the monitor's posted alerts for `days` (default: all), each with its `run_date` and `posting`."""
        return (
            self._alerts.read(days)
            .filter(col("monitor") == self._monitor)
            .drop("monitor")
        )

    def _next_posting(self) -> int:
        """Allocate a posting number. It is stored before its alerts, so failures may skip but never reuse a number."""
        store = self._store
        store.declare(
            POSTINGS_TABLE,
            empty_dataframe(store.spark, "posting int, monitor string"),
            ["monitor"],
        )
        counter = store.read(POSTINGS_TABLE).filter(col("monitor") == self._monitor)
        # If the counter is missing, e.g. after an interrupted overwrite, recover it from the posted alerts.
        (last,) = (
            counter.select("posting").first()
            or self.posted().selectExpr("coalesce(max(posting), 0)").first()
        )
        columns = lit(last + 1).alias("posting"), lit(self._monitor).alias("monitor")
        store.replace_partitions(
            POSTINGS_TABLE,
            store.spark.range(1, numPartitions=1).select(*columns),
            ["monitor"],
        )
        return last + 1


def post_alerts_if_wanted(
    store: Store, settings: MonitorSettings, metrics: DataFrame
) -> None:
    """Post threshold alerts for a monitor's newly computed metrics if `settings.post_alerts` is enabled."""
    if settings.post_alerts:
        AlertOutbox(store, settings.model_name).post(
            threshold_alerts(metrics, settings.thresholds), settings.run_date
        )
