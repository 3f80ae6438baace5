"""Streaming response quality metrics and hallucination alerts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import DataStreamWriter

from driftmark.functions.periods import period_number, add_hours
from driftmark.operators.alerts import sliding_alerts
from driftmark.operators.quality import (
    hourly_grounding,
    quality_measures,
    quality_rates,
    quality_sums,
)
from driftmark.operators.reshape import with_period
from driftmark.plans.concurrency import run_concurrently
from driftmark.plans.ledger import Ledger, merge_by_sum
from driftmark.settings import Thresholds
from driftmark.sources.scratch import checkpoint
from driftmark.sources.store import DayPartitionedTable, Store, expand_days

_AGENT_HOUR = ["agent_name", "metric_time"]


class HourlyQualityStream:
    """Maintains hourly response quality metrics per agent.

    Rows with a null event time, or ingested more than `max_delay_hours` after it, go to a quarantine table.
    Lateness is derived from each row's own timestamps, so it does not depend on batching or on other rows.
    """

    def __init__(self, store: Store, max_delay_hours: int = 6) -> None:
        self._max_delay_hours = max_delay_hours
        self._ledger = Ledger(store, "hourly_quality_ledger", merge_by_sum(_AGENT_HOUR))
        # Rates are computed row by row from the ledger's files, which are already compacted by day.
        self._quality = DayPartitionedTable(store, "hourly_quality", compact=False)
        self._set_aside = DayPartitionedTable(
            store, "hourly_quality_set_aside", "ingest_ts", compact=False
        )

    def writer(self, log: DataFrame) -> DataStreamWriter:
        """Build the stream writer for an agent log stream."""
        return log.writeStream.foreachBatch(self.absorb)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add one micro-batch's sums to the ledger and recompute the affected days."""
        # A micro-batch scan gets no predicate pushdown or column pruning, so both steps share a single pass.
        batch_df = checkpoint(self._condensed(batch_df))
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._set_aside.write(
                batch_df.filter("set_aside IS NOT NULL").select("set_aside.*"),
                batch_id=batch_id,
            ),
            lambda: self._restate(
                with_period(batch_df.filter("set_aside IS NULL"), "hour"), batch_id
            ),
        )

    def result(self) -> DataFrame:
        """Return the stored hourly quality metrics."""
        return self._quality.read()

    def set_aside(self) -> DataFrame:
        """Return the quarantined rows, each with the `reason` it was excluded from the metrics."""
        return self._set_aside.read()

    def _condensed(self, df: DataFrame) -> DataFrame:
        """Project on-time rows to agent, event time and `quality_measures`. Keep other rows in full in `set_aside`."""
        is_late = col("ingest_ts") > add_hours("event_ts", self._max_delay_hours)
        df = df.withColumn(
            "reason",
            when(col("event_ts").isNull(), "undated").when(is_late, "too_late"),
        )
        is_on_time = col("reason").isNull()
        measures = [
            when(is_on_time, value).alias(metric)
            for metric, value in quality_measures().items()
        ]
        return df.select(
            "agent_name",
            "event_ts",
            *measures,
            when(~is_on_time, struct("*")).alias("set_aside"),
        )

    def _restate(self, on_time_df: DataFrame, batch_id: int) -> None:
        days = self._ledger.add(
            quality_sums(on_time_df, _AGENT_HOUR, measured=True), batch_id
        )
        self._quality.write(
            quality_rates(self._ledger.totals(days, batch_id), _AGENT_HOUR)
        )


class SlidingAlertStream:
    """Maintains sliding-window alerts on each agent's hallucination rate.

    An alert is retracted when later rows bring its window's rate back below the threshold.
    """

    def __init__(
        self,
        store: Store,
        window_hours: int = 24,
        thresholds: Thresholds = Thresholds(),
    ) -> None:
        self._window_hours = window_hours
        self._thresholds = thresholds
        self._ledger = Ledger(store, "sliding_alerts_ledger", merge_by_sum(_AGENT_HOUR))
        self._alerts = DayPartitionedTable(store, "sliding_alerts", "window_start")

    def writer(self, log: DataFrame) -> DataStreamWriter:
        """Build the stream writer for an agent log stream."""
        responses_df = log.select(
            "event_ts", "agent_name", "response", "retrieved_context"
        )
        return responses_df.writeStream.foreachBatch(self.absorb)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add one micro-batch's hourly counts to the ledger and re-evaluate every window that may include them."""
        window_days = math.ceil(self._window_hours / 24)
        start_days = expand_days(
            self._ledger.add(hourly_grounding(batch_df), batch_id), before=window_days
        )
        hourly_counts = self._ledger.totals(
            expand_days(start_days, after=window_days), batch_id
        )
        alerts = sliding_alerts(hourly_counts, self._window_hours, self._thresholds)
        self._alerts.replace_days(
            start_days,
            alerts.filter(period_number("window_start").isin(list(start_days))),
        )

    def result(self) -> DataFrame:
        """Return the alerts that have not been retracted."""
        return self._alerts.read()
