"""Streaming jobs for drift scoring and for the full monitor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from driftmark.functions.values import quoted
from driftmark.operators.profile import BaselineProfile
from driftmark.operators.psi import with_drift_status
from driftmark.operators.reshape import with_period
from driftmark.plans.incremental import IncrementalMonitor
from driftmark.plans.ledger import Ledger
from driftmark.settings import MonitorSettings, Thresholds
from driftmark.sources.store import DayPartitionedTable, Store
from driftmark.sources.tables import stream_table
from driftmark.streaming.replay import run_until_caught_up


def run_stream(spark: SparkSession, settings: MonitorSettings) -> DataFrame:
    """Process the log files added since the last call and return the stored metrics.

    Unlike `run_incremental`, this needs no ingestion timestamps, just an append-only log.
    """
    job = MonitorStream(spark, settings)
    run_until_caught_up(
        job.writer(stream_table(spark, settings.log_table)), job.checkpoint_location
    )
    return job.result()


class MonitorStream:
    """Updates a monitor's feature detail and metrics tables as log rows arrive."""

    def __init__(self, spark: SparkSession, settings: MonitorSettings) -> None:
        self._running = IncrementalMonitor(spark, settings, "stream")

    @property
    def checkpoint_location(self) -> str:
        """The checkpoint path, next to the stream's tables. Keep or delete the checkpoint and tables together."""
        return self._running.store.path(self._running.own_name("checkpoint"))

    def writer(self, log: DataFrame) -> DataStreamWriter:
        """Build the stream writer for a log stream."""
        return self._running.condense(log).writeStream.foreachBatch(self.absorb)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch, caching it to avoid rerunning the text checks on every scan."""
        batch_df.persist()
        try:
            # Materialize the cache before concurrent steps use it; count() would also read it back and shuffle.
            batch_df.select().write.format("noop").mode("append").save()
            self._running.absorb(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        """Return the stored metrics."""
        return self._running.tables.metrics()

    def detail(self) -> DataFrame:
        """Return the stored feature detail."""
        return self._running.tables.detail()


class DriftStream:
    """Maintains daily drift scores for each feature against a fixed baseline profile."""

    def __init__(
        self,
        store: Store,
        profile: BaselineProfile,
        thresholds: Thresholds = Thresholds(),
    ) -> None:
        self._profile = profile
        self._thresholds = thresholds
        self._ledger = Ledger(store, "feature_drift_ledger", profile.add_up)
        self._scores = DayPartitionedTable(store, "feature_drift")

    def writer(self, log: DataFrame) -> DataStreamWriter:
        """Build the stream writer for a log stream, dropping rows with a null timestamp or profile key."""
        profile = self._profile
        group_keys = ["metric_time", *profile.keys]
        features_df = with_period(log).select(
            *map(quoted, dict.fromkeys([*group_keys, *profile.features.names]))
        )
        return features_df.dropna(subset=group_keys).writeStream.foreachBatch(
            self.absorb
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add one micro-batch's bucket counts to the ledger and rescore the affected days."""
        profile = self._profile
        days = self._ledger.add(profile.count(batch_df), batch_id)
        scores = profile.score_counts(self._ledger.totals(days, batch_id))
        scores = scores.select(
            *profile.keys, "metric_time", "feature_name", "value_count", "psi"
        )
        self._scores.write(with_drift_status(scores, self._thresholds))

    def result(self) -> DataFrame:
        """Return the stored drift scores."""
        return self._scores.read()
