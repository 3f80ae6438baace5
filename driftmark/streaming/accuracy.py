"""Streaming classifier accuracy, computed from predictions and late-arriving labels."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, struct, try_divide, when
from pyspark.sql.streaming import DataStreamWriter

from driftmark.functions.periods import period_start, add_hours
from driftmark.operators.feedback import running_max
from driftmark.operators.lookup import Lookup
from driftmark.operators.reshape import union_all
from driftmark.plans.ledger import Ledger, merge_by_sum
from driftmark.sources.store import DayPartitionedTable, Store, expand_days

_COUNTS = ("prediction_count", "matched_count", "correct_count")


class LabelAccuracyStream:
    """Maintains daily accuracy per classifier, regardless of the order in which predictions and labels arrive.

    Each prediction is matched to its request's latest label timestamped within the following `label_hours`. Both
    streams are stored by day. A batch reprocesses only its own request IDs, in the day partitions that the label
    window can span, and records the count deltas in a ledger.
    """

    def __init__(self, store: Store, label_hours: int = 72) -> None:
        self._label_hours = label_hours
        self._events = DayPartitionedTable(
            store, "label_accuracy_events", "dated", compact=False
        )
        self._ledger = Ledger(
            store, "label_accuracy_ledger", merge_by_sum(["agent_name", "metric_time"])
        )
        self._accuracy = DayPartitionedTable(store, "label_accuracy")

    def writer(self, log: DataFrame, labels: DataFrame) -> DataStreamWriter:
        """Build the stream writer for a classifier log stream and a label stream."""
        return self.events(log, labels).writeStream.foreachBatch(self.absorb)

    @staticmethod
    def events(log: DataFrame, labels: DataFrame) -> DataFrame:
        """Union predictions and labels into one DataFrame, where `label` is null for predictions."""
        predictions = log.selectExpr(
            "request_id", "event_ts AS dated", "agent_name", "prediction"
        )
        labels = labels.filter("label IS NOT NULL").selectExpr(
            "request_id", "labeled_ts AS dated", "label_id", "label"
        )
        return union_all([predictions, labels]).filter("dated IS NOT NULL")

    def absorb(self, events: DataFrame, batch_id: int) -> None:
        """Store one micro-batch of `events` and recompute accuracy for the days whose counts changed."""
        event_counts = events.groupBy(*events.columns).agg(count("*").alias("copies"))
        window_days = math.ceil(self._label_hours / 24)
        candidates = self._events.read(
            expand_days(
                self._events.write(event_counts, batch_id=batch_id),
                window_days,
                window_days,
            )
        )
        batch_keys = Lookup(
            candidates.filter(col("batch_id") == batch_id)
            .select("request_id")
            .distinct()
        )
        affected = batch_keys.join(
            candidates.filter(col("batch_id") <= batch_id), ["request_id"], "left_semi"
        )
        totals = self._ledger.totals(
            self._ledger.add(self._changes(affected, batch_id), batch_id), batch_id
        )
        self._accuracy.write(
            totals.withColumn("accuracy", try_divide("correct_count", "matched_count"))
        )

    def result(self) -> DataFrame:
        """Return the stored daily accuracy."""
        return self._accuracy.read()

    def _changes(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Compute deltas per agent and day: the counts including this batch minus the counts excluding it."""
        is_label = col("label").isNotNull()
        is_new = col("batch_id") == batch_id
        label_struct = when(is_label, struct("dated", "label_id", "label"))
        # Match each prediction to the latest label as of the end of its label window.
        as_of_ts = when(is_label, col("dated")).otherwise(
            add_hours("dated", self._label_hours)
        )
        timeline = events.withColumns(
            {
                "moment": as_of_ts,
                "now": label_struct,
                "before": when(~is_new, label_struct),
            }
        )
        predictions = running_max(
            timeline, "request_id", "moment", ["now", "before"]
        ).filter(~is_label)

        def build_delta_sql(condition: str) -> str:
            current = condition.format("now")
            previous = f"batch_id < {batch_id} AND {condition.format('before')}"
            return f"sum(if({current}, copies, 0) - if({previous}, copies, 0))"

        conditions = (
            "true",
            "{0}.dated >= dated",
            "{0}.dated >= dated AND {0}.label = prediction",
        )
        daily = predictions.groupBy(
            "agent_name", period_start("dated").alias("metric_time")
        )
        deltas = daily.agg(
            *(
                expr(build_delta_sql(condition)).alias(name)
                for name, condition in zip(_COUNTS, conditions)
            )
        )
        return deltas.filter(" OR ".join(f"{name} <> 0" for name in _COUNTS))
