"""A stored classifier log that is updated with late-arriving ground-truth labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftmark.functions.periods import period_start
from driftmark.operators.feedback import (
    apply_labels,
    is_superseded,
    get_latest_labels,
    with_label_origin,
)
from driftmark.operators.lookup import Lookup
from driftmark.plans.concurrency import run_concurrently
from driftmark.sources.store import DayPartitionedTable, Store, collect_days

LABELLED_LOG_TABLE = "labelled_log"
UNMATCHED_LABELS_TABLE = "unmatched_labels"


class LabelledLog:
    """A copy of a log with up-to-date labels, plus a table of labels that match no request."""

    def __init__(self, store: Store) -> None:
        self.store = store
        self._log = DayPartitionedTable(
            store, LABELLED_LOG_TABLE, "event_ts", compact=False
        )
        self._unmatched = DayPartitionedTable(
            store, UNMATCHED_LABELS_TABLE, "labeled_ts"
        )

    def rows(self) -> DataFrame:
        """Return the stored log, with `label_source` set to 'late', 'log' or 'none'."""
        return self._log.read()

    def unmatched(self) -> DataFrame:
        """Return the labels that have no matching request yet."""
        return self._unmatched.read()

    def copy(self, log: DataFrame) -> None:
        """Write complete days of a log with their original labels, overwriting those day partitions."""
        self._log.write(with_label_origin(log))

    def merge(self, labels: DataFrame) -> None:
        """Apply new and previously unmatched labels, rewriting only the day partitions where a label changes.

        The unmatched labels table is written last, so a failed merge can be retried without losing a pending label.
        """
        self._unmatched.declare(labels)
        labels = labels.filter("label IS NOT NULL").unionByName(self.unmatched())
        latest_labels = get_latest_labels(labels)
        # A single scan of the log's IDs finds both the matching requests and the days to rewrite.
        day = period_start("event_ts").alias("day")
        requests = latest_labels.join(self.rows(), ["request_id"]).groupBy(
            "request_id", day
        )
        matched = Lookup(requests.agg(F.max(is_superseded()).alias("changes")))
        changed_days, unmatched_days = run_concurrently(
            self.store.spark,
            lambda: collect_days(matched.rows.filter("changes"), "day"),
            lambda: collect_days(self.unmatched(), "labeled_ts"),
        )
        if changed_days:
            self._log.write(apply_labels(self._log.read(changed_days), latest_labels))
        self._unmatched.replace_days(
            unmatched_days, matched.join(labels, ["request_id"], "left_anti").distinct()
        )
