"""Deduplication of a stream with at-least-once delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count_if, lit, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from driftmark.functions.periods import period_number
from driftmark.operators.lookup import Lookup, salted_join
from driftmark.operators.ranking import top_rows
from driftmark.sources.store import DayPartitionedTable, Store

_DEDUPE_KEY = ["request_id", "_served"]
_NULL_TS_SENTINEL = -(1 << 63)


class DedupeStream:
    """Deduplicates on `request_id` and `event_ts`, writing each record's first delivery to a scoring table.

    The output table also serves as state. Duplicates share a day partition, so each batch is checked against the keys
    of the affected days, and duplicates are detected however late they arrive. Stored keys are first filtered to those
    in the batch. When request IDs increase over time, a range filter also lets the scan skip older files.
    """

    def __init__(self, store: Store, table: str = "scoring_log") -> None:
        self._records = DayPartitionedTable(store, table, "event_ts", compact=False)

    def writer(self, log: DataFrame) -> DataStreamWriter:
        """Build the stream writer for a log stream."""
        return log.writeStream.foreachBatch(self.absorb)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate one micro-batch and write the records not stored by an earlier batch."""
        self._records.declare(batch_df, batch_id=batch_id)
        # The first batch has no history to check against, so skip the extra pass over its keys.
        new_df = (
            _with_dedupe_key(batch_df)
            if batch_id == 0
            else self._unseen(_with_dedupe_key(batch_df), batch_id)
        )
        deduped_df = top_rows(new_df, _DEDUPE_KEY, [col("ingest_ts")], 1)
        self._records.write(deduped_df.drop("place", "_served"), batch_id=batch_id)

    def result(self) -> DataFrame:
        """Return the deduplicated records."""
        return self._records.read().drop("batch_id")

    def _unseen(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Drop records stored by earlier batches, scanning the stored keys once. Expects `_with_dedupe_key` output."""
        batch_keys = Lookup(
            batch_df.select(*_DEDUPE_KEY, "event_ts").distinct(),
            days=collect_set(period_number("event_ts")),
            undated=count_if(col("event_ts").isNull()),
            lowest=F.min("request_id"),
            highest=F.max("request_id"),
        )
        batch_stats = batch_keys.measures
        in_range = col("request_id").between(
            lit(batch_stats["lowest"]), lit(batch_stats["highest"])
        )
        existing_df = self._records.read(
            [*batch_stats["days"], *([None] if batch_stats["undated"] else [])]
        )
        existing_df = _with_dedupe_key(
            existing_df.filter((col("batch_id") < batch_id) & in_range)
        ).select(*_DEDUPE_KEY)
        if batch_keys.is_small:
            # Stored keys are unique, so the duplicates are a subset of the batch's keys and need no second size check.
            return batch_keys.join(
                batch_df,
                _DEDUPE_KEY,
                "left_anti",
                part=batch_keys.join(existing_df, _DEDUPE_KEY, "left_semi"),
            )
        # A salted join scans its left side twice, so put the batch's keys on the left and the stored keys on the right.
        duplicate_keys = Lookup(
            salted_join(
                batch_keys.rows.select(*_DEDUPE_KEY),
                existing_df,
                _DEDUPE_KEY,
                "left_semi",
            )
        )
        return duplicate_keys.join(batch_df, _DEDUPE_KEY, "left_anti")


def _with_dedupe_key(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "_served", coalesce(unix_micros("event_ts"), lit(_NULL_TS_SENTINEL))
    )
