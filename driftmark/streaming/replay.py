"""Replay stored tables through a streaming job, for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from driftmark.sources.scratch import shared_folder, unique_name
from driftmark.sources.tables import stream_table


@dataclass(frozen=True)
class Feed:
    """A table to replay, with its stream schema and the name of its non-null arrival timestamp column."""

    rows: DataFrame
    schema: str
    arrival: str = "ingest_ts"

    def deliveries(self, num_batches: int) -> list[DataFrame]:
        """Split all rows, unmodified, into `num_batches` similarly sized batches by arrival time."""
        arrival_ts = col(self.arrival)
        quantiles = percentile_approx(
            unix_micros(arrival_ts), [i / num_batches for i in range(num_batches)], 100
        )
        bounds = self.rows.agg(quantiles).first()[0] or [0] * num_batches
        batches = []
        for start, end in pairwise(
            [None, *(timestamp_micros(lit(bound)) for bound in bounds[1:]), None]
        ):
            batch_df = (
                self.rows if start is None else self.rows.filter(arrival_ts >= start)
            )
            batches.append(
                batch_df if end is None else batch_df.filter(arrival_ts < end)
            )
        return batches


def replay(
    writer: Callable[..., DataStreamWriter], *feeds: Feed, deliveries: int = 3
) -> None:
    """Append the feeds to shared landing directories one delivery at a time, running the job after each.

    `writer` receives one stream per feed. The query stops between deliveries and restarts from its checkpoint,
    as a scheduled job would.
    """
    spark = feeds[0].rows.sparkSession
    replay_dir = f"{shared_folder(spark)}/{unique_name('replay')}"
    landing_dirs = [f"{replay_dir}/feed_{i}" for i in range(len(feeds))]
    for batches in zip(*(feed.deliveries(deliveries) for feed in feeds)):
        for batch_df, landing_dir in zip(batches, landing_dirs):
            batch_df.write.mode("append").parquet(landing_dir)
        streams = [
            stream_table(spark, landing_dir, feed.schema)
            for feed, landing_dir in zip(feeds, landing_dirs)
        ]
        run_until_caught_up(writer(*streams), f"{replay_dir}/checkpoint")


def run_until_caught_up(writer: DataStreamWriter, checkpoint_location: str) -> None:
    """Run a streaming query until it has processed all available data, then stop."""
    writer.option("checkpointLocation", checkpoint_location).trigger(
        availableNow=True
    ).start().awaitTermination()
