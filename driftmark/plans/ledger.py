"""Daily running totals for jobs that process a log incrementally."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, max_by

from driftmark.functions.periods import period_number
from driftmark.operators.lookup import Lookup
from driftmark.operators.reshape import union_all
from driftmark.sources.store import DayPartitionedTable, Store


class Ledger:
    """A table of totals by `metric_time`, updated by batches with increasing IDs. `merge` aggregates unioned entries.

    Each day is double-buffered across two `side` partitions. A batch merges its entries with the newer partition and
    overwrites the older one. The previous total is therefore preserved, which makes replaying a batch idempotent.
    """

    def __init__(
        self, store: Store, name: str, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        self._table = DayPartitionedTable(store, name)
        self._merge = merge
        self._just_written: dict[tuple[int, int], int] = {}

    def add(
        self, entries: DataFrame, batch_id: int, reload_days: Collection[int] = ()
    ) -> set[int]:
        """Add a batch's entries and return the affected days. For `reload_days`, they replace the existing totals."""
        batch = Lookup(entries, days=collect_set(period_number("metric_time")))
        days = set(batch.measures["days"])
        id_col = lit(batch_id).cast("long")
        self._table.declare(batch.rows.withColumn("batch_id", id_col), side=0)
        sides = self._newer_sides(days, batch_id - 1)
        previous = self._read(
            {day: side for day, side in sides.items() if day not in reload_days}
        )
        next_side = (
            period_number("metric_time")
            .isin([day for day, side in sides.items() if side == 0])
            .cast("int")
        )
        self._table.write(
            self._merge(batch.rows.unionByName(previous)).withColumn(
                "batch_id", id_col
            ),
            side=next_side,
        )
        self._just_written = {(batch_id, day): int(sides.get(day) == 0) for day in days}
        return days

    def totals(self, days: Collection[int], batch_id: int) -> DataFrame:
        """Return the totals for `days` as of `batch_id`, which must be the latest batch added or the one before it."""
        return self._read(self._newer_sides(days, batch_id))

    def _newer_sides(self, days: Collection[int], batch_id: int) -> dict[int, int]:
        """Map each day to its latest `side` as of `batch_id`, skipping the lookup for days that batch just wrote."""
        sides = {
            day: self._just_written[batch_id, day]
            for day in days
            if (batch_id, day) in self._just_written
        }
        if uncached_days := set(days) - set(sides):
            entries = self._table.read(uncached_days).filter(
                col("batch_id") <= batch_id
            )
            sides.update(
                entries.groupBy(period_number("metric_time"))
                .agg(max_by("side", "batch_id"))
                .collect()
            )
        return sides

    def _read(self, sides: dict[int, int]) -> DataFrame:
        return union_all(
            self._table.read([day for day in sides if sides[day] == side]).filter(
                col("side") == side
            )
            for side in set(sides.values()) or {0}
        ).drop("side", "batch_id")


def merge_by_sum(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a `merge` function that groups by `keys` and sums every other column."""

    def merge(entries: DataFrame) -> DataFrame:
        return entries.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in entries.columns if name not in keys)
        )

    return merge
