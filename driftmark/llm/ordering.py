"""Balanced range partitioning and sorting, with exact ranks and running totals computed without a global window."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    floor,
    from_json,
    get,
    greatest,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType

from driftmark.functions.values import temp_column_name
from driftmark.llm.columns import array_literal, let, running
from driftmark.sources.scratch import checkpoint

_RANGES_PER_PARTITION = 4
_SAMPLES_PER_RANGE = 16
# Maximum number of subranges a range is split into per pass. Bounds the sample that a single task sorts.
_MAX_PARTS = 4096
# A range is skewed when its load, excluding its largest row, exceeds this multiple of the target load.
_SKEW_FACTOR = 2


@dataclass(frozen=True)
class RangeStats:
    """Statistics for one key range. `open_rows` and `open_size` cover the group that continues into the next range."""

    rows: int = 0
    size: int = 0
    largest: int = 0
    open_rows: int = 0
    open_size: int = 0

    @property
    def load(self) -> int:
        """Estimated processing cost: total size plus row count, so zero-size rows still contribute."""
        return self.size + self.rows


class RangePartitioner:
    """Range-partition `rows` by `group` and then `key` into roughly `ranges` or more ranges of similar total `size`.

    Splitters (range boundaries) are quantiles of a size-weighted sample of the keys. Range statistics are then
    computed over all rows, and skewed ranges are resampled and split again. This reads only keys and sizes, and the
    splitters are the only keys collected. A large group spans many ranges, so it never lands on a single task.

    Keys are integers or strings, sorted nulls first. End them with an id as a tiebreaker: equal keys share a range.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[Column],
        size: Column,
        *,
        group: Column | None = None,
        ranges: int = 1,
    ) -> None:
        key_parts = [part.alias(f"part_{i}") for i, part in enumerate(key)]
        self._rows = rows
        self._key = struct(
            (lit(0) if group is None else group).alias("group"), *key_parts
        )
        self._size = size.cast("long")
        self._keys = checkpoint(
            rows.select(self._key.alias("key"), self._size.alias("size"))
        )
        self._partitions = int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._splitters: list[str] = []
        self.ranges = self._measure()
        target_load = max(
            self.ranges[0].load / max(ranges, _RANGES_PER_PARTITION * self._partitions),
            1,
        )
        while self._subdivide(target_load):
            self.ranges = self._measure()

    def group_sizes(self) -> DataFrame:
        """Return the total `size` of each `group`."""
        return self._keys.groupBy("key.group").agg(F.sum("size").alias("size"))

    def sorted(self, position_column: str) -> DataFrame:
        """Sort the rows with a single shuffle and add a struct column named by `position_column`.

        The struct holds the row's `range`, and the count (`rank`) and total size (`before`) of prior rows in its group.
        """
        temp_cols = [
            temp_column_name(self._rows, name)
            for name in ("task", "range", "group", "key", "size")
        ]
        partition_id, range_id, group, key, size = temp_cols
        partition_ids = array_literal(
            assign_balanced_partitions([r.load for r in self.ranges], self._partitions),
            "int",
        )
        sorted_df = (
            self._rows.withColumns({key: self._key, size: self._size})
            .withColumns({range_id: self._range_of(col(key)), group: col(key)["group"]})
            .withColumn(partition_id, partition_ids[col(range_id)])
            .repartitionById(self._partitions, partition_id)
            .sortWithinPartitions(partition_id, range_id, group, key)
        )
        window = (
            Window.partitionBy(partition_id, range_id, group)
            .orderBy(key)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        continues_group = col(group).eqNullSafe(
            get(self._bounds(), col(range_id) - 1)["group"]
        )
        offsets = when(
            continues_group,
            array_literal(self._carried(), "array<bigint>")[col(range_id)],
        )
        rank = coalesce(offsets[0], lit(0)) + row_number().over(window) - 1
        preceding_size = (
            coalesce(offsets[1], lit(0)) + F.sum(size).over(window) - col(size)
        )
        position = struct(
            col(range_id).alias("range"),
            rank.alias("rank"),
            preceding_size.alias("before"),
        )
        return sorted_df.withColumn(position_column, position).drop(*temp_cols)

    def _bounds(self) -> Column:
        return from_json(
            lit(f"[{','.join(self._splitters)}]"),
            ArrayType(self._keys.schema["key"].dataType),
        )

    def _range_of(self, key: Column) -> Column:
        """Return the range id of `key`: the number of splitters less than or equal to it, found by binary search."""
        bounds = self._bounds()
        steps = array_literal(
            (
                1 << power
                for power in reversed(range(len(self._splitters).bit_length()))
            ),
            "int",
        )

        def binary_search(target: Column) -> Column:
            return aggregate(
                steps,
                lit(0),
                lambda i, step: i
                + when(get(bounds, i + step - 1) <= target, step).otherwise(0),
            )

        return let(key, binary_search)

    def _numbered_keys(self) -> DataFrame:
        return self._keys.withColumn("range", self._range_of(col("key")))

    def _measure(self) -> list[RangeStats]:
        is_open = col("key.group").eqNullSafe(
            get(self._bounds(), col("range"))["group"]
        )
        stats_df = (
            self._numbered_keys()
            .groupBy("range")
            .agg(
                count("*"),
                F.sum("size"),
                F.max("size"),
                count_if(is_open),
                F.sum(is_open.cast("int") * col("size")),
            )
        )
        stats_by_range = {
            range_id: RangeStats(*metrics) for range_id, *metrics in stats_df.collect()
        }
        return [
            stats_by_range.get(range_id, RangeStats())
            for range_id in range(len(self._splitters) + 1)
        ]

    def _subdivide(self, target_load: float) -> bool:
        """Split skewed ranges and return whether any splitters were added."""
        steps = [
            (
                max(target_load, r.load / _MAX_PARTS)
                if r.load - r.largest > _SKEW_FACTOR * target_load
                else None
            )
            for r in self.ranges
        ]
        if not any(steps):
            return False
        step = array_literal(steps, "double")[col("range")]
        row_load = col("size") + 1
        interval = step / _SAMPLES_PER_RANGE
        uniform = xxhash64("key", lit(len(self._splitters))) / 2.0**64 + 0.5
        sample = sort_array(
            collect_set(struct("key", greatest(row_load, interval).alias("weight")))
        )
        samples = (
            self._numbered_keys()
            .filter(uniform * interval < row_load)
            .groupBy("range")
            .agg(sample.alias("sample"))
        )
        new_splitters = dict(
            samples.select("range", _quantiles(col("sample"), step)).collect()
        )
        splitters = []
        for range_id in range(len(self.ranges)):
            splitters += (
                new_splitters.get(range_id, [])
                + self._splitters[range_id : range_id + 1]
            )
        has_new_splitters = len(splitters) > len(self._splitters)
        self._splitters = splitters
        return has_new_splitters

    def _carried(self) -> list[tuple[int, int]]:
        """Return each range's offsets: the row count and total size of its first group in preceding ranges."""
        groups = [json.loads(splitter).get("group") for splitter in self._splitters]
        offsets = [(0, 0)]
        for range_id, (group, stats) in enumerate(zip(groups, self.ranges)):
            row_offset, size_offset = (
                offsets[-1] if range_id and groups[range_id - 1] == group else (0, 0)
            )
            offsets.append(
                (row_offset + stats.open_rows, size_offset + stats.open_size)
            )
        return offsets


def sample_by_hash(
    rows: DataFrame, row_hash: Column, sample_size: int, total_rows: int
) -> DataFrame:
    """Deterministically sample the `sample_size` rows with the smallest `row_hash`, a distinct 64-bit value per row."""
    # Pre-filter to about twice the sample size so that each task does not send a full sample of its own.
    candidates = rows.filter(
        row_hash / 2.0**64 + 0.5 <= (2 * sample_size + 100) / max(total_rows, 1)
    )
    return candidates.orderBy(row_hash).limit(sample_size)


def assign_balanced_partitions(sizes: Sequence[int], partitions: int) -> list[int]:
    """Assign items to contiguous partitions of roughly equal size, based on each item's cumulative midpoint."""
    total = max(sum(sizes), 1)
    return [
        min((2 * end - size) * partitions // (2 * total), partitions - 1)
        for size, end in zip(sizes, accumulate(sizes))
    ]


def _quantiles(sample: Column, step: Column) -> Column:
    """Return the JSON-encoded keys that split a sorted, weighted sample at every `step` of cumulative weight."""

    def get_boundary_keys(buckets: Column) -> Column:
        return F.filter(sample["key"], lambda _, i: buckets[i] > get(buckets, i - 1))

    buckets = zip_with(
        sample["weight"],
        running(sample["weight"]),
        lambda w, cum_w: floor((cum_w - w / 2) / step),
    )
    return transform(let(buckets, get_boundary_keys), lambda key: to_json(key))
