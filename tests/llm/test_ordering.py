"""Tests for range-partitioned sorting and sharding against an in-memory sort."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from driftmark.llm.columns import running
from driftmark.llm.ordering import RangePartitioner, assign_balanced_partitions
from driftmark.llm.queries import byte_balanced_shards
from driftmark.llm.sharding import assign_shards, write_shards
from tests.llm.made_up import (
    assert_passed_through,
    make_documents,
    documents_from_texts,
    edge_case_rows,
    generate_text,
    with_colliding_columns,
)
from tests.support import evaluate, physical_plan, collect_records, collect_rows


def test_running_sums_of_arrays(spark):
    arrays = [[], [3], [1, 2], [1] * 8, [1] * 9, None]
    expected = [[], [3], [1, 3], [*range(1, 9)], [*range(1, 10)], None]
    assert evaluate(spark, running, "array<int>", arrays) == expected


def test_assigns_items_to_partitions_by_midpoint():
    assert assign_balanced_partitions([1, 1, 1, 1, 4, 0], 2) == [0, 0, 0, 0, 1, 1]
    assert assign_balanced_partitions([0], 3) == [0]


def test_ranks_and_running_totals_restart_in_each_group(spark):
    rng = random.Random(1)
    groups = [None, "hot", "hot", "hot", "", "é", *map(str, range(4))]
    rows = [
        (rng.choice(groups), rng.randrange(5), row_id, rng.randrange(50))
        for row_id in range(4000)
    ]
    df = spark.createDataFrame(rows, "name string, tied int, id long, size long")
    partitioner = RangePartitioner(
        df, [col("tied"), col("id")], col("size"), group=col("name"), ranges=100
    )

    expected, ranks, totals = [], Counter(), Counter()
    for name, _, row_id, size in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], *row[1:])
    ):
        expected.append((row_id, ranks[name], totals[name]))
        ranks[name] += 1
        totals[name] += size
    assert (
        collect_rows(
            partitioner.sorted("place").select("id", "place.rank", "place.before")
        )
        == expected
    )


def test_skewed_key_is_split_into_balanced_ranges(spark):
    df = spark.range(60_000).withColumn("hot", when(col("id") % 3 > 0, col("id")))
    partitioner = RangePartitioner(df, [col("hot"), col("id")], lit(9), ranges=2000)
    assert max(key_range.rows for key_range in partitioner.ranges) <= 2 * 30 + 1
    result = partitioner.sorted("place")
    rows_per_partition = [
        count for _, count in collect_rows(result.groupBy(spark_partition_id()).count())
    ]
    assert max(rows_per_partition) < 1.05 * min(rows_per_partition)
    assert (
        physical_plan(result).count(") Exchange")
        == physical_plan(result).count(") Sort")
        == 1
    )


def test_range_splitting_terminates_when_all_keys_are_equal(spark):
    partitioner = RangePartitioner(spark.range(500), [lit(1)], lit(5))
    assert collect_rows(partitioner.sorted("place").select("place.before")) == [
        (5 * rank,) for rank in range(500)
    ]


def shard_sizes(sharded_df) -> list[int]:
    """Assert that each shard's slots are contiguous and return the shard sizes in bytes."""
    slots, sizes = defaultdict(list), Counter()
    for shard, slot, size in collect_rows(sharded_df.select("shard", "slot", "size")):
        slots[shard].append(slot)
        sizes[shard] += size
    assert all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots.values()
    )
    return list(sizes.values())


def test_shards_are_balanced_despite_duplicate_texts(spark):
    texts = [generate_text(i if i % 3 else 0, 5 + i % 3 * 7) for i in range(9000)]
    sizes = shard_sizes(assign_shards(documents_from_texts(spark, texts), 8))
    assert len(sizes) == 8 and sum(sizes) == sum(len(text) + 1 for text in texts)
    assert max(sizes) < 1.02 * min(sizes)


def test_shards_query_returns_balanced_shards(spark, given_dir):
    sizes = shard_sizes(byte_balanced_shards(spark, given_dir))
    assert len(sizes) == 8 and max(sizes) < 1.05 * sum(sizes) / 8


def test_shards_are_independent_of_input_partitioning(spark):
    df = documents_from_texts(spark, [generate_text(i, i % 40) for i in range(3000)])
    first, second = (
        assign_shards(input_df, 3, ranges_per_shard=16)
        for input_df in (df, df.repartition(5))
    )
    assert collect_rows(first) == collect_rows(second)


def test_assigns_slot_to_every_edge_case_row(spark):
    result = assign_shards(
        with_colliding_columns(make_documents(spark, edge_case_rows())), 4
    )
    assert sum(shard_sizes(result)) == sum(
        len((text or "").encode()) + 1 for _, text, _ in edge_case_rows()
    )
    assert Counter(collect_rows(result.select("doc_id", "text", "source"))) == Counter(
        edge_case_rows()
    )
    assert_passed_through(result, "size", "shard", "slot")


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert collect_records(assign_shards(documents_from_texts(spark, []), 8)) == []
    with pytest.raises(ValueError):
        assign_shards(documents_from_texts(spark, []), 0)


def test_written_shards_are_globally_sorted_by_key(spark, tmp_path):
    texts = [generate_text(i, 5) for i in range(400)]
    write_shards(
        assign_shards(documents_from_texts(spark, texts), 3, key=[col("text")]),
        str(tmp_path / "shards"),
    )
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert [
        text for path in files for text in pq.read_table(path)["text"].to_pylist()
    ] == sorted(texts)
