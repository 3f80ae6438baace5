"""Range-partition documents into shards of roughly equal byte size, using sampled key boundaries."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length, xxhash64

from driftmark.functions.values import temp_column_name
from driftmark.llm.columns import array_literal, text_or_empty
from driftmark.llm.ordering import RangePartitioner, assign_balanced_partitions


def assign_shards(
    documents: DataFrame,
    shards: int,
    *,
    key: Sequence[Column] | None = None,
    ranges_per_shard: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sort documents by key and add `size`, a zero-based `shard`, and a consecutive zero-based `slot` within the shard.

    A size-weighted sample of the keys sets the boundaries of `ranges_per_shard` ranges per shard; oversized ranges are
    subdivided (see `RangePartitioner`). Consecutive ranges are then grouped into shards by measured byte size, so a
    shard deviates from its target size by at most one range: under 1% by default, plus one document. Texts are shuffled
    once, and each shard is processed by many tasks. For very large shard counts, lower `ranges_per_shard`, since the
    product of the two determines the sample size.

    `key` defaults to a hash of the text, which randomises the corpus order and keeps identical texts adjacent. The id
    breaks ties, so a skewed key that is too large for one shard continues in the next.

    `size` is the text's length in UTF-8 bytes plus one for a separator; null text is treated as empty. Texts are never
    split, so one that exceeds the target shard size may leave another shard empty. Null keys and ids sort first.
    Duplicate rows each get their own slot. Empty input returns no rows.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    text = text_or_empty(text_column)
    size = octet_length(text).cast("long") + 1
    key = [xxhash64(text)] if key is None else key
    partitioner = RangePartitioner(
        documents, [*key, col(id_column)], size, ranges=shards * ranges_per_shard
    )

    shard_by_range = assign_balanced_partitions(
        [key_range.size for key_range in partitioner.ranges], shards
    )
    shard_row_counts = [0] * shards
    for shard_id, key_range in zip(shard_by_range, partitioner.ranges):
        shard_row_counts[shard_id] += key_range.rows

    position_column = temp_column_name(documents, "place")
    shard = array_literal(shard_by_range, "int")[col(position_column)["range"]]
    slot = (
        col(position_column)["rank"]
        - array_literal(accumulate(shard_row_counts, initial=0), "bigint")[shard]
    )
    return (
        partitioner.sorted(position_column)
        .withColumns({"size": size, "shard": shard, "slot": slot})
        .drop(position_column)
    )


def write_shards(sharded: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write the output of `assign_shards` to a new `path`, partitioned by shard, with files in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").format(
        file_format
    ).save(path)
