"""Joins between large DataFrames and a derived table whose size is not known in advance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StringType

from driftmark.functions.values import quoted, temp_column_name
from driftmark.sources.scratch import checkpoint

BROADCAST_SETTING = "spark.driftmark.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# Each hash bucket covers so few keys that only a hot key can make it larger than an average partition.
_HASH_BUCKETS_PER_PARTITION = 8
# Split hot buckets well below the average partition size, since several salts may hash to the same partition.
_SALTS_PER_PARTITION = 4


class Lookup:
    """A checkpointed lookup table that chooses its join strategy from its observed size.

    Up to `spark.driftmark.broadcastBytes` it is broadcast, so the large side is not shuffled. Above that, both
    sides are shuffled and hot keys are salted. `measures` are additional aggregates over the table, collected in
    the same pass as the checkpoint.
    """

    def __init__(self, df: DataFrame, **measures: Column) -> None:
        observation = Observation()
        aggregates = {
            **measures,
            "bytes": coalesce(F.sum(_estimate_row_bytes(df)), lit(0)),
        }
        self.rows = checkpoint(
            df.observe(
                observation, *(expr.alias(name) for name, expr in aggregates.items())
            )
        )
        self.measures = observation.get
        broadcast_threshold = int(
            df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
        )
        self.is_small = self.measures["bytes"] <= broadcast_threshold

    def join(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        part: DataFrame | None = None,
    ) -> DataFrame:
        """Join `df` with the table, or with a `part` derived from `self.rows`. Supports inner and left join types."""
        lookup_df = self.rows if part is None else part
        if self.is_small:
            return df.join(broadcast(lookup_df), list(on), how)
        return salted_join(df, lookup_df, on, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting the skewed keys of `df` to spread them across partitions.

    Hot keys are detected in one scan by counting rows in a few hash buckets per shuffle partition. This bounds the
    broadcast size, and only the `lookup_df` rows in hot buckets are replicated. The salt comes from the input
    partition ID, so it also spreads identical rows and is deterministic across task retries.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = [
        col(field.name).try_cast(field.dataType) for field in df.select(*on).schema
    ]
    bucket_col, num_salts_col, salt_col = (
        temp_column_name(df.join(lookup_df, list(on)), name)
        for name in ("slot", "parts", "salt")
    )
    hash_bucket = pmod(
        xxhash64(*join_keys), lit(_HASH_BUCKETS_PER_PARTITION * num_partitions)
    ).alias(bucket_col)
    bucket_counts = Lookup(
        df.groupBy(hash_bucket).count(), total=coalesce(F.sum("count"), lit(0))
    )
    avg_partition_rows = max(bucket_counts.measures["total"] / num_partitions, 1)
    hot_buckets = bucket_counts.rows.filter(col("count") > avg_partition_rows)
    hot_buckets = broadcast(
        hot_buckets.select(
            bucket_col,
            ceil(_SALTS_PER_PARTITION * col("count") / avg_partition_rows).alias(
                num_salts_col
            ),
        )
    )
    num_salts = coalesce(num_salts_col, lit(1))

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.select("*", hash_bucket)
            .join(hot_buckets, bucket_col, "left")
            .withColumn(salt_col, salt)
            .drop(bucket_col, num_salts_col)
        )

    salted_df = with_salt(df, pmod(spark_partition_id(), num_salts))
    replicated_df = with_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*on, salt_col], how).drop(
        salt_col
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's size in a hash table: 8 bytes per field and fixed overhead, plus string and complex values."""
    size_exprs = [f"{8 * len(df.columns) + 32}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType) or not isinstance(
            field.dataType, AtomicType
        ):
            size_exprs.append(
                f"coalesce(octet_length(cast({quoted(field.name)} AS string)), 0)"
            )
    return F.expr(" + ".join(size_exprs))
