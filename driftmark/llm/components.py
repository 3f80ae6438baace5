"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched, cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    size,
    sort_array,
)

from driftmark.sources.scratch import checkpoint, shared_folder, unique_name

# Arrow batches hold 10,000 rows by default, so a task contracts about a million edges at a time.
_BATCHES_PER_CHUNK = 100
# A checkpoint retains its plan's size estimate, which each self-join squares until query planning stalls. Periodically
# writing a table resets the estimate to the actual file size.
_CHECKPOINTS_PER_TABLE = 4


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its connected component.

    `edges_df` must have two non-null integer columns. Each iteration links a node's parents to the smallest of them,
    repoints every node to its grandparent, and contracts the edges within each partition. The number of iterations is
    logarithmic in the longest path, and each is checkpointed. Rows are grouped by child, never by root, and adaptive
    query execution can split the only join on a root, so a giant component does not skew onto a single task.
    """
    checkpoint_fns = cycle(
        [checkpoint] * _CHECKPOINTS_PER_TABLE + [_checkpoint_to_parquet]
    )
    parents_df, metrics = _aggregate_parents(
        edges_df.toDF("node", "parent"), next(checkpoint_fns)
    )
    while metrics["total"] is not None:
        previous_metrics = metrics
        parents_df, metrics = _aggregate_parents(
            _compress_paths(parents_df), next(checkpoint_fns)
        )
        # Parent IDs never increase, so an unchanged sum with no multi-parent nodes means convergence.
        if metrics == previous_metrics and not metrics["forks"]:
            break
    return parents_df.select("node", col("parents")[0].alias("root"))


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an in-memory edge list to one edge per non-root node, pointing to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        endpoints = (
            column.to_numpy().astype(np.int64)
            for column in pa.Table.from_batches(chunk).columns
        )
        yield pa.record_batch(
            list(contract_to_stars(*endpoints)), names=["node", "parent"]
        )


def _aggregate_parents(
    edges_df: DataFrame, checkpoint_fn: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, dict]:
    """Return each node's sorted parents (at most one per contracted chunk of edges) and the convergence metrics."""
    # Sorting makes the chunks deterministic, so a retried task's output is consistent with any already consumed.
    contracted_df = edges_df.sortWithinPartitions("parent", "node").mapInArrow(
        _contract_batches, "node long, parent long"
    )
    parents_df = contracted_df.groupBy("node").agg(
        sort_array(collect_set("parent")).alias("parents")
    )
    observation = Observation()
    multi_parent_count = count_if(size("parents") > 1).alias("forks")
    min_parent_sum = F.sum(col("parents")[0].cast("decimal(38, 0)")).alias("total")
    return (
        checkpoint_fn(
            parents_df.observe(observation, multi_parent_count, min_parent_sum)
        ),
        observation.get,
    )


def _checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    path = f"{shared_folder(rows.sparkSession)}/{unique_name('parents')}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _compress_paths(parents_df: DataFrame) -> DataFrame:
    min_parent = col("parents")[0]
    children = array_append(F.slice("parents", 2, size("parents")), col("node"))
    edges_df = parents_df.select(
        explode(children).alias("node"), min_parent.alias("parent")
    )
    grandparents_df = parents_df.select(
        col("node").alias("parent"), min_parent.alias("grandparent")
    )
    joined_df = edges_df.join(grandparents_df.hint("merge"), "parent", "left")
    return joined_df.select("node", coalesce("grandparent", "parent").alias("parent"))
