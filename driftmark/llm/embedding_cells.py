"""Find near-duplicate embeddings within spherical k-means cells (Abbas et al., "SemDeDup", 2023)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from driftmark.llm.components import connected_components, contract_to_stars
from driftmark.llm.ordering import sample_by_hash
from driftmark.operators.lookup import Lookup
from driftmark.sources.scratch import checkpoint

_SAMPLES_PER_CELL = 40
_SMALL_CELL_COUNT = 128
_PRODUCTS_PER_BLOCK = 1 << 21
# Vectors per matrix multiplication tile, and maximum vector components per block. Each task holds two blocks.
_TILE_SIZE = 1024
_COMPONENTS_PER_BLOCK = 1 << 22


@dataclass(frozen=True)
class CellConfig:
    """Settings for partitioning vectors into cells for pairwise comparison.

    `count` is the number of cells. It defaults to the square root of the number of distinct vectors, which balances
    assignment cost against comparison cost. Centroids are fitted in `iterations` passes over a sample of 40 vectors
    per cell, capped at `max_sample` to bound the data collected and broadcast. Each vector is assigned to its `probes`
    nearest cells so that pairs near a boundary are still compared, and to more when the cell count is large; see
    `probes_for`. Each task compares two blocks of about `block_size` vectors; see `block_for` for the default.
    """

    count: int | None = None
    probes: int = 4
    max_sample: int = 200_000
    iterations: int = 8
    block_size: int | None = None

    def __post_init__(self) -> None:
        if any(
            value is not None and value < 1
            for value in (self.count, self.probes, self.max_sample, self.block_size)
        ):
            raise ValueError(
                "count, probes, max_sample and block_size must be positive"
            )

    def probes_for(self, n_cells: int) -> int:
        """Return the number of cells each vector is assigned to, out of `n_cells`.

        Smaller cells separate more similar pairs, so each doubling of the cell count beyond 128 adds one probe.
        """
        return min(
            self.probes + max(math.ceil(math.log2(n_cells / _SMALL_CELL_COUNT)), 0),
            n_cells,
        )

    def block_for(self, n_vectors: int, n_cells: int, dim: int, tasks: int) -> int:
        """Return the block size for `n_vectors` vectors of dimension `dim`.

        A vector is shuffled once per block in its cell, so the block size scales with the cell size. A cell is split
        only if it exceeds twice the mean cell size, an even share across `tasks`, or the per-task memory limit.
        """
        n_assignments = n_vectors * self.probes_for(n_cells)
        max_cell_size = min(
            2 * n_assignments // n_cells,
            n_assignments // tasks,
            _COMPONENTS_PER_BLOCK // dim,
        )
        return self.block_size or max(max_cell_size, _TILE_SIZE)


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    cells: CellConfig = CellConfig(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Return each row's id, `n_links`, `component_id` (the smallest id in its connected component) and `kept` flag.

    Two rows are linked if they share a cell, have equal labels, and their double-precision cosine similarity is at
    least `threshold`. The row with the smallest id in each component is kept. There are no false positives. With the
    default probes, recall is about 99% at a similarity of 0.93 and higher above it; `CellConfig(count=1)` is exact.

    Identical vectors are deduplicated before comparison and are always linked. Skewed cells are split into blocks,
    and block pairs are distributed across tasks, which return counts and one edge per vector instead of all pairs.

    A row has no links if its id or label is null, or if its vector is null, empty, all zeros, or contains a null, NaN
    or infinity. Vectors of different dimensions are never linked. Ids are integers; rows with duplicate ids are each
    returned and counted as links, and share a component. Empty input returns no rows.
    """
    vector = col(vector_column)
    label = lit(0) if label_column is None else col(label_column)
    is_valid = (
        col(id_column).isNotNull() & label.isNotNull() & _is_finite_nonzero(vector)
    )
    # Combine two hashes into a 128-bit key to make accidental collisions negligible.
    dedup_key = struct(
        xxhash64(label, vector).alias("low"), xxhash64(vector, label).alias("high")
    )
    group_key = struct(label.alias("label"), size(vector).alias("width"))
    df = embeddings.select(
        col(id_column).cast("long").alias("id"),
        when(is_valid, dedup_key).alias("key"),
        group_key.alias("kind"),
        vector.alias("vector"),
    )
    distinct_df = df.dropna(subset="key").groupBy("key", "kind", "vector")
    distinct_df = distinct_df.agg(
        F.min("id").alias("node"), F.count("*").alias("copies")
    )
    observation = Observation()
    distinct_df = checkpoint(
        distinct_df.observe(observation, F.count("*").alias("vectors"))
    )

    centroids = _fit_centroids(distinct_df, observation.get["vectors"], cells)
    tasks = int(embeddings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_size = cells.block_for(observation.get["vectors"], *centroids.shape, tasks)
    edges_df = checkpoint(
        _link_similar_vectors(
            _assign_cells(distinct_df, centroids, cells.probes_for(len(centroids))),
            threshold,
            block_size,
        )
    )
    roots_df = connected_components(
        edges_df.filter(col("node") != col("parent")).select("node", "parent")
    )
    link_counts_df = edges_df.groupBy("key").agg(F.sum("links").alias("links"))
    linked_df = (
        distinct_df.join(link_counts_df.hint("merge"), "key", "left")
        .withColumn("n_links", coalesce("links", lit(0)) + col("copies") - 1)
        .filter(col("n_links") > 0)
        .select("key", "node", "n_links")
    )
    df = (
        Lookup(linked_df)
        .join(df.select("id", "key"), ["key"], "left")
        .withColumn("node", coalesce("node", "id"))
    )
    component_id = coalesce("root", "node")
    return (
        Lookup(roots_df)
        .join(df, ["node"], "left")
        .select(
            col("id").alias(id_column),
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("id")).alias("kept"),
        )
    )


def spherical_kmeans(
    points: np.ndarray, n_clusters: int, iterations: int
) -> np.ndarray:
    """Fit up to `n_clusters` unit centroids to pre-shuffled unit `points`. Empty clusters keep their centroid."""
    centroids = points[:n_clusters].copy()
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_nearest_centroids(points, centroids, 1)[:, 0], points)
        non_empty = sums.any(axis=1)
        centroids[non_empty] = sums[non_empty] / np.linalg.norm(
            sums[non_empty], axis=1, keepdims=True
        )
    return centroids


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return is_finite & exists(vector, lambda x: x != 0)


def _to_unit_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert an Arrow list array to L2-normalised float64 rows, truncated or zero-padded to `dim`."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    positions = np.arange(len(values)) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < lengths[:, None]] = values[positions < dim]
    # Scaling by a power of two is exact, and avoids overflow and underflow when the components are squared.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 0.5)


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    k = min(k, len(centroids))
    blocks = np.array_split(
        points, 1 + len(points) * len(centroids) // _PRODUCTS_PER_BLOCK
    )
    return np.concatenate(
        [
            np.argpartition(block @ centroids.T, -k)[:, -k:].astype(np.int32)
            for block in blocks
        ]
    )


def _fit_centroids(
    distinct_df: DataFrame, n_vectors: int, cells: CellConfig
) -> np.ndarray:
    if not n_vectors:
        return np.ones((1, 1))
    n_cells = cells.count or math.isqrt(n_vectors)
    sample_size = min(_SAMPLES_PER_CELL * n_cells, cells.max_sample)
    sample = (
        sample_by_hash(distinct_df, col("key.low"), sample_size, n_vectors)
        .select("vector")
        .toArrow()[0]
        .combine_chunks()
    )
    median_dim = int(np.median(sample.value_lengths()))
    return spherical_kmeans(
        _to_unit_vectors(sample, median_dim), n_cells, cells.iterations
    )


def _assign_cells(
    distinct_df: DataFrame, centroids: np.ndarray, probes: int
) -> DataFrame:
    """Add each vector's nearest `cells` and explode them into one row per `cell`."""
    centroids_bc = distinct_df.sparkSession.sparkContext.broadcast(centroids)

    @arrow_udf("array<int>")
    def nearest_cells(vectors: pa.Array) -> pa.Array:
        nearest = _find_nearest_centroids(
            _to_unit_vectors(vectors, centroids_bc.value.shape[1]),
            centroids_bc.value,
            probes,
        )
        return pa.FixedSizeListArray.from_arrays(
            nearest.ravel(), nearest.shape[1]
        ).cast(pa.list_(pa.int32()))

    return checkpoint(
        distinct_df.withColumn("cells", nearest_cells("vector"))
    ).withColumn("cell", explode("cells"))


def _link_similar_vectors(
    assigned_df: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Return one row per block pair and linked vector, with its `links` count and a `parent` in its component."""
    cell_sizes_df = assigned_df.groupBy("kind", "cell").count().filter(col("count") > 1)
    n_blocks = ceil(col("count") / block_size)
    replicated_df = (
        Lookup(cell_sizes_df)
        .join(assigned_df, ["kind", "cell"])
        .select(
            "*",
            pmod("key.high", n_blocks).alias("own"),
            explode(sequence(lit(0), n_blocks - 1)).alias("other"),
        )
    )
    replicated_df = replicated_df.withColumns(
        {"first": least("own", "other"), "second": greatest("own", "other")}
    )
    return replicated_df.groupBy("kind", "cell", "first", "second").applyInArrow(
        lambda block_pair: _compare_blocks(block_pair, threshold),
        "key struct<low: long, high: long>, node long, links long, parent long",
    )


def _compare_blocks(table: pa.Table, threshold: float) -> pa.Table:
    cell, first_block, second_block = (
        table[name][0].as_py() for name in ("cell", "first", "second")
    )
    block_ids, nodes, copy_counts = (
        table[name].to_numpy() for name in ("own", "node", "copies")
    )
    points = _to_unit_vectors(table["vector"].combine_chunks(), len(table["vector"][0]))
    probes = (
        table["cells"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    link_counts = np.zeros(len(table), np.int64)
    roots = np.arange(len(table))
    for left, right in _iter_similar_pairs(
        points,
        [np.flatnonzero(block_ids == block) for block in {first_block, second_block}],
        threshold,
    ):
        # To avoid double counting, count each pair only in the lowest-numbered cell it shares.
        for probe in probes.T:
            shares_lower_cell = (probe[left] < cell) & (
                probe[left, None] == probes[right]
            ).any(axis=1)
            left = left[~shares_lower_cell]
            right = right[~shares_lower_cell]
        if len(left):
            np.add.at(link_counts, left, copy_counts[right])
            np.add.at(link_counts, right, copy_counts[left])
            merged_roots, new_roots = contract_to_stars(roots[left], roots[right])
            roots[merged_roots] = new_roots
            roots = roots[roots]
    keys = table["key"].cast(pa.struct({"low": pa.int64(), "high": pa.int64()}))
    return pa.table(
        {"key": keys, "node": nodes, "links": link_counts, "parent": nodes[roots]}
    ).filter(link_counts > 0)


def _iter_similar_pairs(
    points: np.ndarray, blocks: list[np.ndarray], threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the similar pairs within one block of row indices or between two blocks, one tile at a time."""
    tiles = [
        [
            block[start : start + _TILE_SIZE]
            for start in range(0, len(block), _TILE_SIZE)
        ]
        for block in blocks
    ]
    for left, right in (
        product(*tiles)
        if len(tiles) == 2
        else combinations_with_replacement(tiles[0], 2)
    ):
        is_similar = points[left] @ points[right].T >= threshold
        row_idx, col_idx = np.nonzero(
            np.triu(is_similar, 1) if left is right else is_similar
        )
        yield left[row_idx], right[col_idx]
