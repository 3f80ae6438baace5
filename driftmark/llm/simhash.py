"""Near-duplicate detection with SimHash, using a covering code to generate candidate pairs.

The anchor-points method (Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce",
2014) needs a set of anchors such that every point is within a fixed radius of some anchor. Here the anchors are the
codewords of a perfect Hamming code, whose covering radius is 1, and a point is a fingerprint XOR-folded to the code
length. Folding never increases Hamming distance, so two fingerprints within `max_distance` are both within
1 + `max_distance` of the anchor that covers either of them, and no pair is missed.

At a distance of 2, the length-31 code replicates each distinct fingerprint 156 times, but billions of documents cause
many collisions on its 2^26 anchors. The length-63 code needs 652 copies and has 2^57 anchors. Both find the same pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    explode,
    format_string,
    shiftrightunsigned,
)

from driftmark.functions.values import temp_column_name
from driftmark.llm.columns import array_literal, document_key, text_or_empty
from driftmark.llm.components import connected_components
from driftmark.operators.lookup import Lookup
from driftmark.sources.scratch import checkpoint

_HASH_SEED = 42
_SHINGLES_PER_CHUNK = 1 << 15
_COVERING_RADIUS = 1
# At this document count, each replica at an anchor of the short code is compared with 64 unrelated fingerprints.
_DENSE_THRESHOLD = 1 << 32


@dataclass(frozen=True)
class HammingCode:
    """A Hamming code of length 2^`check_bits` - 1. Its codewords, the words with a zero syndrome, are the anchors."""

    check_bits: int

    @property
    def length(self) -> int:
        """The number of bits in a point or anchor."""
        return 2**self.check_bits - 1

    @property
    def point_type(self) -> str:
        """The narrowest SQL type for a point."""
        return "int" if self.length < 32 else "bigint"

    def folded(self, fingerprint: Column) -> Column:
        """XOR-fold a 64-bit fingerprint into a point of `length` bits."""
        chunks = (
            shiftrightunsigned(fingerprint, shift)
            for shift in range(0, 64, self.length)
        )
        return (
            reduce(lambda acc, x: acc.bitwiseXOR(x), chunks)
            .bitwiseAND((1 << self.length) - 1)
            .cast(self.point_type)
        )

    def syndrome(self, point: Column) -> Column:
        """Return the XOR of the one-based positions of a point's set bits."""
        checks = range(self.check_bits)
        masks = [
            sum(1 << bit for bit in range(self.length) if (bit + 1) >> check & 1)
            for check in checks
        ]
        return sum(
            bit_count(point.bitwiseAND(mask)) % 2 * (1 << check)
            for check, mask in zip(checks, masks)
        )

    def flips(self, radius: int) -> Column:
        """Return, indexed by syndrome, all XOR masks of up to `radius` bits that map a point to an anchor."""
        masks: list[list[int]] = [[] for _ in range(self.length + 1)]
        for num_flips in range(radius + 1):
            for positions in combinations(range(1, self.length + 1), num_flips):
                masks[reduce(xor, positions, 0)].append(
                    sum(1 << (position - 1) for position in positions)
                )
        return array_literal(masks, f"array<{self.point_type}>")


SHORT_CODE = HammingCode(5)
LONG_CODE = HammingCode(6)


def cluster_by_simhash(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, `fingerprint` (16 hex digits) and `component_id` (the smallest id in its cluster).

    Clusters are the connected components of documents whose fingerprints differ in at most `max_distance` bits; each
    bit beyond two increases the shuffle size about sevenfold. Fingerprints are deduplicated before comparison, so exact
    duplicates cost no more than a single document, and a fingerprint has at most 2,080 edges at a distance of two.

    See `compute_simhash` for short or empty texts; null text is treated as empty. Every row is returned, including
    duplicates. Rows with a null id are clustered like any other, and `component_id` is null if all ids in the cluster
    are null. Empty input returns no rows.
    """
    members = _assign_clusters(
        documents, shingle_words, max_distance, id_column, text_column
    )
    clusters = members.groupBy("root").agg(
        F.min("key.id").alias("smallest"), count("*").alias("rows")
    )
    labelled = Lookup(clusters.filter(col("rows") > 1).drop("rows")).join(
        members, ["root"], "left"
    )
    return labelled.select(
        col("key.id").alias(id_column),
        format_string("%016x", "fingerprint").alias("fingerprint"),
        coalesce("smallest", "key.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id (nulls first) in each `cluster_by_simhash` cluster, with all of its columns.

    Texts are shuffled only if there are too many keys to drop to broadcast them. Rows with the same id and text are
    reduced to one. Each task deduplicates its own rows first, so the copies never all end up in a single task.
    """
    key_column = temp_column_name(documents, "key")
    key_counts = (
        _assign_clusters(documents, shingle_words, max_distance, id_column, text_column)
        .groupBy("root", "key")
        .count()
    )
    clusters = key_counts.groupBy("root").agg(
        F.min("key").alias("first"), F.sum("count").alias("rows")
    )
    members = Lookup(clusters.filter(col("rows") > 1)).join(key_counts, ["root"])
    is_first = col("key") == col("first")
    duplicate_keys = members.filter(~is_first | (col("count") > 1)).select(
        col("key").alias(key_column), is_first.alias("once")
    )
    duplicate_keys = Lookup(duplicate_keys, repeated=count_if("once"))

    keyed = documents.withColumn(key_column, document_key(id_column, text_column))
    deduplicated = duplicate_keys.join(
        keyed, [key_column], "left_anti", duplicate_keys.rows.select(key_column)
    )
    if duplicate_keys.measures["repeated"]:
        exact_duplicates = Lookup(
            duplicate_keys.rows.filter("once").select(key_column)
        ).join(keyed, [key_column], "left_semi")
        deduplicated = deduplicated.union(exact_duplicates.dropDuplicates([key_column]))
    return deduplicated.drop(key_column)


def compute_simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return the 64-bit SimHash of a UTF-8 text as a signed integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on ASCII whitespace and
    only A to Z are lowercased. Repeated shingles count each time. A text with fewer than `shingle_words` words is a
    single shingle, and a text with no words has a fingerprint of zero.
    """
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, code: HammingCode = SHORT_CODE
) -> DataFrame:
    """Given distinct `fingerprint` values, return each pair `low` < `high` within Hamming distance `max_distance`.

    Each pair is compared once, at the anchor that covers `low`. Adaptive query execution (AQE) splits skewed anchors.
    """
    # Repartition explicitly: AQE would coalesce these small rows into a few partitions, unaware of the explode ahead.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    points = fingerprints.withColumn(
        "point", code.folded(col("fingerprint"))
    ).repartition(num_partitions, "point")
    points = points.withColumn("syndrome", code.syndrome(col("point")))

    def explode_to_anchors(radius: int, output_column: str) -> DataFrame:
        flips = explode(code.flips(radius)[col("syndrome")])
        anchor = col("point").bitwiseXOR(col("flip"))
        return points.withColumn("flip", flips).select(
            anchor.alias("anchor"), col("fingerprint").alias(output_column)
        )

    build_side = explode_to_anchors(_COVERING_RADIUS, "low")
    probe_side = explode_to_anchors(_COVERING_RADIUS + max_distance, "high")
    low, high = col("low"), col("high")
    candidates = probe_side.join(build_side.hint("shuffle_hash"), "anchor")
    return candidates.filter(
        (low < high) & (bit_count(low.bitwiseXOR(high)) <= max_distance)
    ).select(low, high)


def _assign_clusters(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `root` (the smallest fingerprint in its cluster)."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("a shingle needs a word, and a distance cannot be negative")

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprint = simhash_udf(text_or_empty(text_column).cast("binary")).alias(
        "fingerprint"
    )
    fingerprints = documents.select(
        document_key(id_column, text_column).alias("key"), fingerprint
    )
    observation = Observation()
    fingerprints = checkpoint(
        fingerprints.observe(observation, count("*").alias("documents"))
    )
    code = SHORT_CODE if observation.get["documents"] < _DENSE_THRESHOLD else LONG_CODE
    roots = connected_components(
        find_near_duplicate_pairs(
            fingerprints.select("fingerprint").distinct(), max_distance, code
        )
    )
    fingerprints = Lookup(roots.toDF("fingerprint", "root")).join(
        fingerprints, ["fingerprint"], "left"
    )
    return fingerprints.withColumn("root", coalesce("root", "fingerprint"))
