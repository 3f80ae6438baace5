"""Tests for connected components, SimHash clustering and embedding clustering against brute-force references."""

from __future__ import annotations

import math
import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from driftmark.llm.components import connected_components
from driftmark.llm.embedding_cells import CellConfig, cluster_embeddings
from driftmark.llm.queries import embedding_components, simhash_components
from driftmark.llm.simhash import (
    LONG_CODE,
    SHORT_CODE,
    find_near_duplicate_pairs,
    drop_near_duplicates,
    cluster_by_simhash,
)
from tests.llm.made_up import (
    assert_passed_through,
    make_documents,
    documents_from_texts,
    edge_case_rows,
    generate_text,
    with_colliding_columns,
)
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_records,
    collect_rows,
    table_records,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1))
        if words
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def reference_simhash_groups(texts: dict) -> list[tuple]:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_components(fingerprints, edges).items()
    ]


def reference_embedding_groups(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (vectors @ vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    roots = reference_components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    return [
        (vec_id, int(degree), roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, degree in zip(ids.tolist(), adjacency.sum(axis=1))
    ]


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small shuffles still run as multiple tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_connected_components_on_chain_star_and_random_graphs(spark, many_tasks):
    rng = random.Random(5)
    chain = rng.sample(range(-1000, 1000), 2000)
    edges = [
        *zip(chain, chain[1:]),
        *((9000, leaf) for leaf in range(8000, 8999)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(2000, 4000), rng.randrange(2000, 4000)) for _ in range(1200)
    ]
    rng.shuffle(edges)
    roots = reference_components({node for edge in edges for node in edge}, edges)
    result = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert_same_rows(
        result, [(node, root) for node, root in roots.items() if node != root]
    )


@pytest.mark.parametrize(
    "code, distance",
    [*((SHORT_CODE, n) for n in range(4)), *((LONG_CODE, n) for n in range(3))],
)
def test_finds_each_pair_within_hamming_distance_once(spark, code, distance):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), n % 4))
        for centre in centres
        for n in range(500)
    }
    signed = sorted(
        fingerprint - (fingerprint >> 63 << 64) for fingerprint in fingerprints
    )
    expected = [
        (a, b)
        for a, b in combinations(signed, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in signed], "fingerprint long"
    )
    assert_same_rows(
        find_near_duplicate_pairs(fingerprints_df, distance, code), expected
    )


def test_simhash_clusters_and_drops_near_duplicates(spark, nothing_is_small):
    texts = [
        f"{generate_text(i % 4, 600)} {generate_text(i, i % 9)}" for i in range(90)
    ] + ["One two", "ONE\ttwo"]
    expected = reference_simhash_groups(dict(enumerate(texts)))
    assert (
        len({root for *_, root in expected})
        < len({fingerprint for _, fingerprint, _ in expected}) / 2
    )
    assert_same_rows(cluster_by_simhash(documents_from_texts(spark, texts)), expected)
    assert_same_rows(
        drop_near_duplicates(documents_from_texts(spark, texts)).select("doc_id"),
        {(root,) for *_, root in expected},
    )


def test_simhash_components_query_matches_reference(spark, given_dir):
    texts = {
        row["doc_id"]: row["text"] for row in table_records(given_dir, "documents")
    }
    assert_same_rows(
        simhash_components(spark, given_dir), reference_simhash_groups(texts)
    )


def test_simhash_handles_edge_case_rows(spark):
    df = with_colliding_columns(make_documents(spark, edge_case_rows()))
    roots = {2: 1, 3: 1, 5: 4}
    expected = [
        (doc_id, f"{reference_fingerprint(text):016x}", roots.get(doc_id, doc_id))
        for doc_id, text, _ in edge_case_rows()
    ]
    assert_same_rows(cluster_by_simhash(df), expected)
    deduplicated_df = drop_near_duplicates(df)
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "source"),
        {row for row in edge_case_rows() if row[0] not in roots},
    )
    assert_passed_through(deduplicated_df)


def test_keeps_one_copy_of_heavily_duplicated_rows(spark, nothing_is_small):
    rows = [
        (None, generate_text(0, 30), "a"),
        *((doc_id, generate_text(doc_id, 30), "a") for doc_id in range(1, 20)),
    ]
    duplicates = [rows[0], rows[5], (50, generate_text(7, 30), "a")] * 300
    deduplicated_df = drop_near_duplicates(
        make_documents(spark, rows + duplicates).selectExpr("*", "map(1, 2) AS `a.b`")
    )
    assert_same_rows(deduplicated_df.select("doc_id", "text", "source"), rows)


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    deduplicated_df = drop_near_duplicates(
        documents_from_texts(spark, [generate_text(i % 15, 30) for i in range(20)])
    )
    assert "hashpartitioning" not in physical_plan(deduplicated_df)
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in range(15)]
    )
    assert drop_near_duplicates(deduplicated_df).count() == 15


def test_empty_input_returns_no_rows(spark):
    assert collect_records(cluster_by_simhash(documents_from_texts(spark, []))) == []
    assert collect_records(drop_near_duplicates(documents_from_texts(spark, []))) == []
    assert (
        collect_records(
            cluster_embeddings(spark.createDataFrame([], EMBEDDINGS_SCHEMA))
        )
        == []
    )


def test_skewed_cell_split_into_blocks_matches_reference(spark, nothing_is_small):
    rng = np.random.default_rng(1)
    dense_cluster = rng.normal(size=16) + 0.05 * rng.normal(size=(300, 16))
    vectors = np.concatenate(
        [
            dense_cluster,
            dense_cluster[:20],
            dense_cluster[:5],
            rng.normal(size=(600, 16)),
        ]
    )
    rows = [
        (vec_id, vector.tolist(), vec_id % 2) for vec_id, vector in enumerate(vectors)
    ]
    result = cluster_embeddings(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), cells=CellConfig(block_size=40)
    )
    assert_same_rows(result, reference_embedding_groups(rows))


def test_single_cell_clustering_is_exact_and_transitive(spark):
    vectors = np.random.default_rng(2).normal(size=(400, 4))
    rows = [
        (vec_id, vector.tolist(), vec_id % 2) for vec_id, vector in enumerate(vectors)
    ]
    result = cluster_embeddings(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA),
        cells=CellConfig(count=1, block_size=64),
    )
    assert_same_rows(result, reference_embedding_groups(rows))


def test_multi_tile_blocks_find_all_edges(spark):
    vectors = np.random.default_rng(4).normal(size=(3200, 8))
    rows = [
        (vec_id, vector.tolist(), 0)
        for vec_id, vector in enumerate([*vectors, *vectors[:50]])
    ]
    result = cluster_embeddings(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA),
        cells=CellConfig(count=1, block_size=1600),
    )
    assert_same_rows(result, reference_embedding_groups(rows))


def test_block_size_scales_with_cell_size_up_to_memory_limit():
    for n_vectors in (10**4, 10**6, 10**8):
        n_centroids = math.isqrt(n_vectors)
        assert (
            CellConfig().block_for(n_vectors, n_centroids, 64, tasks=200)
            >= CellConfig().probes * n_vectors / n_centroids
        )
    assert CellConfig().block_for(10**12, 10**6, 1024, tasks=200) == 4096
    assert CellConfig(count=1).block_for(400_000, 1, 64, tasks=200) == 2000
    assert CellConfig(block_size=7).block_for(10**6, 1000, 64, tasks=200) == 7


def test_recall_of_pairs_just_above_the_threshold(spark):
    rng, rows = np.random.default_rng(3), []
    for pair in range(4000):
        first, orthogonal = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
        cosine = 0.9301 if pair < 3000 else 0.9299
        second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
        rows += [
            (2 * pair, first.tolist(), 0),
            (2 * pair + 1, (7 * second).tolist(), 0),
        ]
    degrees = dict(
        collect_rows(
            cluster_embeddings(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)).select(
                "vec_id", "n_links"
            )
        )
    )
    assert sum(degrees[vec_id] for vec_id in range(6000)) / 6000 >= 0.99
    assert not any(degrees[vec_id] for vec_id in range(6000, 8000))


def test_recall_holds_with_many_cells(spark):
    pairs = np.linalg.qr(np.random.default_rng(5).normal(size=(10_000, 64, 2)))[0]
    vectors = np.concatenate(
        [pairs[:, :, 0], pairs @ [0.9301, math.sqrt(1 - 0.9301**2)]]
    )
    df = spark.createDataFrame(
        [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)],
        EMBEDDINGS_SCHEMA,
    )
    # Fit the centroids on a small fraction of the vectors, as would happen on a large table.
    result = cluster_embeddings(df, cells=CellConfig(count=1000, max_sample=1000))
    assert result.filter("n_links = 1").count() / len(vectors) >= 0.99


def test_handles_edge_case_embeddings(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(vec_id, invalid_vectors[vec_id // 2], 1) for vec_id in range(12)]
    rows += [
        (12, [1.0, 1.0], None),
        (13, [1.0, 1.0], None),
        (14, [1.0, 1.0], 2),
        (15, [1.0, 1.0, 0.0], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows] + [
        (None, 0, None, True)
    ]
    rows += [
        (None, [1.0, 1.0], 1),
        (20, [1e300, 1e300], 1),
        (21, [1e-300, 1e-300], 1),
        *[(22, [1.0, 1.1], 1)] * 2,
    ]
    expected += [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (22, 3, 20, False),
        (22, 3, 20, False),
    ]
    assert_same_rows(
        cluster_embeddings(
            with_colliding_columns(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
        ),
        expected,
    )


def test_embedding_components_query_matches_reference(spark, large_dir):
    rows = [tuple(row.values()) for row in table_records(large_dir, "embeddings")]
    assert_same_rows(
        embedding_components(spark, large_dir), reference_embedding_groups(rows)
    )
