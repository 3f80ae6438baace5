"""Tests for the k-NN quality classifier against a brute-force reference and held-out labels."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr

from driftmark.llm.neighbour_voting import KnnClassifier, term_weights
from driftmark.llm.queries import quality_scores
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

LABELS_SCHEMA = "doc_id long, quality int"


def generate_texts(count: int) -> list[str]:
    """Generate texts, deliberately corrupting every third one with symbols."""
    return [
        generate_text(n, 20 + n % 30).replace(" ", " " if n % 3 else "### ")
        for n in range(count)
    ]


def test_scores_match_brute_force_weighted_knn(spark):
    texts = generate_texts(150)
    df = documents_from_texts(spark, texts)
    labels_df = spark.createDataFrame([(n, n % 2) for n in range(100)], LABELS_SCHEMA)
    model = KnnClassifier.fit(df, labels_df, max_labelled=60, neighbours=5)
    assert len(model.voters) == 60
    scored_df = model.score(df)
    for row in collect_records(scored_df):
        latent = (
            term_weights(texts[row["doc_id"]].encode()).astype(float) @ model.projection
        )
        nearest = sorted(
            zip(model.voters @ latent / np.linalg.norm(latent), model.labels)
        )[-5:]
        expected = sum(cosine * label for cosine, label in nearest) / sum(
            cosine for cosine, _ in nearest
        )
        assert row["score"] == pytest.approx(expected, abs=1e-8) and row[
            "predicted"
        ] == (row["score"] >= 0.5)
    assert "Exchange" not in physical_plan(scored_df)
    assert (
        physical_plan(scored_df.filter("predicted = 1")).count(") ArrowEvalPython") == 1
    )


def test_quality_scores_query_is_accurate_on_held_out_documents(spark, large_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in table_records(large_dir, "labels")
    }
    records = collect_records(quality_scores(spark, large_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in records
    )
    for label in (0, 1):
        predicted = [
            row["predicted"]
            for row in records
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert predicted.count(label) / len(predicted) > 0.97


def test_held_out_labels_do_not_leak_into_scores(spark, given_dir, tmp_path):
    spark.read.parquet(f"{given_dir}/documents.parquet").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_quality = expr(
        "if(crc32(cast(doc_id AS string)) % 3 = 1, 1 - quality, quality)"
    )
    labels_df = spark.read.parquet(f"{given_dir}/labels.parquet").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(
        quality_scores(spark, str(tmp_path)), quality_scores(spark, given_dir)
    )


def test_score_includes_all_tied_neighbours(spark):
    df = documents_from_texts(spark, ["same text"] * 4)
    labels_df = spark.createDataFrame([(0, 0), (1, 1), (2, 1), (3, 1)], LABELS_SCHEMA)
    assert (
        collect_rows(
            KnnClassifier.fit(df, labels_df, neighbours=1).score(df).select("score")
        )
        == [(0.75,)] * 4
    )


def test_handles_edge_case_rows_and_labels(spark):
    df = with_colliding_columns(make_documents(spark, edge_case_rows()))
    labels_df = spark.createDataFrame(
        [(1, 1), (4, None), (5, 7), (None, 0), (99, 0), (6, 1), (6, 0)], LABELS_SCHEMA
    )
    scored_df = KnnClassifier.fit(df, with_colliding_columns(labels_df)).score(df)
    expected = [
        (doc_id, 0.5, 1) if (text or "").strip() else (doc_id, 0.0, 0)
        for doc_id, text, _ in edge_case_rows()
    ]
    assert_same_rows(scored_df.select("doc_id", "score", "predicted"), expected)
    assert_passed_through(scored_df, "score", "predicted")


def test_handles_empty_labels_and_documents(spark):
    df = documents_from_texts(spark, ["some text", None])
    empty_labels_df = spark.createDataFrame([], LABELS_SCHEMA)
    model = KnnClassifier.fit(df, empty_labels_df)
    assert collect_rows(model.score(df).select("score", "predicted")) == [(0.5, 1)] * 2
    assert (
        collect_records(
            KnnClassifier.fit(documents_from_texts(spark, []), empty_labels_df).score(
                documents_from_texts(spark, [])
            )
        )
        == []
    )
