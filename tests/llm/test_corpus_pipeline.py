"""End-to-end tests of the corpus pipeline, checking that each stage's output feeds the next."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.made_up import (
    assert_passed_through,
    make_documents,
    edge_case_rows,
    generate_text,
    with_colliding_columns,
)
from tests.llm.test_near_duplicates import reference_simhash_groups
from tests.llm.test_sanitising import reference_spans
from tests.support import assert_same_rows, collect_records, table_records


def run_stages(spark, data_dir, work_dir) -> list[list[dict]]:
    corpus_pipeline.run(spark, str(data_dir), str(work_dir))
    return [
        collect_records(spark.read.parquet(f"{work_dir}/{name}"))
        for name, _ in corpus_pipeline.STAGES
    ]


def write_tables(spark, data_dir, rows, labels) -> None:
    docs_df = with_colliding_columns(make_documents(spark, rows)).selectExpr(
        "*", "cast(length(text) AS long) AS n_chars"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_stages_on_sample_documents(spark, given_dir, tmp_path):
    filtered, deduped, sanitised, mixed, segments = run_stages(
        spark, given_dir, tmp_path
    )
    for stage in (filtered, deduped, sanitised, mixed):
        assert list(stage[0]) == ["doc_id", "text", "lang", "source", "n_chars"]

    texts = {row["doc_id"]: row["text"] for row in filtered}
    labels = table_records(given_dir, "labels")
    assert sum(
        (row["doc_id"] in texts) == row["quality"] for row in labels
    ) > 0.98 * len(labels)
    assert sorted(row["doc_id"] for row in deduped) == sorted(
        {root for *_, root in reference_simhash_groups(texts)}
    )

    assert len(sanitised) == len(deduped)
    for row in sanitised:
        assert not reference_spans(row["text"]) and row["n_chars"] == len(row["text"])
        assert (row["text"] != texts[row["doc_id"]]) == bool(
            reference_spans(texts[row["doc_id"]])
        )

    doc_counts = Counter(row["doc_id"] for row in mixed)
    assert (
        all(row in sanitised for row in mixed)
        and len(doc_counts) < len(sanitised)
        and 1 < max(doc_counts.values()) <= 3
    )
    assert (
        Counter(segment["doc_id"] for segment in segments if segment["start"] == 0)
        == doc_counts
    )
    assert all(segment["lap"] < doc_counts[segment["doc_id"]] for segment in segments)
    assert len(
        {(segment["doc_id"], segment["lap"], segment["start"]) for segment in segments}
    ) == len(segments)


def test_stages_on_edge_case_rows(spark, tmp_path):
    write_tables(
        spark,
        tmp_path,
        [(0, generate_text(9, 25), "a"), *edge_case_rows()],
        [(0, 1), (None, 0), (1, None)],
    )
    filtered, deduped, sanitised, mixed, segments = run_stages(
        spark, tmp_path, tmp_path / "work"
    )
    assert [len(stage) for stage in (filtered, deduped, sanitised)] == [8, 6, 6]
    assert (
        {segment["doc_id"] for segment in segments}
        == {row["doc_id"] for row in mixed}
        >= {4, 6}
    )
    assert_passed_through(spark.read.parquet(f"{tmp_path}/work/mixing"))


def test_packing_identifies_duplicates_by_id_and_text(spark, tmp_path):
    docs_df = make_documents(
        spark, [(None, generate_text(i % 30, 9), "a") for i in range(40)]
    )
    segments = collect_records(
        corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path))
    )
    assert Counter(segment["lap"] for segment in segments if segment["start"] == 0) == {
        0: 30,
        1: 10,
    }


def test_resumes_after_last_completed_stage(spark, tmp_path):
    mixed_df = make_documents(spark, [(i, generate_text(i, 9), "a") for i in range(5)])
    mixing_dir = f"{tmp_path}/mixing"
    mixed_df.write.parquet(mixing_dir)
    packed_df = corpus_pipeline.run(
        spark, str(tmp_path), f"{tmp_path}/new", resume_after=mixing_dir
    )
    assert_same_rows(
        packed_df.drop("ids"),
        corpus_pipeline.pack_sequences(spark, mixed_df, str(tmp_path)).drop("ids"),
    )
    assert [stage_dir.name for stage_dir in (tmp_path / "new").iterdir()] == ["packing"]

    mixed_df.write.parquet(f"{tmp_path}/other")
    with pytest.raises(ValueError, match="not named for one of the stages"):
        corpus_pipeline.run(spark, str(tmp_path), resume_after=f"{tmp_path}/other")


def test_stages_on_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert run_stages(spark, tmp_path, tmp_path / "work") == [[]] * 5
