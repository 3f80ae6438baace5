"""Tests for curriculum mixing: per-source targets, upsampling and training order."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from driftmark.llm.curriculum import Curriculum, mix
from driftmark.llm.queries import curriculum_mix
from tests.llm.made_up import (
    assert_passed_through,
    make_documents,
    documents_from_texts,
    edge_case_rows,
    generate_text,
    uses_python_udf,
    with_colliding_columns,
)
from tests.support import physical_plan, collect_records, collect_rows, table_records


def make_corpus(spark, **counts: int):
    """Build a DataFrame with the given number of ten-word documents per source."""
    sources = [source for source, count in counts.items() for _ in range(count)]
    return make_documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 10), source)
            for doc_id, source in enumerate(sources)
        ],
    )


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source for source in weights if scale * weights[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_redistributes_excess_budget_from_capped_sources(spark):
    records = collect_records(
        mix(make_corpus(spark, a=2, b=10, c=48), Curriculum(cycle=((5,), (2,), (1,))))
    )
    assert {row["source"]: row["target"] for row in records} == {
        "a": 60,
        "b": 300,
        "c": 240,
    }
    assert Counter(row["source"] for row in records) == {"a": 6, "b": 30, "c": 24}
    assert Counter(Counter(row["doc_id"] for row in records).values()) == {3: 12, 1: 24}


def test_positions_follow_inverse_cdf_of_schedule(spark):
    curriculum = Curriculum(
        named={"rising": (0, 2), "paused": (3, 0, 0, 3), "unwanted": (0,)}
    )
    result = mix(
        make_corpus(spark, rising=100, steady=100, paused=70, unwanted=30), curriculum
    )
    records = collect_records(result)
    assert [row["position"] for row in records] == sorted(
        row["position"] for row in records
    )
    quantiles = [(i + 0.5) / 100 for i in range(100)]
    expected = {
        "steady": quantiles,
        "rising": [math.sqrt(q) for q in quantiles],
        "paused": [
            (
                (1 - math.sqrt(1 - 2 * q)) / 3
                if q < 0.5
                else (2 + math.sqrt(2 * q - 1)) / 3
            )
            for q in quantiles
        ],
        "unwanted": [],
    }
    for source, positions in expected.items():
        assert [
            row["position"] for row in records if row["source"] == source
        ] == pytest.approx(positions)
    assert "rangepartitioning" in physical_plan(result) and not uses_python_udf(result)


def test_cut_at_target_truncates_only_last_document(spark):
    df = documents_from_texts(spark, ["one  two\nthree four"] * 3)
    truncated_df = mix(
        df, Curriculum(budget=7 / 12), cut_at_target=True, keep_unused=True
    )
    assert collect_rows(truncated_df.select("text", "taken", "epoch")) == [
        ("one  two\nthree four", 4, 0),
        ("one  two\nthree", 3, 0),
        ("one  two\nthree four", 0, None),
    ]
    assert collect_rows(mix(df, Curriculum(budget=7 / 12)).select("taken")) == [
        (4,),
        (4,),
    ]


def test_mix_is_independent_of_input_partitioning(spark, nothing_is_small):
    df = make_corpus(spark, hot=400, a=50, b=7)
    curriculum = Curriculum(cycle=((1, 3), (2, 0.1)))
    assert collect_rows(mix(df, curriculum)) == collect_rows(
        mix(df.repartition(3), curriculum)
    )


def test_curriculum_mix_query_meets_source_targets(spark, given_dir):
    docs_by_id = {row["doc_id"]: row for row in table_records(given_dir, "documents")}
    sizes, sampled_sizes = Counter(), Counter()
    for row in docs_by_id.values():
        sizes[row["source"]] += len(row["text"].encode().split())
    targets = reference_targets(sizes)
    records = collect_records(curriculum_mix(spark, given_dir))
    assert sorted(row["doc_id"] for row in records) == sorted(docs_by_id)
    for row in records:
        source = docs_by_id[row["doc_id"]]["source"]
        sampled_sizes[source] += row["taken"]
        assert (row["source_size"], row["target"]) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row["taken"] <= 3 * row["size"]
    assert all(
        abs(sampled_sizes[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_handles_edge_case_rows(spark):
    df = with_colliding_columns(
        make_documents(spark, [*edge_case_rows(), (9, "", "wordless")])
    )
    result = mix(
        df, Curriculum(cycle=((5,), (2,), (1,))), cut_at_target=True, keep_unused=True
    )
    sizes = Counter(wordless=0)
    for _, text, source in edge_case_rows():
        sizes[source] += len((text or "").encode().split())
    records = collect_records(result.drop("text"))
    assert {row["source"]: row["target"] for row in records} == pytest.approx(
        reference_targets(sizes)
    )
    assert sum(row["taken"] for row in records) == sum(sizes.values())
    assert sorted(row["epoch"] for row in records if row["doc_id"] == 6) == [
        0,
        0,
        1,
        1,
        2,
        2,
    ]
    assert [row["epoch"] for row in records if row["doc_id"] == 9] == [None]
    assert_passed_through(result, "size", "position", "epoch", "target")


def test_empty_input_returns_no_rows(spark):
    assert collect_records(mix(documents_from_texts(spark, []), Curriculum())) == []


@pytest.mark.parametrize(
    "settings",
    [{"cycle": ()}, {"cycle": ((),)}, {"named": {"a": (1, -1)}}, {"max_epochs": 0}],
)
def test_rejects_invalid_curriculum_settings(settings):
    with pytest.raises(ValueError):
        Curriculum(**settings)
