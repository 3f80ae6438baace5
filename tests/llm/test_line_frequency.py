"""Tests for quality signals against a pure-Python reference, and for per-host boilerplate removal."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from driftmark.llm.line_frequency import (
    SIGNALS,
    QualityThresholds,
    apply_quality_rules,
    text_signals,
)
from driftmark.llm.queries import line_frequency_verdicts
from driftmark.llm.queries_sql import LINE_FREQUENCY_VERDICTS
from tests.llm.made_up import (
    assert_passed_through,
    make_documents,
    documents_from_texts,
    edge_case_rows,
    generate_text,
    uses_python_udf,
    with_colliding_columns,
    word,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    evaluate,
    physical_plan,
    collect_records,
    collect_rows,
    table_records,
)


def plain_signals(text: str) -> dict[str, int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return dict(
        zip(
            SIGNALS,
            (
                len(words),
                len("".join(words)),
                symbol_count,
                len(lines) - len(set(lines)),
                len(repeated_positions),
            ),
        )
    )


def shop_and_blog_rows() -> list[tuple]:
    """Return rows with variants of the same footer on seven pages of one host and two pages of another."""
    footers = [
        "All rights reserved 2024",
        "ALL  rights\treserved 1999 ",
        " all rights reserved 7\r",
    ]
    rows = [
        (doc_id, f"{generate_text(doc_id, 20)}\n\n{footers[doc_id % 3]}", "shop")
        for doc_id in range(6)
    ]
    rows.append((6, f"{footers[0]}\n{generate_text(6, 7)}\n{footers[1]}", "shop"))
    return rows + [
        (doc_id, f"{generate_text(doc_id, 20)}\n{footers[0]}", "blog")
        for doc_id in (7, 8)
    ]


def test_signals_match_reference(spark):
    rng = random.Random(3)
    parts = [
        "a",
        "a ",
        "b ",
        "a b ",
        "\n",
        "\r",
        "\x0b",
        "\u00a0",
        "😀",
        "#",
        "<>",
        "\x1c",
    ]
    texts = [
        "",
        "a a a a a",
        "a a a a a a",
        *("".join(rng.choices(parts, k=rng.randrange(90))) for _ in range(1500)),
    ]
    assert evaluate(spark, text_signals, "string", texts) == list(
        map(plain_signals, texts)
    )


def test_removes_frequent_lines_per_host(spark):
    result = apply_quality_rules(make_documents(spark, shop_and_blog_rows()))
    expected = [
        (doc_id, f"{generate_text(doc_id, 20)}\n", 1, 20, False, True)
        for doc_id in range(6)
    ]
    expected.append((6, generate_text(6, 7), 2, 7, True, False))
    expected += [
        (doc_id, text, 0, 24, False, True)
        for doc_id, text, _ in shop_and_blog_rows()[7:]
    ]
    assert_same_rows(
        result.select(
            "doc_id", "text", "n_lines_removed", "n_words_left", "depleted", "kept"
        ),
        expected,
    )
    assert not uses_python_udf(result)


def test_max_documents_limit_is_inclusive(spark):
    for limit, expected_count in ((7, 0), (6, 7)):
        result = apply_quality_rules(
            make_documents(spark, shop_and_blog_rows()),
            QualityThresholds(max_documents=limit),
        )
        assert result.filter("n_lines_removed > 0").count() == expected_count


def test_removes_shared_passage_regardless_of_host_size(spark, tmp_path):
    boilerplate_texts = [
        f"{generate_text(99, 60)}\n{generate_text(doc_id, 3)}" for doc_id in range(36)
    ]
    texts = [*boilerplate_texts, *map(word, range(100_000 - len(boilerplate_texts)))]
    table = pa.table(
        {"doc_id": range(len(texts)), "text": texts, "source": ["web"] * len(texts)}
    )
    pq.write_table(table, tmp_path / "documents.parquet")
    result = line_frequency_verdicts(spark, str(tmp_path)).filter("n_lines_removed > 0")
    assert_same_rows(
        result.select("doc_id", "n_words_left", "kept"),
        [(doc_id, 3, False) for doc_id in range(36)],
    )
    assert_matches_sql(
        result,
        str(tmp_path),
        f"FROM ({LINE_FREQUENCY_VERDICTS}) WHERE n_lines_removed > 0",
    )


def test_rejects_pages_that_are_mostly_boilerplate(spark):
    rows = [
        (doc_id, f"{generate_text(99, 60)}\n{generate_text(doc_id, 17 + doc_id)}", None)
        for doc_id in range(6)
    ]
    result = apply_quality_rules(make_documents(spark, rows))
    assert_same_rows(
        result.select("doc_id", "kept"), [(doc_id, doc_id >= 3) for doc_id in range(6)]
    )


def test_duplicate_documents_are_not_treated_as_boilerplate(spark):
    result = apply_quality_rules(
        documents_from_texts(spark, [generate_text(1, 30)] * 40)
    )
    assert collect_rows(result.select("n_lines_removed", "kept")) == [(0, True)] * 40


def test_large_table_plan_matches_small_table_results(spark, request):
    expected = collect_rows(
        apply_quality_rules(make_documents(spark, shop_and_blog_rows() * 2))
    )
    request.getfixturevalue("nothing_is_small")
    assert len(expected) == 18
    assert_same_rows(
        apply_quality_rules(make_documents(spark, shop_and_blog_rows() * 2)), expected
    )


def test_handles_edge_case_rows(spark):
    result = apply_quality_rules(
        with_colliding_columns(make_documents(spark, edge_case_rows()))
    )
    expected = [
        (*row, plain_signals(row[1] or "")["n_words"] >= 10) for row in edge_case_rows()
    ]
    assert_same_rows(result.select("doc_id", "text", "source", "kept"), expected)
    assert_passed_through(result, "kept")


def test_empty_input_returns_no_rows(spark):
    assert collect_records(apply_quality_rules(documents_from_texts(spark, []))) == []


def test_verdicts_query_matches_reference(spark, given_dir):
    texts = {
        row["doc_id"]: row["text"] for row in table_records(given_dir, "documents")
    }
    records = collect_records(line_frequency_verdicts(spark, given_dir))
    assert len(records) == len(texts) and any(row["n_lines_removed"] for row in records)
    for row in records:
        expected = plain_signals(texts[row["doc_id"]])
        assert {name: row[name] for name in SIGNALS} == expected
        assert row["base_failed"] == (
            expected["n_words"] < 10
            or 100 * expected["n_repeat_words"] > 20 * expected["n_words"]
        )
        assert not (row["kept"] and row["base_failed"])


def test_verdicts_query_matches_sql(spark, given_dir):
    assert_matches_sql(
        line_frequency_verdicts(spark, given_dir), given_dir, LINE_FREQUENCY_VERDICTS
    )


def test_text_column_is_not_shuffled_when_not_selected(spark, nothing_is_small):
    df = make_documents(
        spark,
        [
            (doc_id, f"{generate_text(doc_id, 20)}\n Page \t{doc_id} of 9 ", "a")
            for doc_id in range(9)
        ],
    )
    result = apply_quality_rules(df).selectExpr("n_words - n_words_left", "kept")
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", physical_plan(result))
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)
    assert collect_rows(result) == [(4, True)] * 9
