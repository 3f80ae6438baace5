"""Tests for masking PII and the terms that reveal it. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re

import pytest

from driftmark.llm.queries import personal_data_spans
from driftmark.llm.sanitising import (
    DETECTORS,
    Detector,
    SanitisationPolicy,
    find_revealing_terms,
    sanitise,
)
from tests.llm.made_up import (
    assert_passed_through,
    make_documents,
    documents_from_texts,
    edge_case_rows,
    generate_text,
    uses_python_udf,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_records, collect_rows, table_records

PATTERNS_ONLY = SanitisationPolicy(generalise_from=2, remove_from=2)


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each entity in the text, using unoptimised reference regexes."""

    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def is_luhn_valid(digits):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda x: max(map(int, x.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda x: 16 <= len(extract_digits(x)) <= 19
            and is_luhn_valid(extract_digits(x)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda x: 8 <= len(extract_digits(x)) <= 15,
        ),
    }
    return [
        (kind, *x.span())
        for kind, (pattern, is_valid) in rules.items()
        for x in re.finditer(pattern, text)
        if is_valid(x[0])
    ]


def collect_texts(df) -> list[str]:
    return [text for (text,) in collect_rows(df.orderBy("doc_id").select("text"))]


def test_entity_spans_match_reference_on_random_text(spark):
    rng = random.Random(7)
    fragments = [*"a@.-_+ (0😀é\n", "a@b.c", "1.2.3.4", ".256", "255", "00", "9" * 11]
    fragments += ["4111 1111 1111 1111", "+1 (555) 010-99"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    for row in collect_records(
        sanitise(documents_from_texts(spark, texts), PATTERNS_ONLY)
    ):
        assert sorted(tuple(span.values()) for span in row["spans"]) == sorted(
            reference_spans(texts[row["doc_id"]])
        )


def test_masks_entities_including_overlapping_spans(spark):
    cases = {
        "😀 write to ann@example.com, or call +1 (555) 010-9999.": "😀 write to [EMAIL], or call [PHONE].",
        "4111-1111-1111-1111 but not 4111-1111-1111-1112": "[CARD] but not 4111-1111-1111-1112",
        "192.0.2.1\ufeff and 192.0.2.256": "[IP]\ufeff and 192.0.2.256",
        "root@192.0.2.1!": "[EMAIL]!",
        "a@b.c_d@e.f": "[EMAIL][EMAIL]",
        "+1 555 010 9999x@example.com ok": "[PHONE][EMAIL] ok",
    }
    result = sanitise(documents_from_texts(spark, cases), PATTERNS_ONLY)
    assert collect_texts(result) == list(cases.values())
    assert not uses_python_udf(result)


@pytest.fixture(scope="module")
def letters() -> list[str]:
    """Texts with a name that often appears next to one email, a term seen only next to another, and filler."""
    signed_texts = [
        f"{generate_text(i, 4, 10)} Quillfeather q@example.com {generate_text(-i - 1, 4, 10)}"
        for i in range(9)
    ]
    other_texts = [
        "ka Quillfeather lo",
        "zyx z@example.com",
        f"rare 192.0.2.7 {generate_text(0, 30, 10)} faraway",
        "rare ka",
    ]
    return [
        *signed_texts,
        *other_texts,
        *(f"{generate_text(i, 30, 10)} example com" for i in range(86)),
    ]


def test_disclosure_is_fraction_of_entity_information_revealed(spark, letters):
    rows_by_term = {
        row["term"]: row
        for row in collect_records(
            find_revealing_terms(documents_from_texts(spark, letters))
        )
    }
    assert rows_by_term["quillfeather"]["proven_disclosure"] == pytest.approx(
        math.log(0.9 / 0.09) / -math.log(0.09)
    )
    assert (
        rows_by_term["zyx"]["disclosure"],
        rows_by_term["zyx"]["proven_disclosure"],
    ) == (1, None)
    assert not {"ka", "example", "rare", "faraway"} & set(rows_by_term)


def test_revealing_terms_are_generalised_or_removed(spark, letters):
    result = sanitise(documents_from_texts(spark, letters))
    texts = collect_texts(result)
    assert texts[:9] == [
        text.replace("Quillfeather q@example.com", "[NAME] [EMAIL]")
        for text in letters[:9]
    ]
    assert texts[9:12] == [
        "ka [NAME] lo",
        " [EMAIL]",
        letters[11].replace("192.0.2.7", "[IP]"),
    ]
    assert texts[12:] == letters[12:]
    (row,) = collect_records(result.filter("doc_id = 10"))
    assert [tuple(span.values()) for span in row["spans"]] == [
        ("removed", 0, 3),
        ("email", 4, 17),
    ]


def test_duplicate_passages_do_not_trigger_redaction_in_clean_texts(spark):
    texts = (
        ["walnut w@example.com"] * 60
        + ["a walnut tree"]
        + [generate_text(i, 5) for i in range(100)]
    )
    assert (
        collect_texts(sanitise(documents_from_texts(spark, texts)))[60:] == texts[60:]
    )


def test_name_repeatedly_cooccurring_with_email_is_removed_at_any_distance(
    spark, request
):
    title = "head of the department for the upkeep of roads and bridges"
    signed_texts = [
        f"only{i} {generate_text(i, 20, 10)}\nQuillfeather\n{title}\nq@example.com"
        for i in range(9)
    ]
    other_texts = [f"{generate_text(i, 30, 10)} {title} example com" for i in range(90)]
    expected = [
        text.replace("Quillfeather", "").replace("q@example.com", "[EMAIL]")
        for text in signed_texts
    ] + other_texts
    assert (
        collect_texts(sanitise(documents_from_texts(spark, signed_texts + other_texts)))
        == expected
    )
    request.getfixturevalue("nothing_is_small")
    assert (
        collect_texts(sanitise(documents_from_texts(spark, signed_texts + other_texts)))
        == expected
    )


def test_distant_cooccurrence_does_not_prevent_removal(spark):
    texts = [
        "Quillfeather q@example.com",
        f"Quillfeather {generate_text(0, 30, 10)} q@example.com",
    ]
    texts += [f"{generate_text(i, 30, 10)} example com" for i in range(97)]
    assert collect_texts(sanitise(documents_from_texts(spark, texts)))[:2] == [
        " [EMAIL]",
        f" {generate_text(0, 30, 10)} [EMAIL]",
    ]


def test_emails_shared_by_all_documents_do_not_flag_distant_terms(spark):
    emails = " ".join(f"u{i}@example.com" for i in range(15_000))
    prefixes = [generate_text(i, 30, 10) + " " * 50 for i in range(2)]
    result = collect_texts(
        sanitise(documents_from_texts(spark, [prefix + emails for prefix in prefixes]))
    )
    assert result == [prefix + " ".join(["[EMAIL]"] * 15_000) for prefix in prefixes]


def test_large_table_path_matches_small_table_path(spark, letters, request):
    expected = collect_rows(sanitise(documents_from_texts(spark, letters)))
    request.getfixturevalue("nothing_is_small")
    assert_same_rows(sanitise(documents_from_texts(spark, letters)), expected)


def test_policy_supports_custom_detectors(spark):
    policy = SanitisationPolicy(
        detectors=(*DETECTORS, Detector("illness", r"(?i)\bdragon pox\b"))
    )
    texts = ["has Dragon Pox and greenspots", *["has a cold and sneezes"] * 20]
    assert collect_texts(sanitise(documents_from_texts(spark, texts), policy))[:2] == [
        "has [ILLNESS] and ",
        texts[1],
    ]


def test_long_runs_and_many_entities_avoid_quadratic_runtime(spark):
    email_heavy_text = " ".join(f"é{i} u{i}@example.com" for i in range(15_000))
    texts = [
        "a" * 500_000 + " @",
        "1" * 500_000,
        "1 " * 200_000,
        "x@" + "y." * 200_000 + "z",
        email_heavy_text,
    ]
    result = collect_texts(sanitise(documents_from_texts(spark, texts)))
    assert result[:4] == [*texts[:3], "[EMAIL]"]
    assert result[4].split() == ["[EMAIL]"] * 15_000


def test_edge_case_rows_are_preserved(spark):
    pii_rows = [
        (None, "n@example.com", None),
        (7, "n@example.com", "a"),
        (7, "n@example.com", "a"),
        (7, "ka", "a"),
    ]
    result = sanitise(
        with_colliding_columns(make_documents(spark, edge_case_rows() + pii_rows))
    )
    masked_rows = [
        (doc_id, text.replace("n@example.com", "[EMAIL]"), source)
        for doc_id, text, source in pii_rows
    ]
    assert_same_rows(
        result.select("doc_id", "text", "source"), edge_case_rows() + masked_rows
    )
    assert_passed_through(result, "spans")


def test_large_table_joins_preserve_colliding_columns(spark, letters, nothing_is_small):
    assert_passed_through(
        sanitise(with_colliding_columns(documents_from_texts(spark, letters))), "spans"
    )


def test_invalid_utf8_does_not_truncate_text(spark):
    # The text deliberately contains invalid UTF-8.
    df = spark.createDataFrame(
        [(1, b"\xf0 one \xe2\x82 a@example.com and the end")],
        "doc_id long, text binary",
    )
    result = sanitise(df.selectExpr("doc_id", "string(text)"), PATTERNS_ONLY)
    assert collect_texts(result) == ["\ufffd one \ufffd [EMAIL] and the end"]


def test_empty_input_returns_no_rows(spark):
    assert collect_records(sanitise(documents_from_texts(spark, []))) == []


def test_personal_data_report_matches_reference_on_sample_documents(spark, given_dir):
    texts = {
        row["doc_id"]: row["text"] for row in table_records(given_dir, "documents")
    }
    report = collect_records(personal_data_spans(spark, given_dir))
    assert len(report) == len(texts) and any(
        "removed:" in row["spans"] for row in report
    )
    for row in report:
        spans = reference_spans(texts[row["doc_id"]])
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert (
            row["base_sha256"] == hashlib.sha256(serialised_spans.encode()).hexdigest()
        )
        assert row["spans"].startswith(serialised_spans) and bool(row["spans"]) == bool(
            spans
        )
        assert all(
            row[f"n_{detector.kind}"] == serialised_spans.count(detector.kind)
            for detector in DETECTORS
        )
