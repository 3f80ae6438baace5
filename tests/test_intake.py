"""Tests for raw record ingestion, log validation and merging late-arriving labels."""

import json
import re
from datetime import datetime, timezone

import pytest
from driftmark.plans.labels import LabelledLog
from driftmark.queries import intake_sql
from driftmark.sources.tables import load
from tests.support import assert_matches_sql, assert_same_rows, run_sql, utc

NUMERIC_COLUMNS = ["feature_1", "feature_2", "feature_3"]
CATEGORICAL_COLUMNS = ["feature_cat_1", "feature_cat_2", "feature_cat_3"]
STRING_COLUMNS = [
    *CATEGORICAL_COLUMNS,
    "prompt",
    "response",
    "retrieved_context",
    "expected_answer",
]

# Synthetic payloads, most of them intentionally malformed.
VALID_JSON_FIELDS = '"request_id":1,"event_ts":"2025-03-21T10:00:00Z"'
PAYLOADS = [
    *[
        None,
        "",
        " ",
        "null",
        "3",
        '"text"',
        "[]",
        "{}",
        f"[{{{VALID_JSON_FIELDS}}}]",
        f"\ufeff{{{VALID_JSON_FIELDS}}}",
        f" \n{{{VALID_JSON_FIELDS}}}\t",
    ],
    *(
        f"{{{VALID_JSON_FIELDS}{suffix}"
        for suffix in [
            "",
            ",}",
            "} x",
            "}}",
            "}]",
            "}{}",
            "},{}",
            '},{"_seal":"0"}]',
            "} // note",
        ]
    ),
    *(
        f"{{{VALID_JSON_FIELDS},{field}}}"
        for field in [
            *[
                "'prompt':'a'",
                'prompt:"a"',
                '"prompt":"a\tb"',
                '"prompt":"\\x"',
                '"other":"\\x"',
                '"other":NaN',
            ],
            *['"prompt":" a\\n\\u00e9\\ud83d\\ude00\\"b "'],
            *['"prompt":5', '"prompt":["a"]', '"Prompt":"a"', '"prompt":""'],
            *[
                '"prompt":{"a":1,"a":2}',
                '"other":{"prompt":"a"}',
                '"prompt":"a","prompt":"a"',
                '"_seal":[1]',
            ],
            *(
                f'"feature_1":{number}'
                for number in ["1", "-1.50", "1e3", "0.1", "1" * 45]
            ),
            *(f'"feature_1":{literal}' for literal in ['"2"', "true", "null", "01"]),
            *[
                '"feature_1":NaN',
                '"feature_1":+1',
                '"feature_1":.5',
                '"feature_1":0.30000000000000004',
            ],
        ]
    ),
    *(
        f'{{"event_ts":"2025-03-21T10:00:00Z","request_id":{value}}}'
        for value in [
            "-5",
            "1.0",
            "1e2",
            '"1"',
            "true",
            "null",
            "[1]",
            2**63 - 1,
            2**63,
            -(2**63),
        ]
    ),
    *(
        json.dumps({"request_id": 1, "event_ts": value})
        for value in [
            *[
                None,
                1742551200,
                ["2025-03-21T10:00:00Z"],
                "2025-03-21",
                "2025-03-21 10:00:00Z",
                "2025-3-21T10:00:00Z",
            ],
            *(
                f"2025-03-21T10:00:00{suffix}"
                for suffix in [
                    "",
                    "z",
                    "Z\n",
                    ".Z",
                    ".5Z",
                    ".123456Z",
                    ".1234567Z",
                    "+0530",
                ]
            ),
            *(
                f"2025-03-21T10:00:00{offset}"
                for offset in ["+05:30", "-00:30", "-23:59", "+24:00", "+01:60"]
            ),
            *[
                "2025-02-30T10:00:00Z",
                "2024-02-29T10:00:00Z",
                "2025-03-21T24:00:00Z",
                "2025-03-21T10:00:60Z",
            ],
        ]
    ),
]


def reference_parse(line_id: int, payload: str | None) -> tuple:
    """Build the expected row for a payload using Python's JSON and datetime parsers."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    def build_rejected_row(outcome: str) -> tuple:
        return line_id, outcome, *[None] * 13

    try:
        record = json.loads(payload or "", parse_constant=reject_constant)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return build_rejected_row("bad_json")

    def get_field(name: str, *types: type) -> object:
        return record[name] if type(record.get(name)) in types else None

    if (
        get_field("request_id", int) is None
        or not -(2**63) <= record["request_id"] < 2**63
    ):
        return build_rejected_row("bad_request_id")
    timestamp_pattern = (
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)"
    )
    timestamp_match = re.fullmatch(timestamp_pattern, get_field("event_ts", str) or "")
    try:
        event_ts = datetime.fromisoformat(
            timestamp_match[0] if timestamp_match else ""
        ).astimezone(timezone.utc)
    except ValueError:
        return build_rejected_row("bad_event_ts")
    numbers = [
        None if get_field(name, int, float) is None else float(record[name])
        for name in NUMERIC_COLUMNS
    ]
    strings = [get_field(name, str) for name in STRING_COLUMNS]
    return (
        line_id,
        "loaded",
        record["request_id"],
        event_ts,
        get_field("agent_name", str),
        *numbers,
        *strings,
    )


def test_label_merge_handles_out_of_order_duplicate_and_early_labels(
    spark, odd_dir, store
):
    log = load(spark, odd_dir, "classifier_log")
    labels = load(spark, odd_dir, "late_labels")
    labelled_log = LabelledLog(store)
    labelled_log.copy(log.limit(0))
    labelled_log.merge(labels.filter("label_id % 3 = 0"))
    labelled_log.copy(log)
    for remainder in (2, 1, 2):
        labelled_log.merge(labels.filter(f"label_id % 3 = {remainder}"))

    merged = labelled_log.rows().select(
        "request_id", "event_ts", "agent_name", "prediction", "label", "label_source"
    )
    assert_matches_sql(merged, odd_dir, intake_sql.LOG_WITH_LATE_LABELS)
    unmatched_sql = """
        SELECT DISTINCT label_id FROM late_labels ANTI JOIN classifier_log USING (request_id)
        WHERE late_labels.label IS NOT NULL"""
    assert_same_rows(
        labelled_log.unmatched().select("label_id"), run_sql(odd_dir, unmatched_sql)[1]
    )
