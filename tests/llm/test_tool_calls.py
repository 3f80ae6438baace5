"""Tests for linking, ordering, validating and serialising tool calls. All chat messages are synthetic."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql.functions import lit, parse_json, spark_partition_id

from driftmark.llm.json_schema import find_violations
from driftmark.llm.tool_calls import MESSAGES_SCHEMA, link_tool_calls
from tests.llm.made_up import uses_python_udf, with_colliding_columns
from tests.support import evaluate, collect_records, collect_rows

TOOLS = {"look": {"type": "object", "properties": {"city": {"type": "string"}}}}


def text_message(turn, role, text, conversation=1):
    return conversation, turn, role, text, None, None


def tool_call_message(turn, *calls, conversation=1):
    return conversation, turn, "assistant", None, list(calls), None


def tool_call(call_id, *dependencies, tool="look", arguments="{}"):
    return call_id, tool, arguments, list(dependencies)


def tool_result_message(turn, call_id, text="ok", conversation=1):
    return conversation, turn, "tool", text, None, call_id


def link_messages(spark, rows, tools=TOOLS):
    return link_tool_calls(
        with_colliding_columns(spark.createDataFrame(rows, MESSAGES_SCHEMA)), tools
    )


def test_serialises_conversation_to_canonical_json_in_dependency_order(spark):
    rows = [
        tool_result_message(3, "a", "Oslo"),
        text_message(0, "user", 'Weather "here"?\n😀'),
        tool_call_message(
            1,
            tool_call(
                "b",
                "a",
                arguments='{ "z": [1, {"y": null, "x": 2.50}],\n"city": "\\u004fslo" }',
            ),
            tool_call("a"),
        ),
        tool_result_message(2, "b", "rain"),
        text_message(4, "assistant", "Rain."),
    ]
    result = link_messages(spark, rows)
    assert collect_rows(result.select("position", "problems")) == [
        (position, []) for position in range(7)
    ]
    assert [line for (line,) in collect_rows(result.select("json"))] == [
        '{"content":"Weather \\"here\\"?\\n😀","role":"user","type":"message"}',
        '{"content":"","role":"assistant","type":"message"}',
        '{"arguments":{},"id":"a","name":"look","type":"call"}',
        '{"content":"Oslo","id":"a","name":"look","type":"result"}',
        '{"arguments":{"city":"Oslo","z":[1,{"x":2.5,"y":null}]},"id":"b","name":"look","type":"call"}',
        '{"content":"rain","id":"b","name":"look","type":"result"}',
        '{"content":"Rain.","role":"assistant","type":"message"}',
    ]
    assert not uses_python_udf(result)


def test_reports_validation_errors_without_dropping_rows(spark):
    calls = [
        tool_call("a", tool="fly"),
        tool_call("b", arguments="{oops"),
        tool_call("c", arguments='{"city": 1}'),
        tool_call("d", "gone"),
    ]
    rows = [
        tool_call_message(0, *calls),
        *(tool_result_message(1, call_id) for call_id in "abd"),
        tool_result_message(2, "d"),
        tool_result_message(3, "x"),
    ]
    rows += [
        tool_call_message(4, tool_call("a")),
        tool_result_message(0, "c", conversation=2),
    ]
    result = link_messages(spark, rows).filter("kind != 'message'")
    assert collect_rows(result.select("call_id", "kind", "problems")) == [
        ("a", "call", ["unknown_tool"]),
        ("a", "result", []),
        ("b", "call", ["malformed_arguments"]),
        ("b", "result", []),
        ("c", "call", ["missing_result", "$.city:type"]),
        ("d", "call", ["unknown_dependency"]),
        ("d", "result", []),
        ("d", "result", ["duplicate_result"]),
        ("x", "result", ["orphan_result"]),
        ("a", "call", ["duplicate_call"]),
        ("c", "result", ["orphan_result"]),
    ]
    assert json.loads(collect_records(result)[2]["json"])["arguments"] == "{oops"


def test_random_graphs_are_ordered_topologically(spark, nothing_is_small):
    rng, rows, dependencies = random.Random(6), [], {}
    for conv_id in range(60):
        call_ids = rng.sample("abcdefg", 7)
        for rank, call_id in enumerate(call_ids):
            candidates = call_ids[:rank] if conv_id < 40 else call_ids
            dependencies[conv_id, call_id] = rng.sample(
                candidates, min(len(candidates), rng.randrange(3))
            )
            rows.append(
                tool_call_message(
                    rng.randrange(4),
                    tool_call(call_id, *dependencies[conv_id, call_id]),
                    conversation=conv_id,
                )
            )
            rows.append(
                tool_result_message(rng.randrange(9), call_id, conversation=conv_id)
            )
    steps = {
        (row["conv_id"], row["call_id"], row["kind"]): row
        for row in collect_records(link_messages(spark, rows))
    }

    def is_in_cycle(conv_id, call_id):
        reachable = set(dependencies[conv_id, call_id])
        for _ in range(7):
            reachable |= {
                dep_id for node in reachable for dep_id in dependencies[conv_id, node]
            }
        return call_id in reachable

    for (conv_id, call_id), dep_ids in dependencies.items():
        call_step = steps[conv_id, call_id, "call"]
        assert (
            steps[conv_id, call_id, "result"]["position"] == call_step["position"] + 1
        )
        if call_step["problems"]:
            assert call_step["problems"] == ["dependency_cycle"] and is_in_cycle(
                conv_id, call_id
            )
        else:
            assert all(
                steps[conv_id, dep_id, "result"]["position"] < call_step["position"]
                for dep_id in dep_ids
            )


def test_orders_long_dependency_chain_logged_in_reverse(spark):
    rows = [
        tool_call_message(
            0, *(tool_call(f"c{n}", *[f"c{n - 1}"][:n]) for n in reversed(range(30)))
        )
    ]
    assert collect_rows(
        link_messages(spark, rows).filter("kind = 'call'").select("call_id")
    ) == [(f"c{n}",) for n in range(30)]


def test_long_conversation_is_distributed_across_partitions(spark):
    rows = [
        tool_call_message(2 * n, tool_call(f"c{n}", *[f"c{n - 1}"][:n]))
        for n in range(1500)
    ]
    result = link_messages(
        spark, rows + [tool_result_message(2 * n + 1, f"c{n}") for n in range(1500)]
    )
    steps = collect_rows(result.select("position", "problems", spark_partition_id()))
    assert [step[:2] for step in steps] == [(position, []) for position in range(4500)]
    assert len({partition_id for *_, partition_id in steps}) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_handles_nulls_duplicates_and_long_messages(spark):
    long_text = "word " * 200_000
    rows = [
        (None,) * 6,
        (None,) * 6,
        text_message(0, "user", long_text),
        tool_call_message(1, None, (None,) * 4),
        tool_result_message(2, None, None),
    ]
    rows += [
        tool_call_message(None, tool_call("a", None), conversation=None),
        tool_result_message(None, "a", conversation=None),
    ]
    steps = collect_records(link_messages(spark, rows))
    assert [row["conv_id"] for row in steps] == [None] * 5 + [1] * 4
    assert [row["position"] for row in steps] == [*range(5), *range(4)]
    assert [row["json"] for row in steps].count(
        '{"content":"","role":null,"type":"message"}'
    ) == 2
    assert json.loads(steps[5]["json"])["content"] == long_text
    expected_problems = [
        ["unknown_tool", "malformed_arguments", "missing_result"],
        ["orphan_result"],
    ]
    assert [row["problems"] for row in steps] == [[]] * 7 + expected_problems


def test_empty_input_returns_no_rows(spark):
    assert collect_records(link_messages(spark, [], tools={})) == []


def test_validates_each_json_schema_keyword(spark):
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": "integer", "minimum": 1, "maximum": 9},
            "unit": {"enum": ["c", 3, None]},
            "code": {
                "type": ["string", "null"],
                "minLength": 2,
                "maxLength": 3,
                "pattern": "^[a-z]+$",
            },
            "stops": {"type": "array", "items": {"type": "object", "required": ["at"]}},
        },
    }
    cases = {
        '{"n": 9.0, "unit": null, "code": null, "stops": [{"at": null}]}': [],
        None: [],
        "[1]": ["$:type"],
        '{"extra": 1}': ["$.n:required", "$:additionalProperties"],
        '{"n": "5", "unit": "3"}': ["$.n:type", "$.unit:enum"],
        '{"n": 0.5, "code": "A"}': [
            "$.n:type",
            "$.n:minimum",
            "$.code:minLength",
            "$.code:pattern",
        ],
        '{"n": 10, "code": "abcd"}': ["$.n:maximum", "$.code:maxLength"],
        '{"n": null, "stops": [{}, {}, 1, null]}': [
            "$.n:type",
            "$.stops[].at:required",
            "$.stops[]:type",
        ],
    }
    violations = evaluate(
        spark,
        lambda text: find_violations(parse_json(text), schema),
        "string",
        list(cases),
    )
    assert violations == list(cases.values())
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(parse_json(lit("1")), {"oneOf": []})
