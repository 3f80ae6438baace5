"""Convert tool-use conversations to canonical JSON lines, with calls in dependency order and followed by their results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_prepend,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    to_json,
    try_parse_json,
    when,
    xxhash64,
)

from driftmark.llm.json_schema import find_violations
from driftmark.llm.ordering import RangePartitioner
from driftmark.operators.lookup import Lookup
from driftmark.operators.reshape import union_all
from driftmark.sources.scratch import checkpoint

CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
MESSAGES_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {CALLS_TYPE}, tool_call_id string"

MESSAGE = "message"
CALL = "call"
RESULT = "result"


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return one row per message, call and result, sorted by conversation and a contiguous, zero-based `position`.

    `messages` must have the columns in `MESSAGES_SCHEMA`; extra columns are ignored. A row with role `tool` is the
    result of the call with that `tool_call_id` in the same conversation. `tools` maps each tool name to the JSON Schema
    for its arguments.

    Steps are ordered by turn, except that a result immediately follows its call, and a call is moved after all calls
    in its `depends_on` and their results. Each row includes `kind`, `call_id`, `tool`, `json` (sorted keys, no
    whitespace) and `problems`. No rows are dropped, so the caller decides which problems to filter on:

    - `unknown_tool`, `malformed_arguments` (kept as a string), or `path:keyword` for each schema violation;
    - `missing_result`, `orphan_result`, and `duplicate_call` or `duplicate_result` after an id's first occurrence;
    - `unknown_dependency`, and `dependency_cycle` on a call whose dependencies were ignored to break a cycle.

    Calls and results are hash joined on (conversation, id). Conversations are never collected, so they can be of any
    length. Ordering takes as many iterations as the longest chain of calls logged before their dependencies.

    Null conversation ids form one conversation, null turns sort first, null text becomes an empty string and null roles
    are serialized as null. A null call id never matches. Ties and repeated rows are all kept and ordered by content
    hash; identical rows are not flagged as duplicates of each other. Empty input produces empty output.
    """
    steps = _explode_steps(messages)
    links = Lookup(
        _resolve_call_links(
            steps.select("kind", "call", "logged", "depends_on").dropna(subset="call")
        )
    )
    is_call = col("kind") == CALL
    is_result = col("kind") == RESULT
    steps = links.join(steps, ["call"], "left").withColumn(
        "parsed", try_parse_json("arguments")
    )

    is_first_call = col("logged") == col("first_call")
    checks = {
        "unknown_tool": is_call
        & ~coalesce(col("logged.tool").isin(*tools), lit(False)),
        "malformed_arguments": is_call & col("parsed").isNull(),
        "missing_result": is_call & col("first_result").isNull(),
        "orphan_result": is_result & col("first_call").isNull(),
        "duplicate_call": is_call & ~is_first_call,
        "duplicate_result": is_result & (col("logged") != col("first_result")),
        "unknown_dependency": is_call & is_first_call & col("unknown_dependency"),
        "dependency_cycle": is_call & is_first_call & col("cyclic"),
    }
    violations = [
        when(col("logged.tool") == name, find_violations(col("parsed"), schema))
        for name, schema in tools.items()
    ]
    problems = concat(
        array_compact(
            array(*(when(condition, name) for name, condition in checks.items()))
        ),
        coalesce(*violations, array().cast("array<string>")),
    )
    tool = when(is_call, col("logged.tool")).otherwise(col("first_call.tool"))
    slot = coalesce(
        when(is_result | is_first_call, col("slot")), _sort_key(col("logged"), lit(0))
    )
    sort_cols = [
        *(slot[name] for name in ("turn", "digest", "index", "depth")),
        col("call.id"),
        is_result.cast("int"),
    ]
    sort_cols += [col("logged.turn"), col("logged.digest")]
    partitioner = RangePartitioner(steps, sort_cols, lit(0), group=col("conv_id"))
    return partitioner.sorted("place").select(
        "conv_id",
        col("place.rank").alias("position"),
        "kind",
        col("call.id").alias("call_id"),
        tool.alias("tool"),
        _to_canonical_json(tool).alias("json"),
        problems.alias("problems"),
    )


def _explode_steps(messages: DataFrame) -> DataFrame:
    """Explode messages into one row per message, result and call. `logged` holds the original log position."""
    calls = coalesce(array_compact("tool_calls"), array())
    exploded = messages.select(
        "conv_id",
        "turn",
        "role",
        "text",
        "tool_call_id",
        xxhash64("role", "text", "tool_call_id", "tool_calls").alias("digest"),
        posexplode(array_prepend(calls, lit(None))).alias("index", "made"),
    )
    is_call = col("index") > 0
    is_result = col("role") == "tool"
    call_id = when(is_call, col("made.id")).when(is_result, col("tool_call_id"))
    return exploded.select(
        "conv_id",
        "role",
        when(is_call, CALL).when(is_result, RESULT).otherwise(MESSAGE).alias("kind"),
        when(~is_call, coalesce("text", lit(""))).alias("content"),
        when(call_id.isNotNull(), struct("conv_id", call_id.alias("id"))).alias("call"),
        struct("turn", "digest", "index", col("made.name").alias("tool")).alias(
            "logged"
        ),
        "made.arguments",
        "made.depends_on",
    )


def _sort_key(log_position: Column, depth: Column) -> Column:
    """Build a sort key within a conversation from a step's log position and a dependency `depth` after it."""
    return struct(
        *(log_position[name].alias(name) for name in ("turn", "digest", "index")),
        depth.alias("depth"),
    )


def _resolve_call_links(steps: DataFrame) -> DataFrame:
    """Return the first call, first result, sort key (`slot`) and dependency error flags for each call id."""
    call_pos, result_pos = (
        when(col("kind") == kind, col("logged")) for kind in (CALL, RESULT)
    )
    first_seen = checkpoint(
        steps.groupBy("call").agg(
            F.min(call_pos).alias("first_call"),
            F.min(result_pos).alias("first_result"),
            array_compact(min_by("depends_on", call_pos)).alias("depends_on"),
        )
    )
    calls = first_seen.dropna(subset="first_call")
    edges = calls.select("call", "first_call", explode("depends_on").alias("id"))
    edges = edges.select(
        "call", "first_call", struct("call.conv_id", "id").alias("needs")
    )
    dependencies = calls.select(
        col("call").alias("needs"), col("first_call").alias("needed_at")
    )
    edges = checkpoint(edges.join(dependencies.hint("shuffle_hash"), "needs", "left"))
    unresolved = edges.filter(col("needed_at").isNull()).select(
        "call", lit(True).alias("unknown_dependency")
    )
    joined = first_seen.join(unresolved.distinct().hint("shuffle_hash"), "call", "left")
    joined = joined.join(
        _reorder_by_dependencies(edges).hint("shuffle_hash"), "call", "left"
    )
    slot = coalesce(
        "slot",
        when(col("first_call").isNotNull(), _sort_key(col("first_call"), lit(0))),
    )
    return joined.select(
        "call",
        "first_call",
        "first_result",
        "unknown_dependency",
        "cyclic",
        slot.alias("slot"),
    )


def _reorder_by_dependencies(edges: DataFrame) -> DataFrame:
    """Return a new sort key (`slot`) and a `cyclic` flag for each call logged before one of its dependencies.

    Each iteration propagates the updated sort keys to dependent calls. Every call tracks the `path` of dependencies
    that moved it; a call that appears in its own candidate path closes a cycle and keeps its current position.
    """
    frontier = edges.dropna(subset="needed_at").withColumn(
        "pusher", _sort_key_with_path(col("needed_at"))
    )
    previous_state = []
    while True:
        candidate = _sort_key_with_path(
            col("pusher.slot"), array_append("pusher.path", col("needs.id"))
        ).alias("offer")
        candidates = frontier.select(
            "call",
            _sort_key_with_path(col("first_call")).alias("now"),
            lit(False).alias("cyclic"),
            candidate,
        )
        calls = union_all(
            [candidates.filter(col("offer.slot") > col("now.slot")), *previous_state]
        ).groupBy("call")
        calls = calls.agg(
            *(F.max(name).alias(name) for name in ("now", "cyclic", "offer"))
        )

        is_out_of_order = ~col("cyclic") & coalesce(
            col("offer.slot") > col("now.slot"), lit(False)
        )
        closes_cycle = is_out_of_order & array_contains("offer.path", col("call.id"))
        should_move = is_out_of_order & ~closes_cycle
        position = when(should_move, col("offer")).otherwise(col("now")).alias("now")
        calls = calls.select(
            "call",
            position,
            (col("cyclic") | closes_cycle).alias("cyclic"),
            should_move.alias("moved"),
        )
        progress = Observation()
        calls = checkpoint(calls.observe(progress, count_if("moved").alias("moved")))
        if not progress.get["moved"]:
            return calls.select("call", "now.slot", "cyclic")
        moved_calls = calls.filter("moved").select(
            col("call").alias("needs"), col("now").alias("pusher")
        )
        frontier = edges.join(moved_calls.hint("shuffle_hash"), "needs")
        previous_state = [calls.drop("moved")]


def _sort_key_with_path(position: Column, path: Column | None = None) -> Column:
    """Build a struct of a dependency `path` and the sort key (`slot`) at that path's depth after `position`."""
    path = array().cast("array<string>") if path is None else path
    return struct(_sort_key(position, size(path)).alias("slot"), path.alias("path"))


def _to_canonical_json(tool: Column) -> Column:
    """Serialize a step as JSON. Variants store keys in sorted order, so argument formatting does not affect the output."""

    def to_sorted_json(**fields: Column) -> Column:
        sorted_struct = struct(*(fields[name].alias(name) for name in sorted(fields)))
        return to_json(sorted_struct, {"ignoreNullFields": "false"})

    kind = col("kind")
    content = col("content")
    call_id = col("call.id")
    arguments = coalesce("parsed", col("arguments").cast("variant"))
    return (
        when(
            kind == CALL,
            to_sorted_json(type=kind, id=call_id, name=tool, arguments=arguments),
        )
        .when(
            kind == RESULT,
            to_sorted_json(type=kind, id=call_id, name=tool, content=content),
        )
        .otherwise(to_sorted_json(type=kind, role=col("role"), content=content))
    )
