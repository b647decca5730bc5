"""Convert logged tool-use conversations into canonical training transcripts.

In a log, tool results appear in completion order, some are missing, and arguments are formatted
inconsistently. In the output, every result follows its call, every call follows its dependencies, and
equal content serializes to identical text. Validation errors are reported without dropping any data.

Messages are shuffled once by conversation, and results once more to join them to their calls. Only
conversations whose message count exceeds the limit are instead sorted across multiple tasks.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gapscout.llm.json_values import (
    to_canonical_json,
    validate_schema_keywords,
    parse_strict_json,
    iter_schema_violations,
)
from gapscout.operators.ordering import OrderedGroups
from gapscout.operators.skew import find_skewed_keys, salted_join
from gapscout.sources.scratch import materialize

CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
MAX_MESSAGES_PER_ROW = 1_000
_SERIALIZED_MESSAGE_SCHEMA = "json string, call_ids array<string>, awaited_ids array<string>, problems array<string>"
_CONVERSATION_KEYS = ["conversation"]
_CALL_KEYS = [*_CONVERSATION_KEYS, "call_id"]


def format_tool_conversations(
    messages: DataFrame,
    tool_schemas: Mapping[str, Mapping],
    max_messages: int = MAX_MESSAGES_PER_ROW,
) -> DataFrame:
    """Link, order, validate and serialize conversations.

    ``tool_schemas`` maps each tool name to the JSON Schema of its arguments.
    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``, and may have ``tool_calls`` of
    ``CALLS_TYPE`` and ``tool_call_id``, which marks a result. Returns ``conv_id``, ``part``, ``transcript``
    (a canonical JSON array), ``n_messages``, ``n_calls``, the sorted ``problems`` and ``is_valid``. A
    conversation longer than ``max_messages`` is split into parts, so it is never collected into one row.

    A result whose id matches zero or multiple calls keeps its log position, and calls in a cycle sort
    last in their message. Arguments that are not valid JSON are kept as a string. Null text is treated as
    empty, a null role is serialized as null, null turns sort last, and rows with a null ``conv_id`` form
    one conversation. Rows are deduplicated, and ties within a turn are broken by a hash. Long texts are
    not truncated. Other columns are ignored, regardless of name. Empty input produces empty output.
    """
    if max_messages < 1:
        raise ValueError("max_messages must be at least 1")
    for schema in tool_schemas.values():
        validate_schema_keywords(schema)
    log_df = _with_log_positions(messages)
    call_index = materialize(_build_call_index(log_df, tool_schemas))
    linked_df = _with_sort_keys(_serialize_messages(log_df, tool_schemas), call_index)
    entries_df = linked_df.unionByName(
        _find_link_errors(call_index), allowMissingColumns=True
    )

    ordering = OrderedGroups(_CONVERSATION_KEYS, ["place", "step", "detail"])
    running_count = {"number": "int(json IS NOT NULL)"}
    skewed_keys = find_skewed_keys(log_df, _CONVERSATION_KEYS, max_messages)
    unskewed_df = (
        entries_df
        if skewed_keys is None
        else entries_df.join(skewed_keys, _CONVERSATION_KEYS, "left_anti")
    )
    numbered_dfs = [
        ordering.scan_small_groups(
            unskewed_df.repartition(*_CONVERSATION_KEYS).distinct(), running_count
        )
    ]
    if skewed_keys is not None:
        skewed_df = entries_df.join(
            skewed_keys, _CONVERSATION_KEYS, "left_semi"
        ).distinct()
        numbered_dfs.append(ordering.scan(ordering.slice(skewed_df), running_count))
    return reduce(
        DataFrame.union, [_build_transcripts(df, max_messages) for df in numbered_dfs]
    )


def _build_transcripts(numbered_df: DataFrame, max_messages: int) -> DataFrame:
    sorted_json = "sort_array(collect_list(struct(number, json)) FILTER (WHERE json IS NOT NULL)).json"
    return (
        numbered_df.groupBy(
            "conversation", F.expr(f"(number - 1) DIV {max_messages:d} AS part")
        )
        .agg(
            F.expr(f"concat('[', array_join({sorted_json}, ','), ']') AS transcript"),
            F.expr("count(json) AS n_messages"),
            F.expr("sum(coalesce(array_size(call_ids), 0)) AS n_calls"),
            F.expr(
                "sort_array(array_distinct(flatten(collect_list(problems)))) AS problems"
            ),
        )
        .selectExpr(
            "conversation.conv_id",
            "* EXCEPT (conversation)",
            "size(problems) = 0 AS is_valid",
        )
    )


def topological_order(calls: Sequence[Mapping]) -> tuple[list[int], list[int]]:
    """Return a message's call indices in topological order, breaking ties by log order (Kahn, 1962).

    The second list holds the indices of calls that are in a cycle or depend on one.
    """
    first_index_by_id = {
        call["id"]: index
        for index, call in reversed(list(enumerate(calls)))
        if call["id"]
    }
    dependents, in_degree = defaultdict(list), []
    for index, call in enumerate(calls):
        dependencies = {
            first_index_by_id[dep_id]
            for dep_id in call["depends_on"] or ()
            if dep_id in first_index_by_id
        }
        in_degree.append(len(dependencies))
        for dependency in dependencies:
            dependents[dependency].append(index)
    ready = [index for index, degree in enumerate(in_degree) if not degree]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for index in dependents[order[-1]]:
            in_degree[index] -= 1
            if not in_degree[index]:
                heapq.heappush(ready, index)
    return order, [index for index, degree in enumerate(in_degree) if degree]


def _with_log_positions(messages: DataFrame) -> DataFrame:
    """Return each ``message`` with its ``conversation``, log position (``place``) and the ``call_id`` it answers."""

    def optional_column(name: str, data_type: str) -> Column:
        return (
            (F.col(name) if name in messages.columns else F.lit(None))
            .cast(data_type)
            .alias(name)
        )

    message = F.struct(
        "role",
        "text",
        optional_column("tool_calls", CALLS_TYPE),
        optional_column("tool_call_id", "string"),
    )
    return messages.select(
        F.struct("conv_id").alias("conversation"), "turn", message.alias("message")
    ).selectExpr(
        "conversation",
        "struct(turn IS NULL AS untimed, turn, xxhash64(to_json(message)) AS content) AS place",
        "message.tool_call_id AS call_id",
        "message",
    )


def _serialize_messages(
    log_df: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Replace each ``message`` with its JSON, validation errors, call ids and external dependency ids."""
    arrow_type = to_arrow_type(StructType.fromDDL(_SERIALIZED_MESSAGE_SCHEMA))

    @F.arrow_udf(_SERIALIZED_MESSAGE_SCHEMA)
    def serialize(messages: pa.Array) -> pa.Array:
        return pa.array(
            [
                _serialize_message(message, tool_schemas)
                for message in messages.to_pylist()
            ],
            arrow_type,
        )

    return log_df.withColumn("message", serialize("message")).select(
        "conversation", "place", "call_id", "message.*"
    )


def _serialize_message(message: Mapping, tool_schemas: Mapping[str, Mapping]) -> dict:
    raw_calls = [call for call in message["tool_calls"] or () if call]
    order, blocked = topological_order(raw_calls)
    calls = [raw_calls[index] for index in order + blocked]
    problems = [f"dependency_cycle: {raw_calls[index]['id']}" for index in blocked]
    payload = {"role": message["role"], "content": message["text"] or ""}
    if message["role"] is None:
        problems.append("missing_role")
    if message["tool_call_id"] is not None:
        payload["tool_call_id"] = message["tool_call_id"]
    if (
        message["role"] == "tool"
        and "tool_call_id" not in payload
        or any(call["id"] is None for call in calls)
    ):
        problems.append("missing_call_id")
    for call in calls:
        arguments, errors = _validate_arguments(call, tool_schemas)
        problems += errors
        depends_on = sorted(set(filter(None, call["depends_on"] or ())))
        payload.setdefault("tool_calls", []).append(
            {**call, "arguments": arguments, "depends_on": depends_on}
        )
    ids = [call["id"] for call in calls]
    awaited_ids = {
        dep_id
        for call in payload.get("tool_calls", ())
        for dep_id in call["depends_on"]
    } - set(ids)
    return {
        "json": to_canonical_json(payload),
        "call_ids": ids,
        "awaited_ids": sorted(awaited_ids),
        "problems": problems,
    }


def _validate_arguments(
    call: Mapping, tool_schemas: Mapping[str, Mapping]
) -> tuple[object, list[str]]:
    try:
        arguments = parse_strict_json(call["arguments"] or "{}")
    except ValueError:
        return call["arguments"], [f"malformed_arguments: {call['id']}"]
    if call["name"] not in tool_schemas:
        return arguments, [f"unknown_tool: {call['id']}"]
    violations = iter_schema_violations(arguments, tool_schemas[call["name"]])
    return arguments, [
        f"invalid_arguments: {call['id']} {violation}" for violation in violations
    ]


def _build_call_index(
    log_df: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Return one row per conversation and call id, with the positions of its first call, result and dependent."""
    call_refs = "transform(call_ids, (id, step) -> named_struct('call_id', id, 'step', step, 'use', 'call'))"
    dependency_refs = "transform(awaited_ids, id -> named_struct('call_id', id, 'step', 0, 'use', 'wait'))"
    call_messages_df = _serialize_messages(
        log_df.where("size(message.tool_calls) > 0"), tool_schemas
    )
    return (
        call_messages_df.selectExpr(
            "conversation", "place", f"inline(concat({call_refs}, {dependency_refs}))"
        )
        .union(log_df.selectExpr("conversation", "place", "call_id", "0", "'result'"))
        .where("call_id IS NOT NULL")
        .distinct()
        .groupBy(*_CALL_KEYS)
        .agg(
            F.expr("min(struct(place, step)) FILTER (WHERE use = 'call') AS called"),
            F.expr("min(place) FILTER (WHERE use = 'result') AS answered"),
            F.expr("min(place) FILTER (WHERE use = 'wait') AS awaited"),
            F.expr("count_if(use = 'call') AS calls"),
            F.expr("count_if(use = 'result') AS results"),
        )
    )


def _with_sort_keys(serialized_df: DataFrame, call_index: DataFrame) -> DataFrame:
    """Add a sort key to each message. A result inherits the ``place`` and ``step`` of its call."""
    unique_calls = call_index.where("calls = 1").select(*_CALL_KEYS, "called")
    results_df = salted_join(
        serialized_df.where("call_id IS NOT NULL"),
        unique_calls,
        _CALL_KEYS,
        "left",
        strategy="shuffle_hash",
    )
    return results_df.unionByName(
        serialized_df.where("call_id IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "conversation",
        "coalesce(called.place, place) AS place",
        "coalesce(called.step, -2) AS step",
        "struct(place AS logged, '' AS about) AS detail",
        "json",
        "call_ids",
        "problems",
    )


def _find_link_errors(call_index: DataFrame) -> DataFrame:
    """Return cross-message validation errors as rows that sort immediately after the affected message."""
    conditions = {
        "missing_result": "calls > 0 AND results = 0",
        "orphan_result": "calls = 0 AND results > 0",
        "repeated_call_id": "calls > 1",
        "repeated_result": "results > greatest(calls, 1)",
        "unknown_dependency": "calls = 0 AND awaited IS NOT NULL",
        "later_dependency": "awaited < called.place",
    }
    error_exprs = ", ".join(
        f"if({condition}, '{name}: ' || call_id, NULL)"
        for name, condition in conditions.items()
    )
    message_position = "coalesce(called.place, answered, awaited)"
    return call_index.selectExpr(
        "conversation",
        f"{message_position} AS place",
        "-1 AS step",
        f"struct({message_position} AS logged, call_id AS about) AS detail",
        f"array_compact(array({error_exprs})) AS problems",
    ).where("size(problems) > 0")
