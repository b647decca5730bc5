"""Tests for tool call formatting and JSON validation. All messages and tools are synthetic."""

import json

import pytest

from gapscout.llm.json_values import (
    to_canonical_json,
    validate_schema_keywords,
    parse_strict_json,
    iter_schema_violations,
)
from gapscout.llm.tool_calls import (
    CALLS_TYPE,
    format_tool_conversations,
    topological_order,
)
from tests.helpers import collect_column_by_key, collect_records
from tests.llm.corpora import create_documents_df

MESSAGE_SCHEMA = f"conv_id bigint, turn bigint, role string, text string, tool_calls {CALLS_TYPE}, tool_call_id string"
ADD_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "terms": {
            "type": "array",
            "items": {"type": "integer", "minimum": 0},
            "maxItems": 3,
        }
    },
    "additionalProperties": False,
}


def make_tool_call(call_id, *depends_on, name="add", arguments="{}"):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def make_assistant_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def make_tool_response(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def format_conversations(spark, rows, **options):
    return format_tool_conversations(
        create_documents_df(spark, rows, MESSAGE_SCHEMA),
        {"add": ADD_TOOL_SCHEMA},
        **options,
    )


def test_results_follow_their_calls_in_dependency_order(spark):
    rows = [
        make_tool_response(1, 2, "b", "3"),
        (1, 3, "user", "Hurry, s'il te plaît", None, None),
        make_tool_response(1, 4, "a", "2"),
        make_assistant_message(
            1,
            1,
            make_tool_call("b", "a"),
            make_tool_call("a", arguments='{ "terms" : [1.0, 1e0] }'),
        ),
    ]
    (row,) = collect_records(format_conversations(spark, rows + rows[:2]))
    assert row["transcript"] == (
        '[{"content":"","role":"assistant","tool_calls":['
        '{"arguments":{"terms":[1,1]},"depends_on":[],"id":"a","name":"add"},'
        '{"arguments":{},"depends_on":["a"],"id":"b","name":"add"}]},'
        '{"content":"2","role":"tool","tool_call_id":"a"},{"content":"3","role":"tool","tool_call_id":"b"},'
        '{"content":"Hurry, s\'il te plaît","role":"user"}]'
    )
    assert (row["n_messages"], row["n_calls"], row["problems"], row["is_valid"]) == (
        4,
        2,
        [],
        True,
    )


def test_reports_validation_errors_without_dropping_messages(spark):
    rows = [
        make_assistant_message(1, 0, make_tool_call("a")),
        make_tool_response(2, 0, "a"),
        *[
            make_assistant_message(3, 0, make_tool_call("a", "a")),
            make_tool_response(3, 1, "a"),
        ],
        *[
            make_assistant_message(4, 0, make_tool_call("a", "z")),
            make_tool_response(4, 1, "a"),
        ],
        *[
            make_assistant_message(5, 0, make_tool_call("a", "b")),
            make_assistant_message(5, 1, make_tool_call("b")),
            make_tool_response(5, 2, "a"),
            make_tool_response(5, 3, "b"),
        ],
        *[
            make_assistant_message(6, 0, make_tool_call("a")),
            make_tool_response(6, 1, "a"),
            make_assistant_message(6, 2, make_tool_call("a")),
            make_tool_response(6, 3, "a"),
        ],
        *[
            make_assistant_message(7, 0, make_tool_call("a")),
            make_tool_response(7, 1, "a"),
            make_tool_response(7, 2, "a"),
        ],
        *[
            make_assistant_message(8, 0, make_tool_call("a", name="divide")),
            make_tool_response(8, 1, "a"),
        ],
        *[
            make_assistant_message(9, 0, make_tool_call("a", arguments="{'terms'")),
            make_tool_response(9, 1, "a"),
        ],
        *[
            make_assistant_message(
                10, 0, make_tool_call("a", arguments='{"terms":[-1],"x":0}')
            ),
            make_tool_response(10, 1, "a"),
        ],
        *[
            make_assistant_message(11, 0, make_tool_call("a")),
            make_assistant_message(11, 1, make_tool_call("b", "a")),
            make_tool_response(11, 2, "a"),
            make_tool_response(11, 3, "b"),
        ],
        *[
            make_assistant_message(
                None, None, dict.fromkeys(make_tool_call("a")), None
            ),
            (None,) * 6,
            make_tool_response(None, 0, None, "x" * 300_000),
        ],
    ]
    result = {
        row["conv_id"]: row
        for row in collect_records(format_conversations(spark, rows))
    }
    assert {conv_id: row["problems"] for conv_id, row in result.items()} == {
        1: ["missing_result: a"],
        2: ["orphan_result: a"],
        3: ["dependency_cycle: a"],
        4: ["unknown_dependency: z"],
        5: ["later_dependency: b"],
        6: ["repeated_call_id: a"],
        7: ["repeated_result: a"],
        8: ["unknown_tool: a"],
        9: ["malformed_arguments: a"],
        10: [
            "invalid_arguments: a $.terms[0] minimum",
            "invalid_arguments: a $.x not allowed",
        ],
        11: [],
        None: ["missing_call_id", "missing_role", "unknown_tool: None"],
    }
    assert sum(len(json.loads(row["transcript"])) for row in result.values()) == len(
        rows
    )
    assert [message["role"] for message in json.loads(result[6]["transcript"])] == [
        "assistant",
        "tool",
    ] * 2
    assert len(json.loads(result[None]["transcript"])[0]["content"]) == 300_000


def test_splits_long_conversation_into_parts(spark, like_large_data):
    rows = [
        make_assistant_message(1, turn, make_tool_call(f"c{turn}"))
        for turn in range(150)
    ]
    rows += [
        make_tool_response(1, 1000 - turn, f"c{turn}", str(turn)) for turn in range(150)
    ]
    parts = collect_column_by_key(
        format_conversations(spark, rows, max_messages=40), "part", "transcript"
    )
    contents = [
        message["content"] for part in range(8) for message in json.loads(parts[part])
    ]
    assert contents == [content for turn in range(150) for content in ("", str(turn))]


def test_handles_missing_tool_columns_and_empty_input(spark):
    plain_chat_df = create_documents_df(
        spark,
        [(1, 0, "user", "")],
        "conv_id bigint, turn bigint, role string, text string",
    )
    assert (
        format_tool_conversations(plain_chat_df, {}).first().transcript
        == '[{"content":"","role":"user"}]'
    )
    assert format_conversations(spark, []).collect() == []


def test_topological_order_is_stable_and_returns_cycles_separately():
    calls = [
        make_tool_call("d", "b", "c"),
        make_tool_call("c", "a"),
        make_tool_call("b", "a"),
        make_tool_call("a"),
        make_tool_call("x", "y"),
        make_tool_call("y", "x"),
    ]
    assert topological_order(calls) == ([3, 1, 2, 0], [4, 5])


@pytest.mark.parametrize(
    "text",
    ['{"a":1,"a":2}', "NaN", "1e999", '"\\ud800"', "[" * 100_000, ""],
    ids=range(6),
)
def test_strict_parser_rejects_invalid_json(text):
    with pytest.raises(ValueError):
        parse_strict_json(text)


def test_canonical_json_normalizes_key_order_numbers_and_escapes():
    assert (
        to_canonical_json(parse_strict_json('{"b": [-0.0, 2.50], "a": "\\u00e9"}'))
        == '{"a":"é","b":[0,2.5]}'
    )


@pytest.mark.parametrize(
    ("schema", "good", "bad", "fault"),
    [
        ({"type": "integer"}, 1, True, "$ type"),
        ({"type": ["string", "null"], "minLength": 2}, None, "x", "$ minLength"),
        ({"enum": [1.0, "a"]}, 1, True, "$ enum"),
        ({"exclusiveMaximum": 2}, 1.5, 2, "$ exclusiveMaximum"),
        ({"pattern": "^a"}, "ab", "ba", "$ pattern"),
        ({"anyOf": [{"const": None}, {"type": "array"}]}, [], {}, "$ anyOf"),
        ({"required": ["a"]}, {"a": None}, {}, "$.a required"),
    ],
)
def test_schema_keywords(schema, good, bad, fault):
    assert (
        list(iter_schema_violations(good, schema)),
        list(iter_schema_violations(bad, schema)),
    ) == ([], [fault])


def test_rejects_unsupported_schema_keywords():
    with pytest.raises(ValueError, match="oneOf"):
        validate_schema_keywords({"properties": {"a": {"oneOf": []}}})
