"""Tests for tool call formatting. All chat turns are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import parse_json

from skytally.llm.json_schema import schema_violations
from skytally.llm.tool_calls import format_conversations
from tests.llm.corpora import make_text, with_conflicting_columns

TOOL_SCHEMAS = {
    "any": {},
    "book": {
        "type": "object",
        "properties": {
            "seats": {"type": "integer", "minimum": 1, "maximum": 9},
            "cabin": {"enum": ["economy", 1]},
            "legs": {"type": "array", "items": {"type": "object", "required": ["to"]}},
            "note": {"type": ["string", "null"]},
        },
        "required": ["seats"],
        "additionalProperties": False,
    },
}


def call(call_id, *depends_on, name="any", arguments=None) -> dict:
    return {
        "name": name,
        "id": call_id,
        "depends_on": depends_on,
        "arguments": arguments,
    }


def calls(*tool_calls: dict) -> tuple[str, str]:
    return "tool_call", json.dumps(tool_calls)


def result(call_id, content="ok") -> tuple[str, str]:
    return "tool_result", json.dumps({"content": content, "call_id": call_id})


def create_turns_df(spark, rows):
    schema = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    return with_conflicting_columns(spark.createDataFrame(rows, schema).coalesce(3))


def collect_formatted_conversations(spark, *conversations: list[tuple]) -> list:
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    return (
        format_conversations(create_turns_df(spark, rows[::-1]), TOOL_SCHEMAS)
        .orderBy("conv_id")
        .collect()
    )


def test_calls_are_topologically_sorted_and_paired_with_results_in_canonical_json(
    spark,
):
    nested_args = {"z": [{"b": None, "a": 'é "q"\n'}], "a": 1.5}
    conversation = [
        ("user", "Plan a trip 😀"),
        calls(
            call("d", "b", "c"),
            call("c", "a"),
            call("b", "a"),
            call("a", arguments=nested_args),
        ),
        *(result(call_id, call_id.upper()) for call_id in "dbac"),
        (
            "tool_call",
            json.dumps(call("e", "d", arguments=json.dumps(nested_args, indent=2))),
        ),
        ("assistant", "One moment"),
        result("e", "E"),
    ]
    expected = [{"role": "user", "content": "Plan a trip 😀"}]
    for call_id in "acbde":
        tool_call = {
            "id": call_id,
            "name": "any",
            "arguments": nested_args if call_id in "ae" else {},
        }
        expected.append({"role": "assistant", "tool_calls": [tool_call]})
        expected.append(
            {"role": "tool", "tool_call_id": call_id, "content": call_id.upper()}
        )
    expected.append({"role": "assistant", "content": "One moment"})

    (row,) = collect_formatted_conversations(spark, conversation)
    assert row.json == json.dumps(
        {"messages": expected},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    assert (row.n_messages, row.n_calls, row.n_linked, row.problems, row.valid) == (
        12,
        5,
        5,
        [],
        True,
    )


def test_reports_validation_errors_without_dropping_messages(spark):
    cases = [
        ([calls(call("a"))], 1, ["call without result"]),
        ([result("a")], 1, ["result without call"]),
        ([result("a"), calls(call("a"))], 2, ["result before call"]),
        (
            [calls(call("a"), call("a")), result("a"), result("a", "again")],
            4,
            ["duplicate call", "duplicate result"],
        ),
        ([calls(call(None), None)], 1, ["call without id", "call without result"]),
        (
            [calls(call("a", "b"), call("b", "a")), result("a"), result("b")],
            4,
            ["cyclic dependency"],
        ),
        (
            [calls(call("a", "b")), result("a"), calls(call("b")), result("b")],
            4,
            ["unmet dependency"],
        ),
        ([calls(call("a", name="fly")), result("a")], 2, ["unknown tool"]),
        ([calls(call("a", name="book")), result("a")], 2, ["book: lacks seats"]),
        (
            [calls(call("a", arguments="{broken")), result("a")],
            2,
            ["malformed arguments"],
        ),
        (
            [("tool_call", "[{"), ("tool_result", None)],
            2,
            ["malformed tool_call", "malformed tool_result"],
        ),
    ]
    rows = collect_formatted_conversations(
        spark, *(conversation for conversation, _, _ in cases)
    )
    assert [(len(json.loads(row.json)["messages"]), row.problems) for row in rows] == [
        case[1:] for case in cases
    ]
    assert '"arguments":"{broken"' in rows[9].json and not any(
        row.valid for row in rows
    )


def test_arguments_are_validated_recursively(spark):
    cases = [
        ({"seats": 9, "cabin": 1, "legs": [{"to": "XLO"}], "note": None}, []),
        ({"seats": 2.0}, []),
        ({"seats": 0.5}, ["$.seats: not of type integer", "$.seats: below 1"]),
        ({"seats": "10"}, ["$.seats: not of type integer"]),
        ({"seats": None}, ["$.seats: not of type integer"]),
        (
            {"seats": 10, "cabin": "1"},
            ["$.seats: above 9", "$.cabin: not one of the allowed values"],
        ),
        (
            {"seats": 1, "legs": [{}, {}, 3]},
            ["$.legs[]: lacks to", "$.legs[]: not of type object"],
        ),
        ({"pets": 1}, ["$: lacks seats", "$: has unknown properties"]),
        ([], ["$: not of type object"]),
    ]
    df = spark.createDataFrame(
        [(json.dumps(value),) for value, _ in cases], "text STRING"
    )
    violations = df.select(
        schema_violations(parse_json("text"), TOOL_SCHEMAS["book"], "$")
    ).collect()
    assert [row[0] for row in violations] == [expected for _, expected in cases]
    with pytest.raises(ValueError, match="oneOf"):
        schema_violations(parse_json("text"), {"oneOf": []}, "$")


def test_nulls_ties_and_duplicates_are_handled_deterministically(spark):
    long_text = make_text(100_000, 1)
    rows = [
        (None, 1, "user", long_text),
        (None, 1, "user", long_text),
        (None, None, None, None),
        (None, 1, "user", "tied"),
    ]
    (forward_result,), (reversed_result,) = (
        format_conversations(create_turns_df(spark, turns), {}).collect()
        for turns in (rows, rows[::-1])
    )
    first, *tied = json.loads(forward_result.json)["messages"]
    assert forward_result == reversed_result and forward_result.conv_id is None
    assert first == {"content": "", "role": "unknown"} and sorted(
        message["content"] for message in tied
    ) == ["tied", long_text]


def test_large_conversation_is_split_into_bounded_parts(spark):
    rows = [(1, turn, "user", "hello") for turn in range(100)] + [
        (2, 0, "user", str(text)) for text in range(400)
    ]
    parts = (
        format_conversations(
            create_turns_df(spark, rows), TOOL_SCHEMAS, turns_per_part=40
        )
        .orderBy("part")
        .collect()
    )
    assert [(row.part, row.n_messages) for row in parts if row.conv_id == 1] == [
        (0, 40),
        (1, 40),
        (2, 20),
    ]
    assert (
        sum(row.n_messages for row in parts) == 500
        and max(row.n_messages for row in parts) < 80
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        format_conversations(create_turns_df(spark, []), TOOL_SCHEMAS).collect() == []
    )
