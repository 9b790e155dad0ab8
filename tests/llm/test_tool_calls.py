"""Test linking tool calls to their results. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import rand

from cartwright.llm.json_schema import (
    to_canonical_json,
    parse_strict_json,
    require_supported_schema,
    iter_schema_violations,
)
from cartwright.llm.tool_calls import MESSAGE_SCHEMA, link_tool_calls
from tests.comparing import rows_of

ADD_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "a": {"type": "integer", "minimum": 0},
        "tags": {"type": ["array", "null"], "items": {"enum": [1, "x"]}},
    },
    "required": ["a"],
    "additionalProperties": False,
}


def make_text_message(turn, text, role="user", conv_id=1):
    return (conv_id, turn, role, text, None, None)


def make_tool_call_message(turn, *calls, conv_id=1):
    return (conv_id, turn, "assistant", None, list(calls), None)


def make_tool_result_message(turn, call_id, text="done", conv_id=1):
    return (conv_id, turn, "tool", text, None, call_id)


def add(call_id, using=None):
    return (call_id, "add", json.dumps({"a": {"$result": using} if using else 1}))


@pytest.fixture
def link(spark):
    def link_messages(*messages):
        conflicting_cols = dict.fromkeys(
            ["message", "place", "kind", "json", "position"], rand()
        )
        df = spark.createDataFrame(list(messages), MESSAGE_SCHEMA).withColumns(
            conflicting_cols
        )
        return link_tool_calls(df.coalesce(2), {"add": ADD_TOOL_SCHEMA})

    return link_messages


def test_canonical_json_normalizes_equivalent_values():
    text = '{ "b": [1.0, 1e2, 0.50], "a": "\\u00e9\\/" }'
    assert to_canonical_json(parse_strict_json(text)) == '{"a":"é/","b":[1,100,0.5]}'


@pytest.mark.parametrize("text", ['{"a":1,"a":2}', "NaN", "1e999", "{} x", "{'a':1}"])
def test_rejects_invalid_or_ambiguous_json(text):
    with pytest.raises(ValueError):
        parse_strict_json(text)


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        ({"a": 0, "tags": None}, []),
        ({"a": ..., "tags": [1, "x"]}, []),
        ([], ["$ is not of type object"]),
        ({"a": True}, ["$.a is not of type integer"]),
        ({"a": -1, "z": 1}, ["$.a is out of range", "$.z is not allowed"]),
        (
            {"tags": [True]},
            ["$.a is missing", "$.tags[0] is none of the listed values"],
        ),
    ],
)
def test_schema_violations_include_json_path(value, expected):
    assert list(iter_schema_violations(value, ADD_TOOL_SCHEMA)) == expected


def test_rejects_schema_with_unsupported_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        require_supported_schema({"properties": {"a": {"oneOf": []}}})


def test_orders_calls_and_results_by_dependency(link):
    call_message = make_tool_call_message(
        1, add("c", using="b"), add("b", using="a"), add("a"), add("p")
    )
    results = [
        make_tool_result_message(9, "a"),
        make_tool_result_message(0, "b"),
        make_tool_result_message(4, "c"),
        make_tool_result_message(3, "p"),
    ]
    events = rows_of(
        link(
            make_text_message(0, "Sum?"),
            call_message,
            call_message,
            make_text_message(2, "Well?"),
            *results,
        )
    )

    assert [position for _, position, *_ in events] == list(range(10))
    assert [(kind, call_id) for _, _, kind, call_id, _, _ in events] == [
        ("message", None),
        *[
            ("tool_call", "a"),
            ("tool_call", "p"),
            ("tool_result", "a"),
            ("tool_result", "p"),
        ],
        *[
            ("tool_call", "b"),
            ("tool_result", "b"),
            ("tool_call", "c"),
            ("tool_result", "c"),
        ],
        ("message", None),
    ]
    assert not any(problems for *_, problems, _ in events)
    assert events[0][-1] == '{"content":"Sum?","role":"user","type":"message"}'
    assert (
        events[1][-1]
        == '{"arguments":{"a":1},"id":"a","name":"add","type":"tool_call"}'
    )
    assert events[3][-1] == '{"content":"done","id":"a","type":"tool_result"}'


def test_reports_all_validation_errors_without_dropping_events(link):
    invalid_calls = [
        (
            ("bad", "add", '{"a":"1"}'),
            ["invalid_arguments: $.a is not of type integer"],
        ),
        (("cut", "add", '{"a":'), ["malformed_arguments"]),
        (("deep", "add", "[" * 100_000), ["malformed_arguments"]),
        (("half", "add", '{"a":"\\ud800"}'), ["malformed_arguments"]),
        (("what", None, None), ["unknown_tool"]),
        (add("lost", using="nobody"), ["unmet_dependency"]),
        (add("early", using="late"), ["unmet_dependency"]),
        (add("hen", using="egg"), ["cyclic_dependency"]),
        (add("egg", using="hen"), ["cyclic_dependency"]),
    ]
    events = link(
        make_tool_call_message(1, *(call for call, _ in invalid_calls)),
        *(make_tool_result_message(2, call[0]) for call, _ in invalid_calls),
        make_tool_call_message(
            3, add("late"), add("late"), add("open"), add(None), None
        ),
        *[
            make_tool_result_message(4, "late"),
            make_tool_result_message(5, "late", "again"),
            make_tool_result_message(6, None),
        ],
        make_tool_result_message(0, "open", conv_id=2),
    )
    assert [row[2:] for row in rows_of(events.drop("kind", "json"))] == [
        *((call[0], problems) for call, problems in invalid_calls[:-2]),
        *((call[0], []) for call, _ in invalid_calls[:-2]),
        *[
            ("hen", ["cyclic_dependency"]),
            ("egg", ["cyclic_dependency"]),
            ("hen", []),
            ("egg", []),
        ],
        *[
            ("late", []),
            ("late", ["duplicate"]),
            ("open", ["unanswered"]),
            (None, ["unanswered"]),
        ],
        *[
            ("late", []),
            ("late", ["duplicate"]),
            (None, ["orphan"]),
            ("open", ["orphan"]),
        ],
    ]


def test_positions_are_contiguous_for_large_conversation_with_edge_cases(link):
    edge_cases = [
        make_text_message(None, None, None),
        make_text_message(0, "x" * 2_000_000),
        make_text_message(0, ""),
        make_text_message(0, "", conv_id=None),
    ]
    events = rows_of(
        link(
            *edge_cases,
            *(make_text_message(turn, f"{turn}") for turn in range(1, 3000)),
        )
    )
    contents = [json.loads(text)["content"] for *_, text in events]
    assert [position for _, position, *_ in events] == list(range(3002))
    assert contents[0] is None and sorted(map(len, contents[1:3])) == [0, 2_000_000]
    assert contents[3:] == [f"{turn}" for turn in range(1, 3000)]


def test_empty_input_returns_no_events(link):
    assert link().collect() == []


def random_conversation(conv_id: int) -> list[tuple]:
    """Generate a conversation with random call dependencies, arguments, result IDs and order."""
    rng = random.Random(conv_id)
    ids = [f"c{n}" for n in range(9)]
    unused_ids, messages = rng.sample(ids, 8), []
    for turn in range(16):
        if rng.random() < 0.3 and unused_ids:
            call_variants = [
                [
                    *[add(call_id), add(call_id, rng.choice(ids))] * 3,
                    (call_id, "add", "{"),
                    (call_id, "add", "{}"),
                ]
                + [(call_id, "guess", "{}")]
                for call_id in unused_ids[:4]
            ]
            unused_ids = unused_ids[4:]
            messages.append(
                make_tool_call_message(
                    turn, *map(rng.choice, call_variants), conv_id=conv_id
                )
            )
        elif rng.random() < 0.8:
            messages.append(
                make_tool_result_message(turn, rng.choice(ids), f"at {turn}", conv_id)
            )
        else:
            messages.append(make_text_message(turn, "é", conv_id=conv_id))
    return messages


def reference_call_links(messages: list[tuple]) -> list[tuple]:
    """Replay one conversation, emitting each call after its dependencies in the same turn."""
    all_call_ids = {call[0] for message in messages for call in message[4] or []}
    results = [
        (call_id, text) for *_, role, text, _, call_id in messages if role == "tool"
    ]
    events, emitted_ids = [], set()

    def emit(kind: str, problems: list[str], **fields) -> None:
        events.append(
            (
                kind,
                fields.get("id"),
                problems,
                to_canonical_json({"type": kind, **fields}),
            )
        )

    def get_dependency(call: tuple) -> str | None:
        return json.loads(call[2])["a"]["$result"] if "$result" in call[2] else None

    for _, _, role, text, pending, call_id in messages:
        if role == "user":
            emit("message", [], role=role, content=text)
        elif role == "tool" and call_id not in all_call_ids:
            is_duplicate = text != next(
                content for result_id, content in results if result_id == call_id
            )
            emit(
                "tool_result",
                ["orphan", *["duplicate"] * is_duplicate],
                id=call_id,
                content=text,
            )
        while pending:
            ready = [
                call
                for call in pending
                if get_dependency(call)
                not in {pending_id for pending_id, *_ in pending}
            ]
            for call in ready or pending:
                current_id, name, arguments = call
                error_flags = {
                    "unknown_tool": name != "add",
                    "malformed_arguments": arguments == "{",
                    "invalid_arguments: $.a is missing": (name, arguments)
                    == ("add", "{}"),
                    "cyclic_dependency": not ready,
                    "unmet_dependency": (
                        ready
                        and get_dependency(call)
                        not in {None, *emitted_ids & set(dict(results))}
                    ),
                    "unanswered": current_id not in dict(results),
                }
                parsed = arguments if arguments == "{" else json.loads(arguments)
                problems = list(filter(error_flags.get, error_flags))
                emit("tool_call", problems, id=current_id, name=name, arguments=parsed)
            for current_id, *_ in ready or pending:
                emitted_ids.add(current_id)
                for n, content in enumerate(
                    content for result_id, content in results if result_id == current_id
                ):
                    emit(
                        "tool_result",
                        ["duplicate"] * (n > 0),
                        id=current_id,
                        content=content,
                    )
            pending = [call for call in pending if call[0] not in emitted_ids]
    return [(messages[0][0], position, *event) for position, event in enumerate(events)]


def test_random_conversations_match_reference(link):
    conversations = [random_conversation(conv_id) for conv_id in range(150)]
    expected = [
        event for messages in conversations for event in reference_call_links(messages)
    ]
    all_messages = [message for messages in conversations for message in messages]
    assert rows_of(link(*reversed(all_messages), *all_messages[:50])) == expected
    assert len({problem for event in expected for problem in event[4]}) == 8
