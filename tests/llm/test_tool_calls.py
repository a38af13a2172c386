"""All conversations, tools and results in these tests are synthetic."""

import json

from pyspark.sql.functions import lit, parse_json

from millrace.llm.json_schema import find_violations
from millrace.llm.tool_calls import format_conversations, link_tool_calls
from millrace.sources.files import read_table
from tests.builders import make_df, get_physical_plan
from tests.compare import assert_rows_equal, read_table_rows
from tests.llm.corpus import assert_no_python_udfs

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string, tool_calls string, tool_call_id string"
WEATHER_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 6},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", "F", 0]},
        "stops": {
            "type": "array",
            "maxItems": 2,
            "items": {
                "required": ["at"],
                "properties": {"at": {"items": {"const": True}, "minItems": 1}},
            },
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}


def make_tools_df(spark):
    rows = [
        ("weather", json.dumps(WEATHER_TOOL_SCHEMA)),
        ("any", None),
        ("broken", "{"),
        (None, "{}"),
    ] * 2
    return make_df(spark, "name string, parameters string", rows)


def make_tool_call(call_id, *depends_on, **overrides):
    return {"name": "any", "id": call_id, "depends_on": depends_on} | overrides


def make_tool_call_turn(*calls, role="assistant"):
    return {"role": role, "tool_calls": json.dumps(calls, indent=1)}


def result(call_id, text="done"):
    return {"role": "tool", "text": text, "tool_call_id": call_id}


def format_and_collect(spark, *conversations, **options):
    rows = [
        {"conv_id": conv_id, "turn": turn} | row
        for conv_id, turns in enumerate(conversations)
        for turn, row in enumerate(turns)
    ]
    return (
        format_conversations(
            make_df(spark, TURNS_SCHEMA, rows), make_tools_df(spark), **options
        )
        .orderBy("conv_id", "part")
        .collect()
    )


def test_validates_arguments_at_any_nesting_depth(spark):
    cases = {
        '{"city": "Oslo", "days": 2.0, "unit": 0, "stops": [{"at": [true], "free": 1}]}': [],
        '{"city": "Oslo", "days": null}': [],
        '{"days": 1.5, "unit": "0"}': ["$.city:required", "$.days:type", "$.unit:enum"],
        '{"city": "é", "days": 0, "City": {}}': [
            "$.City:additionalProperties",
            "$.city:minLength",
            "$.days:minimum",
        ],
        '{"city": "Uppsala", "days": 8, "stops": "[]"}': [
            "$.city:maxLength",
            "$.days:maximum",
            "$.stops:type",
        ],
        '{"city": 12, "stops": [{}, {"at": []}, {"at": [true, 1]}]}': [
            "$.city:type",
            "$.stops:maxItems",
            "$.stops[0].at:required",
            "$.stops[1].at:minItems",
            "$.stops[2].at[1]:const",
        ],
        "[]": ["$:type"],
    }
    violations = find_violations(
        parse_json("text"), parse_json(lit(json.dumps(WEATHER_TOOL_SCHEMA)))
    )
    assert (
        dict(
            make_df(spark, "text string", zip(cases))
            .select("text", violations)
            .collect()
        )
        == cases
    )


def test_constraints_are_validated_or_reported_as_unsupported(spark):
    unsupported = {
        "$ref": "#/$defs/a",
        "pattern": "^a",
        **dict.fromkeys(("allOf", "anyOf", "oneOf"), [{"const": 1}]),
    }
    cases = [
        ({"exclusiveMinimum": 1, "exclusiveMaximum": 3}, 1, ["$.a:exclusiveMinimum"]),
        ({"exclusiveMinimum": 1, "exclusiveMaximum": 3}, 2, []),
        ({"exclusiveMinimum": 1, "exclusiveMaximum": 3}, 3, ["$.a:exclusiveMaximum"]),
        (
            {"minimum": 5, "exclusiveMinimum": True, "exclusiveMaximum": False},
            5,
            ["$.a:exclusiveMinimum"],
        ),
        (
            {"uniqueItems": True},
            [{"x": 1, "y": 2}, {"y": 2.0, "x": 1}],
            ["$.a:uniqueItems"],
        ),
        ({"uniqueItems": True}, [1, "1", True, None], []),
        ({"items": [{"type": "string"}]}, [1], ["$.a:unsupported_keyword:items"]),
        (
            {"title": "A", "properties": {"pattern": {"format": "regex"}}},
            {"pattern": "b"},
            [],
        ),
        *(
            ({keyword: rule}, "b", [f"$.a:unsupported_keyword:{keyword}"])
            for keyword, rule in unsupported.items()
        ),
    ]
    rows = [
        (json.dumps({"a": value}), json.dumps({"properties": {"a": schema}}))
        for schema, value, _ in cases
    ]
    violations = find_violations(parse_json("value"), parse_json("schema"))
    actual = (
        make_df(spark, "value string, schema string", rows)
        .select("value", "schema", violations)
        .collect()
    )
    assert {row[:2]: row[2] for row in actual} == {
        row: case[2] for row, case in zip(rows, cases)
    }


def test_canonical_json_orders_calls_by_dependency_and_results_by_call(spark):
    arguments = '{ "days" : 2.0, "city":"Tr\\u00f8ms" }'
    call_turn = make_tool_call_turn(
        make_tool_call("d", "c", "b"),
        make_tool_call("c", "a"),
        make_tool_call("b"),
        make_tool_call("a", name="weather", arguments=arguments),
    )
    user_turn = {"role": " User", "text": 'a "b"\n'}
    (actual,) = format_and_collect(
        spark, [result("c"), call_turn, result("d"), user_turn, *map(result, "ab")]
    )
    expected_calls = [
        {"id": "b", "name": "any", "arguments": {}},
        {"id": "a", "name": "weather", "arguments": {"days": 2, "city": "Trøms"}},
        {"id": "c", "name": "any", "arguments": {}, "depends_on": ["a"]},
        {"id": "d", "name": "any", "arguments": {}, "depends_on": ["b", "c"]},
    ]
    expected_messages = [
        {"role": "assistant", "content": "", "tool_calls": expected_calls},
        *(
            {"role": "tool", "content": "done", "tool_call_id": call_id}
            for call_id in "bacd"
        ),
        {"role": "user", "content": 'a "b"\n'},
    ]
    assert actual.chat == json.dumps(
        {"messages": expected_messages},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    assert (actual.n_messages, actual.n_calls, actual.valid) == (6, 4, True)


def test_reports_every_validation_error_without_dropping_messages(spark, as_if_large):
    cases = {
        "": [
            make_tool_call_turn(make_tool_call("a")),
            result("a"),
            make_tool_call_turn(make_tool_call("b", "a")),
            result("b"),
            make_tool_call_turn(),
        ],
        "missing_result": [make_tool_call_turn(make_tool_call("a"))],
        "orphan_result": [result("a"), result(None)],
        "duplicate_call": [
            make_tool_call_turn(make_tool_call("a")),
            make_tool_call_turn(make_tool_call("a")),
            result("a"),
        ],
        "duplicate_result": [
            make_tool_call_turn(make_tool_call("a")),
            result("a"),
            result("a", "again"),
        ],
        "dependency_cycle": [
            make_tool_call_turn(
                make_tool_call("a", "b"),
                make_tool_call("b", "a"),
                make_tool_call("c", "c"),
            ),
            *map(result, "abc"),
        ],
        "later_dependency": [
            make_tool_call_turn(make_tool_call("a", "b")),
            make_tool_call_turn(make_tool_call("b", "a")),
            *map(result, "ab"),
        ],
        "unknown_dependency": [
            make_tool_call_turn(make_tool_call("a", "z")),
            result("a"),
        ],
        "unknown_tool": [
            make_tool_call_turn(
                make_tool_call("a", name="other"), make_tool_call("b", name=None)
            ),
            *map(result, "ab"),
        ],
        "malformed_schema": [
            make_tool_call_turn(make_tool_call("a", name="broken")),
            result("a"),
        ],
        "malformed_arguments": [
            make_tool_call_turn(
                make_tool_call("a", arguments='{"a":1}}'),
                make_tool_call("b", arguments=[]),
            ),
            *map(result, "ab"),
        ],
        "$.city:required": [
            make_tool_call_turn(make_tool_call("a", name="weather")),
            result("a"),
        ],
        "missing_call_id,missing_result": [make_tool_call_turn(make_tool_call(None))],
        "malformed_calls": [{"role": "assistant", "tool_calls": '[{"id"'}],
        "misplaced_calls": [
            make_tool_call_turn(make_tool_call("a"), role="user"),
            result("a"),
        ],
        "missing_turn,unknown_role": [{"turn": None}],
    }
    actual = format_and_collect(spark, *cases.values())
    assert [
        (row.problems, len(json.loads(row.chat)["messages"])) for row in actual
    ] == [(problems, len(turns)) for problems, turns in cases.items()]


def test_splits_long_conversations_without_separating_calls_from_results(spark):
    user_turn = {"role": "user", "text": "more"}
    tied_turns = [user_turn | {"turn": 0, "text": text} for text in "abc"]
    actual = format_and_collect(
        spark,
        [
            user_turn,
            make_tool_call_turn(make_tool_call("a")),
            user_turn,
            user_turn,
            result("a"),
            user_turn,
        ],
        tied_turns,
        [user_turn],
        part_messages=2,
    )
    assert [row[:3] for row in actual] == [
        (0, 0, 3),
        (0, 1, 1),
        (0, 2, 2),
        (1, 0, 2),
        (1, 1, 1),
        (2, 0, 1),
    ]


def test_linked_messages_are_deduplicated_and_short_conversations_shuffle_once(spark):
    rows = [
        {"conv_id": 1, "turn": turn} | row
        for turn, row in enumerate(
            [result("a"), make_tool_call_turn(make_tool_call("a"))]
        )
    ]
    turns_df = make_df(spark, TURNS_SCHEMA, rows * 3)
    linked_df = link_tool_calls(turns_df, make_tools_df(spark)).select(
        "message.turn", "place.message.turn", "place.rank", "n_calls"
    )
    assert sorted(map(tuple, linked_df.collect())) == [(0, 1, 0, 0), (1, 1, -1, 1)]
    assert (
        get_physical_plan(format_conversations(turns_df, make_tools_df(spark))).count(
            "hashpartitioning"
        )
        == 1
    )


def test_formatting_is_deterministic_for_edge_case_inputs(spark):
    rows = [
        {"turn": 0} | make_tool_call_turn(make_tool_call("a")),
        {"turn": 0} | result("a", "x" * 2_000_000),
        {"turn": 0, "role": "user"},
    ]
    conflicting_columns = dict.fromkeys(
        ("message", "call_id", "place", "json", "rank", "problems", "name", "part"),
        lit("own"),
    )
    baseline, reordered = (
        format_conversations(
            make_df(spark, TURNS_SCHEMA, input_rows).withColumns(conflicting_columns),
            make_tools_df(spark),
        ).collect()
        for input_rows in (rows, rows[::-1] * 2)
    )
    assert baseline == reordered and [row[:6] for row in baseline] == [
        (None, 0, 3, 1, True, "")
    ]
    assert format_conversations(
        make_df(spark, TURNS_SCHEMA, []), make_tools_df(spark).limit(0)
    ).isEmpty()


def test_conversations_without_tool_columns_round_trip(spark, data_dir):
    formatted_df = format_conversations(
        read_table(spark, data_dir, "conversations"), make_tools_df(spark)
    )
    assert_no_python_udfs(formatted_df)
    turns = [
        (row.conv_id, turn, message["role"], message["content"])
        for row in formatted_df.collect()
        for turn, message in enumerate(json.loads(row.chat)["messages"])
    ]
    assert_rows_equal(
        turns,
        [tuple(row.values()) for row in read_table_rows(data_dir, "conversations")],
    )
