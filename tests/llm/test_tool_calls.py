"""All conversations in these tests are synthetic, and some are intentionally malformed."""

import json
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesmart.llm.json_schema import find_violations
from salesmart.llm.tool_calls import CALL, RESULT, format_messages, build_transcripts
from salesmart.operators.frames import materialize, create_small_df
from salesmart.operators.joins import HotKeys
from tests.compare import get_physical_plan
from tests.llm.corpus import with_conflicting_columns

LOG_SCHEMA = """conv_id long, turn int, role string, text string, call_id string, tool string,
         arguments string, depends_on array<string>"""
WEATHER_TOOL_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 9},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "hours": {
            "type": "array",
            "minItems": 1,
            "maxItems": 2,
            "items": {"required": ["at"], "properties": {"unit": {"enum": ["C", 1]}}},
        },
    },
}


def call(
    turn, call_id, *depends_on, conv=1, tool="weather", arguments='{"city":"Oslo"}'
) -> tuple:
    return conv, turn, CALL, None, call_id, tool, arguments, list(depends_on) or None


def make_message_row(turn, role, text="words", call_id=None, conv=1) -> tuple:
    return conv, turn, role, text, call_id, None, None, None


def formatted(spark, rows):
    schemas = [("weather", json.dumps(WEATHER_TOOL_SCHEMA))] * 2 + [
        ("free", None),
        (None, "{}"),
    ]
    tools_df = create_small_df(spark, schemas, "name string, parameters string")
    log_df = with_conflicting_columns(
        create_small_df(spark, rows, LOG_SCHEMA), "link", "position", "json", "message"
    )
    return format_messages(log_df, with_conflicting_columns(tools_df, "tool"))


def test_validates_arguments_at_every_nesting_level(spark):
    cases = {
        '{"city": "Oslo", "days": 2.0, "hours": [{"at": 1, "unit": 1}]}': [],
        '{"city": "Oslo", "days": null}': [],
        '{"days": 8, "x": {}}': [
            "$.city: required",
            "$.days: maximum",
            "$.x: not allowed",
        ],
        '{"city": 12, "days": "3"}': ["$.city: type", "$.days: type"],
        '{"city": "O", "days": 0.5}': [
            "$.city: minLength",
            "$.days: minimum",
            "$.days: type",
        ],
        '{"city": "Oslo Oslo Oslo", "hours": []}': [
            "$.city: maxLength",
            "$.hours: minItems",
        ],
        '{"city": null, "hours": [1, {"at": 1}, {"unit": "1"}]}': [
            "$.city: type",
            "$.hours: maxItems",
            "$.hours[2].at: required",
            "$.hours[2].unit: enum",
        ],
        "[1]": ["$: type"],
    }
    df = materialize(create_small_df(spark, zip(cases), "text string"))
    result = df.select(
        "text",
        find_violations(F.parse_json("text"), F.lit(json.dumps(WEATHER_TOOL_SCHEMA))),
    )
    assert dict(result.collect()) == cases


def test_reports_unsupported_schema_keywords(spark):
    unsupported_keywords = {
        "$ref": "#/$defs/word",
        **dict.fromkeys(("anyOf", "oneOf", "allOf", "items"), [{"type": "string"}]),
        "const": 2,
        "pattern": "^a",
        "exclusiveMinimum": 1,
    }
    cases = [
        (
            {"properties": {"x": {keyword: value}}},
            [f"$.x: unsupported_keyword {keyword}"],
        )
        for keyword, value in unsupported_keywords.items()
    ]
    cases += [
        ({"not": {}, "type": "array"}, ["$: type", "$: unsupported_keyword not"]),
        (
            {
                "title": "t",
                "properties": {"x": {"default": {"const": 1}}, "pattern": {}},
            },
            [],
        ),
        ({"properties": {"x": True, "absent": {"const": 1}}}, []),
    ]
    expected = {json.dumps(schema): violations for schema, violations in cases}
    df = materialize(create_small_df(spark, zip(expected), "schema string"))
    result = df.select(
        "schema", find_violations(F.parse_json(F.lit('{"x": 1}')), F.col("schema"))
    )
    assert dict(result.collect()) == expected


def test_conversation_is_ordered_and_serialized_as_canonical_json(spark):
    non_canonical_json = (
        ' {"days": 2.0,\n "city": "K\\u00f6ln", "hours": [{"unit": "C", "at": 6}]}'
    )
    rows = [
        make_message_row(0, "user", 'Say "hi"\n'),
        make_message_row(1, RESULT, "rain", "b"),
        call(2, "b", "a"),
        call(3, "a", arguments=non_canonical_json),
        make_message_row(4, RESULT, "sun", "a"),
        make_message_row(5, "assistant"),
    ]
    result = formatted(spark, rows)
    assert not re.search("Python|Cartesian|NestedLoop", get_physical_plan(result))
    call_a = {"role": CALL, "call_id": "a", "tool": "weather"}
    call_b = call_a | {"call_id": "b"}
    messages = [
        {"role": "user", "content": 'Say "hi"\n'},
        call_a
        | {"arguments": {"city": "Köln", "days": 2, "hours": [{"at": 6, "unit": "C"}]}},
        call_a | {"role": RESULT, "content": "sun"},
        call_b | {"arguments": {"city": "Oslo"}, "depends_on": ["a"]},
        call_b | {"role": RESULT, "content": "rain"},
        {"role": "assistant", "content": "words"},
    ]
    to_canonical_json = json.JSONEncoder(
        sort_keys=True, separators=(",", ":"), ensure_ascii=False
    ).encode
    parts = sorted(build_transcripts(result, messages_per_part=4).collect())
    assert parts == [
        (1, 0, to_canonical_json(messages[:4]), 0),
        (1, 1, to_canonical_json(messages[4:]), 0),
    ]


def test_random_dependency_graphs_are_sorted_topologically(spark, no_broadcast):
    rng = random.Random(1)
    rows, edges = [], []
    for conv in range(20):
        for n in range(5):
            depends_on = [str(dep_id) for dep_id in range(n) if rng.random() < 0.4]
            rows.append(call(rng.randrange(6), str(n), *depends_on, conv=conv))
            rows.append(
                make_message_row(rng.randrange(6), RESULT, call_id=str(n), conv=conv)
            )
            edges += [
                ((conv, RESULT, dep_id), (conv, CALL, str(n))) for dep_id in depends_on
            ]
            edges.append(((conv, CALL, str(n)), (conv, RESULT, str(n))))
    # Add skew: one conversation has most rows, as a long, already ordered chain of calls with no results.
    rows += [call(n, str(n), *[str(n - 1)][:n], conv=99) for n in range(600)]
    edges += [((99, CALL, str(n - 1)), (99, CALL, str(n))) for n in range(1, 600)]

    actual = formatted(spark, rows).collect()
    message_keys = [
        (row.conv_id, row.role, json.loads(row.json)["call_id"]) for row in actual
    ]
    positions = {key: row.position for key, row in zip(message_keys, actual)}
    assert all(positions[src] < positions[dst] for src, dst in edges)
    assert sorted(positions.values()) == sorted([*range(10)] * 20 + [*range(600)])
    assert all(
        row.problems == (["no_result"] if row.conv_id == 99 else []) for row in actual
    )


def test_malformed_logs_keep_all_distinct_messages_and_report_errors(spark):
    cases = [
        (make_message_row(None, None, None), []),
        (make_message_row(0, "user", "long " * 300_000), []),
        (make_message_row(1, "user", ""), []),
        (make_message_row(2, RESULT, call_id="lost"), ["no_call"]),
        (make_message_row(3, RESULT), ["no_call"]),
        (
            call(4, None, tool=None, arguments=None),
            ["no_result", "unknown_tool", "unreadable_arguments"],
        ),
        (call(5, "a", "lost", None, tool="free"), ["no_result", "unknown_dependency"]),
        (
            call(6, "b", arguments='{"city": '),
            ["repeated_call_id", "unreadable_arguments"],
        ),
        (call(6, "c", arguments="{}"), ["several_results", "$.city: required"]),
        (call(7, "b"), ["repeated_call_id"]),
        (make_message_row(8, RESULT, call_id="b"), ["repeated_call_id"]),
        (make_message_row(9, RESULT, call_id="c"), ["several_results"]),
        (make_message_row(10, RESULT, call_id="c"), ["several_results"]),
        (call(-1, "x", "y"), ["no_result", "circular_dependency"]),
        (call(-2, "y", "x"), ["no_result", "circular_dependency"]),
        (call(-3, "z", "y"), ["no_result", "circular_dependency"]),
        (call(0, "b", conv=None), ["no_result"]),
    ]
    actual = formatted(spark, [row for row, _ in cases] * 2).collect()
    actual_errors = [(row.conv_id, row.turn, row.problems) for row in actual]
    expected_errors = [(*row[:2], errors) for row, errors in cases]
    assert sorted(actual_errors, key=repr) == sorted(expected_errors, key=repr)
    turns = [row.turn for row in sorted(row for row in actual if row.conv_id == 1)]
    assert turns[:7] == [None, 0, 1, 2, 3, 4, 5]
    assert sorted(turns[-3:]) == [-3, -2, -1]


def test_non_skewed_conversations_are_shuffled_once(spark, no_broadcast):
    rows = [
        call(1, "a"),
        make_message_row(0, RESULT, call_id="a"),
        make_message_row(0, "user", conv=2),
    ]
    exchanges = re.findall(
        r"\) Exchange\nInput.*", get_physical_plan(formatted(spark, rows))
    )
    # The second exchange is for the tools join, because broadcasting is disabled here.
    assert sum("text#" in exchange for exchange in exchanges) == 2


def test_skewed_conversation_is_salted_and_matches_unsalted_output(
    spark, no_broadcast, many_partitions, monkeypatch
):
    rows = [
        make_message_row(n % 3 or None, "user", str(n), conv=None) for n in range(400)
    ]
    rows += [make_message_row(0, RESULT, str(n), "a", conv=None) for n in range(200)]
    rows += [
        call(2, "a", "lost", conv=None),
        call(1, "x", "x", conv=None),
        make_message_row(0, "user"),
    ] * 9
    salted_rows = (
        formatted(spark, rows).withColumn("task", F.spark_partition_id()).collect()
    )
    assert max(Counter(row.task for row in salted_rows).values()) < len(rows) / 2

    monkeypatch.setattr(HotKeys, "salts", lambda *_: {})
    unsalted_rows = formatted(spark, rows).collect()
    assert len(unsalted_rows) == 603
    assert sorted(repr(row[:-1]) for row in salted_rows) == sorted(
        repr(row[:]) for row in unsalted_rows
    )


@pytest.mark.parametrize("rows", [[], [make_message_row(0, "user")]])
def test_handles_logs_without_tool_calls(spark, rows):
    assert formatted(spark, rows).count() == len(rows)
