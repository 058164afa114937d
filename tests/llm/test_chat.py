"""Tests for linking, ordering, validating and serializing tool calls. All data is synthetic."""

import json
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from loadline.llm import chat, exact_json, queries, tool_arguments
from loadline.session import SLICE_ROWS
from tests.llm.corpus import LONG_ROW, with_colliding_columns
from tests.support import make_df, records, settings, collect_sorted_tuples

TOOLS = {
    "noop": {},
    "book": {
        "type": "object",
        "required": ["city"],
        "additionalProperties": False,
        "properties": {
            "city": {"type": "string", "minLength": 1},
            "nights": {"type": ["integer", "null"], "minimum": 1},
            "extras": {"type": "array", "items": {"enum": ["cot", 1]}},
        },
    },
}


def tables(spark, turns=(), calls=(), results=()) -> list:
    schemas = (
        "turn long, role string, text string",
        "turn long, call_id string, name string, arguments string, depends_on array<string>",
        "call_id string, content string",
    )
    return [
        with_colliding_columns(
            make_df(spark, f"conv_id long, {columns}", rows)
        ).repartition(3)
        for columns, rows in zip(schemas, (turns, calls, results))
    ]


def noop(
    conv_id: int | None, turn: int | None, call_id: str | None, *deps: str | None
) -> tuple:
    return conv_id, turn, call_id, "noop", "{}", list(deps)


def test_serializes_conversation_as_canonical_json(spark):
    turns = [(1, 1, "assistant", 'Done: "é"\x1f'), (1, 0, "user", "Book it")] * 2
    calls = [
        (1, 1, "a", "book", '{ "nights": 2.0, "city": "\\u00c5" }', ["z"]),
        noop(1, 1, "z"),
    ]
    results = [(1, "a", "booked"), (1, "z", None), (1, "a", "booked")]
    (actual,) = records(
        chat.format_conversations(*tables(spark, turns, calls * 2, results), TOOLS)
    )
    assert actual.pop("json") == (
        '{"messages":[{"content":"Book it","role":"user"},'
        '{"role":"assistant","tool_calls":[{"arguments":{},"id":"z","name":"noop"}]},'
        '{"content":null,"role":"tool","tool_call_id":"z"},'
        '{"role":"assistant","tool_calls":'
        '[{"arguments":{"city":"Å","nights":2},"id":"a","name":"book"}]},'
        '{"content":"booked","role":"tool","tool_call_id":"a"},'
        '{"content":"Done: \\"é\\"\\u001f","role":"assistant"}]}'
    )
    assert actual == dict(
        conv_id=1, part=0, parts=1, n_turns=2, n_calls=2, problems=[], valid=True
    )


@pytest.mark.parametrize("task_rows", ["3", "1000"])
def test_level_is_longest_dependency_chain_or_null_if_unresolved(spark, task_rows):
    expected = {
        ("early", 0): 0,
        ("a", 1, "early", None): 0,
        ("b", 1, "a"): 1,
        ("c", 1, "b", "b"): 2,
        ("d", 1, "a", "c"): 3,
        ("self", 1, "self"): None,
        ("x", 1, "y", "a"): None,
        ("y", 1, "x"): None,
        ("after cycle", 1, "y"): None,
        ("ghost", 1, "elsewhere"): None,
        ("hasty", 1, "late"): None,
        ("late", None, "d"): 0,
    }
    calls = [noop(None, turn, call_id, *deps) for call_id, turn, *deps in expected]
    calls += [noop(2, 0, "elsewhere"), noop(2, 0, "a", "elsewhere")]
    with settings(spark, {SLICE_ROWS: task_rows}):
        linked = chat.link_calls(*tables(spark, calls=calls)[1:], TOOLS)
    assert collect_sorted_tuples(linked.filter("conv_id = 2"), "call_id", "level") == [
        ("a", 1),
        ("elsewhere", 0),
    ]
    actual = {row["call_id"]: row for row in records(linked.filter("conv_id is null"))}
    for (call_id, *_), level in expected.items():
        assert actual[call_id]["level"] == level
        assert ("unresolved dependency" in actual[call_id]["problems"]) == (
            level is None
        )


def test_orders_long_dependency_chain(spark):
    calls = [
        noop(1, 0, "0"),
        *(noop(1, 0, str(n), str(n - 1), "0") for n in range(1, 3000)),
    ]
    linked = chat.link_calls(*tables(spark, calls=calls)[1:], TOOLS)
    assert collect_sorted_tuples(linked, "level", "call_id") == [
        (n, str(n)) for n in range(3000)
    ]


def test_reports_all_validation_errors_without_dropping_records(spark):
    calls = [
        (1, 0, "a", "fly", None, None),
        (2, 0, "a", "book", '{"nights": 0}', None),
        noop(3, 0, None),
        noop(4, 0, "a"),
        noop(4, 1, "a"),
        noop(5, 0, "a"),
        (6, 0, "a", None, "{broken", None),
    ]
    results = [(conv_id, "a", "ok") for conv_id in (1, 2, 4, 5, 6, 7)]
    results += [(5, "a", "no"), (3, None, "?")]
    formatted = chat.format_conversations(
        *tables(spark, calls=calls, results=results), TOOLS
    )
    rows = collect_sorted_tuples(formatted, "conv_id", "n_calls", "problems", "json")
    assert [row[:3] for row in rows] == [
        (1, 1, ["a: arguments are not valid JSON", "a: unknown tool"]),
        (2, 1, ["a: $.city is missing", "a: $.nights is out of bounds"]),
        (3, 1, ["no call id", "no result", "result without a call"]),
        (4, 2, ["a: call id is not unique"] * 2),
        (5, 1, ["a: conflicting results"]),
        (6, 1, ["a: arguments are not valid JSON", "a: unknown tool"]),
        (7, 0, ["a: result without a call"]),
    ]
    assert [len(json.loads(row[3])["messages"]) for row in rows] == [
        2,
        2,
        2,
        4,
        2,
        2,
        1,
    ]
    assert '"arguments":"{broken"' in rows[5][3]


def test_long_conversation_splits_into_parts_and_round_trips(spark):
    turns = [(None, turn, "user", f"line {turn}") for turn in range(230)]
    turns += [
        (None, 230, "user", LONG_ROW[1]),
        (None, 231, "user", ""),
        (None, None, None, None),
    ]
    parts = chat.format_conversations(*tables(spark, turns), TOOLS, steps_per_part=100)
    rows = collect_sorted_tuples(parts, "part", "n_turns", "json")
    assert [row[:2] for row in rows] == [(0, 100), (1, 100), (2, 33)]
    messages = json.loads("".join(row[2] for row in rows))["messages"]
    assert [(msg["role"], msg["content"]) for msg in messages] == [
        turn[2:] for turn in turns
    ]


def test_tied_turns_sort_deterministically_and_empty_input_returns_no_rows(spark):
    turns = [(1, 0, "user", text) for text in "abcdefg"]
    forward, backward = (
        collect_sorted_tuples(chat.format_conversations(*tables(spark, rows), TOOLS))
        for rows in (turns, turns[::-1])
    )
    assert forward == backward
    assert chat.format_conversations(*tables(spark), TOOLS).isEmpty()


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        "{'a':1}",
        '{"a":1,"a":2}',
        "[NaN]",
        "01",
        "[1,]",
        "[1}",
        "[",
        '"\\ud800"',
        "{} x",
    ],
    ids=lambda text: repr(text)[:16],
)
def test_rejects_arguments_without_canonical_form(text):
    with pytest.raises(ValueError):
        exact_json.parse(text)


def test_schema_validation_distinguishes_booleans_from_numbers_and_rejects_unsupported_keywords():
    value = exact_json.parse(
        '{"city": "", "nights": true, "extras": ["cot", 1, true], "pets": 2}'
    )
    assert list(tool_arguments.find_violations(value, TOOLS["book"])) == [
        "$.city is out of bounds",
        "$.extras[2] is not a listed value",
        "$.nights is not of type integer or null",
        "$.pets is not allowed",
    ]
    with pytest.raises(ValueError, match="oneOf"):
        tool_arguments.check_schema({"properties": {"a": {"oneOf": []}}})


@pytest.mark.parametrize("depth", [100, 101, 100_000])
def test_parses_and_validates_deeply_nested_arguments(depth):
    text = '{"city":' + '[{"a":' * depth + "1" + "}]" * depth + "}"
    assert chat._validate_arguments("book", text, TOOLS) == (
        text,
        ["$.city is not of type string"],
    )


@pytest.mark.parametrize(
    ("number", "written", "is_integer"),
    [
        ("9007199254740992.0", "9007199254740992", True),
        ("9007199254740993.0", "9007199254740993", True),
        ("1e18", "1000000000000000000", True),
        ("10E998", "1e+999", True),
        ("7" * 5000, "7" * 5000, True),
        ("-0.0", "0", True),
        (
            "1.000000000000000000000000000000010",
            "1.00000000000000000000000000000001",
            False,
        ),
        ("-25e-1", "-2.5", False),
    ],
    ids=lambda value: str(value)[:20],
)
def test_preserves_numeric_precision(number, written, is_integer):
    value = exact_json.parse(number)
    assert exact_json.canonical(value) == written
    assert is_integer == (
        not list(tool_arguments.find_violations(value, {"type": "integer"}))
    )


@hypothesis_settings(deadline=None, max_examples=1000, database=None)
@given(
    st.lists(
        st.sampled_from([*"[]{},: 1", '"a"', '"b":', "null", "[2,", '{"c":']),
        max_size=7,
    )
)
def test_parser_matches_stdlib_json(fragments):
    def reject_duplicate_keys(pairs: list[tuple]) -> dict:
        return dict(zip(dict(pairs), (value for _, value in pairs), strict=True))

    try:
        value = json.loads("".join(fragments), object_pairs_hook=reject_duplicate_keys)
    except ValueError:
        with pytest.raises(ValueError):
            exact_json.parse("".join(fragments))
    else:
        expected = json.dumps(value, sort_keys=True, separators=(",", ":"))
        assert exact_json.canonical(exact_json.parse("".join(fragments))) == expected


def reference_chat_result(
    calls: set[tuple], results: dict[str, str]
) -> tuple[str, bool]:
    """Return the expected JSON and validity flag for (turn, id, deps) calls with distinct IDs."""
    by_id = {call_id: (turn, deps) for turn, call_id, deps in calls}

    def get_level(call_id: str, path: tuple = ()) -> float:
        turn, deps = by_id[call_id]
        if call_id in path or any(by_id.get(dep, [99])[0] > turn for dep in deps):
            return float("inf")
        same_turn_deps = (dep for dep in deps if by_id[dep][0] == turn)
        return max(
            (1 + get_level(dep, (*path, call_id)) for dep in same_turn_deps), default=0
        )

    order = sorted(
        by_id, key=lambda call_id: (by_id[call_id][0], get_level(call_id), call_id)
    )
    messages = []
    for call_id in order + sorted(results.keys() - by_id.keys()):
        call = {"arguments": {}, "id": call_id, "name": "noop"}
        messages += [{"role": "assistant", "tool_calls": [call]}] * (call_id in by_id)
        if call_id in results:
            messages.append(
                {"content": results[call_id], "role": "tool", "tool_call_id": call_id}
            )
    valid = results.keys() == by_id.keys() and all(
        get_level(call_id) < 99 for call_id in by_id
    )
    return json.dumps({"messages": messages}, separators=(",", ":")), valid


@pytest.mark.parametrize("steps_per_part", [2, chat.STEPS_PER_PART])
def test_random_dependency_graphs_match_reference_for_any_part_size(
    spark, steps_per_part
):
    rng = random.Random(1)
    calls = []
    results = []
    expected = {}
    for conv_id in range(150):
        ids = "abcdef"[: rng.randint(1, 6)]
        deps_per_call = [
            tuple(rng.choices(ids * 4 + "z", k=rng.choice([0, 0, 1, 2]))) for _ in ids
        ]
        conv_calls = {
            (int(rng.random() < 0.2), call_id, deps)
            for call_id, deps in zip(ids, deps_per_call)
        }
        conv_results = {call_id: call_id * 2 for call_id in ids if rng.random() < 0.95}
        conv_results |= {call_id: "stray" for call_id in "xy" if rng.random() < 0.05}
        calls += [
            noop(conv_id, turn, call_id, *deps) for turn, call_id, deps in conv_calls
        ] * 2
        results += [(conv_id, *result) for result in conv_results.items()]
        expected[conv_id] = reference_chat_result(conv_calls, conv_results)
    input_tables = tables(spark, calls=calls, results=results)
    parts = chat.format_conversations(*input_tables, TOOLS, steps_per_part)
    actual = {}
    for conv_id, _, text, valid in collect_sorted_tuples(
        parts, "conv_id", "part", "json", "valid"
    ):
        assert valid == expected[conv_id][1]
        actual[conv_id] = actual.get(conv_id, [""])[0] + text, valid
    assert (
        actual == expected
        and min(Counter(valid for _, valid in actual.values()).values()) > 20
    )


def test_named_query_extracts_calls_and_results_from_turns(spark, tmp_path):
    call = {"id": "a", "name": "book", "arguments": '{"city": "Oslo"}'}
    turns = [
        (1, 0, "user", "Go"),
        (1, 1, "tool_call", json.dumps(call)),
        (1, 3, None, "Done"),
    ]
    turns += [
        (1, 2, "tool_result", '{"id": "a", "content": "ok"}'),
        (2, 0, "tool_call", "{"),
    ]
    tables(spark, turns)[0].write.parquet(f"{tmp_path}/conversations.parquet")
    formatted = queries.formatted_conversations(spark, str(tmp_path), TOOLS)
    (_, valid, text), (_, malformed_is_valid, _) = collect_sorted_tuples(
        formatted, "conv_id", "valid", "json"
    )
    assert [m.get("content") for m in json.loads(text)["messages"]] == [
        "Go",
        None,
        "ok",
        "Done",
    ]
    assert valid and not malformed_is_valid
