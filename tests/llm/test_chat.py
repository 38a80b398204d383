import itertools
import json
import random

import pytest

from tallyframe.llm import chat

# Chat turns and tools made up for these tests.
SCHEMAS = {"add": {"type": "object", "required": ["a"], "additionalProperties": False,
                   "properties": {"a": {"type": "array", "items": {"type": "integer", "minimum": 0}}, "how": {"enum": ["fast", 1]}}}}


def test_steps_follow_their_dependencies(spark):
    call = lambda i, arguments, name="add": (i, name, arguments)
    rows = [
        (1, 0, "user", "sum", None, None), (1, 1, "tool", "3", None, "x"),
        (1, 2, "assistant", None, [call("x", '{"how": "fast", "a": [1, 2]}'), call("y", '{"a": [-1, true]}'), call(None, "{")], None),
        (1, 3, "tool", "late", None, "y"), (1, 4, "tool", "lost", None, "z"), (1, 5, "tool", "none", None, None),
        (1, 6, "assistant", "done é", [call("x", "{}", "other")], None), (2, 0, None, None, None, None), (2, 0, None, None, None, None),
    ]
    turns = spark.createDataFrame(rows, f"conv_id long, turn int, role string, text string, tool_calls {chat.CALLS}, tool_call_id string")
    steps = chat.format_conversations(turns, SCHEMAS).orderBy(*chat.ORDER).collect()
    assert [(s.conv_id, s.at_turn, s.stage, s.turn) for s in steps] == [
        (1, 0, 0, 0), (1, 2, 0, 2), (1, 2, 1, 2), (1, 2, 1, 2), (1, 2, 1, 2), (1, 2, 2, 1), (1, 2, 2, 3), (1, 4, 2, 4), (1, 5, 2, 5),
        (1, 6, 0, 6), (1, 6, 1, 6), (2, 0, 0, 0), (2, 0, 0, 0)]
    assert steps[2].step == '{"arguments":{"a":[1,2],"how":"fast"},"call_id":"x","name":"add","role":"call"}'
    assert [s.problems for s in steps[2:9]] == [
        [], ["arguments.a[0]: out of range", "arguments.a[1]: not integer"], ["arguments: not JSON", "no result"], [], [], ["no call"], ["no call"]]
    assert steps[9].step == '{"content":"done é","role":"assistant"}' and steps[10].problems == ["unknown tool"]
    assert chat.format_conversations(turns.limit(0), SCHEMAS).count() == 0


@pytest.mark.parametrize("value, n", [({"a": []}, 0), ({}, 1), ([], 1), ({"a": [1.5], "how": 1, "b": 0}, 2), ({"a": [1.0], "how": "slow"}, 1)])
def test_schema_faults(value, n):
    assert len(chat.faults(value, SCHEMAS["add"])) == n
    assert json.loads(chat.canonical(value)) == value


def test_any_argument_text_gives_a_step(spark):
    texts = ['{"a": [1e999]}', '{"a": [], "how": "\\ud83d"}', '{"\\ud800": 1, "a": []}', "[" * 100_000, "9" * 5000, '{"a": [1e400, NaN]}', "-1e999", '"\\ud83d\\ude00"', None]
    rows = [(i, 0, "assistant", None, [("x", "add", t)], None) for i, t in enumerate(texts)]
    turns = spark.createDataFrame(rows, f"conv_id long, turn int, role string, text string, tool_calls {chat.CALLS}, tool_call_id string")
    steps = {s.conv_id: s for s in chat.format_conversations(turns, SCHEMAS).where("stage = 1").collect()}
    large, half, bad = "arguments: number too large", "arguments: half a surrogate pair", "arguments: not JSON"
    assert [steps[i].problems[0] for i in (0, 3, 4, 5, 6, 7, 8)] == [large, bad, large, large, large, "arguments: not object", bad]
    assert steps[1].problems == ["arguments.how: not allowed", half, "no result"]
    assert steps[2].problems == ["arguments.\\ud800: unknown", half, "no result"]
    assert json.loads(steps[1].step)["arguments"] == {"a": [], "how": "\ud83d"}
    assert json.loads(steps[0].step)["arguments"] == texts[0]


def use(call_id):
    return {"$result": call_id}


def test_calls_come_after_the_results_they_use(spark):
    asks = lambda i, *used: (i, "add", json.dumps({"a": [use(u) for u in used], "how": "fast"}))
    rows = [
        (1, 0, "assistant", None, [asks("sum", "one", "two"), asks("two", "one"), asks("one"), asks("free")], None),
        (1, 1, "tool", "1", None, "one"), (1, 2, "tool", "2", None, "two"), (1, 3, "tool", "3", None, "sum"), (1, 4, "tool", "4", None, "free"),
        (1, 5, "assistant", None, [asks("x", "y"), asks("y", "x"), asks("z", "sum", "late", "lost"), ("q", "add", '{"a": [], "how": "{\\"$result\\": \\"q\\"}"}')], None),
        (1, 6, "tool", None, None, "x"), (1, 6, "tool", None, None, "y"), (1, 6, "tool", None, None, "z"), (1, 6, "tool", None, None, "q"),
        (1, 7, "assistant", None, [asks("late")], None), (1, 8, "tool", None, None, "late"), (2, 0, "assistant", None, [asks("own", "own", "sum")], None),
    ]
    turns = spark.createDataFrame(rows, f"conv_id long, turn int, role string, text string, tool_calls {chat.CALLS}, tool_call_id string")
    steps = chat.format_conversations(turns.repartition(5), SCHEMAS).orderBy(*chat.ORDER).collect()
    order = [(s.stage, json.loads(s.step).get("call_id")) for s in steps]
    assert order[:9] == [(0, None), (1, "one"), (1, "free"), (2, "one"), (2, "free"), (1, "two"), (2, "two"), (1, "sum"), (2, "sum")]
    assert order[9:18] == [(0, None), (1, "z"), (1, "q"), (2, "z"), (2, "q"), (1, "x"), (1, "y"), (2, "x"), (2, "y")]
    problems = {i: s.problems for s, (stage, i) in zip(steps, order) if stage == 1}
    assert problems.pop("q") == ["arguments.how: not allowed"]
    assert {i: p for i, p in problems.items() if p} == {
        "x": ["never ready"], "y": ["never ready"],
        "z": ["no earlier result of late", "no earlier result of lost"],
        "own": ["no earlier result of own", "no earlier result of sum", "never ready", "no result"]}


def test_rounds_equal_the_longest_way_through_the_calls():
    turn = random.Random(4)
    for n in range(6):
        for _ in range(60):
            ids = [turn.choice("abcdef") if turn.random() < 0.9 else None for _ in range(n)]
            uses = [turn.sample("abcdefg", turn.choice((0, 0, 1, 2))) for _ in range(n)]
            needs = [{ids.index(u) for u in used if u in ids} for used in uses]
            ways = [way for k in range(1, n + 2) for way in itertools.product(range(n), repeat=k) if all(b in needs[a] for a, b in itertools.pairwise(way))]
            longest = [max(len(way) for way in ways if way[0] == i) - 1 for i in range(n)]
            assert chat.call_rounds(ids, uses) == [min(rounds, n) for rounds in longest]
