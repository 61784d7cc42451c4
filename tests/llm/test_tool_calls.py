"""Linking, order, validation and canonical JSON of tool calls. The chats are made up for the test."""

from __future__ import annotations

import json

from cinder.llm import tool_calls as tc

TOOLS = {"search": {"query": ("string", True), "limit": ("integer", False)}, "add": {"x": ("number", True)}}
CALLS = "conv_id BIGINT, call_id STRING, turn BIGINT, name STRING, arguments STRING, follows STRING"
RESULTS = "conv_id BIGINT, call_id STRING, content STRING"


def test_links_errors_and_json(spark):
    calls = [
        (1, "a", 0, "search", '{"query": "é \\" x", "limit": 3}', None),
        (1, "b", 2, "search", '{"limit": "3"}', "a"),
        (1, "c", 4, "add", '{"x": 1.5, "b": {"z": [1, 2], "a": null}}', "b"),
        (1, "c", 4, "add", '{"x": 1.5, "b": {"z": [1, 2], "a": null}}', "b"),
        (2, "a", 0, "fly", "not json", "gone"),
        (2, "p", 0, "add", '{"x": 1}', "q"), (2, "q", 0, "add", "[1]", "p"),
        (2, None, 0, "add", None, None), (3, "n", None, None, None, None)]
    results = [(1, "a", "found"), (1, "a", "later"), (1, "c", None), (9, "z", "lost"), (2, None, "x")]
    rows = tc.link(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), TOOLS).collect()
    others = {"repeated_result", "no_id_call", "no_id_result"}
    assert sorted(r.status for r in rows if r.status in others) == sorted(others)
    got = {(r.conv_id, r.call_id): r for r in rows if r.status not in others}
    assert {k: (r.depth, r.status) for k, r in got.items()} == {
        (1, "a"): (0, "linked"), (1, "b"): (1, "no_result"), (1, "c"): (2, "linked"), (2, "a"): (0, "no_result"),
        (2, "p"): (None, "no_result"), (2, "q"): (None, "no_result"), (3, "n"): (0, "no_result"),
        (9, "z"): (None, "no_call")}
    assert got[1, "a"].errors == [] and got[1, "c"].errors == []
    assert got[1, "b"].errors == ["limit is no integer", "query is missing"]
    assert got[2, "a"].errors == ["unknown tool", "arguments are no object"]
    assert got[2, "q"].errors == ["arguments are no object", "x is missing"]
    for key, r in got.items():
        canonical = json.dumps(json.loads(r.json), sort_keys=True, separators=(",", ":"), ensure_ascii=False)
        assert r.json == canonical, key
    assert json.loads(got[1, "a"].json) == {
        "arguments": {"query": 'é " x', "limit": 3}, "call_id": "a", "name": "search", "result": "found"}


def test_repeated_and_nameless_rows_are_kept(spark):
    calls = [(1, "a", 0, "add", '{"x": 1}', None), (1, "a", 2, "add", '{"x": 2}', None),
             (1, "a", 2, "add", '{"x": 2}', None), (1, "a", 4, "add", '{"x": "3"}', None),
             (1, None, None, "add", '{"x": 4}', None), (1, None, None, "add", '{"x": 4}', None),
             (None, "a", 0, "add", '{"x": 5}', None)]
    results = [(1, "a", "one"), (1, "a", "two"), (1, "a", "two"), (1, None, "three"), (1, None, "four"), (1, None, "four")]
    rows = tc.link(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), TOOLS).collect()
    told = [(r.status, (json.loads(r.json)["arguments"] or {}).get("x"), json.loads(r.json)["result"], r.depth, r.errors)
            for r in rows]
    assert sorted(told, key=str) == sorted([
        ("linked", 1, "one", 0, []), ("repeated_call", 2, None, None, []),
        ("repeated_call", "3", None, None, ["x is no number"]), ("no_id_call", 4, None, None, []),
        ("no_id_call", 5, None, None, []), ("repeated_result", None, "two", None, None),
        ("no_id_result", None, "three", None, None), ("no_id_result", None, "four", None, None)], key=str)


def test_long_chains_and_empty_tables(spark):
    chain = [(1, f"c{i}", i, "add", '{"x": 1}', f"c{i - 1}") for i in range(300)]
    none = spark.createDataFrame([], RESULTS)
    rows = tc.link(spark.createDataFrame(chain, CALLS), none, TOOLS).collect()
    assert {r.call_id: r.depth for r in rows} == {f"c{i}": i for i in range(300)}
    assert tc.link(spark.createDataFrame([], CALLS), none, TOOLS).count() == 0
