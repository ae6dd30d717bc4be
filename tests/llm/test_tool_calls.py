import json

from bidlens.llm.tool_calls import link_tool_calls


def test_linked_ordered_validated(spark):
    # Calls and results made up for this test.
    calls = [
        (1, "a", "c", "find", '{"q": "x", "n": 2}'), (1, "c", None, "find", '{"n": 1.5, "q": "y"}'), (1, "b", "a", "find", '{"n": "1"}'),
        (2, "a", "b", "find", '{"q": "x"}'), (2, "b", "a", "find", '{"q": "x"}'), (2, "d", "gone", "find", "[1]"), (2, "e", None, "other", "{}"),
        (2, "f", None, "find", None), (None, "a", None, "find", "{}"), (1, "c", None, "find", '{"n": 1.5, "q": "y"}'),
    ]
    results = [(1, "a", "found"), (1, "a", "found"), (1, "b", "found"), (2, "zz", "stray"), (2, None, "x")]
    rules = [("find", "q", "string", True), ("find", "n", "number", False)]
    out = link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, after string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, call_id string, content string"),
        spark.createDataFrame(rules, "name string, field string, type string, required boolean"),
    ).collect()
    got = {(r.conv_id, r.call_id): r for r in out}
    assert len(out) == len(got) == 8
    assert [got[1, c].position for c in "cab"] == [1, 2, 3]
    assert {k: r.status for k, r in got.items()} == {
        (1, "c"): "no result", (1, "a"): "ok", (1, "b"): "invalid", (2, "a"): "cyclic", (2, "b"): "cyclic", (2, "d"): "invalid", (2, "e"): "invalid", (2, "f"): "invalid",
    }
    assert got[1, "b"].problems == ["n is no number", "missing q"]
    assert got[1, "a"].json == '{"arguments":{"n":2,"q":"x"},"id":"a","name":"find","result":"found"}'
    assert json.loads(got[1, "c"].json)["arguments"] == {"n": 1.5, "q": "y"}


def test_malformed_arguments_are_kept(spark):
    # Calls made up for this test; none of the first three is one JSON value.
    given = ['{"q": oops', '{"q": "x"} and more', "", '{"q": "x"}', "[1, 2]", None]
    calls = spark.createDataFrame(
        [(1, str(i), None, "find", x, "z") for i, x in enumerate(given)], "conv_id long, call_id string, after string, name string, arguments string, answered string"
    )
    results = spark.createDataFrame([(1, "3", "found", "z")], "conv_id long, call_id string, content string, name string")
    rules = spark.createDataFrame([("find", "q", "string", True)], "name string, field string, type string, required boolean")
    got = {int(r.call_id): r for r in link_tool_calls(calls, results, rules).collect()}
    told = [json.loads(got[i].json) for i in range(6)]
    assert [x.get("arguments_text") for x in told] == [*given[:3], None, None, None]
    assert [x.get("arguments") for x in told] == [None, None, None, {"q": "x"}, [1, 2], None]
    assert [got[i].status for i in range(6)] == ["invalid"] * 3 + ["ok"] + ["invalid"] * 2
