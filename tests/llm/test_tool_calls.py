import json

from alertlake.llm.tool_calls import linked_calls


def test_order_checks_and_canonical_json(spark):
    # Made-up calls: a chain of 40 that is listed backwards, a cycle, and faulty arguments.
    calls = [(1, f"c{i}", 50 - i, "add", '{"b": 2, "a": 1.50}', f"c{i - 1}" if i else None) for i in range(40)]
    calls += [(2, "x", 0, "add", '{"a":1}', "y"), (2, "y", 1, "add", '{"a":"1","b":2,"z":0}', "x"), (2, "s", 1, "add", "[1]", "gone"),
              (2, "t", 1, "none", "{}", None), (2, "t", 1, "none", "{}", None), (None, "t", 1, "none", "{}", None)]
    results = [(1, f"c{i}", f"r{i}") for i in range(40)] + [(2, "lost", "?"), (2, "x", None)]
    schemas = [("add", [("a", "number", True), ("b", "integer", True)])]
    got = linked_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn long, name string, arguments string, after string"),
        spark.createDataFrame(results, "conv_id long, call_id string, content string"),
        spark.createDataFrame(schemas, "name string, parameters array<struct<name:string, type:string, required:boolean>>"),
    ).collect()
    rows = {(r.conv_id, r.call_id): r for r in got}
    assert len(got) == len(rows) == 45
    assert all(rows[1, f"c{i}"].depth == i and rows[1, f"c{i}"].valid for i in range(40))
    assert rows[1, "c3"].json == '{"arguments":{"a":1.5,"b":2},"id":"c3","name":"add","result":"r3"}'
    assert rows[2, "x"].problems == ["cycle", "missing b"]
    assert rows[2, "y"].problems == ["cycle", "no result", "unknown z", "wrong type a"]
    assert rows[2, "s"].problems == ["arguments are no JSON object", "no result"] and rows[2, "s"].depth == 0
    assert rows[2, "t"].problems == ["no result", "unknown tool"]
    assert rows[2, "lost"].problems == ["no call"] and json.loads(rows[2, "lost"].json)["result"] == "?"


def test_calls_with_repeated_or_missing_ids_stay(spark):
    # Made-up calls: one id in every turn, and calls without an id.
    calls = [(1, "call_0", turn, "add", f'{{"a":{turn}}}', "call_0" if turn == 2 else None) for turn in (0, 1, 2, 2)]
    calls += [(1, None, 3, "add", '{"a":3}', "call_0"), (1, None, 3, "add", '{"a":3}', "call_0"), (1, None, None, "add", "{}", None)]
    got = linked_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn long, name string, arguments string, after string"),
        spark.createDataFrame([(1, "call_0", "r")], "conv_id long, call_id string, content string"),
        spark.createDataFrame([("add", [("a", "number", True)])], "name string, parameters array<struct<name:string, type:string, required:boolean>>"),
    ).collect()
    assert sorted((str(r.call_id), str(r.turn), r.depth, r.problems) for r in got) == [
        ("None", "3", 1, ["no id"]), ("None", "3", 1, ["no id"]), ("None", "None", 0, ["missing a", "no id"]),
        ("call_0", "0", 0, []), ("call_0", "1", 0, ["repeated id"]), ("call_0", "2", 1, ["repeated id"]),
    ]
