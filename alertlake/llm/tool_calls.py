"""Tool calls of chats: linked to their results, ordered, checked against schemas and written as canonical JSON.

Calls and results meet in a join on conversation and call id. A call may name
an earlier call whose result it uses; its depth is the length of that chain, so
ordering a conversation by depth puts every call after what it needs. Depths
come from pointer doubling: each round doubles the links that a pointer spans,
so a chain of n calls takes log2(n) rounds, and no conversation is ever
gathered in one task. Calls that still point somewhere after that many rounds
form a cycle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake.llm.storage import written

_KEY = ["conv_id", "call_id"]


def _depths(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, depth) with depth 0 for calls that use no other call, and null on or behind a cycle."""
    links = calls.select(*_KEY, F.col("after").alias("up"))
    present = links.select("conv_id", F.col("call_id").alias("up"), F.lit(1).alias("steps"))
    state = written(
        links.join(present, ["conv_id", "up"], "left").select(
            *_KEY, F.when(F.col("steps") == 1, F.col("up")).alias("up"), F.coalesce("steps", F.lit(0)).alias("depth")
        ), "tool-calls",
    )
    for _ in range(state.count().bit_length()):
        if state.where("up is not null").isEmpty():
            break
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        state = written(
            state.join(above, ["conv_id", "up"], "left").select(
                *_KEY, F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")
            ), "tool-calls",
        )
    return state.select(*_KEY, F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def _type_fits(kind: Column, value: Column) -> Column:
    found = F.schema_of_variant(value)
    return (
        F.when(kind == "string", found == "STRING")
        .when(kind == "integer", found == "BIGINT")
        .when(kind == "number", found.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"))
        .when(kind == "boolean", found == "BOOLEAN")
        .when(kind == "array", found.startswith("ARRAY"))
        .when(kind == "object", found.startswith("OBJECT"))
        .otherwise(F.lit(False))
    )


def _problems() -> Column:
    """What is wrong with a call, as sorted short texts."""
    missing = F.transform(
        F.filter("parameters", lambda p: p.required & ~F.map_contains_key("given", p["name"])),
        lambda p: F.concat(F.lit("missing "), p["name"]),
    )
    wrong = F.transform(
        F.filter("parameters", lambda p: F.map_contains_key("given", p["name"]) & ~_type_fits(p.type, F.col("given")[p["name"]])),
        lambda p: F.concat(F.lit("wrong type "), p["name"]),
    )
    names = F.transform("parameters", lambda p: p["name"])
    extra = F.transform(F.array_except(F.map_keys("given"), names), lambda n: F.concat(F.lit("unknown "), n))
    found = (
        F.when(F.col("name").isNull(), F.array(F.lit("no call")))
        .when(F.col("parameters").isNull(), F.array(F.lit("unknown tool")))
        .when(F.col("given").isNull(), F.array(F.lit("arguments are no JSON object")))
        .otherwise(F.concat(missing, wrong, extra))
    )
    rest = F.array_compact(F.array(
        F.when(F.col("name").isNotNull() & F.col("depth").isNull(), F.lit("cycle")),
        F.when(F.col("answered").isNull() & F.col("fault").isNull(), F.lit("no result")),
        F.col("fault"),
    ))
    return F.sort_array(F.concat(found, rest))


def linked_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call of a conversation, and per result without a call: conv_id, call_id, turn, depth, valid, problems, json.

    ``calls``: conv_id, call_id, turn, name, arguments (JSON text), after (call
    id whose result it uses, or null). ``results``: conv_id, call_id, content.
    ``schemas``: name, parameters (array of name, type, required), one row per
    tool. Order a conversation by depth, then turn and call_id.

    json has sorted keys and no white space; numbers keep their shortest form.
    Equal calls under one id are one call. Of different ones, the first by turn
    and content has the id's result; the others have the problem "repeated id".
    Calls without an id have the problem "no id". Neither kind can be told its
    result. Of several results under one id, the first by content counts. Calls
    without conversation, and results without conversation or id, are left out.
    """
    call = F.struct("turn", "name", "arguments", "after")
    given = calls.where("conv_id is not null").select(*_KEY, "turn", "name", "arguments", "after")
    firsts = written(
        given.where("call_id is not null").groupBy(*_KEY).agg(
            F.min(call).alias("call"), (F.min(F.xxhash64(call)) != F.max(F.xxhash64(call))).alias("repeated")
        ), "tool-calls",
    )
    calls = firsts.select(*_KEY, "call.*")
    depths = written(_depths(calls), "tool-calls")
    reused = written(firsts.where("repeated").select(*_KEY, F.col("call").alias("first")), "tool-calls")
    others = given.join(reused, _KEY).where(~call.eqNullSafe(F.col("first"))).drop("first").distinct().withColumn(
        "fault", F.lit("repeated id")
    ).unionByName(given.where("call_id is null").withColumn("fault", F.lit("no id")))
    above = depths.select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("known"), F.col("depth").alias("above"))
    others = others.join(above, ["conv_id", "after"], "left").withColumn(
        "depth", F.when(F.col("known"), F.col("above") + 1).otherwise(F.lit(0))
    ).drop("known", "above")
    results = results.where("conv_id is not null and call_id is not null").groupBy(*_KEY).agg(
        F.min("content").alias("content"), F.lit(True).alias("answered")
    )
    tools = schemas.groupBy("name").agg(F.min("parameters").alias("parameters"))
    rows = calls.join(depths, _KEY).join(results, _KEY, "full").unionByName(others, allowMissingColumns=True)
    rows = rows.join(tools, "name", "left")
    parsed = F.try_parse_json("arguments")
    rows = rows.withColumn("parsed", F.when(F.schema_of_variant(parsed).startswith("OBJECT"), parsed))
    rows = rows.withColumn("given", F.from_json(F.to_json("parsed"), "map<string, variant>"))
    rows = rows.withColumn("problems", _problems())
    line = F.to_json(F.struct(
        F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "name", F.col("content").alias("result")
    ))
    return rows.select(*_KEY, "turn", "depth", (F.size("problems") == 0).alias("valid"), "problems", line.alias("json"))
