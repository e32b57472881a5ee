"""Tool calls of chats, linked with their results, put in order, checked and written as canonical JSON."""

from __future__ import annotations

import json
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.llm.components import stored

_KEY = ["conv_id", "call_id"]
_KINDS = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None), "integer": int, "number": (int, float)}


def problems(value: Any, schema: dict, at: str = "arguments") -> list[str]:
    """What in ``value`` breaks a JSON schema of type, enum, minimum, maximum, items, properties, required and
    additionalProperties (true or false); other keywords are not looked at."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, _KINDS[k]) and (k == "boolean" or not isinstance(value, bool)) for k in kinds):
        return [f"{at}: not of type {' or '.join(kinds)}"]
    found = [f"{at}: not one of the allowed values"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, (int, float)) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        found.append(f"{at}: out of range")
    if isinstance(value, list) and "items" in schema:
        found += [p for i, item in enumerate(value) for p in problems(item, schema["items"], f"{at}[{i}]")]
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{at}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name in sorted(value):
            if name in known:
                found += problems(value[name], known[name], f"{at}.{name}")
            elif schema.get("additionalProperties") is False:
                found.append(f"{at}.{name}: not expected")
    return found


def canonical(value: Any) -> str:
    """JSON with sorted names, no spaces and characters as they are."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _written(schemas: dict[str, dict]):
    def run(calls: pa.Array, names: pa.Array, arguments: pa.Array, contents: pa.Array) -> pa.Array:
        rows = []
        for call_id, name, text, content in zip(*(c.to_pylist() for c in (calls, names, arguments, contents))):
            try:
                value = json.loads(text or "")
                found = problems(value, schemas[name]) if name in schemas else ["unknown tool"]
            except (ValueError, RecursionError):
                value, found = text, ["arguments: not JSON"]
            messages = [{"role": "assistant", "tool_calls": [{"id": call_id, "name": name, "arguments": value}]}]
            if content is not None:
                messages.append({"role": "tool", "tool_call_id": call_id, "content": content})
            rows.append({"messages": canonical(messages), "problems": found})
        return pa.array(rows, pa.struct([("messages", pa.string()), ("problems", pa.list_(pa.string()))]))
    return run


def _steps(spark: SparkSession, calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step): calls that need nothing are step 0, others come one step after the last they need.

    Calls in a circle, and those that need them, get no step. There is one pass per step, over the calls still waiting.
    """
    ids = calls.select(*_KEY)
    waits = calls.select(*_KEY, F.explode(F.array_distinct("needs")).alias("need"))
    known = ids.select("conv_id", F.col("call_id").alias("need"))
    waits = stored(spark, waits.join(known, ["conv_id", "need"], "left_semi"), "waits")
    left, done, step = stored(spark, ids, "calls"), [], 0
    while True:
        free = stored(spark, left.join(waits, _KEY, "left_anti").withColumn("step", F.lit(step)), "free")
        if free.isEmpty():
            break
        done.append(free)
        waits = stored(spark, waits.join(free.select("conv_id", F.col("call_id").alias("need")), ["conv_id", "need"], "left_anti"), "waits")
        left = stored(spark, left.join(free, _KEY, "left_anti"), "calls")
        step += 1
    steps = left.withColumn("step", F.lit(None).cast("int"))
    for free in done:
        steps = steps.union(free.select(*steps.columns))
    return steps


def linked_tool_calls(spark: SparkSession, calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Calls with their results: -> (conv_id, call_id, step, turn, name, has_result, problems, messages).

    calls (conv_id, call_id, turn, name, arguments, needs): ``arguments`` is JSON text, ``needs`` lists the calls of the same
    chat whose results it uses; unknown ones are passed over. results (conv_id, call_id, content). ``schemas`` maps tool
    names to the JSON schemas of their arguments. Sorting a chat by (step, turn, call_id) puts every call after those it
    needs; ``step`` is null for calls that wait for each other in a circle. ``messages`` is the call and its result as
    canonical JSON. Of several calls or results with one id, the one of the smallest turn or text counts. Calls without a
    result have none in ``messages``; results without a call and rows with a null id are left out. A null content is an empty
    text. Other columns are ignored, and an empty table gives an empty result.
    """
    calls = (calls.where("conv_id is not null and call_id is not null").groupBy(*_KEY)
             .agg(F.min(F.struct("turn", "name", "arguments", "needs")).alias("c")).select(*_KEY, "c.*"))
    results = results.groupBy(*_KEY).agg(F.min(F.coalesce("content", F.lit(""))).alias("content"))
    calls = stored(spark, calls, "calls")
    written = F.arrow_udf(_written(schemas), "struct<messages string, problems array<string>>")
    return (calls.join(results, _KEY, "left").join(_steps(spark, calls), _KEY)
            .withColumn("w", written("call_id", "name", "arguments", "content"))
            .select(*_KEY, "step", "turn", "name", F.col("content").isNotNull().alias("has_result"), "w.problems", "w.messages"))
