"""Tool calls in chats: linked with their results, ordered, validated and written as JSON.

Calls and results meet in a hash join on their identifier. A result belongs right after the
message that made the call, however late or early it arrived, so messages are ordered by the
turn that they depend on. Arguments are checked against the tool's parameters. The JSON is
canonical: sorted keys, no white space, no null fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: JSON types by the beginning of the SQL type that a parsed value has.
JSON_TYPES = {"STRING": "string", "BIGINT": "integer", "DECIMAL": "number", "DOUBLE": "number", "BOOLEAN": "boolean",
              "ARRAY": "array", "OBJECT": "object", "VOID": "null"}


def _json_type(value: Column) -> Column:
    kind, out = F.schema_of_variant(value), F.lit("other")
    for start, name in JSON_TYPES.items():
        out = F.when(kind.startswith(start), name).otherwise(out)
    return out


def _faults(types: Column, parameters: Column) -> Column:
    """What is wrong with arguments of these types: missing, mistyped and unknown names."""
    def wrong(p: Column) -> Column:
        kind = F.try_element_at(types, p["name"])
        fits = (kind == p["type"]) | ((p["type"] == "number") & (kind == "integer"))
        return F.when(kind.isNull(), F.when(p["required"], F.concat(F.lit("missing "), p["name"]))).when(
            ~fits, F.concat(F.lit("mistyped "), p["name"]))

    names = F.transform(parameters, lambda p: p["name"])
    unknown = F.transform(F.array_except(F.map_keys(types), names), lambda n: F.concat(F.lit("unknown "), n))
    return F.array_sort(F.concat(F.filter(F.transform(parameters, wrong), lambda x: x.isNotNull()), unknown))


def _checked_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """A row for each call, with canonical arguments and their faults."""
    calls = messages.select("conv_id", "turn", F.posexplode("tool_calls").alias("place", "call")).select("conv_id", "turn", "place", "call.*")
    tools = tools.groupBy("name").agg(F.first("parameters").alias("parameters"))
    parsed = F.try_parse_json("arguments")
    # Only an object can hold arguments.
    parsed = F.when(F.schema_of_variant(parsed).startswith("OBJECT"), parsed)
    calls = calls.withColumn("parsed", parsed).join(tools, "name", "left")
    types = F.transform_values(F.col("parsed").cast("map<string,variant>"), lambda _, v: F.coalesce(_json_type(v), F.lit("null")))
    faults = F.when(F.col("parameters").isNull(), F.array(F.lit("unknown tool"))).when(
        F.col("parsed").isNull(), F.array(F.lit("arguments are no JSON object"))).otherwise(_faults(types, F.col("parameters")))
    return calls.select("conv_id", "turn", "place", "id", "name", F.coalesce(F.to_json("parsed"), "arguments").alias("arguments"), faults.alias("faults"))


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Per message: conv_id, turn, after_turn, step, role, status, faults, message (JSON).

    ``messages`` has conv_id, turn, role, text, tool_calls (id, name, arguments as JSON text) and
    tool_call_id; ``tools`` has name and parameters (name, type, required). Sorting a chat by
    (after_turn, step, turn) puts each result right behind its call. ``status`` is ``linked``,
    ``no_result`` for a message with an unanswered call, ``no_call`` or ``repeated`` for results
    that answer nothing or an answered call, and null for plain messages. If an id is called
    twice in a chat, the first call gets the result. Exact copies of a message count once, so
    (conv_id, turn, role) should name a message. Other columns play no part.
    """
    messages = messages.select("conv_id", "turn", "role", "text", "tool_calls", "tool_call_id").distinct()
    calls = _checked_calls(messages.where(F.size("tool_calls") > 0), tools)
    results = messages.where("role = 'tool'")
    first_call = calls.where("id is not null").groupBy("conv_id", "id").agg(F.min(F.struct("turn", "place")).alias("made"))
    first_result = results.groupBy("conv_id", F.col("tool_call_id").alias("id")).agg(F.min("turn").alias("answer"))
    links = first_call.join(first_result, ["conv_id", "id"], "left")

    asked = calls.join(links, ["conv_id", "id"], "left")
    answered = F.col("answer").isNotNull() & (F.struct("turn", "place") == F.col("made"))
    by_message = asked.groupBy("conv_id", "turn").agg(
        F.min(answered).alias("all_answered"), F.flatten(F.collect_list("faults")).alias("faults"),
        F.transform(F.array_sort(F.collect_list(F.struct("place", "arguments", "id", "name"))),
                    lambda c: F.struct(c["arguments"].alias("arguments"), c["id"].alias("id"), c["name"].alias("name"))).alias("calls"))
    spoken = messages.where("role is null or role != 'tool'").join(by_message, ["conv_id", "turn"], "left").select(
        "conv_id", "turn", F.col("turn").alias("after_turn"), F.lit(0).alias("step"), "role", "text", "calls", F.lit(None).cast("string").alias("tool_call_id"),
        F.when(F.col("all_answered"), "linked").when(F.col("calls").isNotNull(), "no_result").alias("status"), "faults")
    told = results.join(links.withColumnRenamed("id", "tool_call_id"), ["conv_id", "tool_call_id"], "left")
    first = F.col("turn") == F.col("answer")
    told = told.select(
        "conv_id", "turn", F.coalesce("made.turn", "turn").alias("after_turn"), F.coalesce(F.col("made.place") + 1, F.lit(0)).alias("step"), "role", "text",
        F.lit(None).cast(by_message.schema["calls"].dataType).alias("calls"), "tool_call_id",
        F.when(F.col("made").isNull(), "no_call").when(first, "linked").otherwise("repeated").alias("status"), F.lit(None).cast("array<string>").alias("faults"))
    message = F.to_json(F.struct(F.col("text").alias("content"), "role", "tool_call_id", F.col("calls").alias("tool_calls")))
    return spoken.unionByName(told).select("conv_id", "turn", "after_turn", "step", "role", "status", "faults", message.alias("message"))
