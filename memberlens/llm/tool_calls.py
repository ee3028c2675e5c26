"""Link tool calls in conversations with their results and write both as canonical JSON.

Everything runs in DataFrame functions. Arguments are parsed into variants,
whose objects keep their keys sorted, so equal arguments give equal JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.sources.workspace import store

#: A string argument "$<id>" stands for the result of call <id>.
REFERENCE = r'"\$([^"]+)"'
#: How each parameter type begins in the schema of a variant.
VARIANT_TYPES = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "(BIGINT|DOUBLE|DECIMAL)",
    "boolean": "BOOLEAN",
    "array": "ARRAY",
    "object": "OBJECT",
}


def check_arguments(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Append ``problems``: what the ``arguments`` of each call break in the tool's schema, empty if nothing.

    ``tools`` has a row per parameter: ``tool``, ``name``, ``type`` (a key of
    ``VARIANT_TYPES``) and ``required``. A JSON null counts as missing.
    """
    schemas = tools.groupBy("tool").agg(F.sort_array(F.collect_set(F.struct("name", "type", "required"))).alias("_parameters"))
    given = F.expr("try_variant_get(try_parse_json(arguments), '$', 'map<string,variant>')")
    kinds = F.map_filter(F.transform_values(given, lambda _, value: F.schema_of_variant(value)), lambda _, kind: kind != "VOID")
    joined = calls.withColumn("_kinds", kinds).join(schemas, F.col("name") == F.col("tool"), "left")
    pattern = F.create_map(*(F.lit(x) for name, kind in VARIANT_TYPES.items() for x in (name, f"^{kind}")))
    kind_of = lambda p: F.element_at("_kinds", p["name"])
    missing = F.filter("_parameters", lambda p: p["required"] & kind_of(p).isNull())
    wrong = F.filter("_parameters", lambda p: ~F.regexp_like(kind_of(p), F.element_at(pattern, p["type"])))
    unknown = F.array_except(F.map_keys("_kinds"), F.transform("_parameters", lambda p: p["name"]))
    found = F.concat(
        F.transform(missing, lambda p: F.concat(F.lit("missing "), p["name"])),
        F.transform(wrong, lambda p: F.concat(p["name"], F.lit(" is not "), p["type"])),
        F.transform(F.sort_array(unknown), lambda name: F.concat(F.lit("unknown "), name)),
    )
    problems = (
        F.when(F.col("_parameters").isNull(), F.array(F.lit("unknown tool")))
        .when(F.col("_kinds").isNull(), F.array(F.lit("arguments are not an object")))
        .otherwise(found)
    )
    return joined.select(*calls.columns, problems.alias("problems"))


def order_calls(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``id``, ``ready`` and ``depth``: sorted by the last two, each call follows those it refers to.

    ``depth`` counts the calls in the longest chain of references before a call
    and ``ready`` is the latest turn in that chain. Both are NULL for calls that
    refer to each other in a circle. One pass runs per link of the longest
    chain, over the calls still waiting.
    """
    waiting = store(calls.where("id is not null").groupBy("conv_id", "id").agg(F.min("turn").alias("ready")), "calls")
    refers = calls.select("conv_id", "id", F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE)))).alias("to"))
    known = waiting.select("conv_id", F.col("id").alias("to"))
    links = store(refers.join(known, ["conv_id", "to"]).distinct(), "references")
    placed, depth = None, 0
    while True:
        ready = waiting.join(links, ["conv_id", "id"], "left_anti")
        ready = store(ready.select("conv_id", "id", "ready", F.lit(depth).alias("depth")), "ordered")
        if ready.isEmpty():
            circular = waiting.select("conv_id", "id", F.lit(None).cast("int").alias("ready"), F.lit(None).cast("int").alias("depth"))
            return circular if placed is None else placed.unionByName(circular)
        placed = ready if placed is None else placed.unionByName(ready)
        done = ready.select("conv_id", F.col("id").alias("to"), F.col("ready").alias("_ready"))
        reached = links.join(done, ["conv_id", "to"]).groupBy("conv_id", "id").agg(F.max("_ready").alias("_ready"))
        left = waiting.join(ready.select("conv_id", "id"), ["conv_id", "id"], "left_anti").join(reached, ["conv_id", "id"], "left")
        waiting = store(left.select("conv_id", "id", F.greatest("ready", "_ready").alias("ready")), "calls")
        links = store(links.join(done, ["conv_id", "to"], "left_anti"), "references")
        depth += 1


def format_conversations(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per message, call and result: its place, what is wrong with it, and its canonical ``json``.

    ``messages`` holds ``conv_id``, ``turn``, ``role``, ``text``, ``calls`` (an
    array of ``id``, ``name`` and ``arguments`` as JSON text) and, for the role
    ``tool``, the ``call_id`` it answers. Sorted by ``turn``, ``depth``,
    ``place`` and ``part``, each result directly follows its call, and each
    call the calls it refers to.

    Identifiers count within a conversation. The earliest call with an
    identifier is linked with the earliest result for it. Other calls with that
    identifier are kept as ``repeated identifier`` and other results as
    ``repeated result``, equal ones included; a result without a call is kept
    as ``no call``, a call without a result as ``no result``. Calls in a circle
    of references stay at their own turn. Arguments that are no valid JSON are
    written as text. Rows without a ``conv_id`` or identifier link with nothing.
    """
    number = F.monotonically_increasing_id().alias("row")
    calls = messages.select("conv_id", "turn", F.posexplode("calls").alias("place", "call"))
    calls = store(calls.select("conv_id", "turn", "place", "call.id", "call.name", "call.arguments", number), "calls")
    results = messages.where("role = 'tool'")
    results = store(results.select("conv_id", F.col("call_id").alias("id"), F.col("turn").alias("at"), F.col("text").alias("content"), number), "results")
    known = calls.where("id is not null").groupBy("conv_id", "id").agg(F.min(F.struct("turn", "place", "row"))["row"].alias("first_call"))
    first = results.where("id is not null").groupBy("conv_id", "id").agg(F.min(F.struct("at", "content", "row")).alias("result"))
    placed = order_calls(calls).join(known, ["conv_id", "id"]).join(first, ["conv_id", "id"], "left")
    linked = check_arguments(calls, tools).join(placed, ["conv_id", "id"], "left")
    at = [F.coalesce("ready", "turn").alias("turn"), F.coalesce("depth", F.lit(0)).alias("depth"), F.col("place")]
    circular = F.when(F.col("depth").isNull() & F.col("id").isNotNull(), F.array(F.lit("circular reference"))).otherwise(F.array())
    is_first = F.coalesce(F.col("row") == F.col("first_call"), F.lit(True))
    unanswered = F.when(~is_first, F.array(F.lit("repeated identifier"))).when(F.col("result").isNull(), F.array(F.lit("no result"))).otherwise(F.array())
    arguments = F.expr("coalesce(try_parse_json(arguments), cast(arguments as variant))")
    written = F.struct(arguments.alias("arguments"), "id", "name", F.lit("call").alias("type"))
    call_rows = linked.select(
        "conv_id", *at, F.lit(0).alias("part"), F.lit("call").alias("kind"), "id",
        F.concat("problems", circular, unanswered).alias("problems"), F.to_json(written).alias("json"),
    )
    answer = lambda content: F.to_json(F.struct(content.alias("content"), "id", F.lit("result").alias("type")))
    result_rows = linked.where(F.col("result").isNotNull() & is_first).select(
        "conv_id", *at, F.lit(1).alias("part"), F.lit("result").alias("kind"), "id",
        F.expr("cast(array() as array<string>)").alias("problems"), answer(F.col("result.content")).alias("json"),
    )
    loose = results.join(known, ["conv_id", "id"], "left").join(first, ["conv_id", "id"], "left")
    loose = loose.where(F.col("first_call").isNull() | (F.col("row") != F.col("result.row")))
    why = F.when(F.col("first_call").isNull(), "no call").otherwise("repeated result")
    loose_rows = loose.select(
        "conv_id", F.col("at").alias("turn"), F.lit(0).alias("depth"), F.lit(0).alias("place"), F.lit(1).alias("part"),
        F.lit("result").alias("kind"), "id", F.array(why).alias("problems"), answer(F.col("content")).alias("json"),
    )
    said = F.to_json(F.struct(F.col("text").alias("content"), "role", F.lit("message").alias("type")))
    message_rows = messages.where("role is null or role <> 'tool'").select(
        "conv_id", "turn", F.lit(-1).alias("depth"), F.lit(0).alias("place"), F.lit(0).alias("part"),
        F.lit("message").alias("kind"), F.lit(None).cast("string").alias("id"),
        F.expr("cast(array() as array<string>)").alias("problems"), said.alias("json"),
    )
    return message_rows.unionByName(call_rows).unionByName(result_rows).unionByName(loose_rows)
