"""Tool calls of chat transcripts: linked to results, ordered, validated and serialised.

*Calls* (``conv_id, call_id, after, name, arguments``) and *results*
(``conv_id, call_id, content``) are joined by identifier.  A call may name in
``after`` the call whose result it builds on; calls are put in such an order
that every one follows those it builds on.  Arguments are checked against the
tool's *schemas* (``name, field, type, required``), and each call is written as
canonical JSON: sorted keys, no spaces.

All steps are joins and column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlens.session import checkpoint_root

# JSON kinds by the name that a parsed value's type starts with.
KINDS = {"STRING": "string", "BIGINT": "integer", "DECIMAL": "number", "DOUBLE": "number", "BOOLEAN": "boolean", "ARRAY": "array", "OBJECT": "object", "VOID": "null"}


def call_depths(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, depth``: how many calls a call builds on, one after the other.

    Null for calls on a cycle or behind one.  Every round doubles the distance
    looked back, so the rounds grow with the logarithm of the longest chain.
    """
    ids = calls.select("conv_id", "call_id").distinct()
    links = calls.groupBy("conv_id", "call_id").agg(F.min("after").alias("up"))
    known = ids.select("conv_id", F.col("call_id").alias("up"), F.lit(True).alias("there"))
    steps = links.join(known, ["conv_id", "up"], "left").select(
        "conv_id", "call_id", F.when(F.col("there"), F.col("up")).alias("up"), F.when(F.col("there"), 1).otherwise(0).cast("long").alias("depth")
    ).checkpoint()
    most = steps.count()
    looked = 1
    while looked <= most and not steps.filter("up is not null").isEmpty():
        above = steps.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        steps = steps.join(above, ["conv_id", "up"], "left").select(
            "conv_id", "call_id", F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")
        ).checkpoint()
        looked *= 2
    return steps.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def _kind(value: Column) -> Column:
    name = F.schema_of_variant(value)
    out = F.lit("other")
    for prefix, kind in KINDS.items():
        out = F.when(name.startswith(prefix), kind).otherwise(out)
    return out


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row for each different call: ``conv_id, position, call_id, name, status, problems, json``.

    ``status`` is ``ok``, ``no result``, ``invalid`` (arguments break the schema,
    are no JSON object, or the tool is unknown) or ``cyclic``; ``problems`` lists
    what is wrong.  ``position`` counts a conversation's calls from 1; cyclic ones
    come last.  Rows without an identifier are left out; of calls or results that
    share one, the smallest by value is taken, so repeated rows change nothing.
    In ``json``, arguments that are not valid JSON stand as they came under
    ``arguments_text``.
    """
    checkpoint_root(calls.sparkSession)
    whole = lambda df: df.filter(F.col("conv_id").isNotNull() & F.col("call_id").isNotNull())
    calls = whole(calls).groupBy("conv_id", "call_id").agg(F.min(F.struct("name", "arguments", "after")).alias("c")).select("conv_id", "call_id", "c.*").checkpoint()
    results = whole(results).groupBy("conv_id", "call_id").agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    rules = schemas.groupBy("name").agg(F.sort_array(F.collect_set(F.struct("field", "type", "required"))).alias("rules"))
    given = F.from_json("arguments", "map<string,variant>")
    rows = (
        calls.join(results, ["conv_id", "call_id"], "left").join(call_depths(calls), ["conv_id", "call_id"]).join(F.broadcast(rules), "name", "left")
        # The parser stops after the first value; inside a list, text that follows it is an error.
        .withColumn("well_formed", F.json_array_length(F.concat(F.lit("["), "arguments", F.lit("]"))) == 1)
        .withColumn("given", F.when(F.trim("arguments").startswith("{") & F.col("well_formed") & F.try_parse_json("arguments").isNotNull(), given))
    )
    value = lambda r: F.try_element_at("given", r["field"])
    fits = lambda r: (_kind(value(r)) == r["type"]) | ((r["type"] == "number") & (_kind(value(r)) == "integer"))
    broken = F.filter(
        F.transform("rules", lambda r: F.when(value(r).isNull(), F.when(r["required"], F.concat(F.lit("missing "), r["field"]))).when(
            ~fits(r), F.concat(r["field"], F.lit(" is no "), r["type"]))),
        lambda p: p.isNotNull(),
    )
    problems = F.when(F.col("rules").isNull(), F.array(F.lit("unknown tool"))).when(F.col("given").isNull(), F.array(F.lit("arguments are no object"))).otherwise(broken)
    status = F.when(F.col("depth").isNull(), "cyclic").when(F.size("problems") > 0, "invalid").when(F.col("answered").isNull(), "no result").otherwise("ok")
    # Keys are given in order here; those inside the arguments are sorted by the parsed form.
    parsed = F.when(F.col("well_formed"), F.try_parse_json("arguments"))
    text = F.to_json(F.struct(
        parsed.alias("arguments"), F.when(parsed.isNull(), F.col("arguments")).alias("arguments_text"), F.col("call_id").alias("id"), "name", F.col("content").alias("result")
    ))
    order = Window.partitionBy("conv_id").orderBy(F.col("depth").asc_nulls_last(), "call_id")
    return rows.withColumn("problems", problems).select(
        "conv_id", F.row_number().over(order).alias("position"), "call_id", "name", status.alias("status"), "problems", text.alias("json")
    )
