"""Link tool calls in chats to their results, order them, check their arguments and write canonical JSON.

A call may name an earlier call of its conversation that it follows. Its depth, the number of calls before it on that
chain, sorts calls so that each stands after the one it needs. Depths come from doubling steps: each round joins calls
to where their pointers lead, so chains of n calls take log2(n) rounds. Calls and results meet in joins on
(conversation, call id); no conversation is gathered in one place. All steps are DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinder.llm.common import materialise

KEY = ["conv_id", "call_id"]
#: SQL types that a JSON value may have, by the type name that a tool's schema uses.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*", "boolean": "BOOLEAN",
         "array": "ARRAY.*", "object": "OBJECT.*"}


def with_depth(calls: DataFrame) -> DataFrame:
    """``calls`` (conv_id, call_id, follows, ...) plus ``depth``: how many calls come before each on its chain.

    A call that follows none, or one that is not there, has depth 0. Calls on or behind a circle have none.
    """
    known = calls.select("conv_id", F.col("call_id").alias("follows"), F.lit(1).alias("depth"))
    state = materialise(calls.select(*KEY, "follows").join(known, ["conv_id", "follows"], "left").select(
        *KEY, F.when(F.col("depth").isNotNull(), F.col("follows")).alias("up"),
        F.coalesce("depth", F.lit(0)).cast("bigint").alias("depth")))
    for _ in range(math.ceil(math.log2(state.count() + 1)) + 1):
        if state.where("up IS NOT NULL").limit(1).count() == 0:
            break
        ahead = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("_up"),
                             F.col("depth").alias("_depth"))
        done = state.where("up IS NULL")
        moved = state.where("up IS NOT NULL").join(ahead, ["conv_id", "up"]).select(
            *KEY, F.col("_up").alias("up"), (F.col("depth") + F.col("_depth")).alias("depth"))
        state = materialise(done.unionByName(moved))
    return calls.join(state.select(*KEY, F.when(F.col("up").isNull(), F.col("depth")).alias("depth")), KEY)


def errors(tools: dict[str, dict[str, tuple[str, bool]]]) -> Column:
    """What is wrong with a call's ``name`` and parsed ``arguments``, in a fixed order; an empty array if nothing.

    ``tools`` gives for each tool its parameters, each with a type name and whether it is required.
    """
    found = [F.when(F.coalesce(~F.col("name").isin(*tools), F.lit(True)), F.lit("unknown tool")),
             F.when(~F.coalesce(F.schema_of_variant("arguments").startswith("OBJECT"), F.lit(False)),
                    F.lit("arguments are no object"))]
    for tool, parameters in sorted(tools.items()):
        for parameter, (kind, required) in sorted(parameters.items()):
            value = F.try_variant_get("arguments", f"$.{parameter}", "variant")
            given = F.schema_of_variant(value)
            absent = value.isNull() | (given == "VOID")
            wrong = F.when(absent, F.lit(f"{parameter} is missing") if required else F.lit(None)).when(
                ~given.rlike(f"^({TYPES[kind]})"), F.lit(f"{parameter} is no {kind}"))
            found.append(F.when(F.col("name") == tool, wrong))
    return F.array_compact(F.array(*found))


def _firsts(rows: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    """The first of ``rows`` under each id, in the order of ``columns``, and all others with ``why`` they are none.

    Others repeat an id or have none. Rows that are equal in all columns count once.
    """
    order, row = Window.partitionBy(*KEY).orderBy(*columns), F.struct(*columns)
    placed = materialise(rows.dropna(subset=KEY).select(
        *KEY, *columns, F.row_number().over(order).alias("_place"), row.eqNullSafe(F.lag(row).over(order)).alias("_same"))
        .where(~F.col("_same")))
    plain = rows.select(*KEY, *columns)
    nameless = plain.where(F.col("conv_id").isNull() | F.col("call_id").isNull()).distinct()
    return placed.where("_place = 1").select(plain.columns), placed.where("_place > 1").select(
        *plain.columns, F.lit("repeated").alias("why")).unionByName(nameless.withColumn("why", F.lit("no_id")))


def link(calls: DataFrame, results: DataFrame, tools: dict[str, dict[str, tuple[str, bool]]]) -> DataFrame:
    """(conv_id, call_id, turn, depth, status, errors, json) for every call, and for every result without one.

    ``calls`` holds conv_id, call_id, turn, name, arguments (JSON text) and follows; ``results`` conv_id, call_id and
    content. Of several calls or results under one id, the first by turn and then by text is linked: ``status`` is
    linked, no_result or no_call. Each other one has a row of its own without a depth, as repeated_call or
    repeated_result, and each one without an id as no_id_call or no_id_result. Only exact repeats are left out.
    ``json`` has sorted keys and no blanks at all levels.
    Within a conversation, (depth, turn, call_id) is an order in which every linked call follows those it needs.
    """
    first_calls, other_calls = _firsts(calls, "turn", "name", "arguments", "follows")
    first_results, other_results = _firsts(results, "content")
    joined = with_depth(first_calls).withColumn("_call", F.lit(True)).join(
        first_results.withColumn("_result", F.lit(True)), KEY, "full")
    status = F.when(F.col("_call").isNull(), "no_call").when(F.col("_result").isNull(), "no_result").otherwise("linked")
    others = other_calls.select("*", F.concat("why", F.lit("_call")).alias("status"), F.lit(True).alias("_call")).unionByName(
        other_results.withColumn("status", F.concat("why", F.lit("_result"))), allowMissingColumns=True)
    every = joined.withColumn("status", status).drop("_result").unionByName(others.drop("why"), allowMissingColumns=True)
    parsed = every.withColumn("arguments", F.try_parse_json("arguments"))
    text = F.to_json(F.struct("arguments", "call_id", "name", F.col("content").alias("result")),
                     {"ignoreNullFields": "false"})
    return parsed.select(*KEY, "turn", "depth", "status", F.when(F.col("_call"), errors(tools)).alias("errors"),
                         text.alias("json"))
