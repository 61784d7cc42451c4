"""Influence of nodes in a directed graph: being listed by influential nodes counts for more.

A walker follows the listed edges, each with equal chance, and with probability ``1 - damping``, or where a node lists
none, starts anew at any node. A node's influence is the share of time that the walker spends there.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cinder.sources.rounds import RoundStore

#: Distinct targets of one node that are followed in one task; a node with more is split.
TARGETS_PER_PART = 1_000_000


#: Earlier rounds that a round's start is mixed from.
MEMORY = 4


def _start(edge_counts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every node with its listed edges ``degree``, its number of ``parts``, and an even share of the influence."""
    out = edge_counts.groupBy(F.col("src").alias("node_id")).agg(
        F.sum("n_listed").alias("degree"), F.ceil(F.count(F.lit(1)) / TARGETS_PER_PART).alias("parts"))
    every = nodes.select("node_id").unionByName(edge_counts.select(F.col("src").alias("node_id"))).unionByName(
        edge_counts.select(F.col("dst").alias("node_id"))).distinct()
    share = F.array(F.lit(1.0 / max(every.count(), 1)))
    return every.join(out, "node_id", "left").select("node_id", "degree", "parts", share.alias("found"),
                                                     share.alias("change"))


def _sums(state: DataFrame) -> Row:
    """Number of nodes ``n``, size of the last change, and sums over the kept rounds: ends' influence, change products."""
    places = range(MEMORY)
    ends = ", ".join(f"sum(IF(degree IS NULL, coalesce(get(found, {i}), 0D), 0D))" for i in places)
    products = ", ".join(f"sum(coalesce(get(change, {i}) * get(change, {j}), 0D))" for i in places for j in places)
    return state.selectExpr("count(1) AS n", "max(size(change)) AS kept", "sum(abs(get(change, 0))) AS moved",
                            f"array({ends}) AS ends", f"array({products}) AS products").first()


def _weights(sums: Row) -> np.ndarray:
    """Weights, adding up to 1, under which the kept rounds' changes cancel out best."""
    products = np.array(sums["products"]).reshape(MEMORY, MEMORY)[:sums["kept"], :sums["kept"]]
    scaled = products / max(np.trace(products), 1e-300) + 1e-13 * np.eye(len(products))
    weights = np.linalg.solve(scaled, np.ones(len(scaled)))
    return weights / weights.sum()


def node_influence(spark: SparkSession, edge_counts: DataFrame, nodes: DataFrame, store: RoundStore,
                   damping: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
    """(node_id, influence) of ``nodes`` and of all ends of the edges (src, dst, n_listed); the values sum to 1.

    Each stored round sends every node's influence along its edges once. It starts from the mix of the last rounds whose
    changes cancel out best (Anderson acceleration), which takes a third of the plain rounds where parts of the graph
    are loosely linked. The absolute errors of the result sum to at most ``tolerance``: those of a round are at most
    ``damping / (1 - damping)`` times what it changed. Rerunning with the same store resumes after the last complete round.

    Edges are shuffled and sorted once, by source, and stay so for all rounds; a round shuffles only one row per node and what
    the partial sums leave. Per round one row of sums reaches Spark's driver.
    """
    if store.last() is None:
        store.write(0, {"nodes": _start(edge_counts, nodes)})
    split = store.read(0, "nodes").where("parts > 1").select(F.col("node_id").alias("src"), "parts")
    part = F.pmod(F.xxhash64("dst"), F.coalesce("parts", F.lit(1)))
    placed = edge_counts.join(split, "src", "left").select("src", "dst", "n_listed", part.alias("part"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = placed.repartition(partitions, "src", "part").sortWithinPartitions("src", "part").persist(StorageLevel.DISK_ONLY)
    try:
        while not store.is_done():
            r = store.last()
            state = store.read(r, "nodes")
            sums = _sums(state)
            if not sums["n"] or (r > 0 and sums["moved"] * damping / (1 - damping) <= tolerance):
                store.mark_done()
                break
            weights = _weights(sums) if r else np.ones(1)
            ends = float(weights @ sums["ends"][:len(weights)])
            # An array keeps the numbers out of the generated code, so Spark compiles it once for all rounds.
            numbers = F.array(*map(F.lit, [(1 - damping + damping * ends) / sums["n"], damping, *weights.tolist()]))
            now = state.withColumn("numbers", numbers).withColumn("influence", F.expr(
                "aggregate(zip_with(found, slice(numbers, 3, size(found)), (x, w) -> x * w), 0D, (total, x) -> total + x)"))
            sent = now.where("degree > 0").select(
                F.col("node_id").alias("src"), (F.col("influence") / F.col("degree")).alias("each"),
                F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"))
            flow = edges.join(sent, ["src", "part"]).groupBy(F.col("dst").alias("node_id")).agg(
                F.sum(F.col("each") * F.col("n_listed")).alias("flow"))
            older = f"slice({{}}, 1, {MEMORY - 1 if r else 0})"
            after = now.join(flow, "node_id", "left").withColumn("next", F.expr("numbers[0] + numbers[1] * coalesce(flow, 0D)"))
            store.write(r + 1, {"nodes": after.selectExpr(
                "node_id", "degree", "parts", f"concat(array(next), {older.format('found')}) AS found",
                f"concat(array(next - influence), {older.format('change')}) AS change")})
    finally:
        edges.unpersist()
    return store.read(store.last(), "nodes").select("node_id", F.get("found", F.lit(0)).alias("influence"))
