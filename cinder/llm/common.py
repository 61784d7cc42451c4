"""Helpers shared by the corpus operators: table access, word columns, lineage cuts and connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.operators.graph import large_star, small_star
from cinder.session import materialise

#: ASCII blanks: space and the controls tab to carriage return. A word is a run of anything else.
BLANK = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")


def words(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{BLANK}+"), "")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected links (a, b): the smallest node reachable from it.

    Alternates large-star and small-star steps until the links no longer change, which takes O(log^2 n) rounds. Only
    one row of counts per round reaches Spark's driver.
    """
    e = links.where(F.col("a") != F.col("b")).select(F.col("a").alias("u"), F.col("b").alias("v"))
    edges = materialise(e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct())
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")),
                        F.bit_xor(F.xxhash64("v", F.lit(1), "u"))).first()
        if now == state or now[0] == 0:
            break
        state = now
        edges = materialise(small_star(large_star(edges, distinct=False)))
    return edges.groupBy("u").agg(F.min("v").alias("m")).select(
        F.col("u").alias("node"), F.least("m", "u").alias("component"))
