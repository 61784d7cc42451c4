"""Document fingerprints by consistent weighted sampling.

A document is a bag of words, each weighing as often as it occurs. Every occurrence of a word, numbered from 1, draws a
hash per hash function that depends on the word and the number alone; the least one is the sample. Weights are whole
numbers, so two documents draw the same sample with a probability equal to the generalised Jaccard similarity of their
bags, the sum of lesser weights over the sum of greater ones. A fingerprint lists the least hash per hash function: the
share of equal places estimates the similarity, with a standard error of at most 1 / (2 sqrt(places)).

All steps are built-in expressions over rows of words. A text's words stay in its own partition.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinder.llm.common import materialise, read, words

#: Hash functions, and so places in a fingerprint.
SAMPLES = 64


def fingerprints(texts: DataFrame, keys: list[str], text_col: str = "text", samples: int = SAMPLES) -> DataFrame:
    """(keys..., ranks): the fingerprint of each text, an array of ``samples`` numbers.

    ``keys`` name each row. Texts without words, NULL ones too, have no row. If ``texts`` is partitioned by one of the
    keys, nothing is shuffled.
    """
    counted = (texts.select(*keys, F.explode(words(F.col(text_col))).alias("w"))
               .select(*keys, F.xxhash64("w").alias("w")).groupBy(*keys, "w").agg(F.count(F.lit(1)).alias("n")))
    numbers = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n")))
    each = counted.select(*keys, "w", numbers.alias("k")).select(*keys, F.xxhash64("w", "k").alias("w"))
    least = each.groupBy(*keys).agg(*[F.min(F.xxhash64("w", F.lit(i))).alias(f"r{i}") for i in range(samples)])
    return least.select(*keys, F.array(*[f"r{i}" for i in range(samples)]).alias("ranks"))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal places of two fingerprints; 1 for two texts without words, 0 if only one has none."""
    equal = F.size(F.filter(F.arrays_zip(a.alias("a"), b.alias("b")), lambda x: x["a"] == x["b"])) / F.size(a)
    return F.when(a.isNull() & b.isNull(), 1.0).when(a.isNull() | b.isNull(), 0.0).otherwise(equal)


def readable(ranks: Column) -> Column:
    """A fingerprint as hexadecimal text, 16 digits per place; empty for texts without words."""
    digits = F.transform(ranks, lambda x: F.lpad(F.hex(F.xxhash64(x)), 16, "0"))
    return F.coalesce(F.array_join(digits, ""), F.lit(""))


def _part(bounds: list[int]) -> Column:
    """The number of ascending bounds below the id, found in two steps so that many bounds stay cheap."""
    if not bounds:
        return F.lit(0)
    step = math.isqrt(len(bounds)) + 1
    array = lambda numbers: F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<bigint>")
    below = lambda numbers: F.size(F.filter(numbers, lambda x: x < F.col("id")))
    start = F.greatest(below(array(bounds[::step])) - 1, F.lit(0)) * step
    return start + below(F.slice(array(bounds), start + 1, F.lit(step)))


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(part, place, id, text, next, next_part, next_place): each text and the one that follows it by id.

    The first follows the last. NULL texts count as empty; rows with equal ids follow in the order of their texts.
    Ranges of ids form parts of about equal size, numbered in order, and rows have places from 1 in them. A window
    looks ahead within a part; the last row of each gets the head of the next part.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Many small parts, dealt out by number: a text's words take far more memory than the text.
    parts = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit(i / parts) for i in range(1, parts)])
    found = source.agg(F.percentile_approx("id", shares, F.lit(10 * parts))).first()[0]
    placed = source.withColumn("part", _part(sorted(set(found or []))))
    order = Window.partitionBy("part").orderBy("id", "text")
    ahead = placed.repartition(parts, "part").select("part", F.row_number().over(order).alias("place"), "id", "text",
                          F.lead("text").over(order).alias("_next"))
    # One row per part from here on, so a broadcast and a window over all of them stay small.
    first = placed.groupBy("part").agg(F.min("id").alias("id"))
    heads = placed.join(F.broadcast(first), ["part", "id"]).groupBy("part").agg(F.min("text").alias("head"))
    by_part, every = Window.orderBy("part"), Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    after = heads.select(F.col("part").alias("_p"), *[
        F.coalesce(F.lead(c).over(by_part), F.first(c).over(every)).alias(name)
        for c, name in (("part", "_after_part"), ("head", "_after"))])
    last = F.col("_next").isNull()
    return ahead.join(after, (F.col("part") == F.col("_p")) & last, "left").select(
        "part", "place", "id", "text", F.coalesce("_next", "_after").alias("next"),
        F.coalesce("_after_part", "part").alias("next_part"),
        F.when(last, 1).otherwise(F.col("place") + 1).alias("next_place"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, of an edited copy of each, and their likeness.

    In the copy the last quarter of the characters gives way to as many from the start of the next document.
    """
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.left("text", F.length("text") - quarter), F.left("next", quarter))
    both = with_next(read(spark, tables_dir, "documents")).withColumn("edited", edited)
    key = ["part", "place"]
    versions = both.select(*key, F.explode(F.array(
        F.struct(F.lit(0).alias("version"), F.col("text").alias("text")),
        F.struct(F.lit(1).alias("version"), F.col("edited").alias("text")))).alias("v")).select(*key, "v.*")
    prints = materialise(fingerprints(versions, [*key, "version"]))
    named = lambda version, name, as_key=("part", "place"): prints.where(F.col("version") == version).select(
        *[F.col(k).alias(a) for k, a in zip(key, as_key)], F.col("ranks").alias(name))
    facts = both.select(*key, "id", "next_part", "next_place", F.length("text").cast("bigint").alias("n_chars"),
                        F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"))
    return (facts.join(named(0, "own"), key, "left").join(named(1, "changed"), key, "left")
            .join(named(0, "following", ("next_part", "next_place")), ["next_part", "next_place"], "left")
            .select(F.col("id").alias("doc_id"), "n_chars", "edited_sha256", readable(F.col("own")).alias("fingerprint"),
                    readable(F.col("changed")).alias("edited_fingerprint"),
                    likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                    likeness(F.col("own"), F.col("following")).alias("near_next")))
