"""Approximate item neighbours by rater overlap: MinHash signatures and banded locality-sensitive hashing.

The similarity of two items is the Jaccard overlap of their rater sets, estimated as the share of equal positions in
their MinHash signatures. Candidate pairs come from LSH buckets (items agreeing on every position of a band), so
the work scales with the number of items rather than with the users' rating histories squared.

Items with identical signatures form one *twin group* that stands in for all of them. All members tie on every estimate,
so a member's best partners from a group are that group's smallest ids; each group contributes only its ``k + 1``
smallest ids, which is exact under the id tie-break. Every two groups of a bucket are compared, whatever its size; a
large bucket is cut into chunks whose pairs spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinder.operators.similarity import pairs_within_user
from cinder.session import materialise

# 64 hash functions, each its own band: two items become candidates when any one minimum agrees, which happens with
# probability 1 - (1 - J)^64 (96% at J = 0.05). Rater overlaps in sparse rating logs are small, so wider bands would
# miss most true neighbours.
BANDS = 64
ROWS_PER_BAND = 1


def signatures(ratings: DataFrame, num_hashes: int = BANDS * ROWS_PER_BAND) -> DataFrame:
    """(item_id, sig ARRAY<BIGINT>): per hash function, the smallest hashed rater id of the item.

    One aggregate with ``num_hashes`` minima; repeated ratings and NULL ratings do not change a rater set's minimum,
    but only rows with a rating count as raters.
    """
    raters = ratings.where(F.col("rating").isNotNull()).select("item_id", "user_id")
    mins = [F.min(F.xxhash64(F.col("user_id"), F.lit(seed))).alias(f"h{seed}") for seed in range(num_hashes)]
    agg = raters.groupBy("item_id").agg(*mins)
    return agg.select("item_id", F.array(*[f"h{seed}" for seed in range(num_hashes)]).alias("sig"))


def agreement(a: Column, b: Column) -> Column:
    """Share of equal positions of two signatures of the same length."""
    equal = F.zip_with(a, b, lambda x, y: F.when(x == y, 1).otherwise(0))
    return F.aggregate(equal, F.lit(0), lambda acc, v: acc + v) / F.size(a)


def candidate_groups(groups: DataFrame, bands: int = BANDS, rows: int = ROWS_PER_BAND) -> DataFrame:
    """(ga, gb, shared): all pairs of twin groups (ga < gb) that share LSH buckets, and how many they share.

    ``groups`` holds (gid, sig) with one row per distinct signature.
    """
    banded = groups.select("gid", "sig", F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("band"))
    key = F.xxhash64("band", F.slice("sig", F.col("band") * rows + 1, F.lit(rows)))
    # Groups of a bucket pair up like the items of a user do.
    members = materialise(banded.select(key.alias("user_id"), F.col("gid").alias("item_id")))
    pairs = pairs_within_user(members, {}, {}).select(F.col("item_a").alias("ga"), F.col("item_b").alias("gb"))
    return pairs.groupBy("ga", "gb").agg(F.count(F.lit(1)).alias("shared"))


def estimates(groups: DataFrame, bands: int = BANDS, rows: int = ROWS_PER_BAND) -> DataFrame:
    """(ga, gb, est): the candidates' :func:`agreement`.

    With one row per band, two groups share a bucket for each position that agrees, so no signature has to move.
    """
    pairs = candidate_groups(groups, bands, rows)
    if rows == 1:
        return pairs.select("ga", "gb", (F.col("shared") / bands).alias("est"))
    return (pairs.join(groups.select(F.col("gid").alias("ga"), F.col("sig").alias("sa")), "ga")
            .join(groups.select(F.col("gid").alias("gb"), F.col("sig").alias("sb")), "gb")
            .select("ga", "gb", agreement(F.col("sa"), F.col("sb")).alias("est")))


def approx_neighbours(ratings: DataFrame, k: int = 10, bands: int = BANDS,
                      rows: int = ROWS_PER_BAND) -> DataFrame:
    """(item_id, rank_no, other_item_id, est_jaccard): each item's k nearest items by estimated rater overlap.

    Ranked by estimate descending, then other item id ascending. Items with identical signatures (estimate 1.0)
    are each other's first neighbours.
    """
    sigs = signatures(ratings, bands * rows).withColumn("gid", F.xxhash64("sig"))
    sigs = materialise(sigs)
    groups = materialise(sigs.groupBy("gid").agg(F.first("sig").alias("sig")))
    by_id = Window.partitionBy("gid").orderBy("item_id")
    heads = (sigs.select("gid", "item_id", F.row_number().over(by_id).alias("_h"))
             .where(F.col("_h") <= k + 1).drop("_h"))
    # Both directions read the estimates, which are small beside the buckets behind them.
    scored = materialise(estimates(groups, bands, rows))
    both = scored.unionByName(scored.select(F.col("gb").alias("ga"), F.col("ga").alias("gb"), "est"))
    from_others = both.join(heads.select(F.col("gid").alias("gb"), F.col("item_id").alias("other")), "gb").select(
        F.col("ga").alias("gid"), "other", "est")
    twins = heads.select("gid", F.col("item_id").alias("other"), F.lit(1.0).alias("est"))
    order = [F.desc("est"), F.asc("other")]
    group_top = (from_others.unionByName(twins)
                 .withColumn("_r", F.row_number().over(Window.partitionBy("gid").orderBy(*order)))
                 .where(F.col("_r") <= k + 1).drop("_r"))
    per_item = sigs.select("gid", "item_id").join(group_top, "gid").where(F.col("other") != F.col("item_id"))
    ranked = per_item.withColumn("rank_no", F.row_number().over(
        Window.partitionBy("item_id").orderBy(*order)).cast("int")).where(F.col("rank_no") <= k)
    return ranked.select("item_id", "rank_no", F.col("other").alias("other_item_id"),
                         F.col("est").alias("est_jaccard"))
