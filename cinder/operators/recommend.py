"""Item-based neighbourhood recommendations and their offline evaluation.

A user's predicted rating of item j starts from j's mean rating b_j and adds the similarity-weighted mean of how the
user deviated from the means of j's nearest neighbours: ``b_j + sum(s_ij * (r_ui - b_i)) / sum(|s_ij|)`` over the
neighbours i of j that the user rated. Neighbours are each item's top ``k`` partners by cosine score among pairs
with at least ``min_pairs`` co-rated pairs, so a single shared rater cannot make two items look identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinder.operators import similarity as sim
from cinder.session import materialise

#: Candidates, counted once per rated item that points to them, that one task ranks.
CANDIDATES_PER_TASK = 1 << 21


def neighbours(ratings: DataFrame, k: int = 20, min_pairs: int = 3) -> DataFrame:
    """(item_id, neighbour_id, score): each item's k best-scoring partners with enough support, checkpointed.

    The table has at most k rows per item. It is materialised so that Spark knows its size before joining it.
    """
    sims = sim.item_similarities(ratings).where(F.col("num_pairs") >= min_pairs)
    sides = sim.both_directions(sims)
    w = Window.partitionBy("item_id").orderBy(F.desc("score"), F.desc("num_pairs"), F.asc("other_item_id"))
    top = sides.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    table = top.select("item_id", F.col("other_item_id").alias("neighbour_id"), "score")
    return materialise(table)


def user_item_means(ratings: DataFrame) -> DataFrame:
    """(user_id, item_id, r): a user's mean rating of an item over rated rows."""
    return sim.rated(ratings).groupBy("user_id", "item_id").agg(F.avg("rating").alias("r"))


def item_means(ratings: DataFrame) -> DataFrame:
    """(item_id, b): each item's mean rating over rated rows."""
    return sim.rated(ratings).groupBy("item_id").agg(F.avg("rating").alias("b"))


def recommend(ratings: DataFrame, n: int = 10, k: int = 20, min_pairs: int = 3) -> DataFrame:
    """(user_id, rank_no, item_id, predicted, support): each user's n best unrated items.

    Candidates are the neighbours of the user's rated items; support is how many rated items point to a candidate.
    Ranked by predicted rating, then support, both descending, then item id.
    """
    means = item_means(ratings)
    nbrs = neighbours(ratings, k, min_pairs).join(means.withColumnRenamed("item_id", "neighbour_id"), "neighbour_id")
    lists = nbrs.groupBy("item_id").agg(F.collect_list(F.struct(F.col("neighbour_id").alias("cand"), "score", "b")).alias("near"))
    history = user_item_means(ratings).join(means, "item_id").join(lists, "item_id", "left")
    # Rows move to their users with their item's list still in one piece; all later steps work there.
    rated = F.struct(F.col("item_id").alias("cand"), F.lit(None).cast("double").alias("score"), F.col("b"))
    dealt = history.select("user_id", "item_id", (F.col("r") - F.col("b")).alias("dev"), "b", "near").repartition(
        ratings.count() * (k + 1) // CANDIDATES_PER_TASK + 1, "user_id")
    reach = dealt.select("user_id", "dev", F.explode(F.concat(F.array(rated), F.coalesce("near", F.array()))).alias("c")).select(
        "user_id", "dev", "c.*")
    score = F.col("score")
    # The user's own items come without a score.
    deviations = reach.groupBy("user_id", "cand").agg(
        F.try_divide(F.sum(score * F.col("dev")), F.sum(F.abs(score))).alias("dev"),
        F.count(score).alias("support"), F.count(F.lit(1)).alias("rows"), F.first("b").alias("b"))
    unrated = deviations.where(F.col("support") == F.col("rows")).select(
        "user_id", "cand", (F.col("b") + F.coalesce(F.col("dev"), F.lit(0.0))).alias("predicted"), "support")
    w = Window.partitionBy("user_id").orderBy(F.desc("predicted"), F.desc("support"), F.asc("cand"))
    ranked = unrated.withColumn("rank_no", F.row_number().over(w).cast("int")).where(F.col("rank_no") <= n)
    return ranked.select("user_id", "rank_no", F.col("cand").alias("item_id"), "predicted", "support")


def knn_holdout_rmse(split: DataFrame, k: int = 20, min_pairs: int = 3) -> DataFrame:
    """Score neighbourhood predictions of the held-out ('test') ratings, trained on the 'base' rows only.

    Returns one row: n_test, n_knn (test rows with at least one rated neighbour), rmse of the kNN prediction (the
    item's base mean, or the global base mean for an unseen item, plus the neighbours' deviation), and
    rmse_item_mean of the mean alone.
    """
    base = split.where(F.col("split") == "base").drop("split")
    test = sim.rated(split.where(F.col("split") == "test")).select("user_id", "item_id", "rating")
    means = item_means(base)
    history = user_item_means(base).join(means, "item_id")
    nbrs = neighbours(base, k, min_pairs)
    # A prediction depends only on (user, item), so each distinct test pair is predicted once.
    wanted = test.select("user_id", "item_id").distinct()
    reach = (wanted.join(nbrs, "item_id")
             .join(history.select("user_id", F.col("item_id").alias("neighbour_id"),
                                  (F.col("r") - F.col("b")).alias("dev")), ["user_id", "neighbour_id"]))
    knn = reach.groupBy("user_id", "item_id").agg(
        F.try_divide(F.sum(F.col("score") * F.col("dev")), F.sum(F.abs("score"))).alias("dev"))
    global_mean = sim.rated(base).agg(F.avg("rating")).first()[0]
    fallback = F.coalesce(F.col("b"), F.lit(global_mean))
    scored = (test.join(knn, ["user_id", "item_id"], "left").join(means, "item_id", "left")
              .select("rating", F.col("dev").alias("knn"), fallback.alias("fallback")))
    pred = F.col("fallback") + F.coalesce(F.col("knn"), F.lit(0.0))
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count("knn").alias("n_knn"),
        F.sqrt(F.avg((F.col("rating") - pred) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("rating") - F.col("fallback")) ** 2)).alias("rmse_item_mean"),
    )
