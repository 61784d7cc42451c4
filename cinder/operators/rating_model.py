"""A learned rating model: overall mean, item and user effects, and latent factors of what these leave over.

Effects are damped means, so an item or user with few ratings stays close to the average. The rest is factorised by
alternating least squares; where ratings hold no such pattern, the penalty shrinks the factors to nothing. The model is
three tables, saved as one snapshot, and predicts any pair: what it hasn't seen adds nothing to the mean.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinder.operators.splits import global_ordinal
from cinder.session import materialise
from cinder.sources import publish

#: Ratings of average height that each item and each user is given on top of its own.
ITEM_DAMPING, USER_DAMPING = 2, 4


@dataclass
class RatingModel:
    mean: DataFrame    # (mean): one row
    items: DataFrame   # (item_id, effect, factors)
    users: DataFrame   # (user_id, effect, factors)

    def save(self, folder: str) -> str:
        """Publish the model as the next snapshot under ``folder``; returns the snapshot's path."""
        def write(staging: str) -> None:
            for name in ("mean", "items", "users"):
                getattr(self, name).write.parquet(f"{staging}/{name}")
        return publish.write_staged(self.mean.sparkSession, folder, write)

    @classmethod
    def load(cls, spark: SparkSession, snapshot: str) -> "RatingModel":
        return cls(*(spark.read.parquet(f"{snapshot}/{name}") for name in ("mean", "items", "users")))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` plus ``predicted``, a finite number for every user_id and item_id, known or not."""
        side = lambda t, key, p: t.select(key, F.col("effect").alias(f"_{p}"), F.col("factors").alias(f"_{p}f"))
        joined = pairs.join(side(self.items, "item_id", "i"), "item_id", "left").join(
            side(self.users, "user_id", "u"), "user_id", "left").join(F.broadcast(self.mean.select(F.col("mean").alias("_m"))))
        both = F.aggregate(F.zip_with("_if", "_uf", lambda x, y: (x * y).cast("double")), F.lit(0.0), lambda s, x: s + x)
        zero = F.lit(0.0)
        predicted = F.col("_m") + F.coalesce("_i", zero) + F.coalesce("_u", zero) + F.coalesce(both, zero)
        return joined.select(*pairs.columns, predicted.alias("predicted"))


def _effect(total: Column, n: Column, damping: float) -> Column:
    """A damped mean of what is left of ``n`` ratings that add up to ``total``."""
    return total / (n + damping)


def _factors(pairs: DataFrame, mean: float, items: DataFrame, rank: int, penalty: float, rounds: int,
             seed: int) -> tuple[DataFrame, DataFrame]:
    """``items`` plus latent ``factors``, and the users' effects and factors, each fitted to what those before leave over."""
    numbered = lambda t, key: global_ordinal(t, [key], out="number").withColumn("number", F.col("number").cast("int"))
    items = numbered(items, "item_id")
    # The pairs meet the items once, for the users' effects as well as for the factors.
    rated = materialise(pairs.select("user_id", "item_id", "total", "n").join(items, "item_id").select(
        "user_id", F.col("number").alias("i"), "n", (F.col("total") / F.col("n") - mean - F.col("effect")).alias("rest")))
    users = numbered(rated.groupBy("user_id").agg(
        _effect(F.sum(F.col("rest") * F.col("n")), F.sum("n"), USER_DAMPING).alias("effect")), "user_id")
    # Alternating least squares reads its input more than once.
    left = materialise(rated.select("user_id", "i", "rest").join(users, "user_id").select(
        F.col("number").alias("u"), "i", (F.col("rest") - F.col("effect")).cast("float").alias("rest")))
    found = ALS(rank=rank, regParam=penalty, maxIter=rounds, seed=seed, userCol="u", itemCol="i", ratingCol="rest").fit(left)
    with_factors = lambda t, key, f: t.join(f.select(F.col("id").alias("number"), F.col("features").alias("factors")),
                                            "number", "left").select(key, "effect", "factors")
    return with_factors(items, "item_id", found.itemFactors), with_factors(users, "user_id", found.userFactors)


def fit(ratings: DataFrame, rank: int = 8, penalty: float = 0.5, rounds: int = 5, seed: int = 1) -> RatingModel:
    """Learn from all rows of (user_id, item_id, rating) that have a finite rating.

    A user's ratings of one item are summed first, so repeats of a popular item cost one row each later on. Without any
    rating the model predicts 0. ``penalty`` is the least size of a pattern, in stars, that the factors take up.
    """
    spark = ratings.sparkSession
    finite = ratings.where(F.abs("rating") < float("inf"))
    mean = finite.agg(F.avg("rating")).first()[0]
    n = F.count(F.lit(1))
    first = finite.groupBy("item_id").agg(_effect(F.sum("rating") - n * (mean or 0.0), n, ITEM_DAMPING).alias("item_effect"))
    # Dealt out by item, the ratings are summed and meet their items' first effects without moving again.
    pairs = materialise(finite.repartition("item_id").groupBy("user_id", "item_id").agg(
        F.sum("rating").alias("total"), n.alias("n")).join(first, "item_id"))
    of_user, rest = Window.partitionBy("user_id"), F.col("total") - F.col("n") * (mean or 0.0)
    user_effect = _effect(F.sum(rest - F.col("n") * F.col("item_effect")).over(of_user), F.sum("n").over(of_user), USER_DAMPING)
    items = materialise(pairs.select("item_id", "n", (rest - F.col("n") * user_effect).alias("rest")).groupBy("item_id").agg(
        _effect(F.sum("rest"), F.sum("n"), ITEM_DAMPING).alias("effect")))
    if mean is None:
        none = F.lit(None).cast("array<float>").alias("factors")
        items, users = items.select("*", none), pairs.select("user_id", F.lit(0.0).alias("effect"), none)
    else:
        items, users = _factors(pairs, mean, items, rank, penalty, rounds, seed)
    return RatingModel(spark.createDataFrame([(mean or 0.0,)], "mean DOUBLE"), items, users)
