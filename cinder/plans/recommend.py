"""Recommender jobs: next items for every user, and an offline score of neighbourhood predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.operators import recommend as ops
from cinder.operators import rating_model, splits
from cinder.plans.ratings import ratings_table
from cinder.session import output_dir


def user_recommendations(spark: SparkSession, tables_dir: str, n: int = 10, k: int = 20,
                         min_pairs: int = 3) -> DataFrame:
    """Each user's n best unrated items, predicted from their ratings of similar items."""
    return ops.recommend(ratings_table(spark, tables_dir), n, k, min_pairs)


def holdout_item_knn_rmse(spark: SparkSession, tables_dir: str, k: int = 20, min_pairs: int = 3) -> DataFrame:
    """RMSE of neighbourhood predictions on each user's first ten ratings, trained on the rest; every one of them is scored."""
    split = splits.holdout_split(ratings_table(spark, tables_dir), 1, 10)
    return ops.knn_holdout_rmse(split, k, min_pairs)


def approx_similar_items(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each item's k nearest items by estimated rater overlap (MinHash LSH), without scoring every co-rated pair."""
    from cinder.operators import minhash
    return minhash.approx_neighbours(ratings_table(spark, tables_dir), k)


def train_rating_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Predictions for each user's 11th to 20th ratings, from a saved model that learned from all their other ratings."""
    ratings = ratings_table(spark, tables_dir).select("user_id", "item_id", "rating", "seq")
    split = splits.holdout_split(ratings, 11, 20).where(F.col("rating").isNotNull())
    learned = rating_model.fit(split.where(F.col("split") == "base"))
    snapshot = learned.save(model_dir or output_dir(spark, "rating_model", tables_dir))
    held_out = split.where(F.col("split") == "test").select("user_id", "item_id", "rating", "seq")
    return rating_model.RatingModel.load(spark, snapshot).predict(held_out)
