"""Counting and ranking over the rating log.

All counts are hash aggregates with a map-side partial step, so a hot item or user costs one partial row per map task
before the shuffle and never concentrates raw rows in one task. Top-k uses ``orderBy().limit()``, which Spark plans as a
per-partition top-k followed by one merge of k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinder.operators import lookup


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """(rating, n): rows per rating value compared as numbers; NULL ratings form one row; rating ascending, NULL first."""
    return (ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("rating").asc_nulls_first()))


def item_counts(ratings: DataFrame) -> DataFrame:
    """(item_id, n): rating rows per item, whatever the rating."""
    return ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))


def user_counts(ratings: DataFrame) -> DataFrame:
    """(user_id, n, n_items): rows per user and the number of distinct items they touched.

    The distinct count is planned as two aggregates (user, item) then user, so a heavy user is pre-aggregated
    map-side rather than collected into a set in one task.
    """
    per_pair = ratings.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("c"))
    return per_pair.groupBy("user_id").agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("n_items"))


def ranked(df: DataFrame, order: list, k: int, rank_col: str = "rank_no") -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order``, numbered 1..k in ``rank_col``.

    ``limit`` makes Spark keep a k-row heap per partition, so only k rows per partition reach the final merge.
    """
    top = df.orderBy(*order).limit(k)
    # The frame has at most k rows, so a global window over it is cheap.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_items(ratings: DataFrame, k: int = 10) -> DataFrame:
    """(rank_no, item_id, n): the k most-rated items; equal counts rank the smaller id first."""
    out = ranked(item_counts(ratings), [F.desc("n"), F.asc("item_id")], k)
    return out.select("rank_no", "item_id", "n")


def top_items_named(ratings: DataFrame, names: DataFrame, k: int = 10) -> DataFrame:
    """(rank_no, item_id, name, n): :func:`top_items` with titles; an untitled item shows its id."""
    top = top_items(ratings, k)
    return (lookup.attach_names(top, names, "item_id", small_side="left")
            .select("rank_no", "item_id", "name", "n").orderBy("rank_no"))


def item_popularity(ratings: DataFrame, names: DataFrame) -> DataFrame:
    """(item_id, name, n): every rated item with its title, least rated first, then by id."""
    counted = item_counts(ratings)
    return (lookup.attach_names(counted, names, "item_id")
            .select("item_id", "name", "n").orderBy("n", "item_id"))


def item_average_rating(ratings: DataFrame) -> DataFrame:
    """(item_id, n_rows, n_rated, avg_rating): all rows, rows with a rating, and the mean of those ratings."""
    return ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_rated"),
        F.avg("rating").alias("avg_rating"),
    )


def rated_items_without_title(ratings: DataFrame, names: DataFrame) -> DataFrame:
    """(item_id, n): rated items that no usable catalog line names, with their rating row counts."""
    counted = item_counts(ratings)
    return counted.join(names.select("item_id"), "item_id", "left_anti")


def genre_trends(ratings: DataFrame, item_genres: DataFrame) -> DataFrame:
    """(year, genre, n_ratings, avg_rating) per UTC calendar year; a rating counts in each genre of its item.

    Ratings are summed per item and year before they meet the genres, so a much-rated item joins as a few rows.
    """
    year = F.year(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("ts") / 86400).cast("int")))
    sums = ratings.where(F.col("rating").isNotNull()).groupBy("item_id", year.alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    return sums.join(item_genres, "item_id").groupBy("year", "genre").agg(
        F.sum("n").alias("n_ratings"), (F.sum("total") / F.sum("n")).alias("avg_rating"))
