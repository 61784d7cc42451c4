"""Train/test splits of the rating log in log order, and a per-item mean baseline scored on them.

Positions are exact 1-based ordinals by ``seq``. A window without ``partitionBy`` would pull every row into one task,
so :func:`global_ordinal` range-partitions by the order key, numbers rows inside each sorted partition, and adds the
row counts of all earlier partitions; the only thing gathered is one count per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinder.session import materialise

_LOCAL_BITS = 33
TIEBREAK = "_tiebreak"


def with_tiebreak(df: DataFrame) -> DataFrame:
    """Add a unique id so that rows equal in the order key (exact copies) still have a total order.

    Range partitioning on (key, id) also lets a group of copies that is a large share of the table spread over many
    partitions instead of landing in one.
    """
    return df.withColumn(TIEBREAK, F.monotonically_increasing_id())


def global_ordinal(df: DataFrame, order_cols: list[str], out: str = "pos",
                   num_partitions: int | None = None) -> DataFrame:
    """``df`` plus ``out`` = 1..n by ``order_cols`` (a total order; add :func:`with_tiebreak` first if needed).

    The numbered frame is checkpointed to the session's shared work folder so that the partition numbering, the
    per-partition counts and the final positions all come from one materialised result.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order_cols).sortWithinPartitions(*order_cols)
    # monotonically_increasing_id holds the partition index in its upper bits and the row's index inside the
    # (sorted) partition in its lower 33 bits.
    mid = ranged.select("*", F.monotonically_increasing_id().alias("_mid"))
    numbered = mid.select("*", F.shiftright("_mid", _LOCAL_BITS).alias("_part"),
                          F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_local")).drop("_mid")
    numbered = materialise(numbered)
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a single small window is fine here.
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    joined = numbered.join(F.broadcast(offsets), "_part")
    return joined.withColumn(out, F.col("_offset") + F.col("_local") + 1).drop("_part", "_local", "_offset")


def assign_folds(ratings: DataFrame, k: int = 5) -> DataFrame:
    """Input columns plus ``fold`` = floor((p - 1) * k / n) + 1 for the row at position p by seq."""
    numbered = global_ordinal(with_tiebreak(ratings), ["seq", TIEBREAK])
    n = numbered.agg(F.max("pos")).first()[0] or 0
    fold = (F.expr(f"((pos - 1) * {int(k)}) div {max(int(n), 1)}") + 1).cast("int")
    return numbered.select(*ratings.columns, fold.alias("fold"))


def kfold_sets(ratings: DataFrame, k: int = 5, order: list[str] | None = None) -> DataFrame:
    """(set_no, split, input columns): each row k times, 'test' in the set of its own fold, else 'base'.

    With an ``order``, the rows of each set come in the order of these columns; they are sorted before they are repeated.
    """
    folded = assign_folds(ratings, k)
    if order:
        folded = folded.orderBy(*order)
    sets = folded.select("*", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("set_no"))
    split = F.when(F.col("set_no") == F.col("fold"), F.lit("test")).otherwise(F.lit("base"))
    return sets.select(F.col("set_no").cast("int").alias("set_no"), split.alias("split"), *ratings.columns)


def holdout_split(ratings: DataFrame, start: int, stop: int, max_test: int = 0) -> DataFrame:
    """Input columns plus ``split``: a user's start-th to stop-th rows by seq are test, up to ``max_test`` overall.

    Candidates are numbered in seq order; those numbered above ``max_test`` stay in base (no cap if max_test <= 0).
    """
    return holdout_splits(ratings, [(start, stop)], max_test)[0]


def holdout_splits(ratings: DataFrame, ranges: list[tuple[int, int]], max_test: int = 0) -> list[DataFrame]:
    """One :func:`holdout_split` for each (start, stop); the rows are placed within their users once for all."""
    by_seq = Window.partitionBy("user_id").orderBy("seq", TIEBREAK)
    placed = materialise(with_tiebreak(ratings).withColumn("_upos", F.row_number().over(by_seq)))
    found = []
    for start, stop in ranges:
        is_test = F.col("_upos").between(start, stop)
        if max_test and max_test > 0:
            numbered = global_ordinal(placed.where(is_test).select("seq", TIEBREAK), ["seq", TIEBREAK])
            last = numbered.where(F.col("pos") == max_test).select(F.struct("seq", TIEBREAK).alias("at"))
            # One row at most; without it, there are fewer candidates than the cap.
            for row in last.collect():
                at = F.struct(F.lit(row["at"]["seq"]).cast(ratings.schema["seq"].dataType).alias("seq"),
                              F.lit(row["at"][TIEBREAK]).cast("bigint").alias(TIEBREAK))
                is_test = is_test & (F.struct("seq", TIEBREAK) <= at)
        found.append(placed.select(*ratings.columns, F.when(is_test, "test").otherwise("base").alias("split")))
    return found


def fold_item_mean_rmse(folded: DataFrame, k: int = 5) -> DataFrame:
    """(fold, n_test, rmse) of predicting each test rating by its item's mean over the other folds.

    An item without training ratings is predicted by the mean of all training ratings. Training statistics of fold s
    are the totals minus fold s's own share, so no fold is materialised k times. An item's ratings in a fold share one
    prediction p, so their squared errors add up to ``q - 2 p s + n p^2`` from their count, sum and sum of squares, and
    no rating row is joined. Without any training rating the rmse is NULL.
    """
    rated = folded.where(F.col("rating").isNotNull())
    per_item_fold = rated.groupBy("item_id", "fold").agg(F.sum("rating").alias("s_f"), F.count(F.lit(1)).alias("c_f"),
                                                         F.sum(F.col("rating") * F.col("rating")).alias("q_f"))
    per_item = per_item_fold.groupBy("item_id").agg(F.sum("s_f").alias("s_i"), F.sum("c_f").alias("c_i"))
    per_fold = rated.groupBy("fold").agg(F.sum("rating").alias("s_fold"), F.count(F.lit(1)).alias("c_fold"))
    # per_fold has one row per fold, so a window over all of it is small.
    everything = Window.partitionBy()
    global_train = per_fold.select(
        "fold", F.try_divide(F.sum("s_fold").over(everything) - F.col("s_fold"),
                             F.sum("c_fold").over(everything) - F.col("c_fold")).alias("g_mean"))
    train = per_item_fold.join(per_item, "item_id").select(
        "fold", "s_f", "c_f", "q_f", (F.col("s_i") - F.col("s_f")).alias("s_t"), (F.col("c_i") - F.col("c_f")).alias("c_t"))
    test = train.join(F.broadcast(global_train), "fold")
    pred = F.when(F.col("c_t") > 0, F.col("s_t") / F.col("c_t")).otherwise(F.col("g_mean"))
    err = F.greatest(F.col("q_f") - 2 * pred * F.col("s_f") + F.col("c_f") * pred * pred, pred * 0)
    return (test.groupBy("fold").agg(F.sum("c_f").alias("n_test"),
                                     F.sqrt(F.sum(err) / F.sum("c_f")).alias("rmse"))
            .select(F.col("fold").cast("int").alias("fold"), "n_test", "rmse").orderBy("fold"))
