"""Cross-validation folds, per-user holdouts, their files, and the per-item mean baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.operators import splits as ops
from cinder.plans.ratings import ratings_table
from cinder.session import output_dir
from cinder.sources import publish

FILE_COLS = ["user_id", "item_id", "rating", "ts"]
FILE_ORDER = ["user_id", "item_id"]
FILE_SCHEMA = "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT"
FILE_OPTIONS = {"sep": "\t", "header": "false", "nullValue": "", "emptyValue": ""}
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"

_POSITIONED = "SELECT *, row_number() OVER (ORDER BY seq) AS p, count(*) OVER () AS n FROM ratings"

ASSIGN_FOLDS_SQL = f"""
    SELECT user_id, item_id, rating, ts, seq, CAST((p - 1) * 5 // n + 1 AS INTEGER) AS fold FROM ({_POSITIONED})
"""

KFOLD_SETS_SQL = f"""
    SELECT CAST(s.set_no AS INTEGER) AS set_no, CASE WHEN s.set_no = f.fold THEN 'test' ELSE 'base' END AS split,
           user_id, item_id, rating, ts, seq
    FROM ({ASSIGN_FOLDS_SQL}) f, (SELECT range AS set_no FROM range(1, 6)) s
"""

WRITE_FOLD_FILES_SQL = f"SELECT set_no, split, user_id, item_id, rating, ts FROM ({KFOLD_SETS_SQL})"


def _holdout_sql(start: int, stop: int, max_test: int) -> str:
    return f"""
    WITH u AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS upos FROM ratings),
    c AS (SELECT *, row_number() OVER (ORDER BY seq) AS cpos FROM u WHERE upos BETWEEN {start} AND {stop})
    SELECT user_id, item_id, rating, ts, seq, CASE WHEN cpos <= {max_test} THEN 'test' ELSE 'base' END AS split FROM c
    UNION ALL
    SELECT user_id, item_id, rating, ts, seq, 'base' FROM u WHERE upos NOT BETWEEN {start} AND {stop}
"""


HOLDOUT_SPLIT_SQL = _holdout_sql(1, 10, 100000)

WRITE_HOLDOUT_SETS_SQL = f"""
    SELECT 'a' AS set_name, split, user_id, item_id, rating, ts FROM ({_holdout_sql(1, 10, 100000)})
    UNION ALL
    SELECT 'b' AS set_name, split, user_id, item_id, rating, ts FROM ({_holdout_sql(11, 20, 100000)})
"""

FOLD_ITEM_MEAN_RMSE_SQL = f"""
    WITH f AS (SELECT * FROM ({ASSIGN_FOLDS_SQL}) WHERE rating IS NOT NULL),
    s AS (SELECT range AS fold FROM range(1, 6)),
    tr AS (SELECT s.fold, f.item_id, avg(f.rating) AS m FROM s JOIN f ON f.fold <> s.fold GROUP BY s.fold, f.item_id),
    g AS (SELECT s.fold, avg(f.rating) AS gm FROM s JOIN f ON f.fold <> s.fold GROUP BY s.fold)
    SELECT CAST(t.fold AS INTEGER) AS fold, count(*) AS n_test,
           sqrt(avg((t.rating - coalesce(tr.m, g.gm)) * (t.rating - coalesce(tr.m, g.gm)))) AS rmse
    FROM f t LEFT JOIN tr ON tr.fold = t.fold AND tr.item_id = t.item_id JOIN g ON g.fold = t.fold
    GROUP BY t.fold ORDER BY fold
"""


def assign_folds(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Every rating row with its contiguous fold in log order."""
    return ops.assign_folds(ratings_table(spark, tables_dir), k)


def kfold_sets(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k training/test sets of a k-fold cross-validation."""
    return ops.kfold_sets(ratings_table(spark, tables_dir), k)


def holdout_split(spark: SparkSession, tables_dir: str, start: int = 1, stop: int = 10,
                  max_test: int = 100000) -> DataFrame:
    """Per-user holdout of each user's start-th to stop-th ratings, capped overall."""
    return ops.holdout_split(ratings_table(spark, tables_dir), start, stop, max_test)


def write_split_files(sets: DataFrame, out_dir: str, set_col: str, n_sets: int) -> DataFrame:
    """Write one tab-separated file set per (set, split), its lines in the order of ``sets``; return them read back.

    A task keeps a file open for each of the ``n_sets`` sets and its splits, so the rows needn't be sorted by set.
    """
    spark = sets.sparkSession
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in FILE_COLS]
    lines = sets.select(set_col, "split", F.concat_ws("\t", *fields).alias("value"))
    before = spark.conf.get(OPEN_FILES_CONF)
    spark.conf.set(OPEN_FILES_CONF, str(2 * n_sets + 1))
    try:
        snapshot = publish.publish(lines, out_dir, fmt="text", partition_by=[set_col, "split"])
    finally:
        spark.conf.set(OPEN_FILES_CONF, before)
    back = spark.read.schema(FILE_SCHEMA).options(**FILE_OPTIONS).csv(snapshot)
    return back.select(set_col, "split", *FILE_COLS)


def write_fold_files(spark: SparkSession, tables_dir: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """Write the k base and test files of the cross-validation; returns one row per written line."""
    out_dir = out_dir or output_dir(spark, "fold_files", tables_dir)
    written = write_split_files(ops.kfold_sets(ratings_table(spark, tables_dir), k, FILE_ORDER), out_dir, "set_no", k)
    return written.withColumn("set_no", F.col("set_no").cast("int"))


def write_holdout_sets(spark: SparkSession, tables_dir: str, max_test: int = 100000,
                       out_dir: str | None = None) -> DataFrame:
    """Write holdout sets 'a' (ratings 1-10 of each user) and 'b' (11-20) as base and test files."""
    out_dir = out_dir or output_dir(spark, "holdout_files", tables_dir)
    ratings = ratings_table(spark, tables_dir)
    a, b = ops.holdout_splits(ratings, [(1, 10), (11, 20)], max_test)
    sets = a.withColumn("set_name", F.lit("a")).unionByName(b.withColumn("set_name", F.lit("b")))
    return write_split_files(sets.orderBy(*FILE_ORDER), out_dir, "set_name", 2)


def fold_item_mean_rmse(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per fold, the RMSE of a per-item mean predictor trained on the other folds."""
    return ops.fold_item_mean_rmse(ops.assign_folds(ratings_table(spark, tables_dir), k), k)
