"""Each user's current rating of each item, by event time, kept as an upsertable keyed table.

A pair's current row is the one with the largest ``ts``, the largest ``seq`` breaking ties, so a late event (small ts,
large seq) never replaces a newer rating. ``n_versions`` counts distinct ``seq`` values. Both are decided by
associative aggregates (``max`` of a (ts, seq, rating) struct and a sum of counts), so merging batches in any split
or order gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["user_id", "item_id"]
COLUMNS = ["user_id", "item_id", "rating", "ts", "seq", "n_versions"]


def versions(rows: DataFrame) -> DataFrame:
    """Rating rows that can be versions: non-NULL ratings, one row per log position."""
    return rows.where(F.col("rating").isNotNull()).dropDuplicates(["seq"])


def latest_of(rows: DataFrame) -> DataFrame:
    """(user_id, item_id, rating, ts, seq, n_versions) over version rows (one per seq)."""
    return _collapse(rows.select(*KEY, F.struct("ts", "seq", "rating").alias("_v"),
                                 F.lit(1).cast("bigint").alias("n_versions")))


def merge(table: DataFrame, delta: DataFrame) -> DataFrame:
    """Upsert ``delta`` into ``table`` (both in :data:`COLUMNS` form, covering disjoint seq values)."""
    return combine(table.unionByName(delta))


def combine(rows: DataFrame) -> DataFrame:
    """Merge any number of :data:`COLUMNS`-form tables over disjoint seq values, stacked in ``rows``."""
    return _collapse(rows.select(*KEY, F.struct("ts", "seq", "rating").alias("_v"), "n_versions"))


def _collapse(rows: DataFrame) -> DataFrame:
    agg = rows.groupBy(*KEY).agg(F.max("_v").alias("_v"), F.sum("n_versions").cast("bigint").alias("n_versions"))
    return agg.select(*KEY, "_v.rating", "_v.ts", "_v.seq", "n_versions")
