"""Name lookups: attach a title to an id, falling back to the id itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_names(df: DataFrame, names: DataFrame, key: str, small_side: str | None = None) -> DataFrame:
    """Left-join ``names`` (key, name) to ``df`` on ``key``; a missing name becomes the key written in decimal.

    Both sides can grow with the data, so the join is left to the planner (AQE turns it into a broadcast join at run
    time when a side is measured to be small). ``small_side='left'`` marks ``df`` as a bounded frame (a top-k result):
    the names are then semi-joined to it first, so only the matching names are shuffled.
    """
    named = names.select(key, "name")
    if small_side == "left":
        named = named.join(F.broadcast(df.select(key)), key, "left_semi")
    joined = df.join(named, key, "left")
    return joined.withColumn("name", F.coalesce(F.col("name"), F.col(key).cast("string")))
