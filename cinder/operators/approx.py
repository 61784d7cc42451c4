"""Bounded-memory estimates: distinct raters, station medians and frequent words.

Each estimate is an aggregate whose per-group state has a fixed size independent of the group's row count, so a hot
item or station costs the same memory as any other and still merges map-side before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinder.functions import tenths_c_to_f, words

# HyperLogLog with 2^14 registers: relative standard error about 0.8%; small sets stay in exact list mode.
HLL_LG_K = 14

# Rank accuracy of the quantile summary: rank error at most m / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def approx_distinct_raters(ratings: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """(item_id, raters_est): distinct users per item from a HyperLogLog sketch of user ids."""
    sketch = F.hll_sketch_agg("user_id", lg_k)
    return ratings.groupBy("item_id").agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("raters_est"))


def approx_station_median(weather: DataFrame, kind: str = "TMIN", accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(station_id, median_temp_f): a station's median reading in °F from a Greenwald-Khanna summary."""
    kept = weather.where(F.col("obs_type").contains(kind) & F.col("value").isNotNull())
    temps = kept.select("station_id", tenths_c_to_f("value").alias("temp_f"))
    return temps.groupBy("station_id").agg(
        F.percentile_approx("temp_f", 0.5, accuracy).alias("median_temp_f"))


def approx_top_words(lines: DataFrame, error: float = 0.001, text_col: str = "value") -> DataFrame:
    """(word, n_est) for the frequent words, with N the number of word occurrences and e = ``error``.

    One frequent-items sketch per task, merged by Spark, holds enough counters that true <= n_est <= true + eN. Words
    with n_est > 2eN are reported: every word above 2eN and none below eN. There are fewer than 1/e of them.
    """
    occurrences = lines.select(F.explode(words(text_col)).alias("word"))
    # A sketch is off by at most 3.5 N over its size.
    top = f"approx_top_k(word, {math.ceil(1 / error)}, {math.ceil(3.5 / error)})"
    found = occurrences.agg(F.count(F.lit(1)).alias("n"), F.expr(top).alias("top"))
    return found.select("n", F.inline("top")).where(F.col("count") > 2 * error * F.col("n")).select(
        F.col("item").alias("word"), F.col("count").alias("n_est"))
