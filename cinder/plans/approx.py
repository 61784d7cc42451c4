"""Approximate jobs: distinct raters per item, station medians and frequent words, each in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinder.operators import approx as ops
from cinder.sources.tables import read_table, spread


def approx_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct raters per item (within 5%, and within 1 for small items)."""
    return ops.approx_distinct_raters(read_table(spark, tables_dir, "ratings"))


def approx_station_median_tmin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median minimum temperature per station, a real reading within 1% of the median rank."""
    return ops.approx_station_median(read_table(spark, tables_dir, "weather"), "TMIN")


def approx_top_words(spark: SparkSession, tables_dir: str, error: float = 0.001) -> DataFrame:
    """Frequent words of the book with overestimated counts, at most error * N too high."""
    return ops.approx_top_words(spread(read_table(spark, tables_dir, "book_lines")), error)
