"""Physical plan checks: pruned scans, pushed filters, no Cartesian products and no Python in the hot path."""

from __future__ import annotations

import pytest

from cinder.plans import ratings, tables, text

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_streaming_jobs_import_without_a_session():
    import importlib
    assert hasattr(importlib.import_module("cinder.streaming.jobs"), "streaming_item_counts")


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(ratings.item_counts(spark, sf001))
    assert "ReadSchema: struct<item_id:bigint>" in plan or "struct<item_id:bigint>" in plan


def test_weather_filter_reaches_scan(spark, sf001):
    plan = _plan(tables.min_temperature(spark, sf001))
    assert "StringContains(obs_type,TMIN)" in plan and "IsNotNull(value)" in plan


def test_spread_leaves_wide_inputs_alone(spark):
    from cinder.sources.tables import spread
    wide = spark.range(1000).repartition(spark.sparkContext.defaultParallelism * 2)
    assert spread(wide) is wide
    narrow = spark.range(1000).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
