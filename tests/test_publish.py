"""Atomic, versioned outputs: an interrupted write stays invisible and a rerun replaces what readers see."""

from __future__ import annotations

import os

from cinder.sources import publish


def test_snapshots_replace_and_ignore_partial_writes(spark, tmp_path):
    table = str(tmp_path / "table")
    publish.publish(spark.createDataFrame([(1,)], "x int"), table)
    # What a stopped run leaves behind: a staging folder with a partial file and no commit marker.
    os.makedirs(os.path.join(table, "_staging-stopped"))
    with open(os.path.join(table, "_staging-stopped", "part-0.parquet"), "wb") as out:
        out.write(b"partial")
    assert publish.versions(spark, table) == [1]
    assert [r.x for r in publish.read_current(spark, table).collect()] == [1]
    publish.publish(spark.createDataFrame([(2,), (3,)], "x int"), table)
    assert publish.versions(spark, table) == [1, 2]
    assert sorted(r.x for r in publish.read_current(spark, table).collect()) == [2, 3]


def test_atomic_step_runs_once(spark, tmp_path):
    target = str(tmp_path / "step")
    calls = []

    def write(staging):
        calls.append(staging)
        spark.createDataFrame([(1,)], "x int").write.parquet(staging)

    assert publish.write_atomic(spark, target, write)
    assert not publish.write_atomic(spark, target, write)
    assert len(calls) == 1 and spark.read.parquet(target).count() == 1
