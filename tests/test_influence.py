"""Node influence against a dense solution of its equations."""

from __future__ import annotations

import os
import re
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinder.operators import influence
from cinder.plans import graph as jobs
from cinder.sources.rounds import RoundStore


def _solved(edges, nodes, damping=0.85):
    ids = sorted({n for e in edges for n in e[:2]} | set(nodes))
    place = {n: i for i, n in enumerate(ids)}
    follow = np.zeros((len(ids), len(ids)))
    for src, dst, n in edges:
        follow[place[dst], place[src]] += n
    out = follow.sum(axis=0)
    follow = np.where(out > 0, follow / np.maximum(out, 1), 1 / len(ids))
    found = np.linalg.solve(np.eye(len(ids)) - damping * follow, np.full(len(ids), (1 - damping) / len(ids)))
    return dict(zip(ids, found.tolist()))


def _assert_close(got, expected, tolerance=1e-9):
    assert got.keys() == expected.keys()
    assert sum(abs(got[n] - expected[n]) for n in got) <= tolerance
    assert abs(sum(got.values()) - 1) < 1e-12
    assert min(got.values()) >= 0.15 / len(got) * (1 - 1e-9)


def test_influence_of_all_nodes(spark, sf001):
    edges = [tuple(r) for r in jobs.edge_list(spark, sf001).collect()]
    nodes = [r.node_id for r in jobs.adjacency(spark, sf001).collect()]
    _assert_close({r.node_id: r.influence for r in jobs.node_influence(spark, sf001).collect()}, _solved(edges, nodes))


# A made-up graph: two rings with short cuts, a node that lists itself, and ends without edges.
RINGS = [(i, i % 6 + 1, 1 + i % 3) for i in range(1, 7)] + [(i, (i - 19) % 5 + 20, 1) for i in range(20, 25)]
EDGES = RINGS + [(i, 1, 4) for i in range(2, 6)] + [(i, 20, 2) for i in range(21, 24)] + [(3, 24, 1), (5, 5, 2), (4, 41, 3)]


def test_split_sources_and_resumption(spark, tmp_path, monkeypatch):
    # Every source with two targets or more is followed in several parts.
    monkeypatch.setattr(influence, "TARGETS_PER_PART", 1)
    edges = spark.createDataFrame(EDGES, "src long, dst long, n_listed long")
    nodes = spark.createDataFrame([(1,), (99,), (99,)], "node_id long")
    run = lambda name: {r.node_id: r.influence for r in influence.node_influence(
        spark, edges, nodes, RoundStore(spark, f"{tmp_path}/{name}"), tolerance=1e-4).collect()}
    whole = run("whole")
    _assert_close(whole, _solved(EDGES, [1, 99]), 1e-4)
    rounds = RoundStore(spark, f"{tmp_path}/whole").completed()
    os.makedirs(f"{tmp_path}/stopped")
    for r in range(4):
        shutil.copytree(f"{tmp_path}/whole/round-{r:06d}", f"{tmp_path}/stopped/round-{r:06d}")
    before = os.path.getmtime(f"{tmp_path}/stopped/round-000003")
    assert run("stopped") == pytest.approx(whole, abs=1e-12)
    assert RoundStore(spark, f"{tmp_path}/stopped").completed() == rounds
    assert os.path.getmtime(f"{tmp_path}/stopped/round-000003") == before


def test_graph_without_edges(spark, tmp_path):
    none = spark.createDataFrame([], "src long, dst long, n_listed long")
    nodes = spark.createDataFrame([(4,), (5,)], "node_id long")
    alone = influence.node_influence(spark, none, nodes, RoundStore(spark, f"{tmp_path}/alone"))
    assert sorted(map(tuple, alone.collect())) == [(4, 0.5), (5, 0.5)]
    empty = influence.node_influence(spark, none, nodes.limit(0), RoundStore(spark, f"{tmp_path}/empty"))
    assert empty.count() == 0


def test_rounds_leave_edges_in_order(spark, tmp_path):
    plans = []

    class Watched(RoundStore):
        def write(self, r, frames):
            plans.append(frames["nodes"]._jdf.queryExecution().executedPlan().toString())
            super().write(r, frames)

    edges = spark.createDataFrame(EDGES, "src long, dst long, n_listed long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        influence.node_influence(spark, edges, edges.select(F.col("src").alias("node_id")), Watched(spark, f"{tmp_path}/w"), tolerance=0.1)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    above = [re.findall(r"(\w+)[^\n]*\n(?:[^\n]*Filter[^\n]*\n)?[^\n]*InMemoryTableScan", p) for p in plans[1:]]
    assert above and all(found and "Sort" not in found for found in above)
