"""Mixing: water-filled targets, sources near their targets, and reruns that agree."""

from __future__ import annotations

import random

import pytest

from cinder.llm import mixing


def fill(sizes: dict, weights=(1, 2, 3)) -> dict:
    """Targets by resharing what exceeds a cap until nothing does."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, free, target = sum(sizes.values()), set(names), {}
    while free:
        level = left / sum(weight[s] for s in free)
        over = [s for s in free if level * weight[s] > 3 * sizes[s]]
        if not over:
            return target | {s: level * weight[s] for s in free}
        for s in over:
            target[s] = 3 * sizes[s]
            left -= target[s]
            free.discard(s)
    return target


def test_targets_and_taken_words(spark, tmp_path):
    rng = random.Random(1)
    rows = []
    for source, n in {"a": 1500, "b": 40, "c": 300, "é": 3, None: 60, "empty": 2}.items():
        for _ in range(n):
            words = 0 if source == "empty" else rng.choice([0, 1, 5, 40, 300])
            rows.append((len(rows), source, " ".join(["w"] * words) if words else rng.choice([None, "", " \n"])))
    docs = spark.createDataFrame(rows, "doc_id BIGINT, source STRING, text STRING").repartition(6)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = mixing.document_mix(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(rows)))
    sources = {i: s for i, s, _ in rows}
    sizes, taken, target = {}, {}, {}
    for r in got:
        s = sources[r.doc_id]
        assert r.size == len((rows[r.doc_id][2] or "").split())
        assert r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
        sizes[s] = sizes.get(s, 0) + r.size
        taken[s] = taken.get(s, 0) + r.taken
        target[s] = r.target
    assert {r.source_size for r in got} == set(sizes.values())
    assert target == pytest.approx(fill(sizes))
    assert all(abs(taken[s] - target[s]) <= 300 for s in sizes)
    again = mixing.document_mix(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


def test_expected_copies_are_kept(spark):
    """Over many sources of equal documents, a document is taken as often as its share says."""
    rows = [(i, f"s{i // 4}", 10 + i % 4) for i in range(8000)]
    sizes = spark.createDataFrame(rows, "id BIGINT, source STRING, size BIGINT")
    goal = sizes.selectExpr("source", "46L as source_size", "46 * 0.3D as target").distinct()
    taken = mixing.copies(sizes, goal).collect()
    for place in range(4):
        share = sum(r.copies for r in taken if r.id % 4 == place) / 2000
        assert abs(share - 0.3) < 0.05


def test_mix_repeats_rows(spark):
    schema = "doc_id BIGINT, text STRING, source STRING, size INT, n STRING"
    docs = spark.createDataFrame([(1, "a b", "x", 7, None), (2, "c " * 9, "y", 8, "q"), (3, None, None, 9, "z")], schema)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert {tuple(r) for r in mixed.collect()} <= {tuple(r) for r in docs.collect()}
    assert mixing.mix(docs.limit(0)).count() == 0
