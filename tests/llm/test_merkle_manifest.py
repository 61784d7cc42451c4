"""The manifest against a direct computation of all hashes."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from cinder.llm import merkle_manifest as mm


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """(last node, siblings of each node level by level)."""
    places, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, at in enumerate(places):
            proofs[i] += nodes[at ^ 1:(at ^ 1) + 1]
            places[i] = at // 2
        nodes = [h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return (nodes or [None])[0], proofs


def expected(docs):
    leaf = lambda d: h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in d])
    parts = {}
    for d in docs:
        parts.setdefault(d[2], []).append(d)
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    found = {p: climb([leaf(d) for d in sorted(parts[p], key=lambda d: (d[0] is not None, d[0] or 0, leaf(d)))]) for p in order}
    root, above = climb([found[p][0] for p in order])
    out = []
    for p, up in zip(order, above):
        for d, proof in zip(sorted(parts[p], key=lambda d: (d[0] is not None, d[0] or 0, leaf(d))), found[p][1]):
            out.append((d[0], leaf(d), found[p][0], root, h(*proof, *up)))
    return sorted(out, key=str)


SCHEMA = "doc_id BIGINT, source STRING, lang STRING, n_chars BIGINT, text STRING, root STRING"


@pytest.mark.parametrize("height,n", [(2, 150), (12, 40), (1, 9)])
def test_equals_direct_computation(spark, height, n):
    rng = random.Random(height)
    # Made-up documents: one large part, single ones, a NULL one, an emoji beyond the basic plane, NULLs everywhere.
    langs = ["en"] * 12 + [None, "", "￮", "\U0001f600"] + [f"l{i}" for i in range(7)]
    docs = [(2**60 + i * 7, rng.choice(["a", None]), rng.choice(langs), rng.choice([3, None]), f"täxt {i}") for i in range(n)]
    docs += [(None, None, "en", None, None), (5, "s", "one", 0, ""), (6, "s", "en", 1, "x " * 50_000)]
    frame = spark.createDataFrame([(*d, "clash") for d in docs], SCHEMA).repartition(3)
    claimed = frame.selectExpr("*", "IF(doc_id % 2 = 0, n_chars + 1, n_chars) AS claimed")
    got = mm.verify_documents(claimed, {"n_chars": "claimed"}, height).collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == expected(docs)
    changed = {d[0] for d in docs if d[0] is not None and d[0] % 2 == 0 and d[3] is not None}
    assert all(r.verified == (r.doc_id not in changed) == (r.folded_root == r.root) for r in got)


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "s", "en", 1, "x", "")] * 5
    got = mm.verify_documents(spark.createDataFrame(rows, SCHEMA), {}).collect()
    assert len(got) == 5 and all(r.verified for r in got) and sorted(tuple(r)[:5] for r in got) == expected([r[:5] for r in rows])
    assert mm.verify_documents(spark.createDataFrame([], SCHEMA), {}).count() == 0
