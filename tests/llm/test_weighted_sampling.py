"""Consistent weighted sampling against exact weighted similarity, and the edited copies against plain slicing."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from cinder.llm import weighted_sampling as ws


def similarity(a: str, b: str) -> float:
    x, y = Counter(a.split()), Counter(b.split())
    return (x & y).total() / (x | y).total()


def test_collision_rate_is_weighted_jaccard(spark):
    rng = random.Random(6)
    pairs = []
    for i in range(60):
        a = rng.choices([f"w{k}" for k in range(40)], k=120)
        b = a[:i * 2] + rng.choices([f"w{k}" for k in range(60)], k=120 - i * 2)
        pairs.append((i, " ".join(a), " ".join(b)))
    rows = [(i, v, t) for i, *two in pairs for v, t in enumerate(two)]
    prints = ws.fingerprints(spark.createDataFrame(rows, "i INT, v INT, text STRING"), ["i", "v"])
    wide = prints.groupBy("i").pivot("v", [0, 1]).agg(F.first("ranks"))
    got = {r.i: r.s for r in wide.select("i", ws.likeness(F.col("0"), F.col("1")).alias("s")).collect()}
    errors = [got[i] - similarity(a, b) for i, a, b in pairs]
    assert abs(sum(errors) / len(errors)) < 0.03 and max(map(abs, errors)) < 0.25
    assert (sum(e * e for e in errors) / len(errors)) ** 0.5 < 0.07


def test_documents_and_edited_copies(spark, tmp_path):
    rng = random.Random(8)
    texts = [None, "", "é", "\U0001f600 b c d"] + [" ".join(rng.choices("abcdefgh", k=n)) for n in (3, 40, 400) * 12]
    texts += texts[5:9]
    docs = {5 * i - 20: t for i, t in enumerate(texts)}
    spark.createDataFrame(list(docs.items()), "doc_id BIGINT, text STRING").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in ws.document_fingerprints(spark, str(tmp_path)).collect()}
    assert rows.keys() == docs.keys()
    ids, prints = sorted(docs), {}
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, following = docs[i] or "", docs[after] or ""
        k = len(text) // 4
        edited = text[:len(text) - k] + following[:k]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        for t, p in ((text, rows[i].fingerprint), (edited, rows[i].edited_fingerprint)):
            assert prints.setdefault(t, p) == p
        assert rows[i].near_next == 1.0 if text == following else 0 <= rows[i].near_next <= 1
    schema = "doc_id BIGINT, text STRING"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert ws.document_fingerprints(spark, f"{tmp_path}/none").count() == 0
    spark.createDataFrame([(1, "a a b c")] * 2, schema).write.parquet(f"{tmp_path}/twice/documents.parquet")
    assert [r.near_next for r in ws.document_fingerprints(spark, f"{tmp_path}/twice").collect()] == [1.0, 1.0]
