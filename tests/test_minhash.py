"""MinHash neighbours against exact Jaccard overlap computed by brute force."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinder.operators import minhash


def _clustered(spark):
    # Made-up ratings: three clusters of items; items of one cluster share most raters, clusters share none.
    rows, seq = [], 0
    for cluster in range(3):
        users = list(range(cluster * 100, cluster * 100 + 60))
        for j in range(8):
            item = cluster * 10 + j
            for u in users:
                if (u + j) % 9 != 0:
                    seq += 1
                    rows.append((u, item, 4.0, seq, seq))
    # Two items with the same single rater (identical signatures) and a NULL rating that is not a rater.
    rows += [(999, 50, 3.0, 1, 10_001), (999, 51, 5.0, 2, 10_002), (998, 51, None, 3, 10_003)]
    return spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long, seq long")


def _jaccard(rows):
    raters = {}
    for u, i, r, _, _ in rows:
        if r is not None:
            raters.setdefault(i, set()).add(u)
    return {(a, b): len(raters[a] & raters[b]) / len(raters[a] | raters[b]) for a in raters for b in raters if a != b}


def test_estimate_tracks_jaccard(spark):
    ratings = _clustered(spark)
    sigs = {r.item_id: r.sig for r in minhash.signatures(ratings, 256).collect()}
    exact = _jaccard([tuple(r) for r in ratings.collect()])
    a, b = sigs[0], sigs[1]
    est = sum(1 for x, y in zip(a, b) if x == y) / len(a)
    assert abs(est - exact[(0, 1)]) < 0.15


def test_estimates_equal_the_agreement_of_signatures(spark):
    groups = minhash.signatures(_clustered(spark), 16).select(F.xxhash64("sig").alias("gid"), "sig").dropDuplicates(["gid"])
    found = minhash.estimates(groups, 16, 1)
    assert "sig#" not in found._jdf.queryExecution().executedPlan().toString()
    sigs = {r.gid: r.sig for r in groups.collect()}
    share = {(a, b): sum(map(int.__eq__, sigs[a], sigs[b])) / 16 for a in sigs for b in sigs if a < b}
    assert {(r.ga, r.gb): r.est for r in found.collect()} == {p: s for p, s in share.items() if s}
