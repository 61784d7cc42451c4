"""Recommendations and the kNN holdout score against a brute-force pandas computation."""

from __future__ import annotations

import math
import re

import pandas as pd

from cinder.operators import recommend as ops


def _ratings(spark):
    # Made-up ratings: two taste groups sharing item 5, with a repeat and a NULL rating.
    rows = []
    seq = 0
    for u in range(1, 9):
        group = [1, 2, 3, 5] if u <= 4 else [4, 6, 7, 5]
        for i in group:
            if (u + i) % 5 == 0:
                continue
            seq += 1
            rows.append((u, i, float(1 + (u * i) % 5), 1000 + seq, seq))
    rows.append((1, 1, 4.0, 5000, 999))
    rows.append((2, 7, None, 5001, 1000))
    return spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long, seq long")


def _brute(pdf, k, min_pairs):
    r = pdf.dropna(subset=["rating"])
    pairs = r.merge(r, on="user_id")
    pairs = pairs[pairs.item_id_x != pairs.item_id_y]
    g = pairs.groupby(["item_id_x", "item_id_y"])
    sums = g.apply(lambda d: pd.Series({
        "n": len(d), "xy": (d.rating_x * d.rating_y).sum(),
        "xx": (d.rating_x ** 2).sum(), "yy": (d.rating_y ** 2).sum()}), include_groups=False).reset_index()
    sums["score"] = [0.0 if math.sqrt(a) * math.sqrt(b) == 0 else xy / (math.sqrt(a) * math.sqrt(b))
                     for xy, a, b in zip(sums.xy, sums.xx, sums.yy)]
    sums = sums[sums.n >= min_pairs].sort_values(["item_id_x", "score", "n", "item_id_y"],
                                                 ascending=[True, False, False, True])
    return sums.groupby("item_id_x").head(k)


def test_recommendations_match_brute_force(spark):
    ratings = _ratings(spark)
    pdf = ratings.toPandas()
    nbrs = _brute(pdf, 2, 2)
    rated = pdf.dropna(subset=["rating"])
    item_mean = rated.groupby("item_id").rating.mean()
    means = rated.groupby(["user_id", "item_id"]).rating.mean().reset_index()
    means["dev"] = means.rating - means.item_id.map(item_mean)
    reach = means.merge(nbrs, left_on="item_id", right_on="item_id_x")
    agg = reach.groupby(["user_id", "item_id_y"]).apply(lambda d: pd.Series({
        "predicted": (d.score * d.dev).sum() / d.score.abs().sum(), "support": len(d)}),
        include_groups=False).reset_index()
    agg["predicted"] = agg.item_id_y.map(item_mean) + agg.predicted
    rated = set(zip(means.user_id, means.item_id))
    agg = agg[[(u, i) not in rated for u, i in zip(agg.user_id, agg.item_id_y)]]
    agg = agg.sort_values(["user_id", "predicted", "support", "item_id_y"], ascending=[True, False, False, True])
    expected = {(u, i): p for u, i, p in zip(agg.groupby("user_id").head(3).user_id,
                                             agg.groupby("user_id").head(3).item_id_y,
                                             agg.groupby("user_id").head(3).predicted)}
    got = {(r.user_id, r.item_id): r.predicted for r in ops.recommend(ratings, n=3, k=2, min_pairs=2).collect()}
    assert got.keys() == expected.keys()
    for key, value in expected.items():
        assert math.isclose(got[key], value, rel_tol=1e-9, abs_tol=1e-12)


def test_knn_rmse_is_scored(spark):
    ratings = _ratings(spark)
    split = ratings.withColumn("split", ratings.seq.__mod__(3).__eq__(0).cast("int"))
    split = split.selectExpr("*", "CASE WHEN split = 1 THEN 'test' ELSE 'base' END AS s").drop("split") \
        .withColumnRenamed("s", "split")
    row = ops.knn_holdout_rmse(split, k=3, min_pairs=1).first()
    assert row.n_test == split.where("split = 'test' AND rating IS NOT NULL").count()
    assert 0 <= row.n_knn <= row.n_test and row.rmse >= 0 and row.rmse_item_mean >= 0


def test_candidates_move_once(spark):
    plan = ops.recommend(_ratings(spark))._jdf.queryExecution().executedPlan().toString()
    # Every later step finds a user's candidates where the user's ratings are.
    assert "REPARTITION_BY_NUM" in plan and not re.search(r"Exchange hashpartitioning\((user_id#\d+L, )?cand#", plan)
