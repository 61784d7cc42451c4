"""The rating model against simpler predictors, on held-out ratings."""

from __future__ import annotations

import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from cinder.operators import rating_model
from cinder.plans import recommend as jobs
from cinder.sources import publish
from tests.conftest import duck

# Each user's 11th to 20th rows by seq are held out; an item's mean over the others predicts them.
ITEM_MEAN_ERROR_SQL = """
    WITH p AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq) BETWEEN 11 AND 20 AS test FROM ratings),
    r AS (SELECT * FROM p WHERE rating IS NOT NULL),
    i AS (SELECT item_id, avg(rating) AS mean FROM r WHERE NOT test GROUP BY item_id)
    SELECT count(*), sqrt(avg((rating - coalesce(mean, (SELECT avg(rating) FROM r WHERE NOT test))) ** 2))
    FROM r LEFT JOIN i USING (item_id) WHERE test
"""


def test_beats_item_means_on_held_out_ratings(spark, sf01, tmp_path):
    n, base = duck(sf01).execute(ITEM_MEAN_ERROR_SQL).fetchone()
    rows = jobs.train_rating_model(spark, sf01, f"{tmp_path}/model").collect()
    assert len(rows) == n and all(math.isfinite(r.predicted) for r in rows)
    assert math.sqrt(sum((r.rating - r.predicted) ** 2 for r in rows) / n) <= 0.95 * base
    # The saved model scores new pairs later, also of users and items that it has never seen.
    model = rating_model.RatingModel.load(spark, publish.current_path(spark, f"{tmp_path}/model"))
    known = rows[0]
    pairs = spark.createDataFrame([(known.user_id, known.item_id), (-1, known.item_id), (known.user_id, -1), (-1, -1)],
                                  "user_id long, item_id long")
    again = {(r.user_id, r.item_id): r.predicted for r in model.predict(pairs).collect()}
    assert math.isclose(again[known.user_id, known.item_id], known.predicted, abs_tol=1e-9)
    assert again[-1, -1] == model.mean.first()[0] and all(map(math.isfinite, again.values()))


def test_held_out_ratings_change_no_prediction(spark, sf001, tmp_path):
    whole = spark.read.parquet(f"{sf001}/ratings.parquet")
    held = {(r.user_id, r.seq) for r in jobs.train_rating_model(spark, sf001, f"{tmp_path}/a").collect()}
    changed = spark.createDataFrame(list(held), "user_id long, seq long").withColumn("held", F.lit(True))
    other = whole.join(changed, ["user_id", "seq"], "left").withColumn(
        "rating", F.when(F.col("held"), 6 - F.col("rating")).otherwise(F.col("rating"))).select(*whole.columns)
    other.write.parquet(f"{tmp_path}/ratings.parquet")
    predicted = lambda tables, out: sorted((r.user_id, r.seq, r.item_id, round(r.predicted, 5)) for r in
                                           jobs.train_rating_model(spark, tables, f"{tmp_path}/{out}").collect())
    assert predicted(sf001, "b") == predicted(str(tmp_path), "c")


def test_factors_find_taste_that_effects_miss(spark):
    # Made-up ratings: users of either group love one half of the items and hate the other, so all means are alike.
    rng = random.Random(4)
    rows = [(u, i, 5.0 if u % 2 == i % 2 else 1.0) for u in range(60) for i in range(30) if rng.random() < 0.6]
    seen = defaultdict(set)
    for u, i, _ in rows:
        seen[u].add(i)
    ratings = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    unseen = [(u, i) for u in range(60) for i in range(30) if i not in seen[u]]
    found = rating_model.fit(ratings, rank=2).predict(spark.createDataFrame(unseen, "user_id long, item_id long")).collect()
    off = [abs(r.predicted - (5 if r.user_id % 2 == r.item_id % 2 else 1)) for r in found]
    # Effects alone are off by 2 on average.
    assert sum(off) / len(off) < 0.8 and max(off) < 2


def test_no_usable_ratings(spark):
    rows = spark.createDataFrame([(1, 2, None), (1, 3, float("nan"))], "user_id long, item_id long, rating double")
    assert [r.predicted for r in rating_model.fit(rows).predict(rows).collect()] == [0.0, 0.0]


def test_factors_read_kept_ratings(spark, monkeypatch):
    plans = []

    class Watched(rating_model.ALS):
        def fit(self, dataset, params=None):
            plans.append(dataset._jdf.queryExecution().executedPlan().toString())
            return super().fit(dataset, params)

    monkeypatch.setattr(rating_model, "ALS", Watched)
    rows = [(u, i, float(1 + (u + i) % 5)) for u in range(6) for i in range(5)]
    rating_model.fit(spark.createDataFrame(rows, "user_id long, item_id long, rating double"), rank=2)
    # Reading them again must not join and shuffle all ratings anew.
    assert len(plans) == 1 and "Join" not in plans[0] and "Exchange" not in plans[0]
