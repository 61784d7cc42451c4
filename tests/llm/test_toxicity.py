"""The classifier chain on held-out texts made for the test."""

from __future__ import annotations

import random

from cinder.llm import toxicity as tx

VOCABULARY = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrs"]


def made_up(rng, i):
    """A text of invented words; every fifth holds insults, put there to train and test the filter."""
    words = rng.choices(VOCABULARY, k=rng.randrange(20, 120))
    toxic = i % 5 == 0
    for _ in range(3 * toxic):
        words[rng.randrange(len(words))] = rng.choice(tx.KINDS["name_calling" if i % 2 else "contempt"])
    return " ".join(words).capitalize() + ".", int(toxic)


def test_held_out_accuracy(spark):
    rng = random.Random(2)
    rows = [(i, *made_up(rng, i)) for i in range(1400)]
    docs = spark.createDataFrame([(i, t, "x", 1.0) for i, t, _ in rows] + [(-1, None, None, 0.0), (-2, "", "", 0.0)],
                                 "doc_id BIGINT, text STRING, toxic STRING, p_toxic DOUBLE").repartition(4)
    # One label in twenty of the clean texts is wrong.
    labels = spark.createDataFrame([(i, int(t or rng.random() < 0.05)) for i, _, t in rows[:700]] + [(700, None)],
                                   "doc_id BIGINT, toxic INT")
    judged = tx.judge(docs, tx.labelled_kinds(docs, labels)).collect()
    got = {r.doc_id: r for r in judged}
    assert len(judged) == 1402 and not got[-1].is_toxic and not got[-2].is_toxic
    held_out = rows[700:]
    assert sum(got[i].is_toxic != bool(t) for i, _, t in held_out) <= 7
    kinds = [got[i] for i, _, t in held_out if t]
    right = sum((r.p_name_calling > r.p_contempt) == bool(r.doc_id % 2) for r in kinds)
    assert right >= 0.9 * len(kinds)


def test_without_usable_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id BIGINT, text STRING")
    for rows in ([], [(1, 0)], [(2, 1)]):
        labels = spark.createDataFrame(rows, "doc_id BIGINT, toxic INT")
        assert tx.judge(docs, tx.labelled_kinds(docs, labels)).where("doc_id = 1 AND is_toxic").count() == (rows == [(2, 1)])
    empty = docs.limit(0)
    assert tx.judge(empty, tx.labelled_kinds(empty, labels)).count() == 0
