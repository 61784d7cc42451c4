"""Quality measures against plain Python, and verdicts on made-up sound and unsound texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from cinder.llm import quality_rules as q


def plain_measures(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(inside))


def test_measures_equal_plain_counts(spark, tmp_path):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a b c a b c", "x x x x x", "é ü 𝄞 #|<>&% a", "l\nl\n\n\nl\r\nm"]
    for size in (30, 400, 3000):
        texts += [" ".join(rng.choices([f"w{i}" for i in range(k)], k=size)).replace(" w1 ", "\n") for k in (3, 9, 60)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id BIGINT, text STRING, m INT")
    docs.drop("m").write.parquet(f"{tmp_path}/documents.parquet")
    rows = q.document_quality(spark, str(tmp_path)).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {i: plain_measures(t) for i, t in enumerate(texts)}
    for r in rows:
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        assert not (r.kept and r.base_failed)


def sound(rng, n=200):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(n)) + "."


def test_unsound_documents_are_rejected(spark):
    rng = random.Random(9)
    good = [(i, sound(rng), True) for i in range(300)]
    # Texts made up to be unsound: symbols after every word, capitals with exclamation marks, word lists.
    bad = [(1000 + i, t, False) for i, t in enumerate(
        [re.sub(" ", "%%% ", sound(rng)) for _ in range(20)] + [re.sub(" ", "!! ", sound(rng)).upper() for _ in range(20)]
        + [re.sub(" ", " | ", sound(rng)) for _ in range(20)])]
    schema = "doc_id BIGINT, text STRING, good BOOLEAN"
    rows = q.judge(spark.createDataFrame(good + bad, schema)).collect()
    assert sum(r.kept != r.good for r in rows) == 0
    assert all(r.kept for r in q.judge(spark.createDataFrame(good, schema)).collect())
    assert q.judge(spark.createDataFrame([], schema)).count() == 0


def test_posterior_equals_plain_estimation():
    """Every document by itself, instead of counts of vote patterns."""
    rng = random.Random(2)
    votes = [tuple(rng.choices((-1, 0, 1), weights=(8, 1, 2) if i % 5 == 0 else (1, 2, 8), k=4)) for i in range(400)]
    share, against = q.SOUND, {(j, c): (q.AGAINST_UNSOUND, q.AGAINST_SOUND)[c] for j in range(4) for c in (0, 1)}
    for _ in range(50):
        p = []
        for v in votes:
            likely = [1 - share, share]
            for c in (0, 1):
                for j, x in enumerate(v):
                    likely[c] *= {-1: against[j, c], 0: 1, 1: 1 - against[j, c]}[x]
            p.append(likely[1] / sum(likely))
        extra = q.BELIEF * len(votes)
        for j, c in against:
            mine = [(x if c else 1 - x, v[j]) for x, v in zip(p, votes) if v[j]]
            start = (q.AGAINST_UNSOUND, q.AGAINST_SOUND)[c]
            against[j, c] = (extra * start + sum(w for w, x in mine if x < 0)) / (extra + sum(w for w, _ in mine))
        share = (extra * q.SOUND + sum(p)) / (extra + len(votes))
    got = q.sound_probabilities(list(Counter(votes).items()))
    assert all(abs(got[v] - x) < 1e-9 for v, x in zip(votes, p))
    # Noisy as each vote is, nine in ten documents are told right.
    assert sum((got[v] < 0.5) == (i % 5 == 0) for i, v in enumerate(votes)) > 360


def test_posterior_overrules_a_strict_rule(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    rows = q.judge(docs).withColumn("votes", q.votes(q.RULES)).join(labels, "doc_id").where("NOT base_failed").collect()
    wrong = sum(r.kept != (r.quality == 1) for r in rows)
    wrong_if_all_must_pass = sum((q.AGAINST not in r.votes) != (r.quality == 1) for r in rows)
    assert wrong < wrong_if_all_must_pass and wrong <= 0.002 * len(rows)
