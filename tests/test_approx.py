"""Approximate jobs checked against exact answers and their stated error bounds."""

from __future__ import annotations

import math

import pytest

from cinder.operators import approx as aops
from cinder.plans import approx as jobs
from cinder.plans import text
from tests.conftest import duck


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_distinct_raters_within_bound(spark, request, which):
    tables = request.getfixturevalue(which)
    exact = dict(duck(tables).execute(
        "SELECT item_id, count(DISTINCT user_id) FROM ratings GROUP BY item_id").fetchall())
    got = {r.item_id: r.raters_est for r in jobs.approx_distinct_raters(spark, tables).collect()}
    assert set(got) == set(exact)
    for item, true in exact.items():
        bound = 1 if true <= 100 else 0.05 * true
        assert abs(got[item] - true) <= bound, (item, got[item], true)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_station_median_rank_bound(spark, request, which):
    tables = request.getfixturevalue(which)
    rows = duck(tables).execute("""
        SELECT station_id, list_sort(list(value * 0.1::DOUBLE * 1.8::DOUBLE + 32.0::DOUBLE))
        FROM weather WHERE contains(obs_type, 'TMIN') AND value IS NOT NULL GROUP BY station_id""").fetchall()
    got = {r.station_id: r.median_temp_f for r in jobs.approx_station_median_tmin(spark, tables).collect()}
    assert set(got) == {s for s, _ in rows}
    for station, values in rows:
        m = len(values)
        target = math.ceil(m / 2)
        lo, hi = target - 0.01 * m, target + 0.01 * m
        ranks = [i + 1 for i, v in enumerate(values) if v == got[station]]
        assert ranks and ranks[0] <= hi and ranks[-1] >= lo, (station, got[station])


@pytest.mark.parametrize("error", [0.001, 0.01])
def test_top_words_bounds(spark, sf01, error):
    exact = dict(duck(sf01).execute(text.WORD_COUNTS_SQL).fetchall())
    n = sum(exact.values())
    lines = spark.read.parquet(f"{sf01}/book_lines.parquet").repartition(5)
    got = {r.word: r.n_est for r in aops.approx_top_words(lines, error).collect()}
    for word, true in exact.items():
        if true > 2 * error * n:
            assert word in got
        if true < error * n:
            assert word not in got
    for word, est in got.items():
        assert exact[word] <= est <= exact[word] + error * n


def test_one_frequent_word_among_many_rare_ones(spark):
    # Made-up skewed token stream: one heavy word among many singletons, spread over several partitions.
    rows = [("heavy",)] * 400 + [(f"w{i}",) for i in range(600)]
    lines = spark.createDataFrame(rows, "value string").repartition(4)
    got = {r.word: r.n_est for r in aops.approx_top_words(lines, error=0.05).collect()}
    assert 400 <= got["heavy"] <= 450 and len(got) == 1
