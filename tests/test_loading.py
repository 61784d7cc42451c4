"""Loaders against SQL, quarantine accounting, schema checks, and batch merging of the latest-ratings table."""

from __future__ import annotations

import pytest

from cinder.plans import graph as gjobs
from cinder.plans import loading as jobs
from cinder.plans import ratings as rjobs
from cinder.sources import publish
from cinder.sources.tables import SchemaMismatch, read_path
from tests.compare import assert_rows_equal
from tests.conftest import duck

CASES = [
    (jobs.load_ratings, jobs.LOAD_RATINGS_SQL),
    (jobs.dedupe_ratings, jobs.DEDUPE_RATINGS_SQL),
    (jobs.latest_ratings, jobs.LATEST_RATINGS_SQL),
    (jobs.load_titles, rjobs.ITEM_NAMES_SQL),
    (jobs.load_node_names, gjobs.NODE_NAMES_SQL),
    (jobs.load_adjacency, gjobs.GRAPH_LINES_SQL),
    (jobs.load_people, jobs.LOAD_PEOPLE_SQL),
    (jobs.load_purchases, jobs.LOAD_PURCHASES_SQL),
    (jobs.load_weather, jobs.LOAD_WEATHER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    actual = [tuple(r) for r in job(spark, tables).collect()]
    expected = duck(tables).execute(sql).fetchall()
    assert_rows_equal(actual, expected)


def test_quarantine_accounts_for_every_row(spark, odd, tmp_path):
    out = str(tmp_path / "ratings")
    clean = jobs.load_ratings(spark, odd, out_dir=out)
    snap = publish.current_path(spark, out)
    bad = spark.read.parquet(f"{snap}/quarantine")
    assert clean.count() + bad.count() == rjobs.ratings_table(spark, odd).count()
    assert {r.reason for r in bad.select("reason").distinct().collect()} <= {"null_rating", "off_scale"}
    jobs.load_ratings(spark, odd, out_dir=out)
    assert publish.versions(spark, out) == [1, 2]


def test_schema_checked_before_reading(spark, tmp_path):
    # A made-up table whose rating column has the wrong type.
    path = str(tmp_path / "bad.parquet")
    spark.createDataFrame([(1, 2, "x", 3, 4)], "user_id long, item_id long, rating string, ts long, seq long") \
        .write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_path(spark, path, "ratings")


def test_latest_merge_any_order_and_rerun(spark, sf001, tmp_path):
    ratings = rjobs.ratings_table(spark, sf001)
    whole = sorted(tuple(r) for r in duck(sf001).execute(jobs.LATEST_RATINGS_SQL).fetchall())
    state = str(tmp_path / "latest")
    assert jobs.merge_latest_batch(spark, state, "late", ratings.where("seq % 3 = 0"))
    assert jobs.merge_latest_batch(spark, state, "early", ratings.where("seq % 3 <> 0"))
    assert not jobs.merge_latest_batch(spark, state, "early", ratings.where("seq % 3 <> 0"))
    # Replays under a new batch id change nothing.
    assert jobs.merge_latest_batch(spark, state, "replay", ratings.where("seq % 5 = 0"))
    got = sorted(tuple(r) for r in jobs.latest_table(spark, state).collect())
    assert got == whole


def _quarantine(spark, out):
    return spark.read.parquet(f"{publish.current_path(spark, out)}/quarantine")


def test_side_outputs_hold_exactly_the_rejected_rows(spark, odd, tmp_path):
    con = duck(odd)
    # Catalog lines without a pipe or with an unreadable id.
    out = str(tmp_path / "titles")
    jobs.load_titles(spark, odd, out_dir=out)
    bad = {r.line_no: r.reason for r in _quarantine(spark, out).collect()}
    usable = {r[0] for r in con.execute(r"""
        SELECT line_no FROM title_lines WHERE strpos(line, '|') > 0
          AND regexp_matches(string_split(line, '|')[1], '^[ \t\n\r\f]*[+-]?[0-9]+[ \t\n\r\f]*$')""").fetchall()}
    everything = {r[0] for r in con.execute("SELECT line_no FROM title_lines").fetchall()}
    assert set(bad) == everything - usable and set(bad.values()) <= {"no_pipe", "bad_id"}
    # Node-name lines without a quote or an unreadable id.
    out = str(tmp_path / "names")
    jobs.load_node_names(spark, odd, out_dir=out)
    assert _quarantine(spark, out).count() == con.execute(f"""
        SELECT count(*) FROM name_lines WHERE line_no NOT IN (
            SELECT line_no FROM name_lines WHERE strpos(line, '"') > 0 AND regexp_matches(
                substr(line, 1, strpos(line, '"') - 1), '^[ \\t\\n\\r\\f]*[+-]?[0-9]+[ \\t\\n\\r\\f]*$'))""").fetchone()[0]
    # Purchases without an amount, weather rows without a value or a real date.
    out = str(tmp_path / "purchases")
    kept = jobs.load_purchases(spark, odd, out_dir=out).count()
    assert kept + _quarantine(spark, out).count() == con.execute("SELECT count(*) FROM purchases").fetchone()[0]
    out = str(tmp_path / "weather")
    jobs.load_weather(spark, odd, out_dir=out)
    reasons = {r.reason for r in _quarantine(spark, out).select("reason").distinct().collect()}
    assert reasons <= {"null_value", "bad_date"} and "null_value" in reasons


def test_people_conflict_report(spark, odd, tmp_path):
    out = str(tmp_path / "people")
    jobs.load_people(spark, odd, out_dir=out)
    got = {r.id: r.n_rows for r in _quarantine(spark, out).collect()}
    expected = dict(duck(odd).execute("""
        SELECT id, count(*) FROM (SELECT DISTINCT id, name, age, num_friends FROM people)
        GROUP BY id HAVING count(*) > 1""").fetchall())
    assert got == expected and len(expected) > 0
