"""Streaming jobs: final tables equal the batch results, over any batching and across a stop and restart."""

from __future__ import annotations

import os

import pytest

from cinder.plans import loading, ratings, tables, text
from cinder.streaming import jobs
from tests.compare import assert_rows_equal
from tests.conftest import duck

CASES = [
    (jobs.streaming_item_counts, ratings.ITEM_COUNTS_SQL),
    (jobs.streaming_rating_histogram, ratings.RATING_HISTOGRAM_SQL),
    (jobs.streaming_latest_ratings, loading.LATEST_RATINGS_SQL),
    (jobs.streaming_customer_totals, tables.CUSTOMER_TOTALS_SQL),
    (jobs.streaming_min_temperature, tables.MIN_TEMPERATURE_SQL),
    (jobs.streaming_word_counts, text.WORD_COUNTS_SQL),
    (jobs.streaming_daily_item_counts, jobs.DAILY_ITEM_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_batch(spark, odd, job, sql):
    actual = [tuple(r) for r in job(spark, odd).collect()]
    expected = duck(odd).execute(sql).fetchall()
    assert_rows_equal(actual, expected)


def _split_files(spark, tables_dir, name, folder, parts):
    df = spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    df.repartition(parts).write.parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_restart_neither_loses_nor_recounts(spark, sf001, tmp_path):
    staged = str(tmp_path / "all")
    files = _split_files(spark, sf001, "ratings", staged, 6)
    src = tmp_path / "incoming"
    src.mkdir()
    state = (str(tmp_path / "table"), str(tmp_path / "ckpt"))
    for f in files[:3]:
        os.link(os.path.join(staged, f), src / f)
    jobs.item_counts_stream(spark, str(src), state=state, max_files_per_trigger=1)
    for f in files[3:]:
        os.link(os.path.join(staged, f), src / f)
    # A rerun over the same checkpoint only adds the new files.
    jobs.item_counts_stream(spark, str(src), state=state, max_files_per_trigger=2)
    got = jobs.item_counts_stream(spark, str(src), state=state)
    expected = duck(sf001).execute(ratings.ITEM_COUNTS_SQL).fetchall()
    assert_rows_equal([tuple(r) for r in got.collect()], expected)


def test_watermark_closes_hours(spark, sf001, tmp_path):
    state = (str(tmp_path / "t"), str(tmp_path / "c"))
    out = jobs.hourly_counts_watermark_stream(spark, os.path.join(sf001, "ratings.parquet"), state=state)
    rows = out.collect()
    total = spark.read.parquet(os.path.join(sf001, "ratings.parquet")).count()
    assert 0 < sum(r.n for r in rows) <= total
    assert all((r.window_end - r.window_start).total_seconds() == 3600 for r in rows)


def test_compaction_keeps_the_table(spark, sf001, tmp_path):
    from cinder.streaming import changelog
    staged = str(tmp_path / "all")
    _split_files(spark, sf001, "ratings", staged, 5)
    state = (str(tmp_path / "table"), str(tmp_path / "ckpt"))
    before = jobs.item_counts_stream(spark, staged, state=state, max_files_per_trigger=1)
    expected = sorted(tuple(r) for r in before.collect())
    assert changelog.compact(spark, state[0], ["item_id"], "item_id BIGINT, n BIGINT", every=2)
    after = changelog.current_table(spark, state[0], ["item_id"], "item_id BIGINT, n BIGINT")
    assert sorted(tuple(r) for r in after.collect()) == expected


def test_event_day_is_utc_in_any_session_zone(spark, tmp_path):
    src = tmp_path / "log"
    # Made-up rows: 23:30 UTC on 2020-01-01 and 00:30 UTC on 2020-01-02.
    spark.createDataFrame([(1, 5, 4.0, 1577921400, 1), (1, 5, 3.0, 1577925000, 2)],
                          "user_id long, item_id long, rating double, ts long, seq long").write.parquet(str(src))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = jobs.daily_item_counts_stream(spark, str(src), state=(str(tmp_path / "t"), str(tmp_path / "c")))
        days = sorted((str(r.event_day), r.n) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert days == [("2020-01-01", 1), ("2020-01-02", 1)]


def test_latest_ratings_stream_survives_restart_with_replays(spark, sf001, tmp_path):
    staged = str(tmp_path / "all")
    df = spark.read.parquet(f"{sf001}/ratings.parquet")
    # Replay a third of the rows in a later file so that copies of one seq arrive in different batches.
    df.unionByName(df.where("seq % 3 = 0")).repartition(6).write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    src = tmp_path / "incoming"
    src.mkdir()
    state = (str(tmp_path / "table"), str(tmp_path / "ckpt"))
    for f in files[:2]:
        os.link(os.path.join(staged, f), src / f)
    jobs.latest_ratings_stream(spark, str(src), state=state, max_files_per_trigger=1)
    for f in files[2:]:
        os.link(os.path.join(staged, f), src / f)
    got = jobs.latest_ratings_stream(spark, str(src), state=state, max_files_per_trigger=2)
    expected = duck(sf001).execute(loading.LATEST_RATINGS_SQL).fetchall()
    assert_rows_equal([tuple(r) for r in got.collect()], expected)


def test_word_counts_stream_in_batches(spark, sf001, tmp_path):
    staged = str(tmp_path / "book")
    spark.read.parquet(f"{sf001}/book_lines.parquet").repartition(4).write.parquet(staged)
    got = jobs.word_counts_stream(spark, staged, state=(str(tmp_path / "t"), str(tmp_path / "c")),
                                  max_files_per_trigger=1)
    expected = duck(sf001).execute(text.WORD_COUNTS_SQL).fetchall()
    assert_rows_equal([tuple(r) for r in got.collect()], expected)


def test_watermark_drops_rows_behind_it(spark, tmp_path):
    import datetime as dt

    def at(hh, mm):
        return int(dt.datetime(2020, 1, 1, hh, mm, tzinfo=dt.timezone.utc).timestamp())

    src = tmp_path / "log"
    src.mkdir()
    # Made-up arrivals: file 1 reaches 12:30 (watermark 11:30), file 2 brings 11:45 (within the allowance), file 3
    # brings 09:15 (behind the watermark in force, dropped) and 15:00, which moves the watermark to 14:00.
    arrivals = [[(1, 7, 4.0, at(10, 0), 1), (1, 7, 4.0, at(12, 30), 2)],
                [(2, 7, 3.0, at(11, 45), 3)],
                [(3, 7, 3.0, at(9, 15), 4), (3, 7, 5.0, at(15, 0), 5)]]
    for n, rows in enumerate(arrivals):
        out = str(tmp_path / f"part{n}")
        spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long, seq long") \
            .coalesce(1).write.parquet(out)
        name = next(f for f in os.listdir(out) if f.endswith(".parquet"))
        os.link(os.path.join(out, name), src / f"{n}.parquet")
        os.utime(src / f"{n}.parquet", (1_000_000 + n, 1_000_000 + n))
    got = jobs.hourly_counts_watermark_stream(spark, str(src), state=(str(tmp_path / "t"), str(tmp_path / "c")),
                                              max_files_per_trigger=1)
    hours = sorted((r.window_start.hour if r.window_start.tzinfo is None else r.window_start.hour, r.n)
                   for r in got.collect())
    assert hours == [(10, 1), (11, 1), (12, 1)]


def test_latest_ratings_keep_no_state_store(spark, sf001, tmp_path):
    state = (str(tmp_path / "table"), str(tmp_path / "ckpt"))
    assert jobs.latest_ratings_stream(spark, f"{sf001}/ratings.parquet", state=state).count()
    assert "offsets" in os.listdir(state[1]) and "state" not in os.listdir(state[1])
