"""Streaming versions of the counting jobs: the same results kept current while the inputs arrive as files.

Each job streams the raw table's files, aggregates with Spark's stateful operators, and keeps the result in a
changelog table (see :mod:`cinder.streaming.changelog`). Calling a job again resumes from its checkpoint, processes
only files that arrived since, and returns the current table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.functions import tenths_c_to_f, to_cents, words
from cinder.plans.loading import latest_table, merge_latest_batch
from cinder.session import job_dir
from cinder.sources.tables import SCHEMAS, table_path
from cinder.streaming.changelog import append_table, compact, current_table, read_stream, run_available

DAILY_ITEM_COUNTS_SQL = """
    SELECT CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS event_day, item_id, count(*) AS n
    FROM ratings GROUP BY ALL
"""


def _dirs(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    key = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    base = job_dir(spark, "streams", job, key)
    return f"{base}/table", f"{base}/checkpoint"


def _run(spark: SparkSession, job: str, source: str, aggregate: DataFrame, key: list[str], schema: str,
         state: tuple[str, str] | None = None) -> DataFrame:
    table_dir, checkpoint = state or _dirs(spark, job, source)
    run_available(aggregate, table_dir, checkpoint)
    compact(spark, table_dir, key, schema)
    return current_table(spark, table_dir, key, schema)


def item_counts_stream(spark: SparkSession, source: str, state: tuple[str, str] | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """(item_id, n) over every rating row that has arrived."""
    rows = read_stream(spark, source, SCHEMAS["ratings"], max_files_per_trigger)
    agg = rows.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    return _run(spark, "item_counts", source, agg, ["item_id"], "item_id BIGINT, n BIGINT", state)


def rating_histogram_stream(spark: SparkSession, source: str, state: tuple[str, str] | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """(rating, n) over every rating row that has arrived; NULL ratings form one row."""
    rows = read_stream(spark, source, SCHEMAS["ratings"], max_files_per_trigger)
    agg = rows.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    return _run(spark, "rating_histogram", source, agg, ["rating"], "rating DOUBLE, n BIGINT", state)


def latest_ratings_stream(spark: SparkSession, source: str, state: tuple[str, str] | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """(user_id, item_id, rating, ts, seq, n_versions): each pair's rating with the newest (ts, seq).

    Every micro-batch is merged into a keyed table on disk, so no state store has to hold a row per rating. Replays are
    dropped by seq, so a replay arriving again counts no new version; a late row only wins if its (ts, seq) is larger.
    """
    rows = read_stream(spark, source, SCHEMAS["ratings"], max_files_per_trigger)
    table_dir, checkpoint = state or _dirs(spark, "latest_ratings_merged", source)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest_batch(batch.sparkSession, table_dir, f"{batch_id:012d}", batch)

    run_available(rows, table_dir, checkpoint, "append", merge)
    return latest_table(spark, table_dir)


def daily_item_counts_stream(spark: SparkSession, source: str, state: tuple[str, str] | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """(event_day, item_id, n): rows per UTC day of event time; late rows update their own earlier day."""
    rows = read_stream(spark, source, SCHEMAS["ratings"], max_files_per_trigger)
    # Whole days since the epoch give the UTC calendar date whatever the session time zone.
    day = F.date_from_unix_date(F.floor(F.col("ts") / F.lit(86400)).cast("int"))
    agg = rows.groupBy(day.alias("event_day"), "item_id").agg(F.count(F.lit(1)).alias("n"))
    return _run(spark, "daily_item_counts", source, agg, ["event_day", "item_id"],
                "event_day DATE, item_id BIGINT, n BIGINT", state)


def hourly_counts_watermark_stream(spark: SparkSession, source: str, lateness: str = "1 hour",
                                   state: tuple[str, str] | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """(window_start, window_end, item_id, n): hourly counts, each hour final once the watermark passes it.

    The watermark trails the largest event time seen by ``lateness``. An hour is emitted once, when the watermark
    passes its end, so the state holds only the open hours. A row is dropped when its event time is behind the
    watermark in force as it arrives; Spark checks late rows against the watermark of the previous micro-batch, so
    a row can be one batch later than the allowance and still count.
    """
    rows = read_stream(spark, source, SCHEMAS["ratings"], max_files_per_trigger)
    timed = rows.withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", lateness)
    agg = timed.groupBy(F.window("event_time", "1 hour").alias("w"), "item_id").agg(F.count(F.lit(1)).alias("n"))
    flat = agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "item_id", "n")
    table_dir, checkpoint = state or _dirs(spark, "hourly_counts_watermark", source)
    run_available(flat, table_dir, checkpoint, output_mode="append")
    return append_table(spark, table_dir, "window_start TIMESTAMP, window_end TIMESTAMP, item_id BIGINT, n BIGINT")


def customer_totals_stream(spark: SparkSession, source: str, state: tuple[str, str] | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """(customer_id, total DECIMAL(18,2)): exact running totals of amounts rounded to cents."""
    rows = read_stream(spark, source, SCHEMAS["purchases"], max_files_per_trigger)
    agg = rows.where(F.col("amount").isNotNull()).groupBy("customer_id").agg(
        F.sum(to_cents("amount")).cast("decimal(18,2)").alias("total"))
    return _run(spark, "customer_totals", source, agg, ["customer_id"], "customer_id BIGINT, total DECIMAL(18,2)",
                state)


def min_temperature_stream(spark: SparkSession, source: str, state: tuple[str, str] | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """(station_id, min_temp_f): running minimum of TMIN readings in °F, rounded to two places."""
    rows = read_stream(spark, source, SCHEMAS["weather"], max_files_per_trigger)
    kept = rows.where(F.col("obs_type").contains("TMIN") & F.col("value").isNotNull())
    agg = kept.groupBy("station_id").agg(F.round(F.min(tenths_c_to_f("value")), 2).alias("min_temp_f"))
    return _run(spark, "min_temperature", source, agg, ["station_id"], "station_id STRING, min_temp_f DOUBLE", state)


def word_counts_stream(spark: SparkSession, source: str, state: tuple[str, str] | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """(word, n): running word counts over the book lines that have arrived."""
    rows = read_stream(spark, source, SCHEMAS["book_lines"], max_files_per_trigger)
    agg = rows.select(F.explode(words("value")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return _run(spark, "word_counts", source, agg, ["word"], "word STRING, n BIGINT", state)


def streaming_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-item rating counts kept current over the streamed rating log."""
    return item_counts_stream(spark, table_path(tables_dir, "ratings"))


def streaming_rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rating histogram kept current over the streamed rating log."""
    return rating_histogram_stream(spark, table_path(tables_dir, "ratings"))


def streaming_latest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users' current ratings kept current over the streamed rating log."""
    return latest_ratings_stream(spark, table_path(tables_dir, "ratings"))


def streaming_daily_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings per item per event day, late rows included."""
    return daily_item_counts_stream(spark, table_path(tables_dir, "ratings"))


def streaming_hourly_counts_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed hourly item counts with a one-hour lateness allowance."""
    return hourly_counts_watermark_stream(spark, table_path(tables_dir, "ratings"))


def streaming_customer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer spending totals kept current over streamed order lines."""
    return customer_totals_stream(spark, table_path(tables_dir, "purchases"))


def streaming_min_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station minimum temperatures kept current over streamed observations."""
    return min_temperature_stream(spark, table_path(tables_dir, "weather"))


def streaming_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts kept current over streamed book lines."""
    return word_counts_stream(spark, table_path(tables_dir, "book_lines"))
