"""Loaders: read each raw table by its declared schema, clean it, and write a table plus a quarantine.

Every loader checks the input schema from the Parquet footers before reading data, then publishes its outputs as one
snapshot folder (``data`` and, where rows are set aside, ``quarantine``), so a rerun replaces both at once and a
stopped run leaves the previous snapshot in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.functions import to_cents
from cinder.session import output_dir
from cinder.sources import lines, publish, raw_files
from cinder.sources.tables import read_table

LOAD_RATINGS_SQL = "SELECT * FROM ratings WHERE rating IN (1.0, 2.0, 3.0, 4.0, 5.0)"

DEDUPE_RATINGS_SQL = "SELECT DISTINCT user_id, item_id, rating, ts, seq FROM ratings"

LATEST_RATINGS_SQL = """
    WITH r AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL),
    w AS (SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, seq DESC) AS rn,
                 count(*) OVER (PARTITION BY user_id, item_id) AS n_versions FROM r)
    SELECT user_id, item_id, rating, ts, seq, n_versions FROM w WHERE rn = 1
"""

LOAD_PEOPLE_SQL = "SELECT DISTINCT id, name, age, num_friends FROM people"

LOAD_PURCHASES_SQL = """
    SELECT customer_id, product_id, CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) AS amount
    FROM purchases WHERE amount IS NOT NULL
"""

LOAD_WEATHER_SQL = """
    SELECT DISTINCT station_id, CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) AS obs_date, obs_type, value,
           m_flag, q_flag, s_flag, obs_time
    FROM weather
    WHERE value IS NOT NULL AND regexp_matches(obs_date, '^[0-9]{8}$') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
"""

RATING_SCALE = [1.0, 2.0, 3.0, 4.0, 5.0]


def _publish_pair(spark: SparkSession, out_dir: str, data: DataFrame, quarantine: DataFrame | None) -> str:
    def write(staging: str) -> None:
        data.write.parquet(f"{staging}/data")
        if quarantine is not None:
            quarantine.write.parquet(f"{staging}/quarantine")
    return publish.write_staged(spark, out_dir, write)


def _out(spark: SparkSession, job: str, tables_dir: str, out_dir: str | None) -> str:
    return out_dir or output_dir(spark, job, tables_dir)


def load_ratings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean ratings (1 to 5 stars) to a table; NULL and off-scale rows to a quarantine with a reason."""
    ratings = read_table(spark, tables_dir, "ratings")
    on_scale = F.col("rating").isin(RATING_SCALE)
    clean = ratings.where(on_scale)
    reason = F.when(F.col("rating").isNull(), F.lit("null_rating")).otherwise(F.lit("off_scale"))
    quarantine = ratings.where(~F.coalesce(on_scale, F.lit(False))).withColumn("reason", reason)
    snapshot = _publish_pair(spark, _out(spark, "ratings_clean", tables_dir, out_dir), clean, quarantine)
    return spark.read.parquet(f"{snapshot}/data")


def dedupe_ratings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per log position: replays (rows sharing seq) collapse to one; nothing else is merged."""
    ratings = read_table(spark, tables_dir, "ratings")
    snapshot = _publish_pair(spark, _out(spark, "ratings_deduped", tables_dir, out_dir),
                             ratings.dropDuplicates(["seq"]), None)
    return spark.read.parquet(f"{snapshot}/data")


def load_titles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Item name table from the catalog lines; unusable lines go to a quarantine with their line_no."""
    parsed = lines.parse_title_lines(read_table(spark, tables_dir, "title_lines"))
    names = parsed.where(F.col("reason").isNull()).groupBy("item_id").agg(
        F.max_by("name", "line_no").alias("name"))
    bad = parsed.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
    snapshot = _publish_pair(spark, _out(spark, "item_names", tables_dir, out_dir), names, bad)
    return spark.read.parquet(f"{snapshot}/data")


def load_node_names(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Node name table; lines without a quote or a readable id go to a quarantine."""
    parsed = lines.parse_name_lines(read_table(spark, tables_dir, "name_lines"))
    names = parsed.where(F.col("reason").isNull()).groupBy("node_id").agg(
        F.min_by("name", "line_no").alias("name"))
    bad = parsed.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
    snapshot = _publish_pair(spark, _out(spark, "node_names", tables_dir, out_dir), names, bad)
    return spark.read.parquet(f"{snapshot}/data")


def load_adjacency(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed adjacency rows, one per line; lines with a non-integer token go to a quarantine."""
    raw = read_table(spark, tables_dir, "graph_lines")
    parsed = lines.parse_graph_lines(raw)
    good = parsed.where("ok").select("line_no", "node_id", "neighbors")
    bad = parsed.where(~F.col("ok")).select("line_no").join(raw, "line_no").withColumn(
        "reason", F.lit("bad_token"))
    snapshot = _publish_pair(spark, _out(spark, "adjacency", tables_dir, out_dir), good, bad)
    return spark.read.parquet(f"{snapshot}/data")


def load_people(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct people rows; ids that still have several differing rows are reported with their row count."""
    people = read_table(spark, tables_dir, "people").distinct()
    conflicts = people.groupBy("id").agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
    snapshot = _publish_pair(spark, _out(spark, "people", tables_dir, out_dir), people, conflicts)
    return spark.read.parquet(f"{snapshot}/data")


def load_purchases(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Order lines with exact money amounts; lines without an amount go to a quarantine."""
    purchases = read_table(spark, tables_dir, "purchases")
    data = purchases.where(F.col("amount").isNotNull()).select(
        "customer_id", "product_id", to_cents("amount").alias("amount"))
    bad = purchases.where(F.col("amount").isNull()).withColumn("reason", F.lit("null_amount"))
    snapshot = _publish_pair(spark, _out(spark, "purchases", tables_dir, out_dir), data, bad)
    return spark.read.parquet(f"{snapshot}/data")


def load_weather(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Observations keyed by (station, date, element) with real dates; rows lacking a value or a date quarantined."""
    weather = read_table(spark, tables_dir, "weather").distinct()
    well_formed = F.col("obs_date").rlike(r"^[0-9]{8}$")
    day = F.when(well_formed, F.try_to_date(F.col("obs_date"), "yyyyMMdd"))
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(day.isNull(), F.lit("bad_date")))
    checked = weather.withColumn("_day", day).withColumn("reason", reason)
    data = checked.where(F.col("reason").isNull()).select(
        "station_id", F.col("_day").alias("obs_date"), "obs_type", "value", "m_flag", "q_flag", "s_flag", "obs_time")
    bad = checked.where(F.col("reason").isNotNull()).drop("_day")
    snapshot = _publish_pair(spark, _out(spark, "weather", tables_dir, out_dir), data, bad)
    return spark.read.parquet(f"{snapshot}/data")


def ingest_raw_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every line of the landing zone's files, in the typed table of its layout or in a quarantine; none is lost."""
    files = read_table(spark, tables_dir, "raw_files")
    snapshot = raw_files.ingest(files, _out(spark, "raw_files", tables_dir, out_dir))
    stored = spark.read.schema(raw_files.parse(files).schema).parquet(f"{snapshot}/lines")
    return stored.select("file_id", "line_no", "layout", "usable", "fields")


def merge_latest_batch(spark: SparkSession, state_dir: str, batch_id: str, batch: DataFrame) -> bool:
    """Upsert one batch of rating rows into the kept latest-ratings table; False if the batch was merged before.

    The batch writes only its own delta (the newest version per pair among its new rows) and the seq values it
    counted; rows whose seq was counted by an earlier batch are replays and change nothing. The table is the merge
    of all deltas, folded into compactions as they pile up.
    """
    from cinder.operators import latest
    from cinder.sources.deltas import DeltaStore

    store = DeltaStore(spark, state_dir)
    if store.has(batch_id):
        return False
    rows = latest.versions(batch)
    seen = store.read("seqs")
    if seen is not None:
        rows = rows.join(seen, "seq", "left_anti")
    written = store.write(batch_id, {"table": latest.latest_of(rows), "seqs": rows.select("seq")})
    store.compact({"table": latest.combine, "seqs": lambda seqs: seqs})
    return written


def latest_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The kept latest-ratings table: all merged deltas combined."""
    from cinder.operators import latest
    from cinder.sources.deltas import DeltaStore

    deltas = DeltaStore(spark, state_dir).read("table")
    if deltas is None:
        return spark.createDataFrame([], "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT, seq BIGINT, "
                                         "n_versions BIGINT")
    return latest.combine(deltas).select(*latest.COLUMNS)


def latest_ratings(spark: SparkSession, tables_dir: str, n_batches: int = 4, state_dir: str | None = None) -> DataFrame:
    """Upsert the rating log, in arriving seq-range batches, into each user's current rating per item."""
    from cinder.sources.deltas import unmerged_batches

    state_dir = _out(spark, "latest_ratings_deltas", tables_dir, state_dir)
    folder, batches = unmerged_batches(spark, state_dir, read_table(spark, tables_dir, "ratings"), n_batches)
    for batch_id, rows in batches:
        merge_latest_batch(spark, folder, batch_id, rows)
    return latest_table(spark, folder)
