"""Running a streaming aggregate into a restartable, exactly-once keyed table.

The aggregate's state lives in Spark's state store under the query's checkpoint. Each micro-batch's updated rows are
written by ``foreachBatch`` to ``batch-<id>`` under the table folder, renamed into place only when complete. Spark
replays an uncommitted batch id with the same rows after a restart, and an existing batch folder is skipped, so no
update is lost or applied twice. The current table is, per key, the row of the newest batch that touched it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.sources import publish


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a one-file glob pattern."""
    fs, jpath = publish._fs(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path


def read_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path`` with a declared schema; new files are picked up as they land."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


def _sink(table_dir: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        publish.write_atomic(spark, f"{table_dir.rstrip('/')}/batch-{batch_id:012d}",
                             lambda staging: batch.write.parquet(staging))
    return write_batch


def run_available(aggregate: DataFrame, table_dir: str, checkpoint_dir: str, output_mode: str = "update",
                  write_batch: Callable[[DataFrame, int], None] | None = None) -> None:
    """Process everything available now into the table, then stop; a later call resumes from the checkpoint.

    ``write_batch`` takes each micro-batch and its id, which may come twice after a stop; by default it becomes a folder.
    """
    query = (aggregate.writeStream.outputMode(output_mode)
             .option("checkpointLocation", checkpoint_dir)
             .foreachBatch(write_batch or _sink(table_dir))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


COMPACT_EVERY = 20


def _batches(spark: SparkSession, table_dir: str) -> list[int]:
    return sorted(int(n[6:]) for n in publish.list_names(spark, table_dir) if n.startswith("batch-"))


def _snapshots(spark: SparkSession, table_dir: str) -> list[int]:
    return sorted(int(n[9:]) for n in publish.list_names(spark, table_dir) if n.startswith("snapshot-"))


def current_table(spark: SparkSession, table_dir: str, key: list[str], schema: str) -> DataFrame:
    """Per key, the row from the newest batch that updated it.

    Reads the newest compacted snapshot (if any) plus the batches after it; see :func:`compact`.
    """
    table_dir = table_dir.rstrip("/")
    snaps = _snapshots(spark, table_dir)
    covered = snaps[-1] if snaps else -1
    paths = [f"{table_dir}/snapshot-{covered:012d}"] if snaps else []
    paths += [f"{table_dir}/batch-{b:012d}" for b in _batches(spark, table_dir) if b > covered]
    if not paths:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*paths)
    # Batch folders are zero-padded, so a larger path is a newer batch; snapshot rows rank below every batch read
    # beside them, since the snapshot only covers older batches.
    rows = rows.withColumn("_batch", F.when(F.col("_metadata.file_path").contains("/snapshot-"), F.lit(""))
                           .otherwise(F.col("_metadata.file_path")))
    value_cols = [c for c in rows.columns if c not in key and c != "_batch"]
    newest = rows.groupBy(*key).agg(F.max_by(F.struct(*value_cols), "_batch").alias("_v"))
    return newest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def compact(spark: SparkSession, table_dir: str, key: list[str], schema: str, every: int = COMPACT_EVERY) -> bool:
    """Fold the batches since the last snapshot into a new snapshot once there are at least ``every`` of them.

    Batch folders are kept; the snapshot only records the newest batch it covers, so readers skip older folders.
    """
    table_dir = table_dir.rstrip("/")
    snaps = _snapshots(spark, table_dir)
    covered = snaps[-1] if snaps else -1
    pending = [b for b in _batches(spark, table_dir) if b > covered]
    if len(pending) < every:
        return False
    upto = pending[-1]
    # Build the snapshot from exactly the batches up to ``upto`` even if more land meanwhile.
    paths = ([f"{table_dir}/snapshot-{covered:012d}"] if snaps else []) + [
        f"{table_dir}/batch-{b:012d}" for b in pending]
    rows = spark.read.schema(schema).parquet(*paths).withColumn(
        "_batch", F.when(F.col("_metadata.file_path").contains("/snapshot-"), F.lit(""))
        .otherwise(F.col("_metadata.file_path")))
    value_cols = [c for c in rows.columns if c not in key and c != "_batch"]
    table = rows.groupBy(*key).agg(F.max_by(F.struct(*value_cols), "_batch").alias("_v")).select(
        *key, *[F.col(f"_v.{c}").alias(c) for c in value_cols])
    return publish.write_atomic(spark, f"{table_dir}/snapshot-{upto:012d}", lambda staging: table.write.parquet(staging))


def append_table(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """All rows of an append-mode table (every batch adds new final rows)."""
    folders = [n for n in publish.list_names(spark, table_dir) if n.startswith("batch-")]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table_dir.rstrip('/')}/{n}" for n in folders])
