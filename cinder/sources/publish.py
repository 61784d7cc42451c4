"""Atomic, versioned table outputs on any Hadoop-compatible file system.

A published table is a folder holding numbered snapshots ``version-00000001``, ``version-00000002`` ... Each snapshot
is written under a hidden ``_staging-<id>`` name and renamed into place only after Spark commits the whole write, so a
stopped run never leaves a partial snapshot visible, and a rerun publishes a new snapshot that replaces the previous
one for readers. Older snapshots are kept for the operator to expire; nothing here deletes data it did not stage
itself in the same run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

VERSION_PREFIX = "version-"
STAGING_PREFIX = "_staging-"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def _jpath(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def versions(spark: SparkSession, table_path: str) -> list[int]:
    out = []
    for name in list_names(spark, table_path):
        if name.startswith(VERSION_PREFIX) and name[len(VERSION_PREFIX):].isdigit():
            out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def current_path(spark: SparkSession, table_path: str) -> str | None:
    """Folder of the newest complete snapshot, or None if the table was never published."""
    found = versions(spark, table_path)
    if not found:
        return None
    return f"{table_path.rstrip('/')}/{VERSION_PREFIX}{found[-1]:08d}"


def write_staged(spark: SparkSession, table_path: str, write: Callable[[str], None]) -> str:
    """Run ``write(staging_folder)`` and move the finished folder into place as the next snapshot."""
    table_path = table_path.rstrip("/")
    fs, root = _fs(spark, table_path)
    fs.mkdirs(root)
    staging = f"{table_path}/{STAGING_PREFIX}{uuid.uuid4().hex}"
    write(staging)
    while True:
        found = versions(spark, table_path)
        target = f"{table_path}/{VERSION_PREFIX}{(found[-1] + 1 if found else 1):08d}"
        if fs.exists(_jpath(spark, target)):
            continue
        if fs.rename(_jpath(spark, staging), _jpath(spark, target)):
            return target
        if not fs.exists(_jpath(spark, staging)):
            raise RuntimeError(f"staged snapshot {staging} vanished before it was published")


def publish(df: DataFrame, table_path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
            options: dict | None = None, configure: Callable[[DataFrameWriter], DataFrameWriter] | None = None) -> str:
    """Write ``df`` as the next snapshot of the table at ``table_path`` and return the snapshot folder."""
    def write(staging: str) -> None:
        writer = df.write.format(fmt).mode("errorifexists").options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if configure:
            writer = configure(writer)
        writer.save(staging)

    return write_staged(df.sparkSession, table_path, write)


def read_current(spark: SparkSession, table_path: str, fmt: str = "parquet", schema=None,
                 options: dict | None = None) -> DataFrame:
    """Read the newest snapshot of a published table."""
    path = current_path(spark, table_path)
    if path is None:
        raise FileNotFoundError(f"no published snapshot under {table_path}")
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_marker(spark: SparkSession, folder: str, name: str, text: str = "") -> None:
    """Create a small marker file inside ``folder``; used to record completed steps."""
    fs, _ = _fs(spark, folder)
    out = fs.create(_jpath(spark, f"{folder.rstrip('/')}/{name}"), True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def write_atomic(spark: SparkSession, final_path: str, write: Callable[[str], None]) -> bool:
    """Run ``write(staging_folder)`` and rename the folder to ``final_path``.

    Returns False without writing if ``final_path`` already exists, which makes a rerun of a completed step a no-op.
    The staging folder sits beside the target under a hidden name, so an interrupted write is never visible.
    """
    final_path = final_path.rstrip("/")
    fs, target = _fs(spark, final_path)
    if fs.exists(target):
        return False
    parent, name = final_path.rsplit("/", 1)
    fs.mkdirs(_jpath(spark, parent))
    staging = f"{parent}/{STAGING_PREFIX}{name}-{uuid.uuid4().hex}"
    write(staging)
    if fs.exists(target):
        return False
    if not fs.rename(_jpath(spark, staging), target):
        raise RuntimeError(f"could not move {staging} to {final_path}")
    return True
