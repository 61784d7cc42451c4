"""Session helpers: a tuned SparkSession and the shared work folder for checkpoints and job state."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "cinder",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a SparkSession with the settings the jobs are written for.

    AQE stays on so that shuffle partitions are coalesced and skewed join partitions are split at run time; the
    session time zone is UTC because event days are UTC calendar days. On a cluster leave ``master`` unset and size
    ``shuffle_partitions`` to the data (about 128 MB of shuffle data per partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Aim post-shuffle partitions at ~128 MB; a partition five times the median and above 256 MB counts as
        # skewed and is split by AQE.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Streaming state lives on disk, not in executor memory.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, round state and job outputs.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Without that setting, the parent of an already
    set checkpoint directory is used; only a local-mode session with neither gets a fresh temporary folder, since a
    machine-local folder would not survive the loss of an executor on a cluster.
    """
    sc = spark.sparkContext
    root = spark.conf.get(WORK_DIR_CONF, None)
    if not root and sc.getCheckpointDir():
        # setCheckpointDir adds a per-application sub folder; job state lives above it so that a restarted
        # application finds the state of the previous one.
        root = sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {WORK_DIR_CONF} to a shared folder before running stateful jobs")
        root = tempfile.mkdtemp(prefix="cinder-work-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def materialise(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared work folder, so a lost executor costs no recomputation.

    Nothing reads the shuffles behind it again, so their files go at once instead of filling the executors' disks.
    """
    spark = df.sparkSession
    work_dir(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        # A frame follows the settings in force when it was made.
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the work folder for one job's state or output."""
    return "/".join([work_dir(spark).rstrip("/")] + [p.strip("/") for p in parts])


def output_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Where a job run over ``tables_dir`` publishes its tables: a folder per job and input under the work folder."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return job_dir(spark, "tables", job, key)
